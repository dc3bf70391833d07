"""Hand-built edge cases: parsing, enrichment, cart velocity and attribution."""

from __future__ import annotations

import datetime as dt
import json

from clickyard.functions.codec import parse_event, payload_text
from clickyard.operators.attribution import attribute
from clickyard.operators.records import parse_records
from tests.helpers import message, topic_frame


def test_parsing_keeps_every_record(spark):
    # Made-up payloads, several deliberately corrupted for the test.
    payloads = [
        (b'{"user_id":"1","event_name":"visit","x":1}', "1", "visit"),
        (b'{"user_id":42}', "42", None),
        (b'{"user_id":{"a": 1}}', '{"a":1}', None),
        (b'{"USER_ID":"1"}', None, None),
        (b'{"user_id":"1",', None, None),
        (b'[{"user_id":"1"}]', None, None),
        (b"not json", None, None),
        (b"", None, None),
        (None, None, None),
        (b"{'user_id':'1'}", None, None),
        (b'{"user_id":" 7 ","note":"\xff\xfe"}', " 7 ", None),
    ]
    topic = topic_frame(spark, [message(0, i, i, p) for i, (p, _, _) in enumerate(payloads)])
    got = {r["offset"]: (r["user_id"], r["event_name"]) for r in parse_records(topic).collect()}
    assert got == {i: (u, e) for i, (_, u, e) in enumerate(payloads)}


def test_bad_bytes_become_replacement_characters(spark):
    # A made-up payload with deliberately invalid UTF-8 bytes.
    df = spark.createDataFrame([(b'{"user_id":"a\xffb"}',)], "value binary")
    row = df.select(parse_event(payload_text("value")).alias("e")).first()
    assert row["e"]["user_id"] == "a�b"


CART_CASES = [
    # (offset, seconds, user, event, item, expected n_items or None when not a cart event)
    (1, 0, "a", "add_to_cart", "x", 1),
    (2, 1, "a", "add_to_cart", "x", 1),
    (3, 6, "a", "add_to_cart", "y", 2),
    (4, 6, "a", "add_to_cart", "y", 2),
    (5, 12, "a", "add_to_cart", "z", 1),
    (6, 20, "b", "add_to_cart", "x", 1),
    (7, 20, "b", "add_to_cart", "y", 2),
    (8, 21, "b", "visit", "z", None),
    (9, 21, "b", "add_to_cart", "", None),
    (10, 21, "b", "add_to_cart", None, None),
    (11, 21, "", "add_to_cart", "x", None),
    (12, 21, None, "add_to_cart", "x", None),
]


ATTRIBUTION_CASES = [
    # (offset, user, event, order, channel, expected marketing_channel)
    (1, "a", "order_confirmed", "o1", "email", "organic"),
    (2, "a", "visit", None, "social", "social"),
    (3, "a", "visit", None, "search", "search"),
    (4, "a", "order_confirmed", "o2", "email", "social"),
    (5, "a", "order_confirmed", "o3", None, "social"),
    (6, "b", "visit", None, "", "organic"),
    (7, "b", "visit", None, "email", "email"),
    (8, "b", "order_confirmed", "o4", None, "organic"),
    (9, "c", "add_to_cart", None, "affiliate", "affiliate"),
    (10, "c", "site_visit", None, "email", "email"),
    (11, "c", "order_confirmed", "o5", None, "organic"),
    (12, None, "visit", None, "search", "search"),
    (13, None, "order_confirmed", "o6", None, "search"),
    (14, "d", "visit", None, " ", " "),
]


def test_attribution_rules(spark):
    # Made-up events; the last payload is deliberately unreadable.
    msgs = [message(0, o, 0, {"user_id": u, "event_name": e, "order_id": oid, "channel": c})
            for o, u, e, oid, c, _ in ATTRIBUTION_CASES] + [message(0, 15, 0, b"not json")]
    recs = parse_records(topic_frame(spark, msgs))
    got = {r["offset"]: r["marketing_channel"] for r in attribute(recs).collect()}
    want = {o: m for o, *_, m in ATTRIBUTION_CASES}
    want[15] = "organic"
    assert got == want
    orders = {r["offset"] for r in attribute(recs, orders_only=True).collect()}
    assert orders == {1, 4, 5, 8, 11, 13}


def test_order_credit_follows_time_then_position(spark):
    msgs = [message(0, 1, 10, {"user_id": "u", "event_name": "order_confirmed", "order_id": "o"}),
            message(1, 0, 5, {"user_id": "u", "event_name": "visit", "channel": "email"}),
            message(0, 2, 10, {"user_id": "v", "event_name": "order_confirmed", "order_id": "p"}),
            message(0, 0, 10, {"user_id": "v", "event_name": "visit", "channel": "social"}),
            message(0, 3, 10, {"user_id": "w", "event_name": "order_confirmed", "order_id": "q"}),
            message(0, 4, 20, {"user_id": "w", "event_name": "visit", "channel": "search"})]
    got = {(r["partition"], r["offset"]): r["marketing_channel"]
           for r in attribute(parse_records(topic_frame(spark, msgs)), orders_only=True).collect()}
    assert got == {(0, 1): "email", (0, 2): "social", (0, 3): "organic"}
