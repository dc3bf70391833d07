"""Attribution credits, abandoned carts and items added together against plain versions, with small parts and buckets."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickyard.operators.attribution import touch_credits
from clickyard.operators.baskets import added_together, items_left
from clickyard.operators.sessions import with_sessions
from clickyard.plans.baskets import items_added_together
from tests.helpers import BASE, bag, message, write_tables

KIND = "partition int, offset bigint, ts timestamp, user_id string, event_name string, item_url string, channel string"


def events(seed: int, n: int = 400):
    """Made-up records with ties, copies, a busy anonymous user and missing values."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        name = rng.choice(["visit", "order_confirmed", "add_to_cart", "add_to_cart", "remove_from_cart", None])
        rows.append((i % 3, i, BASE + dt.timedelta(seconds=rng.randrange(n // 2)), rng.choice(["a", "b", "", None, None, None]), name,
                     rng.choice(["/x", "/y", "/z", "", None]), rng.choice(["email", "social", "", None])))
    return rows + rows[:20]


@pytest.mark.parametrize("bucket_seconds", [5, 3600])
def test_credits_equal_all_pairs(spark, bucket_seconds):
    rows = set(events(1))
    want = defaultdict(lambda: [0, 0, 0.0])
    for order in (r for r in rows if r[4] == "order_confirmed"):
        touches = sorted((r[2], r[0], r[1], r[6] or "organic") for r in rows
                         if r[4] == "visit" and r[3] == order[3] and (r[2], r[0], r[1]) < (order[2], order[0], order[1]))
        touches = [t[3] for t in touches] or ["organic"]
        want[touches[0]][0] += 1
        want[touches[-1]][1] += 1
        for channel in touches:
            want[channel][2] += 1 / len(touches)
    found = touch_credits(spark.createDataFrame(events(1), KIND), bucket_seconds).collect()
    assert {r.marketing_channel for r in found} == set(want)
    for r in found:
        assert (r.first_touch, r.last_touch, r.shared) == pytest.approx(tuple(want[r.marketing_channel]))


def test_carts_equal_a_replay(spark):
    rows = [r for r in events(2) if r[3]]
    want, gap = [], 3
    for user in "ab":
        cart, start, last = set(), None, None
        for r in [*sorted({r for r in rows if r[3] == user}, key=lambda r: (r[2], r[0], r[1])), None]:
            if start and (r is None or r[2] - last > dt.timedelta(seconds=gap)):
                want += [(user, start, last, sorted(cart))] if cart else []
                cart, start = set(), None
            if r:
                start, last = start or r[2], r[2]
                if r[4] == "order_confirmed":
                    cart = set()
                elif r[5] and r[4] == "add_to_cart":
                    cart.add(r[5])
                elif r[4] == "remove_from_cart":
                    cart.discard(r[5])
    for bucket_seconds in (2, 3600):
        placed = with_sessions(spark.createDataFrame(rows, KIND), ["user_id"], gap, bucket_seconds=bucket_seconds)
        assert want and bag(items_left(placed).collect()) == bag(want)


def test_pairs_of_a_large_session(spark):
    rng = random.Random(3)
    held = sorted({(s, f"/{rng.randrange(60)}") for s in range(6) for _ in range(70 if s == 0 else 9)})
    shared = Counter((a, b) for s, a in held for t, b in held if s == t and a != b)
    want = []
    for item in {a for a, _ in shared}:
        best = sorted(((-n, b) for (a, b), n in shared.items() if a == item))[:4]
        want += [(item, i + 1, b, -n) for i, (n, b) in enumerate(best)]
    frame = spark.createDataFrame(held, "session long, item_url string")
    for part_items in (7, 1000):
        assert bag(added_together(frame, ["session"], 4, part_items).collect()) == bag(want)


def test_pairs_keep_sessions_together_and_leave_out_automated_users(spark, scratch):
    minutes = 60
    sent = [("a", 0, "add_to_cart", "/x"), ("a", 25 * minutes, "visit", "/w"), ("a", 50 * minutes, "add_to_cart", "/y"),
            ("a", 50 * minutes, "add_to_cart", "/x"), ("a", 81 * minutes, "add_to_cart", "/z"),
            ("b", 0, "add_to_cart", "/y"), ("b", 0, "add_to_cart", ""), ("b", 0, "add_to_cart", None), ("b", 9, "add_to_cart", "/x"),
            (None, 0, "add_to_cart", "/x"), (None, 0, "add_to_cart", "/z"), ("", 0, "add_to_cart", "/x"), ("", 0, "add_to_cart", "/z"),
            *[("script", i, "add_to_cart", item) for i, item in enumerate(["/x", "/y", "/z", "/v", "/w"])]]
    rows = [message(0, i, at, {"user_id": user, "event_name": name, "item_url": item}) for i, (user, at, name, item) in enumerate(sent)]
    write_tables(spark, scratch + "/shop", [*rows, *rows[:9], message(0, 99, 5, b"no object"), message(0, 100, 5, None)])
    assert bag(items_added_together(spark, scratch + "/shop").collect()) == bag([("/x", 1, "/y", 2), ("/y", 1, "/x", 2)])


def test_rows_without_a_time_or_key_have_no_session(spark):
    rows = [(0, 1, BASE, "a"), (0, 1, BASE, "a"), (0, 2, None, "a"), (0, 3, BASE, None)]
    placed = with_sessions(spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp, user_id string"), ["user_id"], 60)
    assert bag(placed.select("offset", "session_start", "session_end").collect()) == bag([(1, BASE, BASE)])
