"""Operators against small sequential models on random input with many ties."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from clickyard.operators.graph import components
from clickyard.operators.records import parse_records
from clickyard.operators.sessions import gap_sessions
from tests.helpers import message, topic_frame


def brute_trailing(events, w):
    out = {}
    for e in events:
        key = (e[1], e[0], e[2])
        seen = {x[4] for x in events
                if x[3] == e[3] and x[1] >= e[1] - w and (x[1], x[0], x[2]) <= key}
        out[(e[0], e[2])] = len(seen)
    return out


events_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40), st.sampled_from(["u", "v", "w"]),
              st.sampled_from(["i1", "i2", "i3", "i4"])), min_size=1, max_size=60)


def brute_sessions(rows, gap):
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        by_user.setdefault(r[2], []).append(r)
    out = set()
    for user, rs in by_user.items():
        start = prev = None
        n = 0
        for r in rs:
            if prev is not None and r[1] - prev > gap:
                out.add((user, start, prev, n))
                start, n = None, 0
            start = r[1] if start is None else start
            prev = r[1]
            n += 1
        out.add((user, start, prev, n))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 200), st.sampled_from(["a", "b"])), min_size=1, max_size=50),
       st.sampled_from([7, 50, 3600]))
def test_gap_sessions_equal_model(spark, raw, bucket):
    rows = [(off, t, u) for off, (t, u) in enumerate(raw)]
    topic = topic_frame(spark, [message(0, off, t, {"user_id": u}) for off, t, u in rows])
    recs = parse_records(topic, ("user_id",))
    got = {(r["user_id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["n_rows"])
           for r in gap_sessions(recs, ["user_id"], 10, bucket_seconds=bucket).collect()}
    base = int(topic.first()["timestamp"].timestamp()) - rows[0][1]
    assert got == {(u, s + base, e + base, n) for u, s, e, n in brute_sessions(rows, 10)}


def test_components_equal_union_find(spark):
    rng = random.Random(7)
    edges = [(f"u{rng.randrange(40)}", f"a{rng.randrange(30)}") for _ in range(60)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, a in edges:
        parent[find(("u", u))] = find(("a", a))
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    want = {u: min(g) for g in groups.values() for u in g}
    df = spark.createDataFrame(edges, "node string, via string")
    got = {r["node"]: r["component"] for r in components(df).collect()}
    assert got == want


def brute_attribution(events):
    """Sequential model: (partition, offset) -> credited channel, for every record."""
    def own(c):
        return c if c else "organic"
    out = {}
    for p, t, off, user, name, channel in events:
        key = (t, p, off)
        if name == "order_confirmed":
            visits = [(vt, vp, vo, own(vc)) for vp, vt, vo, vu, vn, vc in events
                      if vn == "visit" and vu == user]
            first = min(visits) if visits else None
            out[(p, off)] = first[3] if first and first[:3] < key else "organic"
        else:
            out[(p, off)] = own(channel)
    return out


attribution_strategy = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 30), st.sampled_from(["a", "b", "", None]),
              st.sampled_from(["visit", "order_confirmed", "page_view"]),
              st.sampled_from(["email", "social", "", None])), min_size=1, max_size=50)


@settings(max_examples=15, deadline=None)
@given(attribution_strategy, st.sampled_from([1, 7, 3600]))
def test_one_pass_attribution_equals_model(spark, raw, bucket):
    from clickyard.operators.attribution import attribute

    events = [(p, t, off, u, n, c) for off, (p, t, u, n, c) in enumerate(raw)]
    topic = topic_frame(spark, [message(p, off, t, {"user_id": u, "event_name": n, "channel": c,
                                                    "order_id": f"o{off}"}) for p, t, off, u, n, c in events])
    got = {(r["partition"], r["offset"]): r["marketing_channel"]
           for r in attribute(parse_records(topic), bucket_seconds=bucket).collect()}
    assert got == brute_attribution(events)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 60)), min_size=1, max_size=80),
       st.sampled_from([1, 4, 1 << 20]))
def test_exact_quantiles_equal_sorted_ranks(spark, rows, bin_width):
    import math

    from clickyard.operators.reports import exact_quantiles

    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: (r["n"], r["q50"], r["q90"]) for r in
           exact_quantiles(df, "g", "v", {"q50": 0.5, "q90": 0.9}, bin_width=bin_width).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g)
        n = len(values)
        want[g] = (n, values[math.ceil(0.5 * n) - 1], values[math.ceil(0.9 * n) - 1])
    assert got == want


def test_components_settle_on_a_long_chain(spark):
    # A made-up chain of 300 users, each sharing an address with the next.
    edges = [(f"u{i:03d}", f"a{i}") for i in range(300)] + [(f"u{i + 1:03d}", f"a{i}") for i in range(299)]
    got = {r["component"] for r in components(spark.createDataFrame(edges, "node string, via string")).collect()}
    assert got == {"u000"}
