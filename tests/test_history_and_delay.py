"""Message waits with overlapping batches and retention over weeks, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickyard.operators.delay import range_owners, waits
from clickyard.operators.history import weekly_retention
from tests.helpers import BASE, bag

LOG = ("query_name string, topic string, partition int, batch_id long, start_offset long, end_offset long, "
       "committed boolean, written_at timestamp")


@pytest.mark.parametrize("part_level", [2, 20])
def test_the_smallest_batch_that_holds_a_message_counts(spark, part_level):
    rng = random.Random(5)
    log = []
    for batch in range(60):
        start = rng.randrange(100)
        log.append((rng.choice("ab"), "events", rng.randrange(2), batch, start, start + rng.choice([0, 1, 3, 40]),
                    rng.random() < 0.8, BASE + dt.timedelta(seconds=batch)))
    arrived = [("events", p, o, BASE - dt.timedelta(seconds=o)) for p in range(2) for o in range(0, 150, 1 + p)]
    want = []
    for _, p, o, at in arrived:
        for query in "ab":
            held = [r for r in log if r[0] == query and r[2] == p and r[6] and r[4] <= o < r[5]]
            want += [(query, at, min(held, key=lambda r: r[3])[7])] if held else []
    found = waits(spark.createDataFrame(arrived, "topic string, partition int, offset long, arrived_at timestamp"),
                  spark.createDataFrame(log, LOG), part_level)
    assert want and bag(found.collect()) == bag(want)


def test_borders_are_not_multiplied_by_every_block_size(spark):
    log = [("a", "events", 0, batch, start, end, True, BASE + dt.timedelta(seconds=batch)) for batch, start, end in ((0, 3, 9), (1, 5, 12))]
    borders = spark.createDataFrame([("a", "events", 0, o) for o in (3, 9, 12)], "query_name string, topic string, partition int, offset long")
    owners = range_owners(spark.createDataFrame(log, LOG), borders)
    assert bag(owners.select("offset", "written_at").collect()) == bag([(3, BASE), (9, BASE + dt.timedelta(seconds=1)), (12, None)])
    assert "explode(" not in owners._jdf.queryExecution().optimizedPlan().toString()


def test_users_return_in_later_weeks(spark):
    monday = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    events = [(1, 6.9, "visit", "email"), (1, 6.9, "visit", "email"), (1, 7.0, "order_confirmed", None), (1, 6.8, "order_confirmed", None),
              (2, 0.0, "visit", "email"), (2, 15.0, "page_view", "social"),
              (3, 1.0, "page_view", None), (3, 8.0, "visit", ""), (4, 3.0, "order_confirmed", "email")]
    rows = [(user, monday + dt.timedelta(days=day), name, channel, (0, i, 0)) for i, (user, day, name, channel) in enumerate(events)]
    frame = spark.createDataFrame(rows, "user_id long, ts timestamp, event_name string, channel string, place struct<source:int,a:long,b:long>")
    first, second = dt.date(2026, 2, 2), dt.date(2026, 2, 9)
    assert bag(weekly_retention(frame).collect()) == bag([
        (first, "email", 0, 2, 0, 1.0), (first, "email", 1, 1, 1, 0.5), (first, "email", 2, 1, 0, 0.5), (second, "organic", 0, 1, 0, 1.0)])
