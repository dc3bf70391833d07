"""Erasing deleted users from the stored archive: days, failures and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest

from clickyard.sources import day_archive
from tests.helpers import BASE, bag

D1, D2, D3 = (dt.date(2026, 3, d) for d in (2, 3, 4))
# Made-up events and addresses.
ROWS = [(0, 1, "7", "a@example.com", D1), (0, 2, "007", None, D1), (0, 3, "8", None, D1), (0, 4, None, None, D2), (0, 5, "x7", None, D2),
        (0, 6, "9", None, D2), (0, 7, "7", None, D3), (0, 8, "99999999999999999999999", None, D2)]
CHANGES = [(1, 7, "u"), (2, 7, "d"), (2, 7, "d"), (3, 8, "d"), (4, 8, "c"), (5, 9, "u")]


@pytest.fixture()
def archive(spark, scratch):
    rows = spark.createDataFrame(ROWS, "partition int, offset bigint, user_id string, order_email string, event_date date")
    day_archive.replace_days(spark, scratch + "/archive", rows)
    changes = spark.createDataFrame([(*c, BASE, None, None, None) for c in CHANGES], "change_id bigint, id bigint, op string, changed_at "
                                    "timestamp, birthdate date, country_code string, web_user_agent string")
    return scratch + "/archive", changes


def stored(spark, path):
    return bag(day_archive.read_archive(spark, path).select("partition", "offset", "user_id", "order_email", "event_date").collect())


def test_deleted_users_leave_the_archive(spark, archive):
    path, changes = archive
    old = day_archive.erase_deleted_users(spark, path, changes)
    assert stored(spark, path) == bag(r for r in ROWS if r[1] not in (1, 2, 7))
    assert [folder.split("/")[-2] for folder in old] == [f"event_date={D1}", f"event_date={D3}"]   # D2 was not rewritten
    assert day_archive.erase_deleted_users(spark, path, changes) == old
    assert stored(spark, path) == bag(r for r in ROWS if r[1] not in (1, 2, 7))


def test_a_failure_midway_leaves_the_archive_whole(spark, archive, monkeypatch):
    path, changes = archive
    without = day_archive.without_users

    def failing(events, ids):
        return without(events, ids).selectExpr("*", "assert_true(offset < 3) AS checked").drop("user_id")
    monkeypatch.setattr(day_archive, "without_users", failing)
    with pytest.raises(Exception):
        day_archive.erase_deleted_users(spark, path, changes)
    assert stored(spark, path) == bag(ROWS)
    monkeypatch.undo()
    day_archive.erase_deleted_users(spark, path, changes)
    assert stored(spark, path) == bag(r for r in ROWS if r[1] not in (1, 2, 7))


def test_a_day_is_replaced_as_a_whole(spark, archive):
    path, _ = archive
    day_archive.replace_days(spark, path, spark.createDataFrame([(1, 1, "z", None, D2)], "partition int, offset bigint, user_id string, "
                                                                "order_email string, event_date date"))
    assert stored(spark, path) == bag([r for r in ROWS if r[4] != D2] + [(1, 1, "z", None, D2)])
