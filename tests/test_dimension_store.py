"""Merging change logs into a stored user dimension, old ones again included."""

from __future__ import annotations

import datetime as dt

from clickyard.plans.dimension import merge_into_stored_dimension, read_stored_dimension
from tests.helpers import BASE, bag

CHANGES = ("change_id bigint, id bigint, op string, changed_at timestamp, birthdate date, country_code string, "
           "web_user_agent string")


def test_merging_an_old_log_again_changes_nothing(spark, scratch):
    users = spark.createDataFrame([(i, dt.date(1990, 1, i), "GB", "agent") for i in (1, 2, 3)],
                                  "id bigint, birthdate date, country_code string, web_user_agent string")

    def log(*changes):
        return spark.createDataFrame([(n, i, op, BASE, None, country, None) for n, i, op, country in changes], CHANGES)
    older = log((1, 1, "u", "FR"), (2, 2, "u", "FR"), (3, 4, "c", "FR"))
    newer = log((4, 1, "u", "DE"), (5, 2, "d", None), (6, 4, "d", None))

    def merged(changes):
        merge_into_stored_dimension(spark, scratch + "/users", changes, initial=users)
        return bag(read_stored_dimension(spark, scratch + "/users").select("id", "country_code", "last_change_id").collect())
    assert merged(older) == bag([(1, "FR", 1), (2, "FR", 2), (3, "GB", None), (4, "FR", 3)])
    both = bag([(1, "DE", 4), (3, "GB", None)])
    assert merged(newer) == both
    assert merged(older) == both
    assert merged(log((7, 2, "c", "IT"))) == both + bag([(2, "IT", 7)])
