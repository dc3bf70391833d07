"""Sinks and connectors: archive by day, stored dimension merge, JDBC append, Kafka options."""

from __future__ import annotations

import datetime as dt

from clickyard.plans.dimension import merge_into_stored_dimension, read_stored_dimension
from clickyard.sources.jdbc import ATTRIBUTION_COLUMN_TYPES
from tests.helpers import bag

ARCHIVE = ("partition int, offset bigint, user_id string, event_name string, page string, item_url string, "
           "order_email string, channel string, event_date date")


def test_stored_dimension_merge_is_repeatable(spark, scratch):
    users = spark.createDataFrame([(1, None, "GB", "a"), (1, None, "GB", "a"), (2, None, "FR", "b"),
                                   (3, None, "DE", "c")],
                                  "id bigint, birthdate date, country_code string, web_user_agent string")
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame([(10, 1, "u", at, None, "IE", "a2"), (11, 2, "d", at, None, None, None),
                                     (12, 4, "c", at, None, "US", "d"), (12, 4, "c", at, None, "US", "d")],
                                    "change_id bigint, id bigint, op string, changed_at timestamp, "
                                    "birthdate date, country_code string, web_user_agent string")
    path = scratch + "/users"
    assert merge_into_stored_dimension(spark, path, changes, initial=users) == 0
    once = bag(read_stored_dimension(spark, path).collect())
    assert merge_into_stored_dimension(spark, path, changes) == 1
    assert bag(read_stored_dimension(spark, path).collect()) == once
    assert once == bag([(1, None, "IE", "a2", 10), (3, None, "DE", "c", None), (4, None, "US", "d", 12)])


def test_attribution_columns_are_bounded():
    assert ATTRIBUTION_COLUMN_TYPES == ("user_id VARCHAR(50), order_id VARCHAR(50), "
                                        "marketing_channel VARCHAR(50)")
