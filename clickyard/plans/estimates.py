"""Estimating and graph jobs: active users, burst quantiles, heavy items, linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.graph import linked_accounts
from clickyard.operators.records import cart_events, once_per_record, parse_records
from clickyard.operators.sketches import daily_distinct_users, daily_quantiles, heavy_hitters
from clickyard.plans import cart
from clickyard.plans.events import RECORDS_CTE
from clickyard.sources.tables import ShopTables


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users per UTC day, estimated within about one percent."""
    return daily_distinct_users(parse_records(ShopTables(spark, root).topic_records(), ("user_id",)))


def approx_cart_burst_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: estimated median, 90th and 99th percentile of trailing distinct cart items."""
    return daily_quantiles(cart.trailing_counts(ShopTables(spark, root).topic_records()), "n_items")


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Items taking at least 0.1 % of all cart additions, with their addition counts."""
    recs = parse_records(ShopTables(spark, root).topic_records(), ("user_id", "event_name", "item_url"))
    return heavy_hitters(once_per_record(cart_events(recs)))


def linked_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """User ids linked directly or through others by ordering with the same address."""
    recs = parse_records(ShopTables(spark, root).topic_records(), ("user_id", "order_email"))
    return linked_accounts(recs)


# Groups stated in SQL as a recursive reachability closure over shared addresses.
LINKED_ACCOUNT_GROUPS_SQL = "WITH RECURSIVE" + RECORDS_CTE.strip()[len("WITH"):] + r"""
, edges AS (
    SELECT DISTINCT user_id, lower(regexp_replace(order_email, '^\s+|\s+$', '', 'g')) AS addr
    FROM recs WHERE user_id <> '' AND order_email IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM edges a JOIN edges b ON a.addr = b.addr
), reach(u, v) AS (
    SELECT u, v FROM pairs
    UNION
    SELECT r.u, p.v FROM reach r JOIN pairs p ON p.u = r.v
), groups AS (SELECT u AS user_id, min(v) AS group_id FROM reach GROUP BY u)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM groups QUALIFY count(*) OVER (PARTITION BY group_id) >= 2
"""
