"""First-touch attribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.attribution import attribute, first_touches, touch_credits
from clickyard.operators.records import parse_records
from clickyard.plans.events import RECORDS_CTE
from clickyard.schemas import ATTRIBUTION_FIELDS
from clickyard.sources.tables import ShopTables

ATTRIBUTION_COLUMNS = ("partition", "offset", "user_id", "order_id", "marketing_channel")


def attribution_records(topic: DataFrame) -> DataFrame:
    """Records parsed with the four-field attribution schema (copies removed later, after filters)."""
    return parse_records(topic, ATTRIBUTION_FIELDS)


def attributions(topic: DataFrame, orders_only: bool = False) -> DataFrame:
    """Attribution rows with the record timestamp: ATTRIBUTION_COLUMNS plus ts."""
    return attribute(attribution_records(topic), orders_only)


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """One attribution row per record; orders take their user's earlier first touch."""
    return attributions(ShopTables(spark, root).topic_records()).select(*ATTRIBUTION_COLUMNS)


def first_touch_attribution_orders(spark: SparkSession, root: str) -> DataFrame:
    """Attribution rows of confirmed orders only."""
    return attributions(ShopTables(spark, root).topic_records(), True).select(*ATTRIBUTION_COLUMNS)


def first_touch_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest visit and the channel it came through."""
    recs = parse_records(ShopTables(spark, root).topic_records(), ("user_id", "event_name", "channel"))
    return first_touches(recs)


def orders_and_touches(topic: DataFrame) -> DataFrame:
    """Confirmed orders with ts, their earlier first touch and credited channel."""
    return attribute(attribution_records(topic), orders_only=True)


def join_first_touch(spark: SparkSession, root: str) -> DataFrame:
    """Every confirmed order with the first earlier visit of its user, for audit."""
    return orders_and_touches(ShopTables(spark, root).topic_records()).select(
        "partition", "offset", "user_id", "order_id", "touch_partition", "touch_offset", "touch_ts",
        "marketing_channel")


def compare_attribution_models(spark: SparkSession, root: str) -> DataFrame:
    """Orders each channel earns when the first, the last or all earlier visits get the credit."""
    return touch_credits(attribution_records(ShopTables(spark, root).topic_records()))


# Attribution stated in SQL, ranking visits instead of aggregating them.

FIRST_VISIT_CTE = """
, own AS (
    SELECT *, CASE WHEN channel IS NULL OR channel = '' THEN 'organic' ELSE channel END AS own_channel FROM recs
), visits AS (
    SELECT user_id, ts, "partition", "offset", own_channel,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset") AS rn
    FROM own WHERE event_name = 'visit'
), first_visit AS (SELECT * FROM visits WHERE rn = 1)
"""

# The first visit f comes before the order o in (timestamp, partition, offset) order.
_EARLIER = """coalesce(f.ts < o.ts OR (f.ts = o.ts AND (f."partition" < o."partition"
    OR (f."partition" = o."partition" AND f."offset" < o."offset"))), false)"""

JOIN_FIRST_TOUCH_SQL = RECORDS_CTE + FIRST_VISIT_CTE + """
SELECT "partition", "offset", user_id, order_id,
       CASE WHEN earlier THEN fp END AS touch_partition,
       CASE WHEN earlier THEN fo END AS touch_offset,
       CASE WHEN earlier THEN fts END AS touch_ts,
       CASE WHEN earlier THEN fc ELSE 'organic' END AS marketing_channel
FROM (SELECT o."partition", o."offset", o.user_id, o.order_id,
             f."partition" AS fp, f."offset" AS fo, f.ts AS fts, f.own_channel AS fc, """ + _EARLIER + """ AS earlier
      FROM own o LEFT JOIN first_visit f ON o.user_id IS NOT DISTINCT FROM f.user_id
      WHERE o.event_name = 'order_confirmed')
"""

FIRST_TOUCH_ATTRIBUTION_SQL = RECORDS_CTE + FIRST_VISIT_CTE + """
SELECT o."partition", o."offset", o.user_id, o.order_id,
       CASE WHEN o.event_name IS DISTINCT FROM 'order_confirmed' THEN o.own_channel
            WHEN """ + _EARLIER + """ THEN f.own_channel
            ELSE 'organic' END AS marketing_channel
FROM own o LEFT JOIN first_visit f ON o.user_id IS NOT DISTINCT FROM f.user_id
"""

FIRST_TOUCH_ATTRIBUTION_ORDERS_SQL = RECORDS_CTE + FIRST_VISIT_CTE + """
SELECT o."partition", o."offset", o.user_id, o.order_id,
       CASE WHEN """ + _EARLIER + """ THEN f.own_channel
            ELSE 'organic' END AS marketing_channel
FROM own o LEFT JOIN first_visit f ON o.user_id IS NOT DISTINCT FROM f.user_id
WHERE o.event_name = 'order_confirmed'
"""

FIRST_TOUCH_PER_USER_SQL = RECORDS_CTE + FIRST_VISIT_CTE + """
SELECT user_id, ts AS first_ts, "partition", "offset", own_channel AS channel FROM first_visit
"""

COMPARE_ATTRIBUTION_MODELS_SQL = RECORDS_CTE + FIRST_VISIT_CTE + """
, touches AS (
    SELECT o."partition" AS op, o."offset" AS oo, coalesce(v.own_channel, 'organic') AS channel,
           row_number() OVER w AS place, count(*) OVER (PARTITION BY o."partition", o."offset") AS n
    FROM own o LEFT JOIN own v ON v.event_name = 'visit' AND v.user_id IS NOT DISTINCT FROM o.user_id
        AND (v.ts, v."partition", v."offset") < (o.ts, o."partition", o."offset")
    WHERE o.event_name = 'order_confirmed'
    WINDOW w AS (PARTITION BY o."partition", o."offset" ORDER BY v.ts, v."partition", v."offset")
)
SELECT channel AS marketing_channel, count(*) FILTER (WHERE place = 1) AS first_touch, count(*) FILTER (WHERE place = n) AS last_touch,
       sum(1.0::DOUBLE / n) AS shared
FROM touches GROUP BY channel
"""
