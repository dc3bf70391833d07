"""Jobs that add the events of earlier weeks to the topic's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.history import all_events, credit_history, weekly_retention
from clickyard.operators.records import parse_records
from clickyard.plans.attribution import JOIN_FIRST_TOUCH_SQL, orders_and_touches
from clickyard.plans.events import RECORDS_CTE
from clickyard.sources.tables import ShopTables


def correct_attribution_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Orders to credit to another channel, as their user first visited before the topic's retained records."""
    t = ShopTables(spark, root)
    return credit_history(orders_and_touches(t.topic_records()), t.past_events())


def retention_by_first_channel(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users that each channel first brought come back, and order, in the weeks after."""
    t = ShopTables(spark, root)
    records = parse_records(t.topic_records(), ("user_id", "event_name", "channel"))
    return weekly_retention(all_events(records, t.past_events()))


CORRECT_ATTRIBUTION_FROM_HISTORY_SQL = f"""
WITH orders AS ({JOIN_FIRST_TOUCH_SQL}), past AS (
    SELECT user_id, ts, CASE WHEN channel IS NULL OR channel = '' THEN 'organic' ELSE channel END AS channel
    FROM past_events WHERE event_name = 'visit' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1
), times AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM topic_records WHERE topic = 'events')
SELECT o."partition", o."offset", o.user_id, o.order_id, o.marketing_channel AS old_channel, p.channel AS new_channel
FROM orders o JOIN times t USING ("partition", "offset")
JOIN past p ON CASE WHEN regexp_full_match(o.user_id, '[0-9]+') THEN TRY_CAST(o.user_id AS HUGEINT) END = p.user_id
WHERE p.ts < t.ts AND (o.touch_ts IS NULL OR p.ts <= o.touch_ts) AND p.channel <> o.marketing_channel
"""

RETENTION_BY_FIRST_CHANNEL_SQL = RECORDS_CTE + """
, happened AS (
    SELECT DISTINCT user_id, ts, event_name, channel, 0 AS source, event_id AS a, 0 AS b FROM past_events
    UNION ALL
    SELECT CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END, ts, event_name, channel, 1, "partition", "offset"
    FROM recs
), firsts AS (
    SELECT user_id, ts AS first_ts, CASE WHEN channel IS NULL OR channel = '' THEN 'organic' ELSE channel END AS channel,
           date_trunc('week', ts)::DATE AS cohort_week
    FROM happened WHERE event_name = 'visit' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, source, a, b) = 1
), sizes AS (SELECT cohort_week, channel, count(*) AS users FROM firsts GROUP BY ALL)
SELECT f.cohort_week, f.channel, ((date_trunc('week', h.ts)::DATE - f.cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT h.user_id) AS active, count(DISTINCT h.user_id) FILTER (WHERE h.event_name = 'order_confirmed') AS buyers,
       count(DISTINCT h.user_id) / any_value(s.users) AS retention
FROM happened h JOIN firsts f ON h.user_id = f.user_id AND h.ts >= f.first_ts
JOIN sizes s ON s.cohort_week = f.cohort_week AND s.channel = f.channel
GROUP BY 1, 2, 3
"""
