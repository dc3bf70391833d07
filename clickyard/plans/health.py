"""Data-quality and topic-health jobs, and the restart of stopped jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyard.operators.delay import processing_delays
from clickyard.operators.records import once_per_record, parse_records
from clickyard.operators.topic_health import (after_resume_point, lateness_report, name_variants,
                                              offset_gaps, oversize_values, partition_skew, payload_keys,
                                              pending_input, producer_retries, split_unreadable)
from clickyard.plans import attribution, cart, events
from clickyard.plans.events import RECORDS_CTE
from clickyard.schemas import ATTRIBUTION_COLUMN_WIDTH, RECOGNIZED_EVENTS
from clickyard.sources.progress import resume_points, resume_points_all
from clickyard.sources.tables import ShopTables


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload is not a JSON object, with the reason, for the dead-letter table."""
    return split_unreadable(ShopTables(spark, root).topic_records())[1]


def dedupe_redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered message, collapsing landed copies and producer retries."""
    return producer_retries(ShopTables(spark, root).topic_records())


def payload_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level payload key, how often it is sent and whether the event schema knows it."""
    return payload_keys(ShopTables(spark, root).topic_records())


def event_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of event names and whether the jobs act on it."""
    recs = once_per_record(parse_records(ShopTables(spark, root).topic_records(), ("event_name",)))
    return name_variants(recs, RECOGNIZED_EVENTS)


def oversize_attribution_values(spark: SparkSession, root: str) -> DataFrame:
    """Attribution values too long for the fifty-character columns of the attribution table."""
    rows = attribution.attributions(ShopTables(spark, root).topic_records())
    return oversize_values(rows, ("user_id", "order_id", "marketing_channel"), ATTRIBUTION_COLUMN_WIDTH)


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Per partition, how far message timestamps run behind arrival order."""
    return lateness_report(ShopTables(spark, root).topic_records())


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges missing from the landed topic, per partition."""
    return offset_gaps(ShopTables(spark, root).topic_records())


def topic_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: records, keys and how much the heaviest key dominates."""
    return partition_skew(ShopTables(spark, root).topic_records())


def consumer_lag_at_stop(spark: SparkSession, root: str) -> DataFrame:
    """For each stopped query and partition: where it resumes and how much input waits."""
    t = ShopTables(spark, root)
    topic = t.topic_records()
    return pending_input(topic, resume_points_all(t.offset_log(), topic))


def _pending(t: ShopTables, query_name: str) -> DataFrame:
    """Raw records that a stopped query has still to read."""
    return after_resume_point(t.topic_records(), resume_points(t.offset_log(), t.topic_records(), query_name))


def _resumed(t: ShopTables, query_name: str, rows: DataFrame) -> DataFrame:
    return after_resume_point(rows, resume_points(t.offset_log(), t.topic_records(), query_name))


def stream_processing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long messages waited for the micro-batch that processed them, per streaming query and day."""
    t = ShopTables(spark, root)
    return processing_delays(t.topic_arrivals(), t.offset_log())


def enrich_events_resume(spark: SparkSession, root: str) -> DataFrame:
    """Output of the enrichment job from its saved progress on, an uncommitted batch run again."""
    t = ShopTables(spark, root)
    return events.enriched_events(_pending(t, "enrich_events"), t.users())


def archive_events_resume(spark: SparkSession, root: str) -> DataFrame:
    """Output of the archive job from its saved progress on."""
    t = ShopTables(spark, root)
    return events.archived_events(_pending(t, "archive_events"))


def cart_velocity_alerts_resume(spark: SparkSession, root: str) -> DataFrame:
    """Alerts from the saved progress on; cart state comes from all earlier records."""
    t = ShopTables(spark, root)
    return _resumed(t, "cart_velocity_alerts", cart.alerts(t.topic_records(), 2).select(*cart.ALERT_COLUMNS))


def first_touch_attribution_resume(spark: SparkSession, root: str) -> DataFrame:
    """Attribution rows from the saved progress on; first touches come from all earlier records."""
    t = ShopTables(spark, root)
    rows = attribution.attributions(t.topic_records()).select(*attribution.ATTRIBUTION_COLUMNS)
    return _resumed(t, "first_touch_attribution", rows)


# Statements of the same results in SQL (DuckDB dialect).
QUARANTINE_BAD_RECORDS_SQL = r"""
WITH landed AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'events'),
decoded AS (
    SELECT *, coalesce(try(decode(value)),
                       regexp_replace(replace(replace(CAST(value AS VARCHAR), '\x22', '"'), '\x5C', '\'),
                                      '\\x[0-9A-F][0-9A-F]', '�', 'g')) AS txt
    FROM landed
), classified AS (
    SELECT "partition", "offset", value,
           CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
                WHEN NOT json_valid(txt) THEN 'bad_json'
                WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM decoded
)
SELECT "partition", "offset", reason, value AS raw FROM classified WHERE reason IS NOT NULL
"""

DEDUPE_REDELIVERED_RECORDS_SQL = """
SELECT "partition", min("offset") AS "offset", count(DISTINCT "offset") AS copies
FROM topic_records WHERE topic = 'events'
GROUP BY "partition", key, value, "timestamp"
"""

EVENT_NAME_VARIANTS_SQL = RECORDS_CTE + r"""
SELECT event_name, count(*) AS records,
       lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS canonical,
       coalesce(event_name IN ('visit', 'add_to_cart', 'order_confirmed'), false) AS recognized
FROM recs GROUP BY event_name
"""

OFFSET_GAP_REPORT_SQL = """
SELECT "partition", prev AS after_offset, "offset" - prev - 1 AS missing FROM (
    SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
    FROM (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'events'))
WHERE "offset" - prev > 1
"""

LATE_RECORD_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_records WHERE topic = 'events'),
late AS (
    SELECT "partition", coalesce(greatest(epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp"), 0), 0) / 1e6 AS s
    FROM recs
)
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE s > 60) AS late_1m,
       count(*) FILTER (WHERE s > 3600) AS late_1h, max(s) AS max_lateness_s
FROM late GROUP BY "partition"
"""

TOPIC_PARTITION_SKEW_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset", key FROM topic_records WHERE topic = 'events'),
per_key AS (SELECT "partition", key, count(*) AS n FROM recs GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, key) AS rn
           FROM per_key WHERE key IS NOT NULL)
SELECT p."partition", p.records, p.keyed, p.distinct_keys, r.key AS top_key, r.n / p.records AS top_key_share
FROM (SELECT "partition", sum(n) AS records, coalesce(sum(n) FILTER (WHERE key IS NOT NULL), 0) AS keyed,
             count(key) AS distinct_keys FROM per_key GROUP BY "partition") p
LEFT JOIN ranked r ON r."partition" = p."partition" AND r.rn = 1
"""

# Resume point of each logged query in each landed partition.
RESUME_CTE = """
WITH parts AS (SELECT "partition", min("offset") AS lowest FROM topic_records WHERE topic = 'events' GROUP BY ALL),
logged AS (
    SELECT query_name, "partition",
           coalesce(max_by(end_offset, batch_id) FILTER (WHERE committed),
                    min(start_offset) FILTER (WHERE batch_id = 0)) AS pos
    FROM offset_log GROUP BY ALL
),
points AS (
    SELECT q.query_name, p."partition", coalesce(l.pos, p.lowest) AS resume_offset
    FROM (SELECT DISTINCT query_name FROM offset_log) q CROSS JOIN parts p
    LEFT JOIN logged l ON l.query_name = q.query_name AND l."partition" = p."partition"
)
"""

CONSUMER_LAG_AT_STOP_SQL = RESUME_CTE + """
SELECT p.query_name, p."partition", p.resume_offset,
       count(DISTINCT r."offset") AS pending, min(r."timestamp") AS oldest_pending_ts
FROM points p LEFT JOIN topic_records r
  ON r.topic = 'events' AND r."partition" = p."partition" AND r."offset" >= p.resume_offset
GROUP BY ALL
"""


def _resume_sql(query_name: str, body_sql: str, columns: str) -> str:
    """``body_sql`` (a full statement of the job) limited to rows at or above the resume points."""
    return (RESUME_CTE + f", job AS ({body_sql.strip()})\n"
            f"SELECT {columns} FROM job j JOIN points p ON p.query_name = '{query_name}' "
            "AND p.\"partition\" = j.\"partition\" AND j.\"offset\" >= p.resume_offset")


ARCHIVE_EVENTS_RESUME_SQL = _resume_sql(
    "archive_events", events.ARCHIVE_EVENTS_SQL,
    'j."partition", j."offset", user_id, event_name, page, item_url, order_email, channel')

ENRICH_EVENTS_RESUME_SQL = _resume_sql(
    "enrich_events", events.ENRICH_EVENTS_SQL,
    'j."partition", j."offset", user_id, birthdate, country_code, web_user_agent, event_name, page, '
    'order_email, value')

CART_VELOCITY_ALERTS_RESUME_SQL = _resume_sql(
    "cart_velocity_alerts", cart.CART_VELOCITY_ALERTS_SQL,
    'j."partition", j."offset", user_id, n_items, value')

FIRST_TOUCH_ATTRIBUTION_RESUME_SQL = _resume_sql(
    "first_touch_attribution", attribution.FIRST_TOUCH_ATTRIBUTION_SQL,
    'j."partition", j."offset", user_id, order_id, marketing_channel')

PAYLOAD_KEY_INVENTORY_SQL = RECORDS_CTE + """
, keyed AS (
    SELECT DISTINCT "partition", "offset", unnest(json_keys(j)) AS key_name, j FROM objects WHERE j IS NOT NULL
)
SELECT key_name, count(*) AS records,
       count(*) FILTER (WHERE json_type(j, '$."' || key_name || '"') = 'NULL') AS null_values,
       key_name IN ('user_id', 'event_name', 'page', 'item_url', 'order_email', 'channel', 'order_id') AS in_schema
FROM keyed GROUP BY key_name
"""

OVERSIZE_ATTRIBUTION_VALUES_SQL = "WITH attributed AS (" + attribution.FIRST_TOUCH_ATTRIBUTION_SQL + """)
SELECT "partition", "offset", column_name, length FROM (
    SELECT "partition", "offset", 'user_id' AS column_name, length(user_id) AS length FROM attributed
    UNION ALL SELECT "partition", "offset", 'order_id', length(order_id) FROM attributed
    UNION ALL SELECT "partition", "offset", 'marketing_channel', length(marketing_channel) FROM attributed
) WHERE length > 50
"""

STREAM_PROCESSING_DELAY_SQL = """
WITH processed AS (
    SELECT l.query_name, a.arrived_at, epoch_us(arg_min(l.written_at, l.batch_id)) - epoch_us(a.arrived_at) AS us
    FROM topic_arrivals a JOIN offset_log l ON l.committed AND l.topic = a.topic AND l."partition" = a."partition"
        AND l.start_offset <= a."offset" AND a."offset" < l.end_offset
    GROUP BY l.query_name, a.topic, a."partition", a."offset", a.arrived_at
), ranked AS (
    SELECT query_name, arrived_at::DATE AS day, us, row_number() OVER w AS place, count(*) OVER (PARTITION BY query_name, arrived_at::DATE) AS n
    FROM processed WINDOW w AS (PARTITION BY query_name, arrived_at::DATE ORDER BY us)
)
SELECT query_name, day, count(*) AS messages, min(us) FILTER (WHERE 2 * place >= n) / 1e6 AS median_s,
       min(us) FILTER (WHERE 100 * place >= 95 * n) / 1e6 AS p95_s, max(us) / 1e6 AS max_s
FROM ranked GROUP BY query_name, day
"""
