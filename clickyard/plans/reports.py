"""Reporting jobs over the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, is_present
from clickyard.functions.timecols import utc_date
from clickyard.operators.attribution import first_touches
from clickyard.operators.records import cart_events, once_per_record, parse_records
from clickyard.operators.reports import (activity_profiles, age_band, daily_counts, email_domains, funnel,
                                         heavy_senders, lag_quantiles, top_items_per_day, with_country)
from clickyard.operators.sessions import gap_sessions
from clickyard.plans import attribution, cart, events
from clickyard.plans.events import RECORDS_CTE
from clickyard.schemas import ADD_TO_CART, ORDER_CONFIRMED
from clickyard.sources.tables import ShopTables


def _records(spark: SparkSession, root: str, fields, where=None) -> DataFrame:
    """Parsed records once each; ``where`` is applied before copies are removed."""
    recs = parse_records(ShopTables(spark, root).topic_records(), fields)
    return once_per_record(recs if where is None else recs.where(where))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and anonymous events per UTC day and event name."""
    return daily_counts(_records(spark, root, ("user_id", "event_name")))


def heavy_user_report(spark: SparkSession, root: str) -> DataFrame:
    """User ids, the anonymous one included, that each send more than one percent of all events."""
    return heavy_senders(_records(spark, root, ("user_id",)))


def top_cart_items_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten items most often added to carts on each UTC day."""
    recs = parse_records(ShopTables(spark, root).topic_records(), ("user_id", "event_name", "item_url"))
    return top_items_per_day(once_per_record(cart_events(recs)))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity profile per user id."""
    return activity_profiles(_records(spark, root, ("user_id", "event_name", "item_url"), is_present("user_id")))


def orders_by_email_domain(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed orders, buyers and addresses per email domain."""
    orders = _records(spark, root, ("user_id", "event_name", "order_email"), is_event("event_name", ORDER_CONFIRMED))
    return email_domains(orders)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's records cut into sessions at gaps of more than thirty minutes."""
    recs = parse_records(ShopTables(spark, root).topic_records(), ("user_id", "event_name"))
    recs = recs.where(is_present("user_id")).withColumns({
        "_cart": is_event("event_name", ADD_TO_CART).cast("int"),
        "_order": is_event("event_name", ORDER_CONFIRMED).cast("int")})
    out = gap_sessions(recs, ["user_id"], 30 * 60, sums={"cart_adds": "_cart", "orders": "_order"})
    return out.select("user_id", "session_start", "session_end", F.col("n_rows").alias("events"),
                      "cart_adds", "orders")


def confirmed_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per confirmed order id: its earliest confirmation and how many were sent."""
    orders = _records(spark, root, ("user_id", "event_name", "order_id", "order_email"),
                      is_event("event_name", ORDER_CONFIRMED) & F.col("order_id").isNotNull())
    first = orders.groupBy("order_id").agg(
        F.min(F.struct("ts", "partition", "offset", "user_id", "order_email")).alias("_f"),
        F.count(F.lit(1)).alias("confirmations"))
    return first.select("order_id", "_f.partition", "_f.offset", "_f.ts", "_f.user_id", "_f.order_email",
                        "confirmations")


def daily_orders_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Attributed orders and buyers per UTC day and marketing channel."""
    orders = attribution.attributions(ShopTables(spark, root).topic_records(), orders_only=True)
    return orders.withColumn("day", utc_date("ts")).groupBy("day", "marketing_channel").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"))


def channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per first-touch channel: users, and how many went on to cart, check out and order."""
    recs = parse_records(ShopTables(spark, root).topic_records(), ("user_id", "event_name", "item_url", "channel"))
    return funnel(recs, first_touches(recs))


def alerts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Cart-velocity alerts and alerted users per UTC day and user country."""
    t = ShopTables(spark, root)
    found = with_country(cart.alerts(t.topic_records(), 2), t.users())
    return found.withColumn("day", utc_date("ts")).groupBy("day", "country_code").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("user_id").alias("users"))


def orders_by_country_channel(spark: SparkSession, root: str) -> DataFrame:
    """Attributed orders and buyers per user country and marketing channel."""
    t = ShopTables(spark, root)
    orders = with_country(attribution.attributions(t.topic_records(), orders_only=True), t.users())
    return orders.groupBy("country_code", "marketing_channel").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"))


def events_by_country_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Enriched events by user country, age band at the event's UTC date and event name."""
    t = ShopTables(spark, root)
    rows = events.enriched_rows(t.topic_records(), t.users())
    return (rows.withColumn("band", age_band("birthdate", utc_date("ts")))
            .groupBy("country_code", "band", "event_name")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def time_to_order_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """How long after the first visit orders come, per first-touch channel."""
    paired = attribution.orders_and_touches(ShopTables(spark, root).topic_records())
    return lag_quantiles(paired.where(F.col("touch_ts").isNotNull()))


# Statements of the same results in SQL (DuckDB dialect).
DAILY_EVENT_COUNTS_SQL = RECORDS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, event_name, count(*) AS records, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous
FROM recs GROUP BY ALL
"""

HEAVY_USER_REPORT_SQL = RECORDS_CTE + """
SELECT user_id, count(*) AS records, count(*) / (SELECT count(*) FROM recs) AS share
FROM recs GROUP BY user_id HAVING count(*) / (SELECT count(*) FROM recs) > 0.01
"""

_CART = """
, cart AS (SELECT * FROM recs WHERE event_name = 'add_to_cart' AND user_id <> '' AND item_url <> '')
"""

TOP_CART_ITEMS_PER_DAY_SQL = RECORDS_CTE + _CART + """
SELECT day, rank, item_url, adds, users FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY adds DESC, item_url) AS INTEGER) AS rank FROM (
        SELECT CAST(timezone('UTC', ts) AS DATE) AS day, item_url, count(*) AS adds, count(DISTINCT user_id) AS users
        FROM cart GROUP BY ALL))
WHERE rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = RECORDS_CTE + """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
       count(*) FILTER (WHERE event_name = 'visit') AS visits,
       count(*) FILTER (WHERE event_name = 'add_to_cart' AND item_url <> '') AS cart_adds,
       count(*) FILTER (WHERE event_name = 'order_confirmed') AS orders,
       count(DISTINCT item_url) FILTER (WHERE event_name = 'add_to_cart' AND item_url <> '') AS distinct_items
FROM recs WHERE user_id <> '' GROUP BY user_id
"""

ORDERS_BY_EMAIL_DOMAIN_SQL = RECORDS_CTE + """
SELECT lower(split_part(order_email, '@', -1)) AS domain, count(*) AS orders,
       count(DISTINCT user_id) AS users, count(DISTINCT lower(order_email)) AS addresses
FROM recs WHERE event_name = 'order_confirmed' AND contains(order_email, '@') GROUP BY 1
"""

USER_SESSIONS_SQL = RECORDS_CTE + """
, marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM recs WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY ts, "partition", "offset")
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_name = 'order_confirmed') AS orders
FROM numbered GROUP BY user_id, sid
"""

CONFIRMED_ORDERS_SQL = RECORDS_CTE + """
SELECT order_id, arg_min("partition", (ts, "partition", "offset")) AS "partition",
       arg_min("offset", (ts, "partition", "offset")) AS "offset", min(ts) AS ts,
       arg_min(user_id, (ts, "partition", "offset")) AS user_id,
       arg_min(order_email, (ts, "partition", "offset")) AS order_email, count(*) AS confirmations
FROM recs WHERE event_name = 'order_confirmed' AND order_id IS NOT NULL GROUP BY order_id
"""

_ATTRIBUTED_ORDERS = """
, attributed AS (
    SELECT o."partition", o."offset", o.ts, o.user_id,
           CASE WHEN f.ts IS NOT NULL AND (f.ts < o.ts OR (f.ts = o.ts AND (f."partition" < o."partition"
                OR (f."partition" = o."partition" AND f."offset" < o."offset")))) THEN f.own_channel
                ELSE 'organic' END AS marketing_channel
    FROM own o LEFT JOIN first_visit f ON o.user_id IS NOT DISTINCT FROM f.user_id
    WHERE o.event_name = 'order_confirmed'
)
"""

DAILY_ORDERS_BY_CHANNEL_SQL = RECORDS_CTE + attribution.FIRST_VISIT_CTE + _ATTRIBUTED_ORDERS + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, marketing_channel, count(*) AS orders, count(DISTINCT user_id) AS buyers
FROM attributed GROUP BY ALL
"""

_COUNTRY = """
, ucountry AS (SELECT DISTINCT id, country_code FROM users)
"""


def _with_country_sql(source: str) -> str:
    return f"""
    SELECT s.*, CASE WHEN u.id IS NULL THEN 'unmatched' ELSE u.country_code END AS ucc
    FROM {source} s LEFT JOIN ucountry u
      ON regexp_full_match(s.user_id, '[0-9]+') AND u.id = TRY_CAST(s.user_id AS HUGEINT)
    """


ORDERS_BY_COUNTRY_CHANNEL_SQL = RECORDS_CTE + attribution.FIRST_VISIT_CTE + _ATTRIBUTED_ORDERS + _COUNTRY + f"""
SELECT ucc AS country_code, marketing_channel, count(*) AS orders, count(DISTINCT user_id) AS buyers
FROM ({_with_country_sql('attributed')}) GROUP BY ALL
"""

ALERTS_BY_COUNTRY_SQL = cart.CART_CTE + _COUNTRY + f"""
, alerts AS (SELECT * FROM trailing_counts WHERE n_items >= 2)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, ucc AS country_code, count(*) AS alerts, count(DISTINCT user_id) AS users
FROM ({_with_country_sql('alerts')}) GROUP BY ALL
"""

CHANNEL_FUNNEL_SQL = RECORDS_CTE + attribution.FIRST_VISIT_CTE + """
, later AS (
    SELECT f.user_id, f.own_channel AS channel,
           bool_or(r.event_name = 'add_to_cart' AND r.item_url <> '') AS carted,
           bool_or(r.event_name = 'checkout_started') AS checked_out,
           bool_or(r.event_name = 'order_confirmed') AS ordered
    FROM first_visit f LEFT JOIN recs r ON r.user_id = f.user_id
      AND (r.ts > f.ts OR (r.ts = f.ts AND (r."partition" > f."partition"
           OR (r."partition" = f."partition" AND r."offset" > f."offset"))))
    WHERE f.user_id <> ''
    GROUP BY f.user_id, f.own_channel
)
SELECT channel, count(*) AS users, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE checked_out) AS checked_out, count(*) FILTER (WHERE ordered) AS ordered,
       count(*) FILTER (WHERE ordered) / count(*) AS order_rate
FROM later GROUP BY channel
"""

TIME_TO_ORDER_BY_CHANNEL_SQL = "WITH paired AS (" + attribution.JOIN_FIRST_TOUCH_SQL + """)
, lagged AS (
    SELECT p.marketing_channel, (epoch_us(r.ts) - epoch_us(p.touch_ts)) / 1e6 AS lag_s
    FROM paired p JOIN (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM topic_records) r
      ON r."partition" = p."partition" AND r."offset" = p."offset"
    WHERE p.touch_ts IS NOT NULL
)
SELECT marketing_channel, count(*) AS orders, quantile_disc(lag_s, 0.5) AS median_lag_s,
       quantile_disc(lag_s, 0.9) AS p90_lag_s
FROM lagged GROUP BY marketing_channel
"""

EVENTS_BY_COUNTRY_AGE_BAND_SQL = RECORDS_CTE + events.MATCHED_CTE + """
, rows AS (
    SELECT k.user_id, k.event_name, u.country_code, u.birthdate, CAST(timezone('UTC', k.ts) AS DATE) AS d
    FROM keyed k JOIN users u ON u.id = k.uid
), aged AS (
    SELECT *, year(d) - year(birthdate)
              - CASE WHEN month(d) < month(birthdate) OR (month(d) = month(birthdate) AND day(d) < day(birthdate))
                     THEN 1 ELSE 0 END AS age
    FROM rows
)
SELECT country_code,
       CASE WHEN birthdate IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24'
            WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
            WHEN age <= 64 THEN '55-64' ELSE '65+' END AS band,
       event_name, count(*) AS events, count(DISTINCT user_id) AS users
FROM aged GROUP BY ALL
"""
