"""Jobs about what shoppers put into their carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, is_present
from clickyard.operators.baskets import added_together, items_left
from clickyard.operators.records import parse_records
from clickyard.operators.sessions import with_sessions
from clickyard.plans import cart
from clickyard.plans.events import RECORDS_CTE
from clickyard.schemas import ADD_TO_CART, CART_FIELDS
from clickyard.sources.tables import ShopTables

SESSION_GAP_SECONDS = 30 * 60


def cart_records(topic: DataFrame) -> DataFrame:
    return parse_records(topic, CART_FIELDS).where(is_present("user_id"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that ended without ordering what was in the cart, with the items left."""
    return items_left(with_sessions(cart_records(ShopTables(spark, root).topic_records()), ["user_id"], SESSION_GAP_SECONDS))


def items_added_together(spark: SparkSession, root: str) -> DataFrame:
    """For each item, the ten others most often added in the same session; automated users don't count."""
    topic = ShopTables(spark, root).topic_records()
    automated = cart.alerts(topic, 5).select("user_id").distinct()
    # Other events only tell when a session goes on, so of each record just its time and the item it added are shuffled.
    added = F.when(is_event("event_name", ADD_TO_CART) & is_present("item_url"), F.col("item_url")).alias("item_url")
    visits = with_sessions(cart_records(topic).select("user_id", "ts", added), ["user_id"], SESSION_GAP_SECONDS, order_cols=())
    held = visits.where("item_url IS NOT NULL").select("user_id", "session_start", "item_url").distinct()
    return added_together(held.join(automated, "user_id", "left_anti"))


# The same stated in SQL, with each user's records in one window.
SESSION_RECORDS_CTE = RECORDS_CTE + """
, marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM recs WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY ts, "partition", "offset")
), placed AS (
    SELECT *, row_number() OVER w AS place, sum(s) OVER w AS sid
    FROM marked WINDOW w AS (PARTITION BY user_id ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING)
), sessions AS (
    SELECT *, min(ts) OVER w AS session_start, max(ts) OVER w AS session_end,
           coalesce(max(CASE WHEN event_name = 'order_confirmed' THEN place END) OVER w, 0) AS emptied
    FROM placed WINDOW w AS (PARTITION BY user_id, sid)
)
"""

ABANDONED_CARTS_SQL = SESSION_RECORDS_CTE + """
, last_moves AS (
    SELECT user_id, session_start, session_end, item_url, arg_max(event_name, place) AS did
    FROM sessions WHERE event_name IN ('add_to_cart', 'remove_from_cart') AND item_url <> '' AND place > emptied GROUP BY ALL
)
SELECT user_id, session_start, session_end, list(item_url ORDER BY item_url) AS items
FROM last_moves WHERE did = 'add_to_cart' GROUP BY ALL
"""

ITEMS_ADDED_TOGETHER_SQL = SESSION_RECORDS_CTE + """
, automated AS (SELECT user_id FROM (""" + cart.CART_VELOCITY_ALERTS_FIVE_ITEMS_SQL + """)), held AS (
    SELECT DISTINCT user_id, sid, item_url FROM sessions
    WHERE event_name = 'add_to_cart' AND item_url <> '' AND user_id NOT IN (SELECT user_id FROM automated)
), shared AS (
    SELECT a.item_url, b.item_url AS other_item_url, count(*) AS sessions
    FROM held a JOIN held b ON a.user_id = b.user_id AND a.sid = b.sid AND a.item_url <> b.item_url GROUP BY ALL
)
SELECT item_url, row_number() OVER (PARTITION BY item_url ORDER BY sessions DESC, other_item_url) AS rank, other_item_url, sessions
FROM shared QUALIFY rank <= 10
"""
