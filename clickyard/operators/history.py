"""Users' first visits and return visits, with the events from before the topic's retained records.

Past events name users by number.  A record of the topic belongs to such a user
when its user id is ASCII digits of that value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, numeric_user_id, own_channel
from clickyard.functions.timecols import utc_date
from clickyard.schemas import ORDER_CONFIRMED, VISIT


def credit_history(orders: DataFrame, past_events: DataFrame) -> DataFrame:
    """Orders whose credit moves to another channel, because their user first visited in ``past_events``.

    ``orders`` are attributed orders with ``ts`` and ``touch_ts``.  The past visit
    takes the credit if it came before the order and not after the order's own
    first touch.  Output: partition, offset, user_id, order_id, old_channel, new_channel.
    """
    visit = F.struct("ts", "event_id", own_channel("channel").alias("channel"))
    first = (past_events.where(is_event("event_name", VISIT) & F.col("user_id").isNotNull())
             .groupBy(F.col("user_id").alias("_uid")).agg(F.min(visit).alias("past")))
    takes_over = (F.col("past.ts") < F.col("ts")) & F.coalesce(F.col("past.ts") <= F.col("touch_ts"), F.lit(True))
    return (orders.withColumn("_uid", numeric_user_id("user_id")).join(first, "_uid")
            .where(takes_over & (F.col("past.channel") != F.col("marketing_channel")))
            .select("partition", "offset", "user_id", "order_id", F.col("marketing_channel").alias("old_channel"),
                    F.col("past.channel").alias("new_channel")))


def all_events(records: DataFrame, past_events: DataFrame) -> DataFrame:
    """Past events and parsed records of numbered users; ``place`` orders events of the same time."""
    past = past_events.select("user_id", "ts", "event_name", "channel",
                              F.struct(F.lit(0).alias("source"), F.col("event_id").alias("a"), F.lit(0).cast("long").alias("b")).alias("place"))
    recent = records.select(numeric_user_id("user_id").alias("user_id"), "ts", "event_name", "channel",
                            F.struct(F.lit(1).alias("source"), F.col("partition").cast("long").alias("a"), F.col("offset").alias("b")).alias("place"))
    return past.unionByName(recent).where(F.col("user_id").isNotNull())


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week and channel of users' first visits, and weeks since: active users, buyers and the share still active.

    Weeks start on Monday, UTC.  Events are first reduced to a row for each user
    and week, which repeated events do not change; a busy user costs a row per
    task and week.
    """
    days = F.unix_date(utc_date("ts"))
    visit = F.when(is_event("event_name", VISIT), F.struct("ts", "place", own_channel("channel").alias("channel")))
    weeks = events.groupBy("user_id", (days - F.pmod(days + 3, F.lit(7))).alias("monday")).agg(
        F.max("ts").alias("last"), F.max(F.when(is_event("event_name", ORDER_CONFIRMED), F.col("ts"))).alias("last_order"),
        F.min(visit).alias("first"))
    since = weeks.withColumn("first", F.min("first").over(Window.partitionBy("user_id"))).where(F.col("last") >= F.col("first.ts"))
    first_day = F.unix_date(utc_date("first.ts"))
    cohort = first_day - F.pmod(first_day + 3, F.lit(7))
    counts = since.groupBy(F.date_from_unix_date(cohort).alias("cohort_week"), F.col("first.channel").alias("channel"),
                           ((F.col("monday") - cohort) / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("last_order") >= F.col("first.ts"), 1)).alias("buyers"))
    # Everyone is active in the week of their first visit.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_week", "channel"))
    return counts.withColumn("retention", F.col("active") / everyone)
