"""What sessions leave in their carts, and which items are added together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, is_present, record_order
from clickyard.schemas import ADD_TO_CART, ORDER_CONFIRMED, REMOVE_FROM_CART

SESSION = ("user_id", "session_start", "session_end")


def items_left(records: DataFrame) -> DataFrame:
    """(user_id, session_start, session_end, items) of the sessions that end with something in the cart.

    ``records`` bear their session.  An item is in the cart if the last thing done
    with it, after the session's last order, was to add it.
    """
    added = is_event("event_name", ADD_TO_CART)
    moved = records.where((added | is_event("event_name", REMOVE_FROM_CART)) & is_present("item_url"))
    last = moved.groupBy(*SESSION, "item_url").agg(F.max(F.struct(record_order().alias("at"), added.alias("added"))).alias("last"))
    ordered = records.where(is_event("event_name", ORDER_CONFIRMED)).groupBy(*SESSION).agg(F.max(record_order()).alias("emptied"))
    left = last.where("last.added").join(ordered, list(SESSION), "left").where(
        F.col("emptied").isNull() | (F.col("last.at") > F.col("emptied")))
    return left.groupBy(*SESSION).agg(F.array_sort(F.collect_list("item_url")).alias("items"))


def added_together(held: DataFrame, session=("user_id", "session_start"), most: int = 10, part_items: int = 100) -> DataFrame:
    """For each item the ``most`` items that share the most sessions with it, ranked from 1.

    ``held`` has one row for each session and item.  A session's items meet all its
    others, but in parts of about ``part_items``, so a large session takes several tasks.
    Two items are counted as one pair, which then ranks for both.
    """
    session = list(session)
    n_items = F.count(F.lit(1)).over(Window.partitionBy(*session))
    sized = held.select(*session, "item_url", F.ceil(n_items / F.lit(part_items)).cast("int").alias("_parts"))
    one = sized.select(*session, "item_url", F.pmod(F.hash("item_url"), F.col("_parts")).alias("_part"))
    others = sized.select(*session, F.col("item_url").alias("other_item_url"),
                          F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = (one.join(others, [*session, "_part"]).where(F.col("item_url") < F.col("other_item_url"))
             .groupBy("item_url", "other_item_url").agg(F.count(F.lit(1)).alias("sessions")))
    both_ways = F.explode(F.array(F.struct("item_url", "other_item_url"),
                                  F.struct(F.col("other_item_url").alias("item_url"), F.col("item_url").alias("other_item_url"))))
    shared = pairs.select(both_ways.alias("_pair"), "sessions").select("_pair.*", "sessions")
    rank = F.row_number().over(Window.partitionBy("item_url").orderBy(F.desc("sessions"), "other_item_url"))
    return shared.withColumn("rank", rank).where(F.col("rank") <= most).select("item_url", "rank", "other_item_url", "sessions")
