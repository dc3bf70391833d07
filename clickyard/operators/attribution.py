"""First-touch marketing attribution.

A user's first touch is the channel of their earliest 'visit' record, with
user ids compared as exact text and NULL as one user.  An order is credited
to that channel when the visit is earlier than the order, and to 'organic'
otherwise; any other record keeps its own channel.

Per-user first touches are an aggregate with map-side combining, so a hot
user or the anonymous user costs one partial row per task.  Crediting
orders needs no join of records to users: see :func:`attribute`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, own_channel
from clickyard.functions.timecols import MICROS_PER_SECOND, micros
from clickyard.schemas import ORDER_CONFIRMED, ORGANIC, VISIT


def first_touches(records: DataFrame) -> DataFrame:
    """Per user: (user_id, first_ts, partition, offset, channel) of the earliest visit."""
    # Structs compare field by field, so the minimum is the earliest visit.
    visits = records.where(is_event("event_name", VISIT)).select(
        "user_id", F.struct("ts", "partition", "offset", own_channel("channel").alias("channel")).alias("v"))
    first = visits.groupBy("user_id").agg(F.min("v").alias("v"))
    return first.select("user_id", F.col("v.ts").alias("first_ts"), F.col("v.partition").alias("partition"),
                        F.col("v.offset").alias("offset"), F.col("v.channel").alias("channel"))


def attribute(records: DataFrame, orders_only: bool = False, bucket_seconds: float = 3600) -> DataFrame:
    """Attribution rows in one pass over the records.

    Output: partition, offset, ts, user_id, order_id, event_name,
    marketing_channel, and for orders the earlier first touch
    (touch_partition, touch_offset, touch_ts; NULL when there is none).
    ``records`` holds parsed records (partition, offset, ts, user_id,
    order_id, event_name, channel); landed copies may still be present.

    An order is credited exactly when its user's first visit is earlier than
    the order, so the credit is the earliest visit among those before it.
    Records are partitioned by (user, time bucket): inside a bucket a running
    minimum gives the earliest visit before each row, and a small table of
    each bucket's earliest visit, with a running minimum over the user's
    earlier buckets, gives the rest.  One shuffle carries the records; a hot
    user is spread over its buckets; NULL is one user.
    """
    is_order = is_event("event_name", ORDER_CONFIRMED)
    is_visit = is_event("event_name", VISIT)
    bucket = int(round(bucket_seconds * MICROS_PER_SECOND))
    rows = records.select("partition", "offset", "ts", "user_id", "order_id", "event_name", "channel")
    if orders_only:
        rows = rows.where(is_order | is_visit)
    # Every row carries a candidate; the leading flag ranks real visits before any other row,
    # so minima never have to skip NULL structs.
    candidate = F.struct((~is_visit).cast("int").alias("absent"), "ts", "partition", "offset",
                         own_channel("channel").alias("channel"))
    # The user key is (id or '', id is NULL): plain columns, so NULL is one user and stays
    # apart from the empty id, and joins on it are ordinary equi-joins.  Keys are not
    # nullable, so no NOT NULL filter is inferred on one branch only and both branches
    # share one shuffle.
    rows = (rows.withColumns({"_uk": F.coalesce("user_id", F.lit("")), "_un": F.col("user_id").isNull(),
                              "_b": F.coalesce(F.floor(micros("ts") / F.lit(bucket)), F.lit(0))})
            .repartition("_uk", "_un", "_b")
            .distinct()
            .withColumn("_v", candidate))
    same_bucket = Window.partitionBy("_uk", "_un", "_b")
    earlier_here = same_bucket.orderBy("ts", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_here": F.min("_v").over(earlier_here), "_first": F.min("_v").over(same_bucket)})
    # One row per user and bucket, derived from the same partitioned rows so the
    # shuffle above is shared rather than repeated.
    earlier_buckets = Window.partitionBy("_uk", "_un").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.select("_uk", "_un", "_b", "_first").distinct()
               .withColumn("_before", F.min("_first").over(earlier_buckets)).drop("_first"))
    rows = rows.drop("_first").join(buckets, ["_uk", "_un", "_b"])

    def visit(c: str):
        return F.when(F.col(c).getField("absent") == 0, F.col(c))

    # Any visit of an earlier bucket precedes every row of this one.
    touch = F.when(is_order, F.coalesce(visit("_before"), visit("_here")))
    out = rows.select(
        "partition", "offset", "ts", "user_id", "order_id", "event_name",
        F.when(is_order, F.coalesce(touch.getField("channel"), F.lit(ORGANIC)))
        .otherwise(own_channel("channel")).alias("marketing_channel"),
        touch.getField("partition").alias("touch_partition"), touch.getField("offset").alias("touch_offset"),
        touch.getField("ts").alias("touch_ts"))
    return out.where(is_order) if orders_only else out


def touch_credits(records: DataFrame, bucket_seconds: float = 3600) -> DataFrame:
    """Orders each channel earns when the first, the last or all visits before an order get the credit.

    Output: (marketing_channel, first_touch, last_touch, shared).  No order is paired
    with its visits: an order with n earlier visits gives each of them 1 / n, so a
    visit earns the sum of 1 / n over its user's later orders.  Both numbers are
    running sums, taken inside (user, time bucket) groups and carried over from
    bucket to bucket in a small table, so one user's records spread over tasks.
    An order without an earlier visit counts for 'organic'; NULL is one user.
    """
    is_visit = is_event("event_name", VISIT)
    bucket = int(round(bucket_seconds * MICROS_PER_SECOND))
    key = ["_uk", "_un", "_b"]
    rows = (records.where(is_visit | is_event("event_name", ORDER_CONFIRMED))
            .select(F.coalesce("user_id", F.lit("")).alias("_uk"), F.col("user_id").isNull().alias("_un"),
                    F.floor(micros("ts") / F.lit(bucket)).alias("_b"), "ts", "partition", "offset",
                    F.when(is_visit, own_channel("channel")).alias("channel"))
            .repartition(*key).distinct())
    here = Window.partitionBy(*key).orderBy("ts", "partition", "offset")
    past, whole = here.rowsBetween(Window.unboundedPreceding, -1), here.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def touches(window, prefix: str) -> dict:
        return {prefix + "n": F.count("channel").over(window), prefix + "first": F.first("channel", True).over(window),
                prefix + "last": F.last("channel", True).over(window)}
    rows = rows.withColumns({**touches(past, ""), **touches(whole, "_all_")})
    earlier = Window.partitionBy("_uk", "_un").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.select(*key, "_all_n", "_all_first", "_all_last").distinct().select(
        *key, F.coalesce(F.sum("_all_n").over(earlier), F.lit(0)).alias("_n"), F.first("_all_first", True).over(earlier).alias("_first"),
        F.last("_all_last", True).over(earlier).alias("_last"))
    is_order, n = F.col("channel").isNull(), F.col("_n") + F.col("n")
    rows = rows.join(before, key).select(*key, "ts", "partition", "offset", "channel", F.coalesce("_first", "first", F.lit(ORGANIC)).alias("first"),
                                         F.coalesce("last", "_last", F.lit(ORGANIC)).alias("last"), F.when(is_order & (n > 0), F.lit(1.0) / n).alias("share"))
    later_here = here.rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("earned", F.coalesce(F.sum("share").over(later_here), F.lit(0.0)))

    def entry(channel: str, first: int = 0, last: int = 0, visits: int = 0, given=0.0, earned=0.0) -> Column:
        values = {"first_touch": first, "last_touch": last, "visits": visits, "given": given, "earned": earned}
        return F.struct(F.col(channel).alias("marketing_channel"), *[F.lit(v).alias(name) for name, v in values.items()])
    # An order counts for two channels and gives its share away; without a visit it keeps all of it.
    given = F.coalesce("share", F.lit(0.0))
    entries = F.when(is_order, F.array(entry("first", first=1, given=given, earned=F.when(F.col("share").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))),
                                       entry("last", last=1))).otherwise(F.array(entry("channel", visits=1, earned=F.col("earned"))))
    sums = ("first_touch", "last_touch", "visits", "given", "earned")
    by_bucket = (rows.select(*key, F.explode(entries).alias("e")).select(*key, "e.*")
                 .groupBy(*key, "marketing_channel").agg(*[F.sum(c).alias(c) for c in sums]))
    later = Window.partitionBy("_uk", "_un").orderBy("_b").rangeBetween(1, Window.unboundedFollowing)
    shared = F.col("earned") + F.col("visits") * F.coalesce(F.sum("given").over(later), F.lit(0.0))
    return (by_bucket.withColumn("shared", shared).groupBy("marketing_channel")
            .agg(*[F.sum(c).alias(c) for c in ("first_touch", "last_touch", "shared")]).where("first_touch > 0 OR shared > 0"))
