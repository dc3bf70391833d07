"""First-touch attribution as a stream, corrected by upserts.

Spark's streaming aggregation keeps one value for each user, the first visit so
far; it never expires and does not grow with the user's visits or orders.  Each
micro-batch tells the first visit of every user who visited or ordered in it.

New orders are credited from that.  When an earlier visit arrives late, the
user's stored orders from that visit on are credited again.  Only orders as late
as the earliest new first visit are read for it, so a batch without late visits
reads hardly any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, own_channel
from clickyard.operators.records import parse_records
from clickyard.operators.topic_health import fits_width, oversize_values
from clickyard.schemas import ATTRIBUTION_COLUMN_WIDTH, ATTRIBUTION_FIELDS, ORDER_CONFIRMED, ORGANIC, VISIT
from clickyard.streaming.sinks import BatchFolderSink

ROW_SCHEMA = "partition int, offset bigint, user_id string, order_id string, marketing_channel string"
#: Result rows as stored: orders keep the time by which a later batch finds them.
STORED_SCHEMA = ROW_SCHEMA + ", order_ts timestamp"
TABLE_COLUMNS = ("user_id", "order_id", "marketing_channel")
KEY = ("partition", "offset")


def first_touch_stream(topic_stream: DataFrame, orders_only: bool = False) -> DataFrame:
    """What :class:`AttributionSink` needs of each micro-batch, to be run in update mode.

    Rows of ``kind`` 'touch' hold a user's first visit so far (``ts``,
    ``partition``, ``offset``, ``channel``; all NULL without a visit) and whether
    it is ``new``; 'order' and, unless left out, 'other' rows are records.
    """
    recs = parse_records(topic_stream, ATTRIBUTION_FIELDS).withColumns(
        {"channel": own_channel("channel"), "seen": F.current_timestamp()})
    is_order, is_visit = is_event("event_name", ORDER_CONFIRMED), is_event("event_name", VISIT)
    # The clock is the same for a whole micro-batch, also when it runs again.  It comes last, so
    # a visit that lands again keeps the time at which it was first seen.
    visit = F.when(is_visit, F.struct("ts", "partition", "offset", "channel", "seen"))
    touches = recs.where(is_order | is_visit).groupBy("user_id").agg(F.min(visit).alias("v")).select(
        F.lit("touch").alias("kind"), "v.partition", "v.offset", "v.ts", "user_id", F.lit(None).cast("string").alias("order_id"),
        "v.channel", F.coalesce(F.col("v.seen") == F.current_timestamp(), F.lit(False)).alias("new"))
    records = recs.where(is_order) if orders_only else recs
    return touches.unionByName(records.select(
        F.when(is_order, F.lit("order")).otherwise(F.lit("other")).alias("kind"), "partition", "offset", "ts", "user_id",
        "order_id", "channel", F.lit(False).alias("new")))


def credit(orders: DataFrame, touches: DataFrame, how: str) -> DataFrame:
    """Orders with the channel of their user's first visit, or 'organic' if that is not earlier; NULL is one user."""
    first = touches.select(F.col("user_id").alias("_user"), F.struct("ts", *KEY).alias("_at"), F.col("channel").alias("_channel"))
    earlier = F.col("_at") < F.struct("ts", *KEY)
    credited = orders.join(first, F.col("user_id").eqNullSafe(F.col("_user")), how)
    return credited.select(*KEY, "user_id", "order_id", F.when(earlier & F.col("_channel").isNotNull(), F.col("_channel"))
                           .otherwise(F.lit(ORGANIC)).alias("marketing_channel"), F.col("ts").alias("order_ts"))


class AttributionSink:
    """``foreachBatch`` callback keeping the attribution rows below ``path``, keyed by (partition, offset).

    With ``table``, it also keeps the purchase attribution table in that folder:
    the rows whose three text columns fit its width.  A row that no longer fits
    leaves the table; ``<table>_oversize`` lists the values that are too long.
    """

    def __init__(self, path: str, table: str | None = None, width: int = ATTRIBUTION_COLUMN_WIDTH):
        self.path, self.table, self.width = path.rstrip("/"), table and table.rstrip("/"), width

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            touches = batch.where("kind = 'touch'")
            rows = credit(batch.where("kind = 'order'"), touches, "left").unionByName(
                batch.where("kind = 'other'").select(*KEY, "user_id", "order_id", F.col("channel").alias("marketing_channel"),
                                                     F.lit(None).cast("timestamp").alias("order_ts")))
            since = touches.where("new").agg(F.min("ts")).first()[0]
            if batch_id and since is not None:
                stored = (batch.sparkSession.read.schema(STORED_SCHEMA + ", batch bigint").parquet(self.path)
                          .where((F.col("batch") < batch_id) & (F.col("order_ts") >= F.lit(since)))
                          .select(*KEY, "user_id", "order_id", F.col("order_ts").alias("ts")).distinct())
                rows = rows.unionByName(credit(stored, touches.where("new"), "inner"))
            BatchFolderSink(self.path, KEY)(rows, batch_id)
            if self.table:
                self.update_table(batch.sparkSession.read.schema(ROW_SCHEMA).parquet(f"{self.path}/batch={batch_id}"), batch_id)
        finally:
            batch.unpersist()

    def update_table(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changed rows; one that doesn't fit is written without its values and so replaces its older version."""
        fitting = fits_width(rows, TABLE_COLUMNS, self.width).withColumn("fits", F.lit(True))
        others = rows.join(fitting.select(*KEY), list(KEY), "left_anti")
        removed = others.select(*KEY, *[F.lit(None).cast("string").alias(c) for c in TABLE_COLUMNS], F.lit(False).alias("fits"))
        BatchFolderSink(self.table)(fitting.unionByName(removed), batch_id)
        BatchFolderSink(self.table + "_oversize")(oversize_values(others, TABLE_COLUMNS, self.width), batch_id)
