"""Per-minute event counts kept up to date by a stream, late records included.

State per (minute, event name) holds the record positions and user ids
seen, so landed copies count once and users are counted exactly; a late
record updates its own minute, whose new figures are upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.session import ship_package
from clickyard.functions.timecols import utc_minute
from clickyard.operators.records import parse_records
from clickyard.streaming.sinks import BatchFolderSink

COUNT_SCHEMA = "minute timestamp, event_name string, events bigint, users bigint"


def event_counts_stream(topic_stream: DataFrame) -> DataFrame:
    """Changed (minute, event_name) rows with their current events and users counts."""
    recs = parse_records(topic_stream, ("user_id", "event_name"))
    return (recs.groupBy(utc_minute("ts").alias("minute"), "event_name")
            .agg(F.size(F.collect_set(F.struct("partition", "offset"))).cast("bigint").alias("events"),
                 F.size(F.collect_set("user_id")).cast("bigint").alias("users")))


def final_counts_stream(topic_stream: DataFrame, allowed_lateness_seconds: int = 3600, user_parts: int = 4,
                        disorder_seconds: int = 60) -> DataFrame:
    """Counts of minutes that became final, and the records that came too late for theirs.

    ``topic_stream`` has Kafka's record columns and ``arrived_at``, and comes in order
    of arrival, off by less than ``disorder_seconds``.  A minute is final ``allowed_lateness_seconds`` after its end by
    arrival time, whatever the messages' own times are; its state is then dropped.
    A record without ``arrived_at`` is on time.  A row without a partition is no
    record; it tells that the topic has been read up to its ``arrived_at``.

    A minute's records are kept in ``user_parts`` parts by user, so that a busy
    minute takes several tasks; :class:`FinalCountsSink` adds the parts up.
    """
    ship_package(topic_stream.sparkSession)
    recs = parse_records(topic_stream, ("user_id", "event_name"), keep=["arrived_at"])
    minute = utc_minute("ts")
    final = F.when(F.col("partition").isNotNull(), minute + F.make_dt_interval(secs=F.lit(60 + allowed_lateness_seconds)))
    recs = recs.withColumns({"minute": minute, "_final": final, "_clock": F.greatest(final, "arrived_at")})
    # The watermark is the smaller of two: that of arrival below, and this one, which is never behind it and marks the
    # time at which a minute's state can go.  Each filter names its clock, so Spark applies it after the clock has seen every row.
    on_time = recs.withWatermark("_clock", "0 seconds").where(F.col("_clock").eqNullSafe(F.col("_final")))
    part = F.pmod(F.xxhash64(F.coalesce("user_id", F.col("offset").cast("string"))), F.lit(user_parts))
    counted = (on_time.groupBy("_clock", "minute", "event_name", part.alias("_part"))
               .agg(F.size(F.collect_set(F.struct("partition", "offset"))).cast("bigint").alias("events"),
                    F.size(F.collect_set("user_id")).cast("bigint").alias("users"))
               .select("minute", "event_name", "events", "users"))
    late = (recs.withWatermark("arrived_at", f"{disorder_seconds} seconds")
            .where(F.coalesce(F.col("arrived_at") > F.col("_final"), F.col("partition").isNull()))
            .select("minute", "event_name", "partition", "offset", "arrived_at"))
    return counted.unionByName(late, allowMissingColumns=True)


class FinalCountsSink:
    """``foreachBatch`` callback writing final minutes to ``path`` and too late records to ``<path>_late``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = batch.where("events IS NOT NULL").groupBy("minute", "event_name").agg(
                F.sum("events").alias("events"), F.sum("users").alias("users"))
            BatchFolderSink(self.path)(counts, batch_id)
            BatchFolderSink(self.path + "_late", ["partition", "offset"])(
                batch.where("events IS NULL AND partition IS NOT NULL").select("partition", "offset", "minute", "event_name", "arrived_at"), batch_id)
        finally:
            batch.unpersist()
