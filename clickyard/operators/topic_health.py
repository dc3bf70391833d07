"""Health of the landed topic: unreadable payloads, retries, lateness, gaps and skew.

Per-partition scans over offsets (lateness, gaps) are split into fixed
blocks of consecutive offsets.  Each block is processed in its own task,
and what a block needs from the blocks before it (the greatest timestamp
so far, the last offset present) comes from a small per-block summary.  A
Kafka partition therefore never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.codec import json_kind, payload_text
from clickyard.functions.timecols import micros
from clickyard.schemas import EVENT_FIELDS

DEFAULT_OFFSET_BLOCK = 1 << 16


def quarantine_reason(value: str = "value"):
    """Why a payload is not a JSON object: 'null', 'empty', 'bad_json', 'not_object'; NULL if it is one."""
    kind = json_kind(payload_text(value))
    v = F.col(value)
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.length(v) == 0, F.lit("empty"))
            .when(kind.isNull(), F.lit("bad_json"))
            .when(kind != F.lit("object"), F.lit("not_object")))


def split_unreadable(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable messages unchanged, dead letters with partition, offset, reason, raw)."""
    marked = topic.withColumn("_reason", quarantine_reason())
    good = marked.where(F.col("_reason").isNull()).drop("_reason")
    bad = (marked.where(F.col("_reason").isNotNull())
           .select("partition", "offset", F.col("_reason").alias("reason"), F.col("value").alias("raw"))
           .dropDuplicates(["partition", "offset"]))
    return good, bad


def producer_retries(topic: DataFrame) -> DataFrame:
    """One row per message: the smallest offset standing for equal (key, value, timestamp) in a partition."""
    return (topic.groupBy("partition", "key", "value", "timestamp")
            .agg(F.min("offset").alias("offset"), F.count_distinct("offset").alias("copies"))
            .select("partition", "offset", "copies"))


def payload_keys(topic: DataFrame, known=EVENT_FIELDS) -> DataFrame:
    """Every top-level key of object payloads: records holding it, of which JSON null, and if known."""
    text = payload_text("value")
    objects = topic.where(json_kind(text) == F.lit("object")).select(
        "partition", "offset", F.explode(F.from_json(text, "map<string,string>")).alias("key_name", "_v"))
    per_record = objects.groupBy("key_name", "partition", "offset").agg(
        F.max(F.col("_v").isNull().cast("int")).alias("_null"))
    return (per_record.groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_null").cast("bigint").alias("null_values"))
            .withColumn("in_schema", F.col("key_name").isin(*known)))


def name_variants(records: DataFrame, recognized) -> DataFrame:
    """Every event_name spelling with its count, canonical form and whether jobs act on it."""
    edge_space = r"^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$"
    return (records.groupBy("event_name").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("canonical", F.lower(F.regexp_replace("event_name", "(?U)" + edge_space, "")))
            .withColumn("recognized", F.coalesce(F.col("event_name").isin(*recognized), F.lit(False))))


def _blocked(records: DataFrame, block: int) -> DataFrame:
    """Landed records once each, with their offset block, partitioned by (partition, block)."""
    return (records.select("partition", "offset", "timestamp")
            .withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
            .repartition("partition", "_blk")
            .dropDuplicates(["partition", "_blk", "offset"]))


def lateness(topic: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Per record: how far its timestamp runs behind the greatest earlier-offset timestamp, in seconds."""
    rows = _blocked(topic, block).withColumn("_t", micros("timestamp"))
    summary = rows.groupBy("partition", "_blk").agg(F.max("_t").alias("_blk_max"))
    before = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prior_blocks", F.max("_blk_max").over(before)).drop("_blk_max")
    inside = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("_prior_here", F.max("_t").over(inside))
            .join(summary, ["partition", "_blk"], "left"))
    prior = F.greatest("_prior_here", "_prior_blocks")
    late = F.greatest(prior - F.col("_t"), F.lit(0))
    return rows.select("partition", "offset", (F.coalesce(late, F.lit(0)) / F.lit(1e6)).alias("lateness_s"))


def lateness_report(topic: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    late = lateness(topic, block)
    return late.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness_s") > 60, 1)).alias("late_1m"),
        F.count(F.when(F.col("lateness_s") > 3600, 1)).alias("late_1h"),
        F.max("lateness_s").alias("max_lateness_s"))


def offset_gaps(topic: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of offsets missing between a partition's lowest and highest: (partition, after_offset, missing)."""
    rows = _blocked(topic, block)
    summary = rows.groupBy("partition", "_blk").agg(F.max("offset").alias("_blk_last"))
    before = Window.partitionBy("partition").orderBy("_blk")
    summary = summary.withColumn("_prev_block_last", F.lag("_blk_last").over(before)).drop("_blk_last")
    inside = Window.partitionBy("partition", "_blk").orderBy("offset")
    rows = (rows.withColumn("_prev_here", F.lag("offset").over(inside))
            .join(summary, ["partition", "_blk"], "left"))
    prev = F.coalesce("_prev_here", "_prev_block_last")
    return (rows.select("partition", prev.alias("after_offset"), (F.col("offset") - prev - 1).alias("missing"))
            .where(F.col("missing") > 0))


def partition_skew(topic: DataFrame) -> DataFrame:
    """Per partition: records, keyed records, distinct keys, the heaviest key and its share."""
    recs = topic.select("partition", "offset", "key").dropDuplicates(["partition", "offset"])
    per_key = recs.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    # Most records first, then the smallest key in byte order.
    rank = F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("key"))
    return (per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("n"))).alias("keyed"),
        F.count("key").alias("distinct_keys"),
        F.min(F.when(F.col("key").isNotNull(), rank)).alias("_top"))
        .select("partition", "records", F.coalesce("keyed", F.lit(0)).cast("bigint").alias("keyed"),
                "distinct_keys", F.col("_top.key").alias("top_key"),
                (-F.col("_top.neg_n") / F.col("records")).alias("top_key_share")))


def pending_input(topic: DataFrame, resume: DataFrame) -> DataFrame:
    """Per query and partition: resume offset, records waiting at or above it, and the oldest one's time.

    ``resume`` has one row per (query_name, partition); it is bounded by the
    number of queries times topic partitions and is broadcast.
    """
    recs = topic.select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
    waiting = (recs.join(F.broadcast(resume), "partition")
               .where(F.col("offset") >= F.col("resume_offset"))
               .groupBy("query_name", "partition")
               .agg(F.count(F.lit(1)).alias("pending"), F.min("timestamp").alias("oldest_pending_ts")))
    return (resume.join(waiting, ["query_name", "partition"], "left")
            .select("query_name", "partition", "resume_offset",
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"), "oldest_pending_ts"))


def after_resume_point(rows: DataFrame, resume: DataFrame) -> DataFrame:
    """Rows at or above their partition's resume offset; ``resume`` is one row per partition."""
    return (rows.join(F.broadcast(resume.select("partition", "resume_offset")), "partition")
            .where(F.col("offset") >= F.col("resume_offset")).drop("resume_offset"))


def oversize_values(rows: DataFrame, columns, width: int) -> DataFrame:
    """(partition, offset, column_name, length) for values longer than ``width`` code points."""
    checks = F.array(*[F.when(F.length(c) > width, F.struct(F.lit(c).alias("column_name"),
                                                          F.length(c).alias("length"))) for c in columns])
    return (rows.select("partition", "offset", F.explode(checks).alias("_o")).where(F.col("_o").isNotNull())
            .select("partition", "offset", "_o.column_name", F.col("_o.length").cast("int").alias("length")))


def fits_width(rows: DataFrame, columns, width: int) -> DataFrame:
    """Rows whose given columns all fit ``width`` code points (NULLs fit)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.length(c) <= width, F.lit(True))
    return rows.where(cond)
