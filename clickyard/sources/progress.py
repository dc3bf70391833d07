"""Saved progress of stopped streaming queries.

The offset log has one row per query, micro-batch and topic partition with
the offset range the batch read and whether its output was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resume_points(offset_log: DataFrame, topic_records: DataFrame, query_name: str) -> DataFrame:
    """Where ``query_name`` resumes in every partition of the landed topic.

    The end offset of its highest committed batch; with none committed, the
    start offset of its batch 0; a partition the query never read resumes at
    its lowest landed offset.  One row per partition: (partition, resume_offset).
    """
    lowest = topic_records.groupBy("partition").agg(F.min("offset").alias("lowest_offset"))
    logged = _logged_points(offset_log.where(F.col("query_name") == query_name)).drop("query_name")
    return lowest.join(logged, "partition", "left").select(
        "partition", F.coalesce("logged_offset", "lowest_offset").alias("resume_offset"))


def _logged_points(offset_log: DataFrame) -> DataFrame:
    log = offset_log.select("query_name", "partition", "batch_id", "start_offset", "end_offset", "committed")
    return (log.groupBy("query_name", "partition").agg(
        F.max(F.when(F.col("committed"), F.struct("batch_id", "end_offset"))).alias("last_done"),
        F.min(F.when(F.col("batch_id") == 0, F.col("start_offset"))).alias("first_start"))
        .select("query_name", "partition",
                F.coalesce(F.col("last_done.end_offset"), F.col("first_start")).alias("logged_offset")))


def resume_points_all(offset_log: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Resume points of every logged query in every landed partition.

    Rows: (query_name, partition, resume_offset).  The pairs come from the
    query names of the log and the partitions of the topic, both small; the
    partition list enters as a scalar subquery, so no join of data rows is
    needed to form them.
    """
    spark = offset_log.sparkSession
    partitions = topic_records.groupBy("partition").agg(F.min("offset").alias("lowest_offset"))
    queries = offset_log.select("query_name").distinct()
    pairs = spark.sql(
        "SELECT q.query_name, p.partition, p.lowest_offset "
        "FROM {queries} q LATERAL VIEW explode((SELECT collect_list(struct(partition, lowest_offset)) "
        "FROM {partitions})) t AS p",
        queries=queries, partitions=partitions)
    return (pairs.join(_logged_points(offset_log), ["query_name", "partition"], "left")
            .select("query_name", "partition",
                    F.coalesce("logged_offset", "lowest_offset").alias("resume_offset")))
