"""The events archive, stored by day and replaced a day at a time.

Every time a day is written, its rows go to a folder of their own below
``event_date=<day>``.  A small table beside the archive, written last, names the
folder that counts for each day.  Readers therefore see whole days only, and a job
that fails midway leaves the archive as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.keys import numeric_user_id
from clickyard.operators.dimension import last_changes

COMMIT_SCHEMA = "event_date date, version string, number bigint"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path + "_commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def _rows(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with ``version``, those of replaced days included."""
    return spark.read.option("basePath", path).parquet(path).withColumns(
        {"event_date": F.col("event_date").cast("date"), "version": F.col("version").cast("string")})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the archive."""
    latest = _commits(spark, path).groupBy("event_date").agg(F.max_by("version", "number").alias("version"))
    return _rows(spark, path).join(F.broadcast(latest), ["event_date", "version"]).drop("version")   # one row for each day


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days: DataFrame | None = None) -> None:
    """Replace the days that ``rows`` hold, or those in ``days``; a day listed there without rows becomes empty.

    ``rows`` need ``event_date``.  One job at a time may write to an archive.
    """
    version = f"v{uuid.uuid4().hex}"
    number = (_commits(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    (rows.withColumn("version", F.lit(version)).hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date", "version").parquet(path))
    if days is None:
        days = _rows(spark, path).where(F.col("version") == version).select("event_date").distinct()
    days.select("event_date", F.lit(version).alias("version"), F.lit(number).cast("bigint").alias("number")).coalesce(1).write.mode(
        "append").parquet(path + "_commits")


def deleted_users(changes: DataFrame) -> DataFrame:
    """(id) of the users whose last change is a deletion."""
    return last_changes(changes).where("op = 'd'").select("id")


def without_users(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Events that belong to none of ``ids``; an event without a numeric user id belongs to nobody."""
    return events.withColumn("_id", numeric_user_id("user_id")).join(ids.select(F.col("id").alias("_id")), "_id", "left_anti").drop("_id")


def erase_deleted_users(spark: SparkSession, path: str, changes: DataFrame) -> list[str]:
    """Take the events of deleted users out of the archive, writing only the days that hold some.

    Returns the folders that no longer count, for the storage to delete once no
    reader uses them: they still hold the erased events.  A second run finds
    nothing to erase, and returns them again while they exist.
    """
    current, ids = read_archive(spark, path), deleted_users(changes)
    theirs = current.select("event_date", numeric_user_id("user_id").alias("id")).join(ids, "id", "left_semi")
    days = [r[0] for r in theirs.select("event_date").distinct().collect()]
    if days:
        hit = F.col("event_date").isin(days)
        replace_days(spark, path, without_users(current.where(hit), ids), spark.createDataFrame([(d,) for d in days], "event_date date"))
    latest = _commits(spark, path).groupBy("event_date").agg(F.max_by("version", "number").alias("version"))
    old = _rows(spark, path).select("event_date", "version").distinct().join(latest, ["event_date", "version"], "left_anti")
    return sorted(f"{path}/event_date={r.event_date}/version={r.version}" for r in old.collect())
