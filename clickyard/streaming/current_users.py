"""Enrichment as a stream whose user profiles follow the user table's change log.

Two jobs work together.  One stores the change log; each of its micro-batches is
a version of the log, committed once it is whole.  The other gives each record the
profile as it stood when the record arrived.  It notes the version that a
micro-batch uses before writing anything, so a batch that runs again finds the same
profiles.  Records that arrived after the log's newest change wait, stored, for a
micro-batch that knows more; so no record misses a user created just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.keys import numeric_user_id
from clickyard.operators.dimension import as_of_versions, join_profile_as_of
from clickyard.operators.enrich import enriched_view
from clickyard.operators.privacy import redact
from clickyard.operators.records import parse_records
from clickyard.schemas import ARCHIVE_FIELDS
from clickyard.streaming.sinks import BatchFolderSink, not_stored

CHANGE_SCHEMA = ("change_id bigint, id bigint, op string, changed_at timestamp, birthdate date, country_code string, "
                 "web_user_agent string")
VERSION_SCHEMA = "version bigint, complete_until timestamp"


def create_log(spark: SparkSession, log: str) -> None:
    """An empty change log, known up to no time, unless there is one."""
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("ignore").parquet(f"{log}/batch=-1")
    spark.createDataFrame([(-1, None)], VERSION_SCHEMA).write.mode("ignore").parquet(f"{log}_versions/batch=-1")


class ChangeLogSink:
    """``foreachBatch`` callback storing changes, then committing them as a version.

    The log counts as complete until its newest change, less the seconds by
    which changes may be out of order.  A row without an id is no change; it tells
    that the log has been read up to ``changed_at`` while no user changed.
    """

    def __init__(self, log: str, disorder_seconds: float = 0):
        self.log, self.disorder_seconds = log.rstrip("/"), disorder_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        BatchFolderSink(self.log)(batch, batch_id)
        stored = batch.sparkSession.read.schema(CHANGE_SCHEMA).parquet(f"{self.log}/batch={batch_id}")
        until = F.max("changed_at") - F.make_dt_interval(secs=F.lit(self.disorder_seconds))
        BatchFolderSink(self.log + "_versions")(
            stored.agg(F.lit(batch_id).cast("bigint").alias("version"), until.alias("complete_until")), batch_id)


class CurrentProfileSink:
    """``foreachBatch`` callback enriching records with the profile as it stood when they arrived."""

    def __init__(self, users: DataFrame, log: str, path: str, write):
        self.users, self.log, self.path, self.write = users, log.rstrip("/"), path.rstrip("/"), write

    def version(self, spark: SparkSession, batch_id: int):
        """The newest committed version when this micro-batch first ran."""
        used = f"{self.path}_versions/batch={batch_id}"
        newest = spark.read.schema(VERSION_SCHEMA).parquet(self.log + "_versions").agg(
            F.max("version").alias("version"), F.max("complete_until").alias("complete_until"))
        newest.coalesce(1).write.mode("ignore").parquet(used)
        return spark.read.schema(VERSION_SCHEMA).parquet(used).first()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = self.version(spark, batch_id)
        if batch_id:
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{self.path}_waiting/batch={batch_id - 1}"))
        batch = batch.persist()
        try:
            known = F.coalesce(F.col("ts") < F.lit(version.complete_until).cast("timestamp"), F.lit(False))
            BatchFolderSink(self.path + "_waiting", ["partition", "offset"])(batch.where(~known), batch_id)
            records = not_stored(batch.where(known), batch_id, self.path)
            changes = (spark.read.schema(CHANGE_SCHEMA + ", batch bigint").parquet(self.log)
                       .where((F.col("batch") <= version.version) & F.col("id").isNotNull()).drop("batch"))
            joined = join_profile_as_of(redact(records), as_of_versions(self.users, changes))
            self.write(enriched_view(joined), batch_id)
        finally:
            batch.unpersist()


def arrived_records(topic_stream: DataFrame) -> DataFrame:
    """Records that may belong to a user, timed by ``arrived_at`` or, without one, by their own time."""
    timed = topic_stream.withColumn("timestamp", F.coalesce("arrived_at", "timestamp"))
    return (parse_records(timed, ARCHIVE_FIELDS).where(numeric_user_id("user_id").isNotNull())
            .select("partition", "offset", "ts", "user_id", "event_name", "page", "order_email"))
