"""The user dimension over time: validation, change-log merge and as-of profiles.

The change log holds one row per commit (copies share a change_id); a larger
change_id is a later commit, even where commit times are out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.keys import numeric_user_id
from clickyard.functions.timecols import utc_date

PROFILE = ("birthdate", "country_code", "web_user_agent")
EARLIEST_PLAUSIBLE_BIRTHDATE = "1901-01-01"


def dimension_issues(users: DataFrame) -> DataFrame:
    """Users rows with at least one issue and the sorted list of issue codes."""
    repeated = users.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    flagged = users.join(repeated, "id", "left")
    codes = F.array(
        F.when(F.col("_repeated"), F.lit("repeated_id")),
        F.when(F.col("birthdate").isNull(), F.lit("null_birthdate")),
        F.when((F.col("birthdate") < F.lit(EARLIEST_PLAUSIBLE_BIRTHDATE).cast("date"))
               | (F.col("birthdate") > utc_date("created_at")), F.lit("odd_birthdate")),
        F.when(F.col("country_code").isNull() | ~F.col("country_code").rlike(r"\A[A-Z]{2}\z"), F.lit("bad_country")),
        F.when(F.col("web_user_agent").isNull(), F.lit("null_agent")))
    issues = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return (flagged.select("id", "birthdate", "country_code", issues.alias("issues"))
            .where(F.size("issues") > 0))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (copies removed)."""
    return changes.dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Per id, its last change: (id, op, birthdate, country_code, web_user_agent, change_id)."""
    last = distinct_changes(changes).groupBy("id").agg(
        F.max_by(F.struct("op", *PROFILE, "change_id"), "change_id").alias("c"))
    return last.select("id", "c.op", *[f"c.{p}" for p in PROFILE], "c.change_id")


def merge_stored(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply to each id its last change, if that is newer than the one its stored row comes from.

    ``stored`` and the result have (id, profile, last_change_id, deleted).  A
    deleted user keeps a row, marked so, that tells how new the deletion is;
    merging an old change log again therefore changes nothing.
    """
    applied = stored.where("last_change_id IS NOT NULL").select("id", "last_change_id")
    newer = last_changes(changes).join(applied, "id", "left").where(
        F.col("last_change_id").isNull() | (F.col("change_id") > F.col("last_change_id")))
    changed = newer.select("id", *PROFILE, F.col("change_id").alias("last_change_id"),
                           (F.col("op") == F.lit("d")).alias("deleted"))
    return stored.join(changed.select("id"), "id", "left_anti").unionByName(changed)


def as_stored(users: DataFrame) -> DataFrame:
    """A snapshot of the users in the form of a stored dimension that no change has touched."""
    return users.select("id", *PROFILE, F.lit(None).cast("bigint").alias("last_change_id"),
                        F.lit(False).alias("deleted"))


def merge_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after applying each id's last change; last_change_id NULL where unchanged.

    A delete leaves no row; a create or update leaves exactly one row with
    the change's image.
    """
    return merge_stored(as_stored(users), changes).where(~F.col("deleted")).drop("deleted")


def validity_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every profile version with valid_from and valid_to; change_id NULL for snapshot rows."""
    log = distinct_changes(changes).select("id", "op", *PROFILE, "changed_at", "change_id")
    per_id = Window.partitionBy("id").orderBy("change_id")
    versions = log.withColumn("valid_to", F.lead("changed_at").over(per_id))
    changed_versions = versions.where(F.col("op") != F.lit("d")).select(
        "id", *PROFILE, F.col("changed_at").alias("valid_from"), "valid_to", "change_id")
    first_change = log.groupBy("id").agg(F.min_by("changed_at", "change_id").alias("valid_to"))
    snapshot_versions = users.select("id", *PROFILE).join(first_change, "id", "left").select(
        "id", *PROFILE, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
        F.lit(None).cast("bigint").alias("change_id"))
    return snapshot_versions.unionByName(changed_versions)


def as_of_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Profile rows with the time span in which an as-of lookup selects them.

    At time t the profile of an id is its last change (by change_id) among
    those committed at or before t; before any commit it is the snapshot.
    That choice only changes at commit times, so per id and commit time the
    running maximum change_id gives the selected change until the next
    commit time.  Rows: (id, from_ts, to_ts, profile...); NULL bounds are open.
    """
    log = distinct_changes(changes).select("id", "op", *PROFILE, "changed_at", "change_id")
    at_time = log.groupBy("id", "changed_at").agg(F.max("change_id").alias("_max_here"))
    by_time = Window.partitionBy("id").orderBy("changed_at")
    steps = (at_time
             .withColumn("_selected", F.max("_max_here").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("to_ts", F.lead("changed_at").over(by_time))
             .select("id", F.col("changed_at").alias("from_ts"), "to_ts", F.col("_selected").alias("change_id")))
    chosen = (steps.join(log.select("change_id", "op", *PROFILE), "change_id")
              .where(F.col("op") != F.lit("d"))
              .select("id", "from_ts", "to_ts", *PROFILE))
    first_commit = at_time.groupBy("id").agg(F.min("changed_at").alias("to_ts"))
    snapshot = users.select("id", *PROFILE).join(first_commit, "id", "left").select(
        "id", F.lit(None).cast("timestamp").alias("from_ts"), "to_ts", *PROFILE)
    return snapshot.unionByName(chosen)


def join_profile_as_of(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Records joined to the profile rows valid at their timestamps (equi-join on id, then the span)."""
    keyed = records.withColumn("_uid", numeric_user_id("user_id"))
    v = versions.withColumnRenamed("id", "_uid")
    in_span = ((F.col("from_ts").isNull() | (F.col("from_ts") <= F.col("ts")))
               & (F.col("to_ts").isNull() | (F.col("ts") < F.col("to_ts"))))
    return keyed.join(v, "_uid").where(in_span).drop("_uid", "from_ts", "to_ts")
