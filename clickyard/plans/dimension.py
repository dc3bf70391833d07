"""User dimension jobs: validation, refresh, validity history and as-of enrichment."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.functions.keys import numeric_user_id
from clickyard.operators.dimension import (as_of_versions, as_stored, dimension_issues, join_profile_as_of,
                                           merge_changes, merge_stored, validity_history)
from clickyard.operators.privacy import redact
from clickyard.operators.records import once_per_record, parse_records
from clickyard.plans import events
from clickyard.plans.events import MATCHED_CTE, RECORDS_CTE
from clickyard.schemas import ARCHIVE_FIELDS, REDACTED
from clickyard.sources.tables import ShopTables

AS_OF_COLUMNS = ("partition", "offset", "user_id", "birthdate", "country_code", "web_user_agent",
                 "event_name", "page", "order_email")


def user_dimension_issues(spark: SparkSession, root: str) -> DataFrame:
    """Users rows with a repeated id or a missing or implausible value, with issue codes."""
    return dimension_issues(ShopTables(spark, root).users())


def refresh_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension with the change log merged in."""
    t = ShopTables(spark, root)
    return merge_changes(t.users(), t.user_changes())


def user_validity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every user profile with the span it was valid in."""
    t = ShopTables(spark, root)
    return validity_history(t.users(), t.user_changes())


def enriched_as_of(t: ShopTables) -> DataFrame:
    recs = once_per_record(parse_records(t.topic_records(), ARCHIVE_FIELDS)
                           .where(numeric_user_id("user_id").isNotNull())
                           .select("partition", "offset", "ts", "user_id", "event_name", "page"))
    joined = join_profile_as_of(redact(recs), as_of_versions(t.users(), t.user_changes()))
    return joined.select(*AS_OF_COLUMNS)


def enrich_events_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Events enriched with the user profile as it stood at each event's time."""
    return enriched_as_of(ShopTables(spark, root))


def recover_dropped_enrichments(spark: SparkSession, root: str) -> DataFrame:
    """As-of enrichments of the records that enrichment with the fixed snapshot dropped."""
    t = ShopTables(spark, root)
    kept = events.enriched_events(t.topic_records(), t.users()).select("partition", "offset")
    return enriched_as_of(t).join(kept, ["partition", "offset"], "left_anti")


DIMENSION_SCHEMA = ("id bigint, birthdate date, country_code string, web_user_agent string, "
                    "last_change_id bigint, deleted boolean")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers, from the commit log appended after each version is written."""
    try:
        log = spark.read.schema("version int").json(f"{path}/commits")
    except AnalysisException:
        return []
    return sorted(r["version"] for r in log.distinct().collect())


def _stored_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return (spark.read.schema(DIMENSION_SCHEMA).parquet(f"{path}/v={version}")
            .withColumn("deleted", F.coalesce("deleted", F.lit(False))))


def read_stored_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The users in the latest committed version of a stored dimension."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed dimension version under {path}")
    return _stored_version(spark, path, versions[-1]).where(~F.col("deleted")).drop("deleted")


def merge_into_stored_dimension(spark: SparkSession, path: str, changes: DataFrame,
                                initial: DataFrame | None = None) -> int:
    """Merge the change log into the stored dimension and commit it as a new version.

    The stored table is a folder of numbered versions; a version becomes
    visible when its number is appended to the commit log, so readers never
    see a half written merge.  ``initial`` seeds version 0 from a snapshot.  Only
    changes newer than those already merged count, so merging a change log
    again gives the same rows.  Returns the committed version.
    """
    versions = _versions(spark, path)
    if versions:
        current = _stored_version(spark, path, versions[-1])
    elif initial is not None:
        current = as_stored(initial)
    else:
        raise FileNotFoundError(f"no dimension under {path} and no initial snapshot")
    version = versions[-1] + 1 if versions else 0
    merged = merge_stored(current, changes)
    merged.write.mode("overwrite").parquet(f"{path}/v={version}")
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").json(f"{path}/commits")
    return version


# Statements of the same results in SQL (DuckDB dialect).
USER_DIMENSION_ISSUES_SQL = """
WITH rep AS (SELECT id, count(*) > 1 AS repeated FROM users GROUP BY id),
coded AS (
    SELECT u.id, u.birthdate, u.country_code,
           list_sort(list_filter([
               CASE WHEN r.repeated THEN 'repeated_id' END,
               CASE WHEN u.birthdate IS NULL THEN 'null_birthdate' END,
               CASE WHEN u.birthdate < DATE '1901-01-01' OR u.birthdate > CAST(timezone('UTC', u.created_at) AS DATE)
                    THEN 'odd_birthdate' END,
               CASE WHEN u.country_code IS NULL OR NOT regexp_full_match(u.country_code, '[A-Z]{2}')
                    THEN 'bad_country' END,
               CASE WHEN u.web_user_agent IS NULL THEN 'null_agent' END], lambda x: x IS NOT NULL)) AS issues
    FROM users u JOIN rep r ON r.id = u.id
)
SELECT * FROM coded WHERE len(issues) > 0
"""

_CHANGES = """
WITH ch AS (SELECT DISTINCT * FROM user_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC) AS rn FROM ch)
         WHERE rn = 1)
"""

REFRESH_USER_DIMENSION_SQL = _CHANGES + """
SELECT id, birthdate, country_code, web_user_agent, NULL::BIGINT AS last_change_id
FROM users WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, birthdate, country_code, web_user_agent, change_id FROM last WHERE op <> 'd'
"""

USER_VALIDITY_HISTORY_SQL = _CHANGES + """
SELECT u.id, u.birthdate, u.country_code, u.web_user_agent, NULL::TIMESTAMPTZ AS valid_from,
       (SELECT changed_at FROM ch c WHERE c.id = u.id ORDER BY change_id LIMIT 1) AS valid_to,
       NULL::BIGINT AS change_id
FROM users u
UNION ALL
SELECT c.id, c.birthdate, c.country_code, c.web_user_agent, c.changed_at,
       (SELECT n.changed_at FROM ch n WHERE n.id = c.id AND n.change_id > c.change_id
        ORDER BY n.change_id LIMIT 1), c.change_id
FROM ch c WHERE c.op <> 'd'
"""

ENRICH_EVENTS_AS_OF_SQL = RECORDS_CTE + MATCHED_CTE + f"""
, ch AS (SELECT DISTINCT * FROM user_changes),
pick AS (
    SELECT k.*, (SELECT max(c.change_id) FROM ch c WHERE c.id = k.uid AND c.changed_at <= k.ts) AS cid
    FROM keyed k WHERE k.uid IS NOT NULL
)
SELECT p."partition", p."offset", p.user_id, c.birthdate, c.country_code, c.web_user_agent,
       p.event_name, p.page, '{REDACTED}' AS order_email
FROM pick p JOIN ch c ON c.change_id = p.cid WHERE c.op <> 'd'
UNION ALL
SELECT p."partition", p."offset", p.user_id, u.birthdate, u.country_code, u.web_user_agent,
       p.event_name, p.page, '{REDACTED}'
FROM pick p JOIN users u ON u.id = p.uid WHERE p.cid IS NULL
"""

RECOVER_DROPPED_ENRICHMENTS_SQL = "WITH as_of_rows AS (" + ENRICH_EVENTS_AS_OF_SQL + "), kept AS (" + \
    events.ENRICH_EVENTS_SQL + """)
SELECT * FROM as_of_rows a WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k."partition" = a."partition"
                                       AND k."offset" = a."offset")
"""
