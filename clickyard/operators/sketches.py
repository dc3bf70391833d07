"""Estimates from mergeable sketches.

Distinct users come from HyperLogLog++ (``approx_count_distinct``) and
quantiles from Spark's quantile summaries (``percentile_approx``); both are
combined map-side, so a day's whole volume never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.keys import is_present
from clickyard.functions.timecols import utc_date


def daily_distinct_users(records: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day with records: an estimate of distinct present user ids."""
    return records.withColumn("day", utc_date("ts")).groupBy("day").agg(
        F.approx_count_distinct(F.when(is_present("user_id"), F.col("user_id")), relative_error)
        .cast("double").alias("active_users"))


def daily_quantiles(rows: DataFrame, value: str, probabilities=(0.5, 0.9, 0.99),
                    names=("q50", "q90", "q99"), accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: approximate quantiles of ``value`` (rank error about 1 / accuracy)."""
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    out = rows.withColumn("day", utc_date("ts")).groupBy("day").agg(qs.alias("_q"))
    return out.select("day", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(cart: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Items with at least ``min_share`` of all cart additions, with their counts.

    Counts are exact (a map-side combined aggregate), which is within any
    relative error; the share threshold uses a scalar total.
    """
    total = cart.select(F.count(F.lit(1))).scalar()
    counts = cart.groupBy("item_url").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * min_share).select(
        "item_url", F.col("_n").cast("double").alias("approx_adds"))
