"""Gap-based sessions that stay distributed for hot keys.

A session of a key starts at its first row and at every row more than
``gap`` after the previous row.  A window over all rows of one key would
put a hot key in a single task, so rows are cut into sessions inside
(key, time bucket) groups first.  Those per-bucket pieces are few (a handful
per key and bucket), and a second, small pass over them joins a bucket's
first piece to the previous piece of the key when the gap between them is
at most ``gap``.  Per-session figures are sums, minima and maxima, which
combine across pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.timecols import MICROS_PER_SECOND, micros


def gap_sessions(rows: DataFrame, keys, gap_seconds: float, sums=None, maxes=None,
                 order_cols=("partition", "offset"), bucket_seconds: float = 3600,
                 dedupe: bool = True) -> DataFrame:
    """One row per session: keys, session_start, session_end, ``n_rows`` and the requested figures.

    ``rows`` needs the key columns, ``ts`` and ``order_cols``.  ``sums`` and
    ``maxes`` map output names to columns of ``rows`` to add up or maximise.
    With ``dedupe``, rows equal in keys and ``order_cols`` count once; that
    happens inside the same shuffle as the sessions.
    """
    keys = list(keys)
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    gap = int(round(gap_seconds * MICROS_PER_SECOND))
    bucket = int(round(bucket_seconds * MICROS_PER_SECOND))
    t = F.col("_t")
    staged = (rows.select(*keys, "ts", *order_cols, *[F.col(c).alias(f"_s_{n}") for n, c in sums.items()],
                          *[F.col(c).alias(f"_m_{n}") for n, c in maxes.items()], micros("ts").alias("_t"))
              .withColumn("_b", F.floor(t / bucket))
              .repartition(*keys, "_b"))
    if dedupe:
        staged = staged.dropDuplicates([*keys, "_b", *order_cols])
    pieces = (_in_pieces(staged, keys, gap, order_cols)
              .groupBy(*keys, "_b", "_piece")
              .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("n_rows"),
                   *[F.sum(f"_s_{n}").alias(f"_s_{n}") for n in sums],
                   *[F.max(f"_m_{n}").alias(f"_m_{n}") for n in maxes]))

    out = _numbered(pieces, keys, gap).groupBy(*keys, "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("n_rows").alias("n_rows"),
        *[F.sum(f"_s_{n}").cast("bigint").alias(n) for n in sums],
        *[F.max(f"_m_{n}").alias(n) for n in maxes])
    return out.select(*keys, F.timestamp_micros("_first").alias("session_start"),
                      F.timestamp_micros("_last").alias("session_end"), "n_rows",
                      *sums.keys(), *maxes.keys())


def _in_pieces(staged: DataFrame, keys, gap: int, order_cols) -> DataFrame:
    """Number the sessions inside each (key, time bucket)."""
    ordered = Window.partitionBy(*keys, "_b").orderBy("_t", *order_cols)
    prev_t = F.lag("_t").over(ordered)
    starts = F.when(prev_t.isNull() | (F.col("_t") - prev_t > gap), 1).otherwise(0)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return staged.withColumn("_start", starts).withColumn("_piece", F.sum("_start").over(upto)).drop("_start")


def _numbered(pieces: DataFrame, keys, gap: int) -> DataFrame:
    """Number each key's sessions, joining pieces that no gap separates."""
    by_key = Window.partitionBy(*keys).orderBy("_first", "_b", "_piece")
    prev_last = F.lag("_last").over(by_key)
    new_session = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pieces.withColumn("_new", new_session).withColumn("_session", F.sum("_new").over(upto))


def with_sessions(rows: DataFrame, keys, gap_seconds: float, order_cols=("partition", "offset"),
                  bucket_seconds: float = 3600) -> DataFrame:
    """Each distinct row with the ``session_start`` and ``session_end`` of its session; a row without a time has none."""
    keys = list(keys)
    gap, bucket = (int(round(s * MICROS_PER_SECOND)) for s in (gap_seconds, bucket_seconds))
    # The rows are used twice below.  Left to the join, the filter would reach the scan of one use only, and Spark would
    # read and shuffle them for each.
    staged = (rows.withColumn("_b", F.floor(micros("ts") / bucket)).where("_b IS NOT NULL")
              .repartition(*keys, "_b").distinct().withColumn("_t", micros("ts")))
    placed = _in_pieces(staged, keys, gap, order_cols)
    pieces = placed.groupBy(*keys, "_b", "_piece").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    session = Window.partitionBy(*keys, "_session")
    spans = _numbered(pieces, keys, gap).select(
        *keys, "_b", "_piece", F.timestamp_micros(F.min("_first").over(session)).alias("session_start"),
        F.timestamp_micros(F.max("_last").over(session)).alias("session_end"))
    return placed.join(spans, [*keys, "_b", "_piece"]).drop("_t", "_b", "_piece")
