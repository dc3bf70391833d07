"""Balanced shards by vector bin packing.

Rows with equal texts form a group.  A group has three sizes: bytes, tokens and
rows.  Groups are placed one after the other, the largest first, each in the
shard where the dot product of its sizes with the shard's remaining capacity is
highest.  Bytes weigh most in it, so that shards stay even in bytes where copies
of short texts make it impossible to be even in everything.

No single task packs everything.  The few groups that fill over a quarter of a
shard are placed first.  The others are dealt into buckets, and each bucket fills
the shards in proportion to the capacity left.  Equal texts share a shard, unless
they fill more than one; then they are split by row id into small parts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.llm.text import prepare, settle

SIZES = ["bytes", "tokens", "rows"]
WEIGHTS = np.array([16.0, 1.0, 1.0])


def place(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """The shard of each size vector; ``capacity`` has a row for each shard and is used up."""
    found = np.empty(len(sizes), dtype=np.int32)
    for i in np.lexsort((np.arange(len(sizes)), -sizes.sum(axis=1))):
        fit = np.maximum(capacity, 0) @ (WEIGHTS * sizes[i])
        best = int(np.argmax(fit if fit.any() else capacity @ (WEIGHTS * sizes[i])))
        capacity[best] -= sizes[i]
        found[i] = best
    return found


def pack(units: DataFrame, shards: int, bucket_units: int = 20_000, capacity: np.ndarray | None = None) -> DataFrame:
    """(unit, shard) for rows of (unit, bytes, tokens, rows), with sizes as shares of the total."""
    left = np.ones((shards, len(SIZES))) if capacity is None else np.maximum(capacity, 0) + 1e-12

    def pack_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit", ignore_index=True)
        sizes = rows[SIZES].to_numpy(np.float64)
        return pd.DataFrame({"unit": rows["unit"], "shard": place(sizes, left / left.sum(axis=0) * sizes.sum(axis=0))})

    units = settle(units)
    buckets = max(1, -(-units.count() // bucket_units))
    return (units.withColumn("bucket", F.pmod(F.xxhash64("unit"), F.lit(buckets)))
            .groupBy("bucket").applyInPandas(pack_bucket, "unit long, shard int"))


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): every row's shard and its place there, without gaps from 0.

    ``size`` is the text's UTF-8 bytes plus one, tokens are its words between
    white space.  Null texts are empty, and one group.  Rows are taken as they
    come, so repeated ids get a place each.
    """
    prepare(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = settle(docs.select(
        F.col(id_col), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"\S+")).alias("tokens"), F.xxhash64(text).alias("text_hash")))
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    total = [float(t or 1) for t in total]
    shares = [(F.sum("size") / total[0]).alias("bytes"), (F.sum("tokens") / total[1]).alias("tokens"),
              (F.count(F.lit(1)) / total[2]).alias("rows")]
    group = ["text_hash", "text_crc32", "size"]
    # Each size sums to one, so at most 12 * shards groups can exceed a quarter of a shard in one of them.
    large = rows.groupBy(*group).agg(*shares).where(F.greatest(*SIZES) * 4 * shards > 1).orderBy(*group).collect()
    whole = [r for r in large if max(r[s] for s in SIZES) * shards <= 1]
    capacity = np.full((shards, len(SIZES)), 1 / shards)
    fixed = place(np.array([[r[s] for s in SIZES] for r in whole], np.float64).reshape(-1, len(SIZES)), capacity).tolist()
    known = [(*(r[c] for c in group), shard, None) for r, shard in zip(whole, fixed)]
    known += [(*(r[c] for c in group), None, math.ceil(max(r[s] for s in SIZES) * 100 * shards)) for r in large if r not in whole]
    table = docs.sparkSession.createDataFrame(known, "text_hash long, text_crc32 long, size long, fixed int, parts int")
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64(F.col(id_col), F.lit("part")), F.col("parts")))
    rows = rows.join(F.broadcast(table), group, "left").withColumn(
        "unit", F.xxhash64(*group, F.coalesce(part, F.lit(0)))).select(id_col, "size", "text_crc32", "tokens", "unit", "fixed")
    small = rows.where("fixed IS NULL")
    packed = small.join(pack(small.groupBy("unit").agg(*shares), shards, capacity=capacity), "unit")
    placed = packed.unionByName(rows.where("fixed IS NOT NULL").withColumn("shard", F.col("fixed")))
    return number(placed.select(id_col, "size", "text_crc32", "shard"), id_col, total[2])


def number(rows: DataFrame, id_col: str, total: float, block_rows: int = 100_000) -> DataFrame:
    """Add ``slot``, counting the rows of each shard from 0, in blocks of about ``block_rows``."""
    rows = settle(rows.withColumn("block", F.pmod(F.xxhash64(id_col), F.lit(int(total // block_rows) + 16))))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "block").orderBy(id_col, "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within)).join(starts, ["shard", "block"])
            .withColumn("slot", (F.col("start") + F.col("nth") - 1).cast("long")).drop("block", "nth", "start"))
