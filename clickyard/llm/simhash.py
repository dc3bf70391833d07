"""Near-duplicate documents by SimHash, with pigeonring filtering.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and linked documents form groups.

Finding the links takes three steps, each linear in the number of distinct
fingerprints (copies share one fingerprint, so a large group of copies is a
single entry):

1. *Pigeonring.*  Cut the 64 bits into 16 segments on a ring.  If two
   fingerprints differ in at most ``d`` bits, then from some segment on, every
   chain of ``l`` consecutive segments differs in at most ``l * d / 16`` bits.
   The first segments of that chain are therefore equal, and the following
   ones hold at most one difference, so that one half of them is equal too.
   Only fingerprints that share such a chain with another one go on.
2. *Hamming check.*  Two fingerprints differ in at most two bits exactly if
   one bit flip (or none) turns each into a common value.  A value has at most
   65 such fingerprints around it, so no group can grow large.
3. *Groups* are the connected components of the links.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.text import prepare, settle, spaced_words, texts
from clickyard.operators.graph import components

SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
SHINGLES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = spaced_words(text)
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(42)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text as a signed long.

    Shingles are ``shingle_words`` lower-cased words joined by spaces, counted
    as often as they occur, and hashed with XXH64 (seed 42).  A shorter text is
    one shingle; a null text or one without words has fingerprint zero.
    """
    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts(column)], pa.int64())
    return simhash(text)


def chain_masks(max_distance: int) -> list[int]:
    """Bits that a chain from segment 0 must share, one mask for each half of its second part."""
    if max_distance == 0:
        return [(1 << 64) - 1]
    equal = -(-SEGMENTS // max_distance) - 1
    one_off = min(SEGMENTS, -(-2 * SEGMENTS // max_distance) - 1)
    middle = (equal + one_off) // 2

    def bits(first: int, last: int) -> int:
        return (1 << last * SEGMENT_BITS) - (1 << first * SEGMENT_BITS)
    return [bits(0, equal) | bits(equal, middle), bits(0, equal) | bits(middle, one_off)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _shares_chain(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Fingerprints that share a chain with another fingerprint."""
    keys = []
    for turn in range(SEGMENTS):
        left = turn * SEGMENT_BITS
        ring = F.col("fingerprint") if not left else (
            F.shiftrightunsigned("fingerprint", left).bitwiseOR(F.shiftleft("fingerprint", 64 - left)))
        for half, mask in enumerate(chain_masks(max_distance)):
            keys.append(F.struct(F.lit(2 * turn + half).alias("chain"),
                                 ring.bitwiseAND(F.lit(_signed(mask))).alias("shared")))
    chains = distinct.select("fingerprint", "first_id", F.explode(F.array(*keys)).alias("k")).select(
        "fingerprint", "first_id", "k.chain", "k.shared")
    met = chains.groupBy("chain", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return chains.join(met, ["chain", "shared"], "left_semi").select("fingerprint", "first_id").distinct()


def link_groups(fingerprints: DataFrame, id_col: str = "doc_id", max_distance: int = 2) -> DataFrame:
    """Add ``component_id``, the smallest id reachable over links, to rows of (id, fingerprint).

    Repeated ids and repeated fingerprints are allowed.  Rows with a null id
    get the group of the other rows with their fingerprint, or null.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2: farther fingerprints have no single common neighbour")
    rows = settle(fingerprints)
    distinct = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    if max_distance:
        near = _shares_chain(distinct.where("first_id IS NOT NULL"), max_distance)
        flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(64)])
        around = (near.select("fingerprint", "first_id", F.explode(flips).alias("flip"))
                  .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
                  .agg(F.collect_list("first_id").alias("members"),
                       F.max(F.when(F.col("flip") == 0, F.col("first_id"))).alias("itself"))
                  .where(F.size("members") > 1))
        hub = F.array_min("members") if max_distance == 2 else F.col("itself")
        links = around.select(F.explode("members").alias("node"), hub.alias("via")).where("via IS NOT NULL")
        groups = components(links).select(F.col("node").alias("first_id"), "component")
        distinct = distinct.join(groups, "first_id", "left")
    else:
        distinct = distinct.withColumn("component", F.col("first_id"))
    return rows.join(distinct.select("fingerprint", F.coalesce("component", "first_id").alias("component_id")),
                     "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every document."""
    prints = prepare(docs).select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    return link_groups(prints, id_col, max_distance)


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Of several rows with that id one stays.  Rows without an id can't be told
    apart and stay as they are.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    single = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return single.unionByName(docs.where(F.col(id_col).isNull()))
