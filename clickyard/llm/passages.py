"""Passages that occur more than once in a corpus, by a sparse suffix array.

A suffix starts at a word and runs on to the right.  Only suffixes at places
chosen by content are kept: of every ``spread`` consecutive places the one whose
next words have the smallest hash.  A passage of ``min_words`` words has such a
place among its first ``spread``, the same one wherever the passage stands, so
at least ``min_words - spread + 1`` of its words follow there.

1. The kept suffixes, written as the hash of those words, are sorted over the
   whole corpus and compared with their neighbours.  A suffix that equals a
   neighbour may lie in a repeated passage.
2. From such a suffix the match is extended to the left and right: all passages
   of ``min_words`` words around it are looked up in the corpus.
3. Overlapping repeated passages of a document are put together.  Of equal
   passages the one with the smallest id and place is the first, all others are
   copies.

Passages are never gathered by their text: each distinct one is reduced to its
first place and whether it has another.  So a passage that many documents share
stays a single row.

The result is exact but for 64-bit hash collisions: a word is reported if and
only if it lies in a passage of ``min_words`` words that occurs at least twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.text import prepare, settle, spaced_words, texts

SEED_WORDS = 8
BASE = 0x9E3779B97F4A7C15


class Rolling:
    """Hashes of runs of a text's words."""

    def __init__(self, text: bytes):
        words = spaced_words(text)
        self.size = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.size)
        powers = np.cumprod(np.full(self.size + 1, BASE, np.uint64), dtype=np.uint64)
        self.down = np.cumprod(np.full(self.size + 1, pow(BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each place that has so many."""
        if self.size < length:
            return np.zeros(0, np.uint64)
        h = (self.sums[length:] - self.sums[:-length]) * self.down[:self.size - length + 1]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def chosen_places(rolling: Rolling, spread: int) -> np.ndarray:
    """The places whose next words have the smallest hash among ``spread`` consecutive ones."""
    hashes = rolling.runs(SEED_WORDS)
    if len(hashes) < spread:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, spread)
    return np.unique(np.concatenate([windows[i:i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(windows)))
                                     for i in range(0, len(windows), 65536)]))


def _lists(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Hashes and their places for each text."""
    ends = pa.array(np.cumsum([0, *(len(places) for _, places in rows)]).astype(np.int32))
    hashes = np.concatenate([np.zeros(0, np.int64), *(h.view(np.int64) for h, _ in rows)])
    places = np.concatenate([np.zeros(0, np.int32), *(p.astype(np.int32) for _, p in rows)])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(c)) for c in (hashes, places)],
                                      names=["hash", "place"])


HASHES = "struct<hash:array<long>,place:array<int>>"


def suffixes(docs: DataFrame, min_words: int, spread: int) -> DataFrame:
    """(id, found): the chosen suffixes of each text and their places."""
    @F.arrow_udf(HASHES)
    def choose(column: pa.Array) -> pa.Array:
        out = []
        for text in texts(column):
            rolling = Rolling(text)
            runs = rolling.runs(min_words - spread + 1)
            places = chosen_places(rolling, spread)
            places = places[places < len(runs)]
            out.append((runs[places], places))
        return _lists(out)
    return docs.select("id", choose("text").alias("found"))


def one_by_one(found: DataFrame) -> DataFrame:
    """(hash, id, place) for rows of (id, found)."""
    return (found.select("id", F.explode(F.arrays_zip("found.hash", "found.place")).alias("f"))
            .select("f.hash", "id", "f.place"))


def equal_neighbours(batches):
    """Of sorted suffixes, those that equal the one before or after.

    The first and last of a task's rows are kept too, since their other neighbour
    is with another task; the lookup that follows settles them.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        keys = np.asarray(table["hash"].combine_chunks())
        same = keys[1:] == keys[:-1]
        found = np.concatenate([[held is None], same]) | np.concatenate([same, [False]])
        if held is not None and held_was_equal:
            found[0] = True
        held, held_was_equal = table.slice(len(keys) - 1), bool(found[-1])
        yield from table.slice(0, len(keys) - 1).filter(pa.array(found[:-1])).select(["id", "place"]).to_batches()
    if held is not None:
        yield from held.select(["id", "place"]).to_batches()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      spread: int = 30) -> DataFrame:
    """(id, first_word, last_word, copied_words) for every longest run of repeated passages in a document.

    ``last_word`` is exclusive.  ``copied_words`` counts the run's words in passages
    that occur before, at a smaller id or place: those to drop if one copy is to
    stay.  Words are lower-cased and lie between white space.  Only documents with
    repeats are returned.  Rows without an id are left out; rows that share an id
    are read as copies of each other.
    """
    if min_words < spread + SEED_WORDS - 1:
        raise ValueError(f"min_words must be at least {spread + SEED_WORDS - 1} for places {spread} words apart")
    docs = prepare(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    kind = docs.schema["id"].dataType.simpleString()
    ordered = one_by_one(settle(suffixes(docs, min_words, spread)))
    ordered = ordered.repartitionByRange("hash", "id", "place").sortWithinPartitions("hash", "id", "place")
    maybe = ordered.mapInArrow(equal_neighbours, f"id {kind}, place int").groupBy("id").agg(
        F.collect_set("place").alias("places"))

    @F.arrow_udf(HASHES)
    def around(column: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, near in zip(texts(column), places):
            runs = Rolling(text).runs(min_words)
            wanted = np.zeros(len(runs) + 1, np.int64)
            for place in near.as_py():
                if (first := max(0, place - spread + 1)) < len(runs):
                    wanted[first] += 1
                    wanted[min(place + 1, len(runs))] -= 1
            at = np.flatnonzero(np.cumsum(wanted)[:-1])
            out.append((runs[at], at))
        return _lists(out)

    found = settle(docs.join(maybe, "id").select("id", around("text", "places").alias("found")))
    firsts = (one_by_one(found).groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "place")).alias("first"))
              .groupBy("first.id").agg(F.collect_list(F.when(F.col("n") == 1, F.col("first.place"))).alias("single"),
                                       F.collect_list(F.when(F.col("n") > 1, F.col("first.place"))).alias("first")))
    none = F.array().cast("array<int>")
    runs = _runs(min_words)(F.col("found.place"), F.coalesce("single", none), F.coalesce("first", none))
    return (found.join(firsts, "id", "left").select("id", F.explode(runs).alias("r")).select("id", "r.*")
            .withColumnRenamed("id", id_col).distinct())


def _runs(min_words: int):
    """Put the repeated passages of a document, those not ``single``, together."""
    names = ["first_word", "last_word", "copied_words"]

    def covered(places: np.ndarray, begin: int, end: int) -> int:
        places = places[(places >= begin) & (places < end)]
        return int(np.minimum(np.diff(np.append(places, 1 << 40)), min_words).sum())

    @F.arrow_udf(f"array<struct<{','.join(n + ':int' for n in names)}>>")
    def runs(places: pa.Array, single: pa.Array, first: pa.Array) -> pa.Array:
        out = []
        for own in zip(places, single, first):
            every, alone, begun = (np.unique(np.asarray(x.values)) for x in own)
            repeated = np.setdiff1d(every, alone, assume_unique=True)
            copies = np.setdiff1d(repeated, begun, assume_unique=True)
            cuts = np.flatnonzero(np.diff(repeated) > min_words) + 1
            out.append([(int(r[0]), int(r[-1]) + min_words, covered(copies, r[0], r[-1] + 1))
                        for r in np.split(repeated, cuts) if len(r)])
        rows = [[dict(zip(names, r)) for r in run] for run in out]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in names])))
    return runs
