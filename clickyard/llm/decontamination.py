"""Benchmark passages in documents, by a prefix-filtered set join.

Every window of ``window_words`` consecutive words of a benchmark item is a
set of words to be found whole in a document.  A document can only contain the
window if it has the window's rarest word, so windows are filed under that one
word (the necessary prefix), ordered by how many documents hold it.  Where a
document has the word, its place fixes where the window would begin; if it fits
between the document's first and last word, the words themselves are compared.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased.  An item of fewer words than a window is one window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.text import LOWER, prepare, settle, texts

#: As LOWER, with everything that is not part of a word made a space.
WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in LOWER)


def words(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window_words: int = 10) -> DataFrame:
    """(window, item_ids) for every distinct window; items without an id have windows, but add no id."""
    @F.arrow_udf("array<binary>")
    def windows(column: pa.Array) -> pa.Array:
        out = []
        for text in texts(column):
            w = words(text)
            out.append([b" ".join(w[i:i + window_words]) for i in range(max(1, len(w) - window_words + 1))] if w else [])
        return pa.array(out, pa.list_(pa.binary()))
    return (items.select(F.col(id_col).cast("string").alias("item_id"), F.explode(windows(text_col)).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def _document_counts(docs: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of a bounded vocabulary occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                found.update(shared.value.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["word", "n"])
    rows = docs.select(F.col(text_col)).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in rows.collect()}


def _find(hits: Column, text: Column, shared) -> Column:
    """Add this block's hits to those of earlier blocks: begins, ends and item ids."""
    kind = "struct<n_words:int,spans:array<struct<first:int,last:int>>,item_ids:array<string>>"

    @F.arrow_udf(kind)
    def find(before: pa.Array, column: pa.Array) -> pa.Array:
        prefixes, out = shared.value, []
        for old, text in zip(before, texts(column)):
            w = words(text)
            spans, ids = set(), set()
            if not prefixes.keys().isdisjoint(w):
                for place, word in enumerate(w):
                    for offset, length, window, item_ids in prefixes.get(word, ()):
                        first = place - offset
                        if first >= 0 and first + length <= len(w) and b" ".join(w[first:first + length]) == window:
                            spans.add((first, first + length))
                            ids.update(item_ids)
            if old.is_valid and (old := old.as_py()):
                spans.update((s["first"], s["last"]) for s in old["spans"])
                ids.update(old["item_ids"])
            out.append({"n_words": len(w), "spans": [{"first": a, "last": b} for a, b in sorted(spans)],
                        "item_ids": sorted(ids)})
        return pa.array(out, pa.struct([("n_words", pa.int32()), (
            "spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            ("item_ids", pa.list_(pa.string()))]))
    return find(hits, text)


def benchmark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", window_words: int = 10, block_windows: int = 200_000) -> DataFrame:
    """Add ``hits`` to every document: its word count, the hit spans of words and the items found.

    Windows are sent to the tasks in blocks of about ``block_windows``; a larger
    benchmark takes more passes over the documents.  Null texts have no words.
    """
    prepare(docs)
    windows = settle(item_windows(items, item_id_col, item_text_col, window_words))
    blocks = -(-windows.count() // block_windows) or 1
    docs = docs.withColumn("hits", F.lit(None).cast(
        "struct<n_words:int,spans:array<struct<first:int,last:int>>,item_ids:array<string>>"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        split = [(bytes(r.window).split(b" "), bytes(r.window), r.item_ids) for r in part]
        rarity = _document_counts(docs, text_col, frozenset(chain.from_iterable(w for w, _, _ in split)))
        prefixes = defaultdict(list)
        for w, window, item_ids in split:
            rarest = min(w, key=lambda word: (rarity.get(word, 0), word))
            if rarest in rarity:  # else no document has all words of this window
                prefixes[rarest].append((w.index(rarest), len(w), window, item_ids))
        shared = docs.sparkSession.sparkContext.broadcast(dict(prefixes))
        docs = docs.withColumn("hits", _find(F.col("hits"), F.col(text_col), shared))
        if block < blocks - 1:
            docs = settle(docs)
    return docs


def hit_words(spans: Column) -> Column:
    """How many words lie in at least one of the spans, which are sorted by their first word."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.last - F.greatest(s.first, a.reached))).alias("n"),
        F.greatest(a.reached, s.last).alias("reached")), lambda a: a.n.cast("long"))
