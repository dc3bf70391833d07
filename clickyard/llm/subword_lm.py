"""Likelihood of texts under a unigram model of subwords and words.

A text is a run of lower-cased words and an end.  The probability of a word is
taken over every way to put it together, not only the best one: from the pieces
of an existing tokenizer's vocabulary, scored by how often the tokenizer uses
them in the training texts, or as one arc, the word itself, if it was seen
there.  A new word is expected as often as training tokens were new ones.  The
recursion runs once for each distinct word of the corpus, in log space.

The scores of the most frequent words, at most ``table_words``, go to the tasks
as a table; all rarer words are joined with theirs.  As they are rare, no word
gathers many rows in that join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.bpe import load_tokenizer, pieces
from clickyard.llm.lattice import Lattice
from clickyard.llm.text import flat_words, least_count, prepare, runs_of_rows, settle

BYTES_AT_ONCE = 1 << 21
SPACES = b" \t\n\r\x0b\x0c"


def _parts(texts: pa.Array):
    """Runs of texts that are small enough to be handled at once."""
    return runs_of_rows(pc.binary_length(texts).fill_null(0).to_pylist(), BYTES_AT_ONCE)


def word_counts(docs: DataFrame, text_col: str, trains: Column) -> DataFrame:
    """(word, n, seen): how often each word occurs in the training texts and in all."""
    def count(batches):
        for batch in (b.slice(first, end - first) for b in batches for first, end in _parts(b.column(0))):
            words, sizes = flat_words(batch.column(0))
            training = pa.array(np.repeat(np.asarray(batch.column(1).fill_null(False)), sizes))
            for own, is_training in ((training, 1), (pc.invert(training), 0)):
                found = words.filter(own).value_counts()
                n = found.field("counts")
                yield pa.RecordBatch.from_arrays(
                    [found.field("values"), pc.multiply(n, is_training), n], names=["word", "n", "seen"])
    return (docs.select(F.col(text_col), trains).mapInArrow(count, "word binary, n long, seen long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))


def piece_scores(words: DataFrame, ends: int, tokenizer_json: str) -> tuple[dict[bytes, float], float]:
    """log10 probabilities of the vocabulary's pieces that can be in a word, and of the end."""
    def use(batches):
        tokenizer, total = load_tokenizer(tokenizer_json), np.zeros(0)
        for batch in batches:
            texts = [" " + w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
            ids = np.fromiter((i for e in encoded for i in e.ids), np.int64)
            weights = np.repeat(np.asarray(batch.column(1)), [len(e.ids) for e in encoded])
            found = np.bincount(ids, weights, minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])
    rows = words.where("n > 0").select("word", "n").mapInArrow(use, "id long, n double").groupBy("id").agg(F.sum("n"))
    used = {i: n for i, n in rows.collect()}
    counts = {piece: used.get(i, 0) + 0.5 for i, piece in enumerate(pieces(tokenizer_json).to_pylist())
              if piece and piece[0] not in SPACES[1:] and not any(b in SPACES for b in piece[1:])}
    total = np.log10(sum(counts.values()) + ends + 0.5)
    return {p: float(np.log10(n) - total) for p, n in counts.items()}, float(np.log10(ends + 0.5) - total)


def log_likelihood(docs: DataFrame, trains: Column, tokenizer_json: str, text_col: str = "text",
                   table_words: int = 200_000) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every text.

    ``trains`` marks the training texts.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of a plain word count model with
    0.5 added to each count, as a yardstick.  Tokens are the words and the end;
    known ones occur in the training texts.  A null or empty text is just an end.
    """
    prepare(docs)
    spark = docs.sparkSession
    words = settle(word_counts(docs, text_col, trains))
    ends = docs.where(trains).count()
    n, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n, distinct = n + ends, distinct + (ends > 0)
    own_pieces, end_piece = piece_scores(words, ends, tokenizer_json)
    share = n / (n + distinct) if n else 0.0
    model = spark.sparkContext.broadcast(own_pieces)

    def scores(count: np.ndarray, log10_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = np.log10((count + 0.5) / (n + 0.5 * (distinct + 1)))
        with np.errstate(divide="ignore"):
            whole = np.log(share * count / max(n, 1))
        return base, np.logaddexp(whole, np.log1p(-share) + log10_pieces * np.log(10)) / np.log(10)

    def score_words(batches):
        lattice = Lattice(model.value)
        for batch in batches:
            log10_pieces = lattice.log10([b" " + w for w in batch.column(0).to_pylist()])
            base, score = scores(np.asarray(batch.column(1)), log10_pieces)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(score)],
                                             names=["word", "n", "seen", "base", "score"])
    scored = settle(words.mapInArrow(score_words, "word binary, n long, seen long, base double, score double"))
    table = scored.where(F.col("seen") >= least_count(scored, "seen", table_words)).drop("seen").toArrow()
    shared = spark.sparkContext.broadcast(table.combine_chunks())
    end_base, end_score = (float(x[0]) for x in scores(np.array([ends]), np.array([end_piece])))

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base:double,score:double,rare:array<binary>>")
    def add_up(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([add_part(column[first:end]) for first, end in _parts(column)])

    def add_part(column: pa.Array) -> pa.Array:
        table, (found, sizes) = shared.value, flat_words(column)
        known = table["word"].combine_chunks() if table.num_rows else pa.array([], pa.binary())
        place = pc.index_in(found, value_set=known)
        at = np.asarray(place.fill_null(len(known)))
        starts = np.concatenate([[0], np.cumsum(sizes)])

        def sums(values: np.ndarray) -> np.ndarray:
            """Per text, over its words; each text is added up on its own, to lose no digits."""
            taken = np.append(values, 0)[at]
            return np.array([taken[a:b].sum() for a, b in zip(starts[:-1], starts[1:])], dtype=values.dtype)
        is_rare = np.asarray(pc.is_null(place))
        rare_ends = np.concatenate([[0], np.cumsum(is_rare)])[starts].astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(rare_ends), found.filter(pa.array(is_rare)))
        return pa.StructArray.from_arrays(
            [pa.array(sizes + 1), pa.array(sums((np.asarray(table["n"]) > 0).astype(np.int64))),
             pa.array(sums(np.asarray(table["base"]))), pa.array(sums(np.asarray(table["score"]))), rare],
            names=["n_tokens", "n_known", "base", "score", "rare"])

    rows = settle(docs.withColumn("__row", F.monotonically_increasing_id())
                  .withColumn("__own", add_up(F.col(text_col))).drop(text_col))
    rare = (rows.select("__row", F.explode("__own.rare").alias("word")).join(scored, "word").groupBy("__row")
            .agg(F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("__known"), F.sum("base").alias("__base"),
                 F.sum("score").alias("__score")))
    zero = F.lit(0)
    return (rows.join(rare, "__row", "left")
            .withColumns({"n_tokens": F.col("__own.n_tokens"),
                          "n_known": F.col("__own.n_known") + F.coalesce("__known", zero) + int(ends > 0),
                          "train_tokens": F.lit(n).cast("long"),
                          "base_score": F.col("__own.base") + F.coalesce("__base", zero) + end_base,
                          "score": F.col("__own.score") + F.coalesce("__score", zero) + end_score})
            .drop("__row", "__own", "__known", "__base", "__score"))
