"""Byte-level BPE over a table of distinct words.

Byte-level BPE never merges across the words its pattern splits a text into,
so a word has the same token ids wherever it stands.  Spark splits the texts
and counts the distinct words, each word of that table is encoded once, and
every text takes its ids from the table, word by word in their order.

Words are shared out as a table of at most ``table_words`` rows, the most
frequent ones.  Rarer words occur a few times each; they are encoded once for
each batch of texts that holds them, which is less work than moving every
occurrence to a join and back.  Ids are turned back into text by looking up the
piece of each id.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickyard.llm.text import least_count, prepare, runs_of_rows, settle

BYTES_AT_ONCE = 1 << 22
#: Unicode white space, as character ranges of a Java pattern.
WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: How byte-level BPE splits text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def read_tokenizer(spark, path: str) -> str:
    """The tokenizer file's text; local paths are read by the driver, others by Spark."""
    if "://" in path:
        return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread, as a task has one core; a worker builds it once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return pa.array([e.ids for e in encoded], pa.list_(pa.uint32()))


def whole_texts(text: Column, tokenizer_json: str) -> Column:
    """True for texts that the word pattern may not split as the tokenizer does.

    These hold a special token's own text, characters newer than the Java
    runtime's Unicode tables, or the null character, which marks the words' ends.
    """
    special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
    odd = text.rlike(r"[\p{Cn}\x00]")
    for content in special:
        odd = odd | F.contains(text, F.lit(content))
    return odd


def word_table(docs: DataFrame, text_col: str, tokenizer_json: str, table_words: int = 200_000) -> pa.Table:
    """(word, ids) for the most frequent words, at most ``table_words``."""
    words = settle(docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    least = least_count(words, "n", table_words)

    def encode(batches):
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _ids(tokenizer, batch.column(0).to_pylist()).cast(pa.list_(pa.int32()))],
                names=["word", "ids"])
    return words.where(F.col("n") >= least).select("word").mapInArrow(encode, "word string, ids array<int>").toArrow()


def _words(marked: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of texts in which each is followed by a null character, and how many each text has."""
    column = pa.concat_arrays([marked.fill_null(""), pa.array([""])])
    ends = np.frombuffer(column.buffers()[1], np.int32)[:len(marked) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[:ends[-1]]
    stops = np.flatnonzero(data == 0)
    offsets = np.append(0, stops - np.arange(len(stops))).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != 0])])
    return words, np.diff(np.searchsorted(stops, ends))


def _join_ids(marked: pa.Array, known: pa.Array, ids: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in order, and where those of each text begin and end."""
    words, counts = _words(marked)
    place = pc.index_in(words, value_set=known)
    missing = words.filter(pc.is_null(place))
    at = np.array(place.fill_null(-1), dtype=np.int64)
    if len(missing):
        rare = missing.unique()
        ids = pa.concat_arrays([ids, _ids(tokenizer, rare.to_pylist())])
        at[at < 0] = np.asarray(pc.index_in(missing, value_set=rare), dtype=np.int64) + len(known)
    taken = ids.take(pa.array(at))
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(taken), dtype=np.int64))])
    return np.asarray(pc.list_flatten(taken)).astype("<u4"), ends[np.concatenate([[0], np.cumsum(counts)])]


def encode(docs: DataFrame, tokenizer_json: str, text_col: str = "text", table_words: int = 200_000) -> DataFrame:
    """Add ``ids``, a text's token ids as little-endian unsigned 32-bit integers; null counts as empty."""
    prepare(docs)
    table = word_table(docs, text_col, tokenizer_json, table_words)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, table["word"].combine_chunks().cast(pa.string()) if table.num_rows else pa.array([], pa.string()),
         table["ids"].combine_chunks().cast(pa.list_(pa.uint32())) if table.num_rows else pa.array([], pa.list_(pa.uint32()))))

    @F.arrow_udf("binary")
    def look_up(words: pa.Array, whole: pa.Array) -> pa.Array:
        tokenizer_text, known, ids = shared.value
        tokenizer = load_tokenizer(tokenizer_text)
        out = [np.array(i.as_py(), dtype="<u4").tobytes() for i in _ids(tokenizer, whole.drop_null().to_pylist())][::-1]
        out = [out.pop() if odd else None for odd in whole.is_valid().to_pylist()]
        for first, end in runs_of_rows(pc.binary_length(words).fill_null(0).to_pylist(), BYTES_AT_ONCE):
            data, bounds = _join_ids(words[first:end], known, ids, tokenizer)
            for row in range(first, end):
                if out[row] is None:
                    out[row] = data[bounds[row - first]:bounds[row - first + 1]].tobytes()
        return pa.array(out, pa.binary())

    text = F.coalesce(F.col(text_col), F.lit(""))
    odd = whole_texts(text, tokenizer_json)
    words = F.when(~odd, F.regexp_replace(text, WORD_PATTERN, "$0\x00"))
    return docs.withColumn("ids", look_up(words, F.when(odd, text)))


def byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: printable ones stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces(tokenizer_json: str) -> pa.Array:
    """The bytes of each id."""
    tokenizer, letters = load_tokenizer(tokenizer_json), byte_letters()
    out = []
    for i in range(tokenizer.get_vocab_size(with_added_tokens=True)):
        piece = tokenizer.id_to_token(i) or ""
        out.append(bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode())
    return pa.array(out, pa.binary())


def decode(ids: Column, tokenizer_json: str, spark) -> Column:
    """The text of little-endian unsigned 32-bit token ids; bytes that aren't UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(pieces(tokenizer_json))

    @F.arrow_udf("string")
    def join_pieces(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            found = shared.value.take(pa.array(np.frombuffer(value.as_py() or b"", dtype="<u4")))
            ends = np.frombuffer(found.buffers()[1], np.int32)[:len(found) + 1]
            out.append(bytes(memoryview(found.buffers()[2])[:ends[-1]]).decode("utf-8", "replace") if len(found) else "")
        return pa.array(out, pa.string())
    return join_pieces(ids)
