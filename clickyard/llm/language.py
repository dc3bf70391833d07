"""Language of a text, by how its n-grams rank.

A language's profile lists its most frequent n-grams of one to three letters,
word ends included, most frequent first.  A text gets such a list of its own and
the language whose profile is nearest to it: the distance adds up, over the
text's n-grams, how many places each is away from its place in the profile
(*out-of-place* distance).  An n-gram that the profile lacks counts as the
profile's full length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyard.llm.text import prepare, texts

UNDETERMINED = "und"
#: Stands for everything between words; no letter has this code.
EDGE = 1
CODE_BITS = 21
CODES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Profiles:
    """N-grams of all languages in ascending order, each with its language's number and its rank there."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    length: int


@cache
def _letters() -> np.ndarray:
    """Each character's code in lower case; ``EDGE`` for all but letters and the marks that belong to them."""
    codes = np.full(0x110000, EDGE, np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] in "LM":
            lower = chr(code).lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text in ascending order, and how often each occurs.

    An n-gram is its letters' codes in one number.  Long texts are counted in
    pieces, so that memory follows the number of distinct n-grams.
    """
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[EDGE], _letters()[codes], [EDGE]])
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(codes), CODES_AT_ONCE):
        part = codes[start:start + CODES_AT_ONCE + 2].astype(np.int64)
        inside = part != EDGE
        pairs = part[:-1] << CODE_BITS | part[1:]
        found = np.concatenate([part[:CODES_AT_ONCE][inside[:CODES_AT_ONCE]],
                                pairs[:CODES_AT_ONCE][(inside[:-1] | inside[1:])[:CODES_AT_ONCE]],
                                (pairs[:-1] << CODE_BITS | part[2:])[inside[1:-1]]])
        new, n = np.unique(found, return_counts=True)
        grams, counts = (new, n) if not len(grams) else _added(np.concatenate([grams, new]), np.concatenate([counts, n]))
    return grams, counts


def _added(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of repeated n-grams added up."""
    distinct, place = np.unique(grams, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, counts)
    return distinct, total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for name, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            parts.setdefault(name, []).append(gram_counts(text))
        for name, counted in parts.items():
            grams, counts = _added(*(np.concatenate(c) for c in zip(*counted)))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             ["language", "gram", "n"])


def learn_profiles(docs: DataFrame, language_col: str = "lang", text_col: str = "text", length: int = 300,
                   most_languages: int = 1000) -> Profiles:
    """Profiles of all languages that ``docs`` are labelled with, counted over whole texts.

    Rows without a language or a text teach nothing; repeated rows count each
    time.  Equally frequent n-grams rank by their letters' codes.  The profiles
    are small enough for every worker: ``length`` n-grams for each of
    ``most_languages`` languages at most, beyond which this raises ``ValueError``.
    """
    known = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).dropna()
    counts = (prepare(known).mapInArrow(_counted, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    rows = (counts.withColumn("place", place).where(F.col("place") <= length)
            .select("language", "gram", "place").limit(length * most_languages + 1).collect())
    if len(rows) > length * most_languages:
        raise ValueError(f"{language_col} holds more than {most_languages} languages")
    languages = sorted({r.language for r in rows})
    number = {name: i for i, name in enumerate(languages)}
    table = np.array(sorted((r.gram, number[r.language], r.place - 1) for r in rows), np.int64).reshape(-1, 3)
    return Profiles(languages, *table.T.copy(), length)


def _nearest(text: bytes, profiles: Profiles) -> tuple[str, float]:
    grams, counts = gram_counts(text)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top = grams[np.lexsort((grams, -counts))[:profiles.length]]
    first, last = (np.searchsorted(profiles.grams, top, side) for side in ("left", "right"))
    listed = last - first
    # Every entry of the profiles for one of the text's n-grams, with that n-gram's rank in the text.
    entries = np.repeat(first - np.cumsum(listed) + listed, listed) + np.arange(listed.sum())
    places_off = np.abs(profiles.ranks[entries] - np.repeat(np.arange(len(top)), listed))
    nearness = np.bincount(profiles.owners[entries], profiles.length - places_off, len(profiles.languages))
    best = int(nearness.argmax())
    return profiles.languages[best], float(nearness[best] / (profiles.length * len(top)))


def language(text: Column, profiles: Profiles) -> Column:
    """The nearest language of a text and how near it is, from 0 to 1: (lang, score).

    The whole text counts.  Null texts and texts without a letter are ``und``
    with score 0, as is every text if no language was learned.  Equally near
    languages go by name.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def nearest(column: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score"), _nearest(t, profiles))) for t in texts(column)], kind)
    return nearest(text)
