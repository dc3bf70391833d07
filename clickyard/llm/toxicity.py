"""Toxic texts, told by how well zstandard dictionaries compress them.

One pair of dictionaries is trained on whole toxic and on whole ordinary texts,
so that rare words and phrases of ordinary words count too.  A second pair
brings out single words: its ordinary dictionary is trained on ordinary text,
and its toxic one holds the same and, in front, what is trained on the words
that toxic texts use far more often.  Each window of a text is compressed with
all of them; the bytes that a toxic dictionary saves tell how much of its own
the window holds.  A text's score is calibrated on labelled texts that no
dictionary has seen.

The classifier is fitted on a bounded sample of labelled texts and is then
applied to whole texts of any length, in the tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.decontamination import words
from clickyard.llm.text import LOWER, prepare, texts

WINDOW, OVERLAP = 64, 12
ORDINARY_BYTES, LEAST_TOXIC_BYTES, MOST_TEXT_BYTES = 3500, 700, 100_000
STEM = 5


def distinct_texts(rows: list[bytes], common: set[bytes]) -> list[bytes]:
    """Leave out near copies: texts most of whose rare words came up in earlier ones."""
    seen, kept = set(), []
    for text in rows:
        rare = set(words(text)) - common
        if len(rare) < 10 or len(rare & seen) <= 0.4 * len(rare):
            seen |= rare
            kept.append(text)
    return kept


def marked_stems(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Word beginnings in at least 0.8 % of the toxic texts and ten times as frequent there as in ordinary ones."""
    in_ordinary = Counter(s for t in ordinary for s in {w[:STEM] for w in words(t)})
    in_toxic = Counter(s for t in toxic for s in {w[:STEM] for w in words(t)})
    return {s for s, n in in_toxic.items() if n >= max(3, 0.008 * len(toxic))
            and n / len(toxic) > 10 * (in_ordinary[s] + 0.5) / len(ordinary)}


def trained_content(samples: list[bytes], size: int, piece: int = 16) -> bytes:
    """The most useful pieces of the samples, as zstandard picks them; all of them if they are few."""
    try:
        return zstandard.train_dictionary(size + 500, samples, k=piece, d=6).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def vocabulary_bytes(samples: list[bytes]) -> int:
    """The length of all different words of the samples, with a space each."""
    return sum(len(w) + 1 for w in {w for t in samples for w in words(t)})


def text_pieces(samples: list[bytes]) -> list[bytes]:
    return [t.translate(LOWER)[i:i + 400] for t in samples for i in range(0, len(t), 400)][:20_000]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    log = max(15, len(content).bit_length())
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=WINDOW, dict_size=len(content), strategy=zstandard.STRATEGY_BTLAZY2, min_match=5,
        search_log=5, hash_log=log, chain_log=log, write_content_size=False, write_checksum=False,
        write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


Compressors = list[tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]]


@dataclass(frozen=True)
class Classifier:
    """Pairs of an ordinary and a toxic dictionary, and the weights of a text's features."""

    pairs: tuple[tuple[bytes, bytes], ...]
    weights: tuple[float, ...] = ()

    def compressors(self) -> Compressors:
        return [(_compressor(ordinary), _compressor(toxic)) for ordinary, toxic in self.pairs]

    @staticmethod
    def features(text: bytes, compressors: Compressors) -> list[float]:
        """1, the text's length, and for each pair of dictionaries what the toxic one saves.

        That is the largest saving of a window, the three largest, all of 3
        bytes or more, and all savings.
        """
        text = text.translate(LOWER)
        windows = [text[i:i + WINDOW] for i in range(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP)]
        found = [1.0, np.log1p(len(text))]
        for plain, toxic in compressors:
            saved = [len(plain.compress(w)) - len(toxic.compress(w)) for w in windows]
            largest = sorted(saved)[-3:]
            large, total = sum(s for s in saved if s >= 3), sum(saved)
            found += [largest[-1], sum(largest), np.log1p(large), large / len(saved), total / len(saved),
                      total / len(saved) ** 0.5]
        return found

    def score(self, text: bytes, compressors: Compressors) -> float:
        """The probability that the text is toxic."""
        odds = float(np.dot(self.weights, self.features(text, compressors)))
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, slightly drawn to zero."""
    middle, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    middle[0], scale[0] = 0, 1
    x, w = (rows - middle) / scale, np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w + np.linalg.solve(curvature, x.T @ (labels - p) - w)
    w = w / scale
    w[0] -= (w[1:] * middle[1:]).sum()
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_texts: int = 1500, max_bytes: int = 20_000) -> Classifier:
    """Fit on at most ``max_texts`` toxic and three times as many ordinary texts, of ``max_bytes`` each at most.

    The sample is the labelled ids with the smallest hashes, so that only its
    texts are fetched.  Half of it trains the dictionaries, half calibrates the
    score.  Rows without a text or label are not used.  Without labels of both
    kinds every text scores 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL").distinct()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = {}
    for label, most in ((1, max_texts), (0, 3 * max_texts)):
        chosen = labels.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)
        found = docs.join(F.broadcast(chosen), "id").where(F.octet_length("text") <= max_bytes).select("text").toArrow()
        sample[label] = sorted(set(texts(found["text"].combine_chunks()))) if found.num_rows else []
        sample[label].sort(key=zlib.crc32)
    if min(map(len, sample.values())) < 2:
        return Classifier((), (-1000.0, 0))
    common = {w for t in sample[0][::2] for w in words(t)}
    toxic, ordinary = distinct_texts(sample[1][::2], common), sample[0][::2]
    marked = marked_stems(toxic, ordinary)
    own = [b" " + b" ".join(w for w in words(t) if w[:STEM] in marked) + b" " for t in toxic]
    own = [t for t in own if len(t) >= 8]
    pieces, toxic_pieces = text_pieces(ordinary), text_pieces(toxic)
    base = trained_content(pieces, ORDINARY_BYTES)
    size = min(MOST_TEXT_BYTES, max(ORDINARY_BYTES, vocabulary_bytes(toxic)))
    found = Classifier((
        (base, trained_content(own, max(LEAST_TOXIC_BYTES, vocabulary_bytes(own))) + base),
        (trained_content(pieces[:len(toxic_pieces)], size, 32), trained_content(toxic_pieces, size, 32))))
    compressors = found.compressors()
    calibration = [(Classifier.features(t, compressors), label) for label in (0, 1) for t in sample[label][1::2]]
    weights = _logistic(np.array([f for f, _ in calibration]), np.array([label for _, label in calibration]))
    return Classifier(found.pairs, tuple(map(float, weights)))


def toxicity(docs: DataFrame, classifier: Classifier, text_col: str = "text") -> Column:
    """The score of each whole text, 0 to 1; null counts as empty."""
    prepare(docs)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        compressors = classifier.compressors()
        return pa.array([classifier.score(t, compressors) for t in texts(column)], pa.float64())
    return score(F.col(text_col))
