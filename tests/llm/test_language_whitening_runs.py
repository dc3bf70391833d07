"""Languages on held-out texts, whitened vectors against numpy, and periodic runs against all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickyard.llm import language, queries, runs, whitening

# Made-up syllables stand for two languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ter", "sun"], "bb": ["ße", "lich", "ter", "kü", "mi"]}


def spoken(seed: int, n: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [(i, " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))).title(), name)
            for i in range(n) for name in SYLLABLES]


def test_language_of_unseen_texts(spark):
    kind = "doc_id long, text string, lang string"
    odd = [(-1, None, "aa"), (-2, "ka lo", None), (-3, "", "cc"), (None, "12 !?", "dd"), (7, "ka lo mi", "aa"), (7, "ka lo mi", "aa")]
    profiles = language.learn_profiles(spark.createDataFrame(spoken(1, 50) + odd, kind))
    assert profiles.languages == ["aa", "bb"]
    unseen = spoken(2, 50) + [(-1, None, "und"), (-2, "", "und"), (-3, "12 !?", "und"), (-4, "KA lo " * 300_000, "aa"), (-4, "", "und")]
    docs = spark.createDataFrame([(*r, 1) for r in unseen], kind + ", score int").repartition(3)
    found = docs.select("lang", language.language(F.col("text"), profiles).alias("found")).collect()
    assert len(found) == len(unseen)
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)
    assert all((r.found.score == 0) == (r.lang == "und") for r in found)


def test_profiles_list_the_most_frequent_grams(spark, monkeypatch):
    counts = {}
    for word in "ab", "ba", "ab", "é":
        edged = f"\x01{word}\x01"
        for size in 1, 2, 3:
            for i in range(len(edged) - size + 1):
                gram = edged[i:i + size]
                if gram != "\x01":
                    key = sum(ord(c) << 21 * (size - 1 - j) for j, c in enumerate(gram))
                    counts[key] = counts.get(key, 0) + 1
    for at_once in 1, 4, 1 << 20:
        monkeypatch.setattr(language, "CODES_AT_ONCE", at_once)
        grams, n = language.gram_counts("Ab, bA. 3 ab\nÉ".encode())
        assert dict(zip(grams.tolist(), n.tolist())) == counts
    docs = spark.createDataFrame([("Ab, bA. 3 ab", "x"), ("É", "x")], "text string, lang string")
    learned = language.learn_profiles(docs, length=4)
    best = sorted(counts, key=lambda g: (-counts[g], g))[:4]
    assert [g for _, g in sorted(zip(learned.ranks.tolist(), learned.grams.tolist()))] == best
    with pytest.raises(ValueError):
        language.learn_profiles(docs.union(docs.withColumn("lang", F.lit("y"))), length=4, most_languages=1)


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "text string, lang string")
    profiles = language.learn_profiles(none)
    assert none.select(language.language(F.col("text"), profiles)).count() == 0
    row = spark.createDataFrame([("ab", "x")], "text string, lang string").select(language.language(F.col("text"), profiles).alias("f")).first()
    assert tuple(row.f) == ("und", 0.0)


def test_whitened_vectors_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 60)   # many small blocks
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    rng = np.random.default_rng(3)
    grid = (rng.normal(size=(150, 6)) * [9, 50, 20, 70, 5, 0] + 1_000_000).astype(int)
    grid[40:90] = grid[0]   # copies
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(grid)] + [(None, grid[3].tolist(), "x")],
                                  "vec_id long, grid array<long>, vector string").repartition(5)
    rows, learned = whitening.whiten(frame, "vec_id", "grid", 5)
    found = rows.withColumn("deviation", learned.deviation(F.col("vector"))).collect()
    assert len(found) == 151 and learned.identity_error < 1e-9
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    assert np.allclose(learned.explained, variances[:0:-1] / np.trace(covariance))
    expected = (grid - sums / n) @ (directions / np.sqrt(np.maximum(variances, 1e-9)))[:, :0:-1]
    got = np.array([r.whitened for r in sorted(found, key=lambda r: (r.id is None, r.id))[:150]])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected)
    assert all(r.deviation == sum((n * x - int(s)) ** 2 for x, s in zip(r.vector, sums)) for r in found)


def test_unusable_and_constant_vectors(spark, scratch):
    nan = float("nan")
    odd = [(1, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [float("inf"), 1.0]), (5, [3e38, 1.0])]
    rows = [(10, [0.5, 1.0]), (20, [0.0, 0.0]), (20, [0.0, 0.0]), (30, [-1.01, 2.0])]
    for name, table, ids in (("all", odd + rows, [10, 20, 20, 30]), ("same", odd + rows[1:3], []), ("none", [], [])):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(folder + "/embeddings.parquet")
        found = queries.whiten_embeddings(spark, folder).collect()
        assert sorted(r.vec_id for r in found) == sorted(2 * ids)
        assert {r.component for r in found} == ({1, 2} if ids else set())
        assert all(r.n == 3 and r.identity_error < 1e-4 for r in found)
    vectors = [[1_000_032, 1_000_064], [1_000_000, 1_000_000], [999_935, 1_000_128]]
    sums = np.sum(vectors, axis=0).tolist()
    found = {r.vec_id: r.deviation for r in queries.whiten_embeddings(spark, f"{scratch}/all").collect()}
    assert found == {i: sum((3 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in zip((10, 20, 30), vectors)}


def all_runs(words, least: int):
    """Every run, by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(least, 3 * q):
                found.setdefault((start, end + q), q)
            start = max(end, start + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def repetitive(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 6)):
        period = rng.choices("ab" if rng.random() < 0.5 else "abcdefg", k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 33]))
        words += (period * 8)[:int(len(period) * rng.choice([0.5, 1, 2.9, 3, 3.1, 7]))]
        if words and rng.random() < 0.3:
            words += words[rng.randrange(len(words)):]
    return words[:500]


def test_runs_equal_all_periods():
    rng = random.Random(5)
    seen = 0
    for _ in range(1500):
        words, least = repetitive(rng), rng.choice([1, 3, 8, 24, 24, 40])
        found = runs.periodic_runs(words, least)
        assert found == all_runs(words, least), (words, least)
        dropped = {i for start, length, q in found for i in range(start + q, start + length)}
        assert runs.without_repeats(words, found) == [w for i, w in enumerate(words) if i not in dropped]
        seen += len(found)
    assert seen > 1000


def test_run_report(spark):
    rng = random.Random(6)
    texts = [" \n".join(repetitive(rng)) for _ in range(60)] + [None, "", " \t", "A a " * 12, "é " * 23, "é\x85 " * 24, "x " * 100_000]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts + texts[:2])], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in queries.report_runs(docs).collect()}
    assert len(found) == len(texts) + 2

    def digest(text: bytes) -> str:
        return hashlib.sha256(text).hexdigest()
    for i, text in enumerate(texts):
        words, row = (text or "").encode().split(), found[i]
        expected = all_runs(words, 24) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(expected), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if expected else None)
        assert row.runs_sha256 == digest("".join(f"{a},{b},{c}\n" for a, b, c in expected).encode())
        assert row.collapsed_sha256 == digest(b" ".join(w for i, w in enumerate(words) if i not in dropped))
