"""Operators with one right answer, compared with plain versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickyard.llm import (bpe, decontamination, lattice, lines, neighbours, passages, sharding, simhash, subword_lm)
from clickyard.llm.text import LOWER

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made-up texts: copies, near copies, nulls, empty and very long texts, odd characters.
RARE = ["", None, " \t\n ", "one", "one two", "É é ÀB cd", "<|endoftext|> a  <|endoftext|>", "a\x1cb \x85 c d",
        "it's  they'll\n\n x", "Ᲊ\U00010d40 new letters", "word " * 9000, "x" * 5000, "12 ٣٤ Ⅷ ½ 中文字"]


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(n)]
    shared = " ".join(rng.choices(words, k=70))
    texts += [texts[0], texts[0], texts[1] + " end", *(f"{t} {shared} {t}" for t in texts[2:6])]
    return list(enumerate(texts + RARE))


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in corpus()],
                                 "doc_id long, text string, word string, hits string").repartition(3)


def clean(docs):
    return docs.select("doc_id", "text")


def test_bpe_equals_the_tokenizer_and_round_trips(spark, docs):
    text = bpe.read_tokenizer(spark, TOKENIZER)
    whole = Tokenizer.from_file(TOKENIZER)
    for table_words in (0, 50, 100_000):
        out = bpe.encode(docs, text, table_words=table_words)
        rows = out.withColumn("decoded", bpe.decode(F.col("ids"), text, spark)).collect()
        assert len(rows) == len(corpus())
        for r in rows:
            expected = whole.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(bytes(r.ids), "<u4").tolist() == expected
            assert r.decoded == whole.decode(expected, skip_special_tokens=False)


def test_bpe_splits_every_character_as_the_tokenizer(spark):
    characters = [chr(c) for c in range(0x3000 + 0x100) if chr(c) not in "\x00"]
    texts = ["".join(("a" + c + "1" + c + "! " + c + "  " + c) for c in characters[i:i + 97])
             for i in range(0, len(characters), 97)]
    text = bpe.read_tokenizer(spark, TOKENIZER)
    whole = Tokenizer.from_file(TOKENIZER)
    rows = bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), text).collect()
    for r in rows:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == whole.encode(r.text, add_special_tokens=False).ids


def test_simhash_groups(spark, docs):
    def plain(text):
        w = (text or "").encode().translate(LOWER).split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    prints = {i: plain(t) for i, t in corpus()}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_equal_all_pairs(spark, distance):
    rng = random.Random(distance)
    prints = [0, (1 << 64) - 1] + [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains of small changes, so that groups reach far
        p = rng.choice(prints)
        prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4]))))
    group = list(range(len(prints)))
    for _ in prints:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
        if new == group:
            break
        group = new
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash.link_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"), max_distance=distance)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (1, "a b c d"), (3, "other words here now"), (None, "a b c d"), (4, None)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 3, 4]


def test_benchmark_hits_equal_a_plain_search(spark, docs):
    texts = [t for _, t in corpus() if t]
    items = [("7", " ".join(texts[3].upper().split()[:14])), ("10", "one"), ("2", "one, TWO"), ("3", None), ("4", "!"),
             ("5", texts[0]), ("5", texts[0]), (None, texts[9])]
    table = spark.createDataFrame(items, "item_id string, text string")

    def words(t):
        return decontamination.words((t or "").encode())
    expected = {}
    for i, t in corpus():
        w, hit, ids = words(t), set(), set()
        for item, text in items:
            v = words(text)
            for a in range(max(1, len(v) - 9) if v else 0):
                window = v[a:a + 10]
                for p in range(len(w) - len(window) + 1):
                    if w[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        ids |= {item} - {None}
        expected[i] = (len(w), len(hit), sorted(ids))
    for block in (1000, 7):
        found = decontamination.benchmark_hits(clean(docs), table, block_windows=block)
        rows = found.select("doc_id", "hits", decontamination.hit_words(F.col("hits.spans")).alias("n")).collect()
        assert {r.doc_id: (r.hits.n_words, r.n, r.hits.item_ids) for r in rows} == expected


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(3)
    rows = [(i, "same text " * 20) for i in range(900)] + [(1000 + i, "w " * rng.randint(0, 300)) for i in range(1500)]
    rows += [(None, None), (5000, None), (5000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sharding.balanced_shards(frame, 4).collect()
    assert len(found) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["some", "made", "up", "words"], k=rng.randint(1, 200))) for _ in range(1200)]
    texts += ["a copy"] * 70 + ["a longer copy " * 9] * 35 + [None] * 4 + [""] * 3 + ["more copies than a shard holds"] * 300
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    shards, sizes = defaultdict(set), Counter()
    for r in sharding.balanced_shards(frame, 16).collect():
        shards[texts[r.doc_id] or ""].add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(shards.pop("more copies than a shard holds")) > 3
    assert all(len(s) == 1 for s in shards.values())
    assert len(sizes) == 16 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_packing_in_many_buckets_is_as_even(spark):
    rng = random.Random(4)
    units = spark.createDataFrame([(i, *(rng.random() / 500 for _ in range(3))) for i in range(1000)],
                                  "unit long, bytes double, tokens double, rows double")
    packed = sharding.pack(units, 4, bucket_units=100).join(units, "unit").groupBy("shard").sum("bytes", "rows").collect()
    assert len(packed) == 4
    for column in ("sum(bytes)", "sum(rows)"):
        values = [r[column] for r in packed]
        assert max(values) < 1.1 * min(values)


def test_repeated_passages_equal_all_windows(spark, docs):
    least, counts, texts = 50, Counter(), {}
    for i, t in corpus():
        w = texts[i] = (t or "").encode().translate(LOWER).split()
        counts.update(tuple(w[a:a + least]) for a in range(len(w) - least + 1))
    expected = set()
    for i, w in texts.items():
        expected |= {(i, p) for a in range(len(w) - least + 1) if counts[tuple(w[a:a + least])] > 1
                     for p in range(a, a + least)}
    rows = passages.repeated_passages(docs, min_words=least).collect()
    assert {(r.doc_id, p) for r in rows for p in range(r.first_word, r.last_word)} == expected
    seen, copied = set(), set()
    for i, w in texts.items():
        for a in range(len(w) - least + 1):
            copied |= {(i, p) for p in range(a, a + least)} if (window := tuple(w[a:a + least])) in seen else set()
            seen.add(window)
    assert expected and sum(r.copied_words for r in rows) == len(copied)


def test_neighbours_equal_all_distances(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:90] = vectors[0]  # ties
    vectors[100] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [None] * 16), (None, [1.0] * 16), (1040, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = defaultdict(list)
    for r in neighbours.nearest(frame, frame.where("vec_id % 10 = 0"), 7, block_queries=9).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    assert sorted(found) == list(range(0, 300, 10))
    for q, got in found.items():
        d = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = sorted((x, i) for i, x in enumerate(d) if i != q)[:7]
        assert [i for i, _ in got] == [i for _, i in best]
        assert np.allclose([s for _, s in got], [x for x, _ in best], rtol=1e-12)


def test_neighbours_have_the_same_number_of_dimensions(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(10 + i, [float(i), 1.0, 2.0]) for i in range(3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, frame.where("vec_id IN (0, 10)"), 2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 1, 1.0), (0, 2, 2, 2.0), (10, 1, 11, 1.0), (10, 2, 12, 2.0)]


def test_lattice_sums_over_all_segmentations():
    pieces = {b"a": -1.0, b"b": -1.5, b"ab": -0.7, b"ba": -2.0, b"aba": -2.5}

    def plain(word):
        return 1.0 if not word else sum(10 ** s * plain(word[len(p):]) for p, s in pieces.items() if word.startswith(p))
    words = [b"a", b"abab", b"ababa", b"bbb", b"c", b"ac"]
    for word, got in zip(words, lattice.Lattice(pieces).log10(words)):
        assert got == pytest.approx(math.log10(plain(word)) if plain(word) else -math.inf)


@pytest.mark.parametrize("table_words", [0, 30, 100_000])
def test_word_counts_of_the_language_model(spark, docs, table_words):
    text = bpe.read_tokenizer(spark, TOKENIZER)
    found = subword_lm.log_likelihood(docs, F.col("doc_id") % 3 != 0, text, table_words=table_words).collect()
    tokens = {i: [*(t or "").encode().translate(LOWER).split(), None] for i, t in corpus()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(tokens)
    for r in found:
        ws = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < r.score < 0


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_boilerplate_lines_are_relative_to_the_site(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lines, "BROADCAST_BYTES", broadcast_bytes)
    pages = [(i, "a" if i % 2 else "b", ["Menu", f"own {i}", " Menu ", "", "both"]) for i in range(40)]
    pages = [(i, s, [x for x in t if s == "a" or "Menu" not in x or i < 8]) for i, s, t in pages]
    pages += [(100, None, ["Menu"]), (101, "a", None), (102, "a", []), (103, "c", ["Menu", None])]
    frame = spark.createDataFrame(pages, "page_id long, site string, lines array<string>")
    kept = {r.page_id: r.lines for r in lines.drop_boilerplate(frame, "site", "lines", max_ratio=0.5, min_pages=3).collect()}
    assert len(kept) == len(pages)
    assert kept[1] == ["own 1", ""] and kept[0] == ["Menu", "own 0", " Menu ", ""]
    assert (kept[100], kept[101], kept[102], kept[103]) == (["Menu"], None, [], ["Menu", None])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    text = bpe.read_tokenizer(spark, TOKENIZER)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.benchmark_hits(none, items).count() == 0
    assert decontamination.benchmark_hits(items, items.limit(0)).count() == 1
    assert bpe.encode(none, text).count() == 0
    assert sharding.balanced_shards(none, 4).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert subword_lm.log_likelihood(none, F.lit(True), text).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
