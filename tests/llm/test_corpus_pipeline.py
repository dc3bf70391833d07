"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_a_text_copied_often_survives_once(spark):
    copied, notice = "first line of a copied text\nits second line\n\nand its last one", "all rights reserved by the made-up site"
    texts = [copied] * 30 + [f"{notice}\nstory {i} tells of {i * 7} birds and {i * 13} trees" for i in range(60)]
    texts += [f"a quote follows {i}\nits second line" for i in range(2)] + [notice] * 8
    rows = [(i, t, "en", "site", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    lined = corpus_pipeline.without_boilerplate(spark, docs, "")
    found = {r.doc_id: r for r in lined.collect()}
    assert len(found) == len(texts) and all(r.n_chars == len(r.text) for r in found.values())
    assert all(found[i].text == copied for i in range(30))
    assert all(found[i].text == texts[i].split("\n")[1] for i in range(30, 90))
    assert all(found[i].text == texts[i] for i in range(90, 100))
    kept = [r.text for r in corpus_pipeline.without_near_copies(spark, lined, "").collect()]
    assert kept.count(copied) == 1 and kept.count(notice) == 1 and "" not in kept
