"""Mixing: expected domain totals meet their targets. Texts are made up."""

from __future__ import annotations

import random

from obsframe.llm.mixing import document_rates, mixed_documents, smoothed

SCHEMA = "doc_id long, text string, lang string, membership string"


def texts(count):
    rng = random.Random(3)
    vocabulary = {"aa": ["ka", "lo", "mi"], "bb": ["xu", "ze", "mi"], "cc": ["po", "ri", "mi"]}
    rows = []
    for i in range(count):
        lang = rng.choices(["aa", "bb", "cc"], [8, 2, 1])[0]
        rows.append((i, " ".join(rng.choice(vocabulary[lang]) for _ in range(rng.randint(5, 60))), lang, "x"))
    return rows


def test_totals_meet_targets(spark):
    docs = spark.createDataFrame([*texts(1200), (5000, None, None, None), (5001, "", "aa", None), (5002, "mi " * 40_000, "bb", "")], SCHEMA)
    labelled = docs.where("doc_id < 600").selectExpr("doc_id", "text", "lang as domain")
    wanted = {"aa": 20_000.0, "bb": 25_000.0, "cc": 22_000.0}
    rows = document_rates(docs, labelled, lambda now: wanted).collect()
    assert len(rows) == 1203 and min(r.rate for r in rows) >= 0
    for domain, tokens in wanted.items():
        assert abs(sum(r.rate * r.n_tokens * r.membership[domain] for r in rows) / tokens - 1) < 0.01
    langs = {i: lang for i, _, lang, _ in texts(1200)}
    assert sum(langs.get(r.doc_id) == r.domain for r in rows) > 1150


def test_smoothed_targets_lose_no_document(spark):
    docs = spark.createDataFrame(texts(300), SCHEMA)
    labels = docs.select("doc_id")
    mixed = mixed_documents(docs, labels, smoothed(0.7))
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == 300 < mixed.count()


def test_nothing_labelled_or_nothing_at_all(spark):
    docs = spark.createDataFrame(texts(5), SCHEMA)
    assert mixed_documents(docs, docs.limit(0), smoothed()).count() == 5
    assert mixed_documents(docs.limit(0), docs.select("doc_id"), smoothed()).count() == 0


def test_no_document_vanishes_where_domains_overlap(spark):
    """Rare texts that partly belong to the main domain would push its rates below 1."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice("ka lo mi".split()) for _ in range(30)), "aa", "") for i in range(2000)]
    rows += [(3000 + i, " ".join(rng.choice("ka xu ze mi".split()) for _ in range(30)), "bb", "") for i in range(150)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixed_documents(docs, docs.select("doc_id"), smoothed(0.7))
    assert mixed.select("doc_id").distinct().count() == len(rows) < mixed.count()
