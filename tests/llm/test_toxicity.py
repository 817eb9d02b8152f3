"""Toxicity: accuracy on held-out rows. Words and labels are made up for the test."""

from __future__ import annotations

import random

from obsframe.llm.toxicity import drop_toxic, toxicity_scores, train_toxicity


def rows(count, seed):
    rng = random.Random(seed)
    out = []
    for i in range(count):
        text = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(rng.randint(3, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["blorft", "Grumpf!", "snarg"]))
        out.append((i, " ".join(text), toxic, "kept"))
    return out


def test_held_out_texts_are_told_apart(spark):
    schema = "doc_id long, text string, toxic int, score string"
    model = train_toxicity(spark.createDataFrame([*rows(1500, 1), (9000, None, 0, ""), (9001, "x", None, "")], schema))
    assert 3 <= len(model.buckets) < 2000
    scored = toxicity_scores(spark.createDataFrame(rows(500, 2), schema), model).collect()
    assert sum((r.toxicity_score >= 0.7) == bool(r.toxic) for r in scored) >= 490
    assert {r.score for r in scored} == {"kept"}


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "word " * 50_000), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).count() == 4
    assert drop_toxic(docs.limit(0), labels).count() == 0
