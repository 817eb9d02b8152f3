"""Repeated passages against a count of all windows. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from obsframe.llm.repeated_passages import count_repeats


def plain(rows, size):
    have = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen = Counter(tuple(w[j : j + size]) for w in have.values() for j in range(len(w) - size + 1))
    out = {}
    for i, w in have.items():
        gone = {k for j in range(len(w) - size + 1) if seen[tuple(w[j : j + size])] > 1 for k in range(j, j + size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def texts(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Là", "a", "b", "c.", "d"]) + rng.choice("xyzé")
    passages = [" ".join(word() for _ in range(rng.randint(9, 40))) for _ in range(6)]
    rows = []
    for i in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(3)]
        if rng.random() < 0.5:
            parts.insert(1, rng.choice(passages))
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(100 + i, rows[i][1]) for i in range(5)] + [(200, None), (201, ""), (202, "x"), (203, "a b c " * 60), (204, "   ".join(["q"] * 30)), (205, "z" + "é z" * 9000)]
    return rows


def test_counts_equal_all_windows(spark):
    for seed, size in ((1, 12), (2, 20)):
        rows = texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as first").repartition(4)
        got = count_repeats(docs, size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain(rows, size) and len(got) == len(rows)
    assert count_repeats(docs.limit(0)).count() == 0
