"""Vector groups against all cosines. Vectors are made up."""

from __future__ import annotations

import numpy as np

from obsframe.llm.similar_vectors import similar_vectors


def test_links_equal_nearly_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 32))
    rows = [(int(i), int(i) % 3, (base[k] + rng.normal(size=32) * rng.uniform(0, 0.45)).tolist()) for i, k in enumerate(rng.integers(0, 60, 900))]
    rows += [(1000 + i, 0, rows[0][2]) for i in range(20)]
    odd = [(2000, 0, None), (2001, 0, [0.0] * 32), (2002, 1, [float("nan")] * 32), (2003, 1, [None] * 32), (2004, None, rows[0][2]), (2005, 1, []), (2006, 0, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").selectExpr("*", "1 as copies")
    got = {r.vec_id: r for r in similar_vectors(frame).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    units = np.array([r[2] for r in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    want, have = linked.sum(axis=1) - 1, np.array([got[i].n_links for i in ids])
    assert (have <= want).all() and have.sum() >= 0.97 * want.sum() > 0
    assert similar_vectors(frame.limit(0)).count() == 0
