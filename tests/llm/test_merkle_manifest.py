"""Manifests against a tree that is built level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from obsframe.llm.merkle_manifest import merkle_manifest, verify


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """Root and, for each leaf, the digests beside its way up."""
    proofs, under, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for i, digest in enumerate(level):
            if i ^ 1 < len(level):
                for below in under[i ^ 1]:
                    proofs[below].append(digest)
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return level[0], proofs


@pytest.mark.parametrize("span", [1, 2, 12])
def test_roots_and_proofs(spark, span):
    rng = random.Random(span)
    sizes = {None: 1, "": 2, "a": 13, "b": 1, "é": 32, "z": 5}
    rows = [(part, rng.choice(["text", "", None, "é" * 500])) for part, n in sizes.items() for _ in range(n)]
    ids = rng.sample(range(-50, 200), len(rows))
    rows = [(i, part, text) for i, (part, text) in zip(ids, rows)]
    frame = spark.createDataFrame(rows, "id long, part string, text string").selectExpr("*", "'x' as leaf", "1 as place", "2 as size")
    manifest = merkle_manifest(frame, "id", "part", ["id", "text"], span)
    changed = frame.selectExpr("id", "if(id = {0}, 'changed', text) as text".format(ids[3])).where(f"id != {ids[4]}")
    got = {r.id: r for r in verify(changed, manifest, "id", ["id", "text"]).collect()}
    assert got.keys() == set(ids)

    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    members = {p: sorted(r for r in rows if r[1] == p) for p in parts}
    trees = {p: tree([leaf((i, text)) for i, _, text in members[p]]) for p in parts}
    root, above = tree([trees[p][0] for p in parts])
    for n, p in enumerate(parts):
        for (i, _, text), proof in zip(members[p], trees[p][1]):
            assert (got[i].leaf, got[i].subroot, got[i].root) == (leaf((i, text)), trees[p][0], root)
            assert got[i].proof.hex() == "".join(proof + above[n])
            assert got[i].verified == (i not in ids[3:5])
            assert (got[i].folded_root == root) == got[i].verified
    assert got[ids[4]].folded_root is None


def test_small_tables(spark):
    docs = spark.createDataFrame([("a", None), ("a", None)], "id string, text string").withColumn("part", F.lit(None))
    one, two = merkle_manifest(docs, "id", "part", ["id", "text"]).collect()
    assert one.root == two.root == one.subroot == h(leaf(("a", None)), leaf(("a", None)))
    single = merkle_manifest(docs.limit(1), "id", "part", ["id", "text"]).first()
    assert single.root == single.subroot == single.leaf and single.sides == "" and single.proof == b""
    assert merkle_manifest(docs.limit(0), "id", "part", ["id", "text"]).count() == 0
