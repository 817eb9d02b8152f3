"""Near-copies against a comparison of all pairs of sets. Texts are made up."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from obsframe.llm.components import components
from obsframe.llm.jaccard_join import COUNTERS, Similarity, _candidates, _pairs, _postings, _sketches, keep_one_of_each, similar_documents


def shingles(text, size):
    have = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(have[i : i + size]) for i in range(len(have) - size + 1)} if len(have) >= size else ({tuple(have)} if have else set())


def smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def texts():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("éaeio")
    rows = [None, "", " \t", "One", "one", "two words", "Two words", "x y z", "é " * 20_000]
    common = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 120))] + common
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += rows[20:30] + [" ".join(common)] * 5
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("like", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 60)])
def test_groups_equal_all_pairs(spark, like):
    rows = texts()
    sets = {i: shingles(t, like.words) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as digest").repartition(3)
    got = similar_documents(docs, like).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()} and len(got) == len(rows)


@pytest.mark.parametrize("spanning", [False, True])
def test_large_sets_meet_behind_many_small_ones(spanning):
    """Two large sets may differ in more places than the small ones that stand between them in a list."""
    small = 1500
    n = np.array([1000, *[500] * small, 1008])
    place = np.array([85, *[86] * small, 93])
    digest = np.arange(len(n))
    rows = {"token": np.zeros(len(n)), "digest": digest, "n": n, "place": place, "bits0": digest * 0, "bits1": digest * 0, "group": digest}
    found = _pairs(rows, Similarity(5, 80), spanning)
    assert (0, small + 1) in zip(found["a"].to_pylist(), found["b"].to_pylist())


def test_unlike_long_texts_with_a_common_passage_make_no_pairs():
    rng, like, count = random.Random(3), Similarity(5, 80), 60
    some = lambda length: " ".join(str(rng.randrange(10**6)) for _ in range(length))
    passage = some(40)
    texts = pa.RecordBatch.from_pydict({"text": [f"{passage} {some(1500)}" for _ in range(count)]})
    ranks = SimpleNamespace(value=np.zeros(COUNTERS, np.uint8))
    posted = pa.Table.from_batches(_postings(ranks, like)(iter([texts]))).to_pydict()
    first = [posted["digest"].index(digest) for digest in dict.fromkeys(posted["digest"])]
    rows = {name: np.array(values)[first] for name, values in posted.items()}
    rows |= {"token": np.ones(count, np.int64), "group": rows["digest"]}
    assert len(_pairs(rows, like, spanning=False)["a"]) > 10 * count  # short sketches tell few of them apart

    named = texts.append_column("digest", pa.array(rows["digest"]))
    sketches = pa.Table.from_batches(_sketches(like.words)(iter([named])))
    lists = pa.RecordBatch.from_pydict({**{name: pa.array(values) for name, values in rows.items()}, "sketch": sketches.column("sketch").combine_chunks()})
    assert [found.num_rows for found in _candidates(like, spanning=False)(iter([lists]))] == [0]


def test_one_of_each_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (2, "A b c d e f", 2), (3, None, 3), (4, "", 4)], "doc_id long, text string, n int")
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [1, 3, 4]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(5, 5), (None, 3)] + [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = smallest_reachable({x for p in real for x in p}, real)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
