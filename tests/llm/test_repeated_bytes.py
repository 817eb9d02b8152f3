"""Strings that stand earlier too, against a scan of all strings in order. Texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from obsframe.llm import repeated_bytes
from obsframe.llm.repeated_bytes import count_later_bytes


def plain(rows, size):
    seen, out = set(), {}
    for i, text in sorted(rows):
        raw, gone = (text or "").encode(), set()
        for j in range(len(raw) - size + 1):
            if raw[j : j + size] in seen:
                gone |= set(range(j, j + size))
            seen.add(raw[j : j + size])
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        out[i] = (len(raw), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("together", [2, repeated_bytes.TOGETHER])
def test_first_places_stay(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    rng = random.Random(9)
    some = lambda low, high: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(low, high)))
    passages = [some(40, 160) for _ in range(8)]
    rows = [(i, some(0, 90) + (rng.choice(passages) if rng.random() < 0.6 else "") + some(0, 90)) for i in range(120)]
    rows += [(500 + i, rows[3 * i][1]) for i in range(8)] + [(-1, rows[2][1]), (600, None), (601, ""), (602, "ab" * 200), (603, "é" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as first").repartition(4)
    for size in (48, 64):
        got = count_later_bytes(docs, size).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows, size) and len(got) == len(rows)
    assert count_later_bytes(docs.limit(0)).count() == 0


def test_no_task_compares_all_surroundings_of_a_passage(spark, monkeypatch):
    most, compare = 1000, repeated_bytes._later_places

    def limited(size):
        def watched(batches):
            for batch in batches:
                assert max(Counter(batch.column("anchor").to_pylist()).values(), default=0) <= most
                yield batch

        return lambda batches: compare(size)(watched(batches))

    monkeypatch.setattr(repeated_bytes, "_later_places", limited)
    rng = random.Random(4)
    some = lambda length: "".join(rng.choice("abcdefgh ") for _ in range(length))
    passage = some(110)
    rows = [(i, some(70) + passage + some(70)) for i in range(most + 200)]
    got = count_later_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows, 100)


def test_surroundings_of_a_short_common_phrase_are_not_compared(spark, monkeypatch):
    """A phrase shorter than the strings makes no two of them equal, however many texts have it."""
    met, find = [], repeated_bytes._later_windows

    def counted(segments, size):
        met.append(segments.count())
        return find(segments, size)

    monkeypatch.setattr(repeated_bytes, "TOGETHER", 20)
    monkeypatch.setattr(repeated_bytes, "_later_windows", counted)
    rng = random.Random(6)
    some = lambda length: "".join(rng.choice("abcdefgh ") for _ in range(length))
    phrase = some(60)
    rows = [(i, some(90) + phrase + some(90)) for i in range(200)]
    got = count_later_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_removed for r in got) == 0 and met == [0]
