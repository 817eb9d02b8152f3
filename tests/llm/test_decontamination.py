"""Benchmark passages, against a plain search of every window in every text. Texts are made up."""

from __future__ import annotations

import random
import re

from obsframe.llm.decontamination import ItemAutomaton, hit_word_count, mark_benchmark_text, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window):
    have, hit, found = words(text), set(), set()
    for item, item_text in items:
        seq = words(item_text)
        size = min(window, len(seq))
        for i in range(len(seq) - size + 1 if size else 0):
            for j in range(len(have) - size + 1):
                if have[j : j + size] == seq[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def random_texts(count, longest, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(["a", "B", "ça", "dé", "7"]) for _ in range(rng.randint(0, longest))) for _ in range(count)]


def test_hits_equal_a_plain_search(spark):
    items = [(i, t) for i, t in enumerate(random_texts(12, 9, 1))] + [(90, None), (91, ""), (92, "..."), (1, "a a B")]
    texts = [(i, t, "x") for i, t in enumerate(random_texts(60, 60, 2))] + [(100, None, None), (101, "", "x"), (102, "Zz " * 3000 + items[3][1], "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for window in (4, 6):
        marked = mark_benchmark_text(docs, bench, window).withColumn("hits", hit_word_count()).collect()
        assert {r.doc_id: (r.leak.n_words, r.hits, sorted(r.leak.hit_items)) for r in marked} == {i: plain(t, items, window) for i, t, _ in texts}


def test_automaton_accepts_substrings_only():
    automaton = ItemAutomaton([(0, "a b c a b d"), (1, "b c a x")], 3)
    have = ["a", "b", "c", "a", "x", "d", "a", "b", "d"]
    ends = [(end, size, sorted(items)) for end, size, items in automaton.matches([automaton.ids[w.encode()] for w in have])]
    assert ends == [(3, 3, ["0"]), (4, 3, ["0", "1"]), (5, 3, ["1"]), (9, 3, ["0"])]


def test_removal_keeps_clean_texts_and_cuts_passages(spark):
    bench = spark.createDataFrame([(0, "one two three four")], "item_id long, text string")
    rows = [(0, "Héé, my own words. One, two; three four! And the rest is clean", 5), (1, "one two three four five", 5), (2, "clean ", 5), (3, None, None)]
    out = remove_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), bench, 4).collect()
    assert {r.doc_id: r.text for r in out} == {0: "Héé, my own words. ! And the rest is clean", 2: "clean ", 3: None}
    assert {r.doc_id: r.n_chars for r in out} == {0: 42, 2: 5, 3: None}


def test_short_answers_are_reported_but_stay_in_texts(spark):
    question = "which river runs through the old town today"
    bench = spark.createDataFrame([(0, "yes"), (1, "New York"), (2, question)], "item_id long, text string")
    rows = [(0, "Yes, yes."), (1, "We moved to New York and said yes to it"), (2, f"A guide asked us {question} and nobody in the group knew what to say")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_benchmark_text(docs, bench).collect()} == dict(rows[:2]) | {2: "A guide asked us  and nobody in the group knew what to say"}
    assert {r.doc_id: r.leak.hit_items for r in mark_benchmark_text(docs, bench).collect()} == {0: ["0"], 1: ["0", "1"], 2: ["2"]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(0, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert mark_benchmark_text(docs, bench).select("leak.hit_items").first()[0] == []
    assert mark_benchmark_text(docs.limit(0), bench).count() == 0
