"""Find and remove passages of benchmark items in training texts.

The normalised items form one suffix automaton over words. Training texts
stream through it; at every word the automaton knows the longest run ending
there that some item contains. A text is walked only where runs of a few words
are known at all, which a hash lookup over the whole block of texts tells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables, words

#: Words of benchmark items in one automaton; larger benchmarks take several passes.
WORDS_PER_PASS = 200_000

SPAN = "array<struct<first:int,last:int>>"


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the windows that count as a match."""

    def __init__(self, items: list[tuple[object, str | None]], window: int, shortest: int = 1):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ids: dict[bytes, int] = {}
        self.windows: dict[tuple[int, ...], set[str]] = {}
        block = words.split(*words.text_bytes(pa.array([t for _, t in items], pa.string())), words.LETTERS_DIGITS, True)
        for row, (item, _) in enumerate(items):
            span = range(block.word_offsets[row], block.word_offsets[row + 1])
            if len(span) < shortest:
                continue
            sequence = [self.ids.setdefault(block.word(i), len(self.ids)) for i in span]
            self._add(sequence)
            size = min(window, len(sequence))
            for i in range(len(sequence) - size + 1 if size else 0):
                self.windows.setdefault(tuple(sequence[i : i + size]), set()).add(str(item))
        self.sizes = sorted({len(w) for w in self.windows})
        #: Length of the runs looked up to find where a text needs walking.
        self.seed = min(self.sizes[0], 5) if self.sizes else 0
        self.seeds = np.unique(block.grams(self.seed)[1]) if self.seed else np.zeros(0, np.uint64)

    def _add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            known = self.next[last].get(word)
            if known is not None and self.longest[known] == self.longest[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._split(last, word, known)
                continue
            state = self._state(self.longest[last] + 1, {})
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last < 0:
                self.link[state] = 0
            else:
                target = self.next[last][word]
                exact = self.longest[target] == self.longest[last] + 1
                self.link[state] = target if exact else self._split(last, word, target)
            last = state

    def _state(self, longest: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """Give the shorter runs that end in ``target`` a state of their own."""
        short = self._state(self.longest[source] + 1, dict(self.next[target]))
        self.link[short], self.link[target] = self.link[target], short
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = short
            source = self.link[source]
        return short

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(end, size, items) of each window of an item that occurs in the sequence."""
        state = length = 0
        for end, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            for size in self.sizes:
                if size > length:
                    break
                if items := self.windows.get(tuple(sequence[end - size : end])):
                    yield end, size, items

    def stretches(self, block: words.TextBlock) -> Iterator[tuple[int, int]]:
        """Runs of words worth walking: every run of ``seed`` words in them occurs in an item."""
        if not self.seed or len(block.starts) < self.seed:
            return
        first, hashes = block.grams(self.seed)
        place = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        first = first[self.seeds[place] == hashes]
        if not len(first):
            return
        # A run ends where the next known seed doesn't follow directly or belongs to the next text.
        text = np.searchsorted(block.word_offsets, first, "right")
        cut = np.flatnonzero((np.diff(first) > 1) | (np.diff(text) > 0)) + 1
        for part in np.split(first, cut):
            yield int(part[0]), int(part[-1]) + self.seed


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _as_spans(rows: list[list[tuple[int, int]]]) -> list[list[dict[str, int]]]:
    return [[{"first": first, "last": last} for first, last in spans] for spans in rows]


def _marker(items: Broadcast, window: int, shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds this pass's hits to the columns n_words, hit_words, hit_bytes and hit_items."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(items.value, window, shortest)
        for batch in batches:
            for rows in words.slices(batch):
                block = words.word_block(rows, words.LETTERS_DIGITS, lower=True)
                names = rows.schema.names
                spans = [[(s["first"], s["last"]) for s in x] for x in rows.column("hit_words").to_pylist()]
                found = [set(x) for x in rows.column("hit_items").to_pylist()]
                for first, end in automaton.stretches(block):
                    row = int(np.searchsorted(block.word_offsets, first, "right")) - 1
                    base = int(block.word_offsets[row])
                    sequence = [automaton.ids.get(block.word(i), -1) for i in range(first, end)]
                    for stop, size, hit in automaton.matches(sequence):
                        spans[row].append((first + stop - size - base, first + stop - base))
                        found[row] |= hit
                merged = [_merged(s) for s in spans]
                in_bytes = [
                    [(int(block.starts[b + f] - o), int(block.ends[b + l - 1] - o)) for f, l in s]
                    for s, b, o in zip(merged, block.word_offsets, block.offsets)
                ]
                new = {
                    "n_words": block.counts, "hit_words": _as_spans(merged),
                    "hit_bytes": _as_spans(in_bytes), "hit_items": [sorted(x) for x in found],
                }
                columns = [pa.array(new[n], rows.schema.field(n).type) if n in new else rows.column(n) for n in names]
                yield pa.RecordBatch.from_arrays(columns, schema=rows.schema)

    return mark


def mark_benchmark_text(texts: DataFrame, benchmark: DataFrame, window: int = 10, shortest: int = 1) -> DataFrame:
    """Find benchmark passages in ``texts`` (any columns and ``text``).

    Words are runs of ASCII digits, letters (lower-cased) and non-ASCII
    characters. A text word is hit inside any occurrence of ``window``
    consecutive words of an item; an item with fewer words counts as one
    window, one without words, with a null text or with fewer than ``shortest``
    words never matches. A null or empty text has no words and no hits.

    Returns the rows of ``texts`` with struct column ``leak``: ``n_words``,
    ``hit_words`` and ``hit_bytes`` (merged spans of word and byte positions),
    ``hit_items`` (sorted ids as strings). Nothing is shuffled: items travel to
    the tasks in blocks of bounded size, one pass over the texts for each.
    """
    spark = texts.sparkSession
    inner = tables.packed(texts).select(
        "row", "text",
        F.lit(0).cast("long").alias("n_words"), F.array().cast(SPAN).alias("hit_words"),
        F.array().cast(SPAN).alias("hit_bytes"), F.array().cast("array<string>").alias("hit_items"),
    )
    items = benchmark.select(F.col("item_id").alias("item"), "text").where("text is not null")
    size = items.select(F.sum(F.length("text") / 4 + 1)).first()[0] or 0
    passes = int(size // WORDS_PER_PASS) + 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).distinct().collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in part])
        inner = inner.mapInArrow(_marker(sent, window, shortest), inner.schema)
        if passes > 1:
            inner = tables.stored(inner, "benchmark-pass")
    leak = F.struct("n_words", "hit_words", "hit_bytes", "hit_items").alias("leak")
    return inner.select(*tables.unpacked(texts.columns), leak)


def hit_word_count(spans: str = "leak.hit_words"):
    return F.aggregate(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bytes of ``cut_spans`` out of each text."""
    for batch in batches:
        names = batch.schema.names
        texts = batch.column("text").to_pylist()
        for row, spans in enumerate(batch.column("cut_spans").to_pylist()):
            if spans:
                raw = texts[row].encode()
                edges = [0, *(x for s in spans for x in (s["first"], s["last"])), len(raw)]
                texts[row] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        columns = {"text": pa.array(texts, batch.column("text").type)}
        yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in names], names)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, shortest: int = 8) -> DataFrame:
    """Cut benchmark passages out of ``docs``; columns stay as they are.

    A text with more than ``max_coverage`` of its words hit is mostly benchmark
    and goes as a whole. Items with fewer than ``shortest`` words, or ``window``
    if that is smaller, are ignored: a common word or phrase that happens to be
    an answer stands in many texts that never saw the benchmark; 1 cuts them
    all. Clean texts, null and empty ones pass unchanged. A column ``n_chars``
    follows the new text.
    """
    marked = mark_benchmark_text(tables.packed(docs), benchmark, window, min(shortest, window))
    kept = marked.where(hit_word_count() <= F.col("leak.n_words") * max_coverage)
    cut = kept.select("row", "text", F.col("leak.hit_bytes").alias("cut_spans"))
    cut = cut.mapInArrow(_cut, cut.schema)
    columns = dict(zip(docs.columns, tables.unpacked(docs.columns)))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("cut_spans") > 0, length).otherwise(columns["n_chars"]).alias("n_chars")
    return cut.select(*columns.values())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its words, those hit by benchmark items, and which items."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_text(docs, tables.read(spark, folder, "benchmark"))
    items = F.array_sort("leak.hit_items")
    return marked.select(
        "doc_id", F.col("leak.n_words").alias("n_words"), hit_word_count().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit_word_count() > 0).alias("contaminated"), items.alias("items"),
    )
