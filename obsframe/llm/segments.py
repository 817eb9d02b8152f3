"""Where equal windows of texts must meet, without comparing windows.

Each window of consecutive tokens names the smallest of the short runs inside
it, by hash, as its anchor. Equal windows have equal anchors at equal places,
and neighbouring windows mostly share theirs. So a text falls into segments of
windows with one anchor, and only segments whose anchor occurs again anywhere
can hold a repeated window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsframe.llm import tables, words

#: Bits of a position in a block of texts; the rest of 64 holds a hash.
_PLACE_BITS = 30


@dataclass(frozen=True)
class Tokens:
    """Tokens of a block of texts, as one 64-bit value each, and the first of every text."""

    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Cut:
    """Windows of ``size`` tokens, anchored at runs of ``run`` tokens; ``tokens`` reads a batch's texts."""

    size: int
    run: int
    tokens: Callable[[pa.RecordBatch], Tokens]


def cut_segments(tokens: Tokens, cut: Cut) -> tuple[np.ndarray, ...]:
    """Text row, first window, number of windows, anchor and digest of every segment."""
    values, n = tokens.values, len(tokens.values)
    if n < cut.size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(n - cut.run + 1)
    runs = words.run_hashes(values, at, at + cut.run)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (runs & ~low) | at.astype(np.uint64)
    width, reach = cut.size - cut.run + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    sizes = np.diff(tokens.offsets)
    room = np.repeat(tokens.offsets[1:], sizes)[: len(least)] - cut.size
    windows = np.flatnonzero(np.arange(len(least)) <= room)
    anchors = (least[windows] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    first, anchor = windows[new], anchors[new]
    count = np.diff(np.append(new, len(windows)))
    digest = words.mix(words.run_hashes(values, first, first + count + cut.size - 1) + (anchor - first).astype(np.uint64))
    row = np.searchsorted(tokens.offsets, first, "right") - 1
    return row, first - tokens.offsets[row], count, runs[anchor], digest


def _segment_rows(cut: Cut) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                row, first, count, anchor, digest = cut_segments(cut.tokens(rows), cut)
                columns = [rows.column("doc_id").take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int16)), *(pa.array(x.view(np.int64)) for x in (anchor, digest))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "windows", "anchor", "digest"])

    return rows_of


def shared_segments(docs: DataFrame, cut: Cut) -> DataFrame:
    """Segments of ``docs`` (doc_id, text) whose anchor occurs more than once.

    Columns: doc_id, first (window), windows, digest; ``copies``, how many
    segments are equal to this one; ``leads``, whether it is the first of them
    by doc_id and place; ``mixed``, whether different segments share the anchor;
    ``crowd``, how many segments have it.
    """
    kind = dict(docs.dtypes)["doc_id"]
    found = docs.select("doc_id", "text").mapInArrow(_segment_rows(cut), f"doc_id {kind}, first int, windows smallint, anchor long, digest long")
    same_anchor, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    counted = found.repartition("anchor").select(
        "*", F.count("*").over(equal).alias("copies"), F.min(F.struct("doc_id", "first")).over(equal).alias("lead"),
        (F.min("digest").over(same_anchor) != F.max("digest").over(same_anchor)).alias("mixed"),
        F.count("*").over(same_anchor).alias("crowd"),
    )
    kept = counted.where("copies > 1 or mixed").withColumn("leads", F.struct("doc_id", "first") == F.col("lead"))
    return tables.stored(kept.drop("lead"), "shared-segments")
