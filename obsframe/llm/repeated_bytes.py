"""Keep long byte strings only where the corpus has them first.

Equal strings lie in segments with the same anchor (see ``segments``). Copies
of a whole segment go at once. Of different segments with a common anchor, each
is read once and cut again, by anchors nearly as long as the strings: what does
not share one of those has no string in common. That leaves few windows, however
many surroundings a passage has. They are compared by rolling hashes in the order
of their places, so every string's first place is known and stays. That happens
in one task for each anchor, unless very many segments have it: their windows are
spread by hash, and the first place of each hash is found by aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables, words
from obsframe.llm.segments import Cut, Tokens, shared_segments
from obsframe.llm.sorted_rows import whole_lists

RUN = 32
#: Segments with one anchor that one task may compare.
TOGETHER = 1000


def _byte_tokens(rows: pa.RecordBatch) -> Tokens:
    data, offsets = words.text_bytes(rows.column("text"))
    return Tokens(words.byte_values(data), offsets)


def _window_hashes(contents: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, place in it and hash of every window of segments with ``counts`` windows."""
    data = words.byte_values(np.frombuffer(b"".join(contents), np.uint8))
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(counts + size - 1) - (counts + size - 1), counts) + place
    return row, place, words.run_hashes(data, start, start + size)


def _later_places(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of windows that another segment of the same anchor has at an earlier place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_lists(batches, "anchor"):
            if not len(rows["anchor"]):
                continue
            row, place, hashes = _window_hashes(rows["content"], rows["windows"].astype(np.int64), size)
            order = np.argsort(hashes, kind="stable")  # equal windows stay in the order of their places
            later = np.zeros(len(row), bool)
            later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            at = np.flatnonzero(later)
            new = (np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0)
            first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else at
            begin = rows["first"].astype(np.int64)[row[first]]
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"][row[first]]), pa.array(begin + place[first]), pa.array(begin + place[last] + size)], ["doc_id", "first", "last"])

    return find


def _windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for every window of the segments."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("first", "windows", "content")}
            row, place, hashes = _window_hashes(columns["content"], columns["windows"].astype(np.int64), size)
            same = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(same), pa.array(hashes.view(np.int64)), batch.column("doc_id").take(same), pa.array(columns["first"][row] + place)], ["anchor", "hash", "doc_id", "first"]
            )

    return split


def _later_windows(segments: DataFrame, size: int) -> DataFrame:
    """(doc_id, first, last) of every window that has an equal one at an earlier place.

    Windows of one hash are combined before they are shuffled, so no task holds
    all segments of an anchor.
    """
    kind = dict(segments.dtypes)["doc_id"]
    windows = segments.mapInArrow(_windows(size), f"anchor long, hash long, doc_id {kind}, first long")
    leads = windows.groupBy("anchor", "hash").agg(F.min(F.struct("doc_id", "first")).alias("lead"), F.count("*").alias("n"))
    repeated = tables.stored(leads.where("n > 1").drop("n"), "first-windows")
    later = windows.join(repeated, ["anchor", "hash"]).where(F.struct("doc_id", "first") != F.col("lead"))
    return later.select("doc_id", "first", (F.col("first") + size).alias("last"))


def _contents(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes of the listed segments, named by document and first window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, segments) in enumerate(zip(batch.column("text"), batch.column("segments"))):
                raw, fields = text.as_py().encode(), segments.values
                first, count = (fields.field(n).to_numpy() for n in ("first", "windows"))
                content = [raw[a : a + n + size - 1] for a, n in zip(first.tolist(), count.tolist())]
                same = batch.column("doc_id").take(pa.array(np.full(len(first), row)))
                yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([same, pa.array(first)], ["doc_id", "first"]), pa.array(content, pa.binary())], ["doc_id", "text"])

    return read


def later_spans(docs: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, spans) of the documents with strings of ``size`` bytes that start earlier too.

    ``spans`` lists (first, last) byte places, last not included; they may overlap.
    """
    kind = dict(docs.dtypes)["doc_id"]
    shared = shared_segments(docs, Cut(size, RUN, _byte_tokens))
    lists = shared.where("mixed and leads").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("segments"))
    pieces = docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(_contents(size), f"doc_id struct<doc_id: {kind}, first: int>, text binary")
    pieces = tables.stored(pieces, "segment-contents")
    closer = shared_segments(pieces, Cut(size, size - (size - RUN) // 6, _byte_tokens))

    place = (F.col("doc_id.first") + F.col("first")).alias("first")
    content = F.substring("text", F.col("first") + 1, F.col("windows") + (size - 1)).alias("content")
    parts = closer.where("mixed and leads").join(pieces, "doc_id").select("doc_id.doc_id", place, "windows", "anchor", (F.col("crowd") > TOGETHER).alias("crowded"), content)
    parts = tables.stored(parts, "part-contents")
    by_place = parts.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
    some = by_place.mapInArrow(_later_places(size), f"doc_id {kind}, first long, last long")
    many = _later_windows(parts.where("crowded"), size)
    copies = shared.where("not leads").select("doc_id", "first", "windows").union(closer.where("not leads").select("doc_id.doc_id", place, "windows"))
    # Equal texts with the same doc_id have no order: each counts as a later copy of the other.
    again = shared.where("mixed and leads and copies > 1").where(F.col("crowd") <= TOGETHER).groupBy("doc_id", "first", "windows", "digest").agg(F.count("*").alias("n"))
    copies = copies.union(again.where("n > 1").select("doc_id", "first", "windows"))
    whole = copies.select("doc_id", F.col("first").cast("long"), (F.col("first") + F.col("windows") + (size - 1)).cast("long").alias("last"))
    return whole.union(some).union(many).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            raw = np.frombuffer(text.as_py().encode(), np.uint8)
            steps = np.zeros(len(raw) + 1, np.int64)
            np.add.at(steps, spans.values.field("first").to_numpy(), 1)
            np.add.at(steps, spans.values.field("last").to_numpy(), -1)
            gone = np.cumsum(steps[:-1]) > 0
            found.append((int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), raw[~gone].tobytes()))
        columns = [pa.array(list(c), t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))] if found else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_removed", "n_spans", "kept"])


def first_places_only(docs: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, n_removed, n_spans, kept) of the documents that lose bytes.

    A byte of the UTF-8 text goes if a string of ``size`` bytes around it also
    starts earlier: in a document with a smaller doc_id, or further up in the
    same one. ``kept`` holds the remaining bytes, which may break a character.
    ``doc_id`` tells the documents apart. Null, empty and shorter texts lose
    nothing.
    """
    kind = dict(docs.dtypes)["doc_id"]
    joined = docs.select("doc_id", "text").join(later_spans(docs, size), "doc_id")
    return joined.mapInArrow(_removed, f"doc_id {kind}, n_removed long, n_spans long, kept binary")


def count_later_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document; see ``first_places_only``."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    every = docs.select("doc_id", F.octet_length(raw).cast("long").alias("n_bytes"), F.sha2(raw, 256).alias("whole_sha256"))
    changed = first_places_only(docs, size).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha256"))
    return every.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_removed", "n_spans")), F.coalesce("sha256", "whole_sha256").alias("kept_sha256")
    )


def document_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the folder's documents lose when strings of 100 bytes stay only where they come first."""
    return count_later_bytes(tables.read(spark, folder, "documents"))
