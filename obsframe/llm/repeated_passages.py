"""Remove every passage of a given number of words that occurs more than once.

The corpus' suffixes form one suffix tree, cut into subtrees by variable-length
prefixes: range partitioning picks them so that each part fits a task. Within a
part the suffixes come sorted, and the words that neighbours have in common are
the depths of the tree's inner nodes; a node as deep as a passage is long has
only repeated passages below it. Suffixes that cannot reach such a node are left
out beforehand: those of segments whose anchor is unique, and all but the first
of equal segments, which are repeated anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables, words
from obsframe.llm.segments import Cut, Tokens, shared_segments


def _word_tokens(rows: pa.RecordBatch) -> Tokens:
    block = words.word_block(rows, words.NOT_SPACE, lower=False)
    return Tokens(block.hashes, block.word_offsets)


def _suffixes(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The suffixes at the listed segments' windows, as far as a passage reaches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, segments in zip(batch.column("text"), batch.column("segments").to_pylist()):
                have = text.as_py().encode().split()  # bytes split at ASCII white space only
                digests, places, suffixes = [], [], []
                for s in segments:
                    for i in range(s["windows"]):
                        digests.append(s["digest"])
                        places.append(i)
                        suffixes.append(b" ".join(have[s["first"] + i : s["first"] + i + size]))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(places, pa.int32()), pa.array(suffixes, pa.binary())], ["digest", "place", "suffix"])

    return cut


def _deep_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those below an inner node as deep as the suffixes are long.

    Suffixes end where a passage does, so that is where neighbours are equal.
    """
    before: tuple[int, int, bytes] | None = None  # the last leaf, not yet known to be deep
    for batch in batches:
        if not batch.num_rows:
            continue
        suffix = batch.column("suffix")
        same = np.asarray(pc.equal(suffix[1:], suffix[:-1]).to_numpy(zero_copy_only=False), bool)
        joins = before is not None and before[2] == suffix[0].as_py()
        deep = np.concatenate([[joins], same]) | np.concatenate([same, [False]])
        digests, places = batch.column("digest").to_numpy()[deep], batch.column("place").to_numpy()[deep]
        if joins:
            digests, places = np.append(digests, before[0]), np.append(places, before[1]).astype(np.int32)
        before = (batch.column("digest")[-1].as_py(), batch.column("place")[-1].as_py(), suffix[-1].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(places)], ["digest", "place"])


def repeated_spans(docs: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, spans) of the documents that hold a repeated passage.

    ``spans`` lists (first, last) word places of passages of ``size`` words or
    more, last not included; they may overlap.
    """
    shared = shared_segments(docs, Cut(size, 8, _word_tokens))
    lists = shared.where("mixed and leads").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows", "digest")).alias("segments"))
    suffixes = docs.select("doc_id", "text").join(lists, "doc_id").select("text", "segments").mapInArrow(_suffixes(size), "digest long, place int, suffix binary")
    parts = suffixes.repartitionByRange("suffix").sortWithinPartitions("suffix")
    deep = parts.mapInArrow(_deep_leaves, "digest long, place int").distinct()
    whole = shared.where("copies > 1").select("doc_id", "first", (F.col("first") + F.col("windows") + (size - 1)).alias("last"))
    some = shared.where("copies = 1").join(deep, "digest").select("doc_id", (F.col("first") + F.col("place")).alias("first"), (F.col("first") + F.col("place") + size).alias("last"))
    return whole.union(some).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _sha256(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t.as_py() or "").encode().split() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()), pa.array(list(map(_sha256, texts)), pa.string())], ["doc_id", "n_words", "whole_sha256"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            have = text.as_py().encode().split()
            steps = np.zeros(len(have) + 1, np.int64)
            first, last = (spans.values.field(i).to_numpy() for i in (0, 1))
            np.add.at(steps, first, 1)
            np.add.at(steps, last, -1)
            stays = np.cumsum(steps[:-1]) == 0
            kept.append(b" ".join(have[i] for i in np.flatnonzero(stays)))
            removed.append(len(have) - int(stays.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, n_removed, kept_text) of the documents that lose words.

    Words are runs without ASCII white space, taken as they are. A word goes if
    it lies in any passage of ``size`` words that starts at another place of the
    corpus too; all places lose it. ``doc_id`` tells the documents apart. Null,
    empty and shorter texts lose nothing.
    """
    kind = dict(docs.dtypes)["doc_id"]
    joined = docs.select("doc_id", "text").join(repeated_spans(docs, size), "doc_id")
    return joined.mapInArrow(_removed, f"doc_id {kind}, n_removed long, kept_text string")


def count_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document; see ``without_repeats``."""
    kind = dict(docs.dtypes)["doc_id"]
    every = docs.select("doc_id", "text").mapInArrow(_counted, f"doc_id {kind}, n_words long, whole_sha256 string")
    changed = without_repeats(docs, size).select("doc_id", "n_removed", F.sha2("kept_text", 256).alias("sha256"))
    return every.join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("sha256", "whole_sha256").alias("kept_sha256")
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the folder's documents lose when passages of 35 words may occur only once."""
    return count_repeats(tables.read(spark, folder, "documents"))
