"""Groups of nearly parallel vectors, found through short binary codes.

Iterative quantisation learns rotations whose signs give balanced codes with
little loss. The codes are cut into pieces, one lookup table for each: vectors
that agree in a whole piece and differ in few bits altogether are candidates,
and their original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables
from obsframe.llm.components import components


@dataclass(frozen=True)
class CodeParameters:
    """``tables`` pieces of ``piece_bits`` bits each.

    Larger collections want more bits to a piece, and more tables to make up
    for it. ``max_rows`` bounds the sample that the rotations are learned from.
    """

    piece_bits: int = 12
    tables: int = 24
    max_differing: float = 0.27
    rounds: int = 30
    max_rows: int = 10_000

    @property
    def word_pieces(self) -> int:
        return 63 // self.piece_bits

    @property
    def words(self) -> int:
        return -(-self.tables // self.word_pieces)

    @property
    def word_names(self) -> list[str]:
        return [f"word{i}" for i in range(self.words)]


def learn_rotation(rows: np.ndarray, bits: int, rounds: int, seed: int) -> np.ndarray:
    """Turn the axes until the signs of the rotated rows lie close to the rows themselves."""
    start = np.random.default_rng(seed).normal(size=(rows.shape[1], rows.shape[1]))
    rotation = np.linalg.qr(start)[0][:, :bits]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(rows.T @ np.sign(rows @ rotation), full_matrices=False)
        rotation = left @ right
    return rotation


def _learn(classes: DataFrame, params: CodeParameters) -> np.ndarray:
    """All rotations side by side, fitted to a bounded sample of unit vectors."""
    share = min(1.0, params.max_rows / max(1, classes.count()))
    sample = classes.where(F.pmod(F.xxhash64(F.lit(3), "class_id"), F.lit(1 << 20)) < round(share * (1 << 20)))
    vectors = [np.array(r.vector) for r in sample.select("vector").toLocalIterator()]
    width = max(map(len, vectors), default=1)
    rows = np.array([np.pad(v, (0, width - len(v))) / np.linalg.norm(v) for v in vectors]).reshape(-1, width)
    wanted, parts = params.piece_bits * params.tables, []
    while wanted > 0:
        parts.append(learn_rotation(rows, min(width, wanted), params.rounds, len(parts)))
        wanted -= parts[-1].shape[1]
    return np.concatenate(parts, axis=1)


def _with_codes(classes: DataFrame, rotation: np.ndarray, params: CodeParameters) -> DataFrame:
    """Each class with its pieces, and the same bits in few whole numbers (``words``) for fast comparison."""
    sent = classes.sparkSession.sparkContext.broadcast(rotation)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(sent.value)
        for batch in batches:
            vectors = [np.asarray(v, np.float64)[:width] for v in batch.column("vector").to_pylist()]
            rows = np.array([np.pad(v, (0, width - len(v))) for v in vectors]).reshape(-1, width)
            bits = (rows @ sent.value > 0).reshape(len(rows), params.tables, params.piece_bits)
            pieces = (bits * (1 << np.arange(params.piece_bits))).sum(axis=2)
            full = np.pad(pieces, ((0, 0), (0, params.words * params.word_pieces - params.tables)))
            words = (full.reshape(len(rows), params.words, params.word_pieces) << params.piece_bits * np.arange(params.word_pieces)).sum(axis=2)
            arrays = [batch.column("class_id"), batch.column("label"), pa.array(list(pieces.astype(np.int32)), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, words.T)], ["class_id", "label", "pieces", *params.word_names])

    words = "".join(f", {name} long" for name in params.word_names)
    return classes.select("class_id", "label", "vector").mapInArrow(encode, f"class_id long, label {dict(classes.dtypes)['label']}, pieces array<int>{words}")


def _candidates(coded: DataFrame, params: CodeParameters) -> DataFrame:
    """Pairs (a, b) of classes that agree in a piece and differ in few bits, each pair once.

    A pair counts only in the first piece where it agrees. A piece where both
    agree is a field of zeros in the exclusive or of their words; taking one
    from every field sets the top bit of the lowest such field, and otherwise
    at most those of fields above it.
    """
    ones = sum(1 << params.piece_bits * i for i in range(params.word_pieces))
    tops = ones << (params.piece_bits - 1)

    def earlier(word: int) -> list[int]:
        """For each place, the top bits of this word's fields that come before it."""
        slots = [min(max(place - word * params.word_pieces, 0), params.word_pieces) for place in range(params.tables)]
        return [tops & ((1 << params.piece_bits * n) - 1) for n in slots]

    rows = coded.select("class_id", "label", *params.word_names, F.posexplode("pieces").alias("place", "piece"))
    masks = [F.get(F.array(*[F.lit(m).cast("long") for m in earlier(i)]), F.col("place")).alias(f"before{i}") for i in range(params.words)]
    a, b = rows.select("*", *masks).alias("a"), rows.alias("b")
    changed = [F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")) for name in params.word_names]
    differing = reduce(add, map(F.bit_count, changed))
    agreed = [(x - F.lit(ones)).bitwiseAND(F.bitwise_not(x)).bitwiseAND(F.col(f"a.before{i}")) for i, x in enumerate(changed)]
    meet = reduce(and_, [F.col(f"a.{key}") == F.col(f"b.{key}") for key in ("label", "place", "piece")])
    close = differing <= int(params.max_differing * params.piece_bits * params.tables)
    first = reduce(lambda x, y: x.bitwiseOR(y), agreed) == 0
    pairs = a.join(b, meet & (F.col("a.class_id") < F.col("b.class_id")) & close & first)
    return pairs.select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b"))


def _with_cosine(pairs: DataFrame, least: float) -> DataFrame:
    """Of pairs with vectors ``va`` and ``vb`` of one length, those whose cosine in double precision is ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            va, vb = (np.asarray(batch.column(name).flatten(), np.float64) for name in ("va", "vb"))
            offsets = np.asarray(batch.column("va").offsets)
            dot = lambda x, y: np.add.reduceat(x * y, offsets[:-1] - offsets[0])
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(dot(va, vb) / np.sqrt(dot(va, va) * dot(vb, vb)) >= least))

    return pairs.select("a", "b", "na", "nb", "va", "vb").mapInArrow(compare, "a long, b long, na long, nb long")


def similar_vectors(vectors: DataFrame, least: float = 0.93, params: CodeParameters = CodeParameters()) -> DataFrame:
    """Link vectors of the same label with a cosine of ``least`` or more.

    ``vectors`` has vec_id, label, embedding and maybe other columns. Returns
    for each row vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable, its own included) and kept (whether that is
    itself). Every pair returned as linked is one; a pair right at the limit is
    missed about once in a hundred times. Vectors that are null, zero or hold
    null or non-finite numbers, or have no label, link with nothing. Equal
    vectors count as one in the search.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    classes = tables.stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")

    coded = tables.stored(_with_codes(classes, _learn(classes, params), params), "vector-codes")
    originals = [classes.select(F.col("class_id").alias(x), F.col("vector").alias(f"v{x}"), F.col("copies").alias(f"n{x}")) for x in "ab"]
    pairs = _candidates(coded, params).join(originals[0], "a").join(originals[1], "b").where(F.size("va") == F.size("vb"))
    links = tables.stored(_with_cosine(pairs, least), "vector-links")
    degrees = links.select(F.col("a").alias("class_id"), F.col("nb").alias("n")).union(links.select("b", "na")).groupBy("class_id").agg(F.sum("n").alias("linked"))
    found = components(links.select("a", "b")).withColumnRenamed("node", "class_id")
    named = classes.join(degrees, "class_id", "left").join(found, "class_id", "left").select(
        "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id")
    )
    joined = vectors.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the folder's embeddings."""
    return similar_vectors(tables.read(spark, folder, "embeddings"))
