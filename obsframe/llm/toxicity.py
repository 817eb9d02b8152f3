"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip-pairs.

FTRL-proximal learns the weights: every coordinate has its own learning rate,
and an L1 term keeps the weights of uninformative features at exactly zero, so
the model is a short list of buckets that is cheap to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm import tables, words

BUCKET_BITS = 22
REJECT_AT = 0.7


@dataclass(frozen=True)
class Ftrl:
    """Learning parameters. ``max_rows`` bounds the labelled sample that is fitted."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 8
    parts: int = 1
    max_rows: int = 24_000


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(block: words.TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text row, bucket) of every word, neighbouring pair and pair around one word."""
    h, text = block.hashes, np.repeat(np.arange(len(block.counts)), block.counts)
    rows, hashes = [text], [h]
    for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        if len(h) > gap:
            same = text[gap:] == text[:-gap]
            rows.append(text[gap:][same])
            hashes.append(words.mix(h[:-gap] * np.uint64(3) + h[gap:] + np.uint64(salt))[same])
    return np.concatenate(rows), np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            rows, buckets = _features(words.word_block(part, words.LETTERS_DIGITS, lower=True))
            pairs = np.unique(rows.astype(np.uint64) << np.uint64(BUCKET_BITS) | buckets)
            cuts = np.searchsorted(pairs >> np.uint64(BUCKET_BITS), np.arange(len(part) + 1, dtype=np.uint64))
            values = (pairs & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32)
            values = np.insert(values, cuts[1:], 1 << BUCKET_BITS)  # the intercept, last in every text
            lists = pa.ListArray.from_arrays(pa.array((cuts + np.arange(len(cuts))).astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays([part.column("part"), part.column("label"), part.column("place"), lists], ["part", "label", "place", "buckets"])


def _fit_part(params: Ftrl) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", kind="stable")
        size = (1 << BUCKET_BITS) + 1  # the last coordinate is the intercept
        z, n = np.zeros(size), np.zeros(size)

        def weights(at: np.ndarray, l1: np.ndarray) -> np.ndarray:
            zs = z[at]
            return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((params.beta + np.sqrt(n[at])) / params.alpha + params.l2)

        examples = rows["buckets"]
        limits = np.full(1 + max(map(len, examples)), params.l1)
        limits[-1] = 0.0  # the intercept, always last, is not shrunk
        for _ in range(params.epochs):
            for at, label in zip(examples, rows["label"]):
                w = weights(at, limits[-len(at) :])
                gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                squares = n[at]
                z[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / params.alpha * w
                n[at] = squares + gradient**2
        used = np.flatnonzero(n)
        final = weights(used, np.where(used == size - 1, 0.0, params.l1))
        return pd.DataFrame({"bucket": used[final != 0], "weight": final[final != 0]})

    return fit


def train_toxicity(labelled: DataFrame, params: Ftrl = Ftrl()) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, toxic 0/1); rows with a null label teach nothing.

    At most about ``params.max_rows`` rows are used, chosen by a hash of their
    id. They are dealt to ``params.parts`` tasks, each of which runs FTRL over
    its share in hash order; the model is the mean of their weights. Without
    any labelled row every text scores 0.5.
    """
    place = F.xxhash64(F.lit(17), "doc_id")
    known = labelled.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("label"), place.alias("place"))
    count = known.count()
    if not count:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    share = min(1.0, params.max_rows / count)
    steps = 1 << 20
    sample = known.where(F.pmod("place", F.lit(steps)) < round(share * steps))
    sample = sample.withColumn("part", F.pmod(F.shiftright("place", 20), F.lit(params.parts)).cast("int"))
    lists = sample.mapInArrow(_feature_lists, "part int, label double, place long, buckets array<int>")
    parts = lists.groupBy("part").applyInPandas(_fit_part(params), "bucket long, weight double")
    mean = parts.groupBy("bucket").agg((F.sum("weight") / params.parts).alias("weight")).toPandas().sort_values("bucket")
    last = mean["bucket"] == 1 << BUCKET_BITS
    return ToxicityModel(mean["bucket"][~last].to_numpy(), mean["weight"][~last].to_numpy(), float(mean["weight"][last].sum()))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a last column ``toxicity_score`` between 0 and 1, from ``text`` alone.

    Null and empty texts have no features and get the intercept's score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity_score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[model.buckets] = model.weights
        for batch in batches:
            for part in words.slices(batch):
                rows, buckets = _features(words.word_block(part, words.LETTERS_DIGITS, lower=True))
                hit = np.flatnonzero(table[buckets])
                pairs = np.unique(rows[hit].astype(np.uint64) << np.uint64(BUCKET_BITS) | buckets[hit])
                found = table[pairs & np.uint64((1 << BUCKET_BITS) - 1)]
                total = np.bincount((pairs >> np.uint64(BUCKET_BITS)).astype(np.int64), found, len(part)) + model.intercept
                values = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], [*part.schema.names, "toxicity_score"])

    return docs.mapInArrow(score, schema)


def learns_from(doc_id: str = "doc_id") -> Column:
    """Rows whose labels may be learned from; the other third stays held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1


def _trained_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    known = labels.where(learns_from()).select("doc_id", "toxic")
    return train_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the rejection threshold, columns unchanged."""
    scored = toxicity_scores(tables.packed(docs), _trained_on(docs, labels))
    return scored.where(F.col("toxicity_score") < REJECT_AT).select(tables.unpacked(docs.columns))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder with a model of its labelled two thirds."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    model = _trained_on(docs, tables.read(spark, folder, "labels"))
    score = F.col("toxicity_score")
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(~learns_from(), F.lit(False)).alias("held_out"), score.alias("score"), (score >= REJECT_AT).cast("int").alias("predicted")
    )
