"""From raw documents to shards of a training corpus, one stage after the other.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), where
``folder`` holds the benchmark and label tables, and works on all documents
that the stage before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsframe.llm.decontamination import remove_benchmark_text
from obsframe.llm.jaccard_join import keep_one_of_each
from obsframe.llm.mixing import mixed_documents, smoothed
from obsframe.llm.sharding import shard_documents
from obsframe.llm.tables import read, stored
from obsframe.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what a classifier trained on the labelled documents rejects."""
    return drop_toxic(docs, read(spark, folder, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    return keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str, shortest: int = 8) -> DataFrame:
    """Cut passages of benchmark items out, and drop texts that mostly consist of them.

    Items with fewer than ``shortest`` words stay; 1 cuts them all.
    """
    return remove_benchmark_text(docs, read(spark, folder, "benchmark"), shortest=shortest)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of the rarer languages until the language weights meet their targets."""
    return mixed_documents(docs, read(spark, folder, "labels"), smoothed())


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark text", without_benchmark_text),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
