"""The corpus stages one after the other on a small folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from obsframe.llm.decontamination import remove_benchmark_text
from obsframe.llm.jaccard_join import keep_one_of_each
from obsframe.llm.toxicity import drop_toxic


def test_stages_keep_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf_small)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        left = kept.select("doc_id").distinct().count()
        assert 0.7 * before.select("doc_id").distinct().count() <= left
    shards = corpus_pipeline.sharded(spark, kept, sf_small)
    assert shards.count() == kept.count()


def test_other_columns_and_text_ids_pass_unharmed(spark, sf_small):
    """Columns with the names that stages use inside, and ids that are texts."""
    names = ["toxicity_score", "leak", "n_cuts", "cut_spans", "row", "digest", "copies", "shard"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("concat('d', doc_id) as doc_id", "text", "lang", "n_chars", *(f"'kept' as {n}" for n in names))
    kept = docs
    for table, stage in (("toxicity", drop_toxic), ("benchmark", remove_benchmark_text)):
        other = spark.read.parquet(f"{sf_small}/{'labels' if table == 'toxicity' else table}.parquet")
        if "doc_id" in other.columns:
            other = other.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
        kept = stage(kept, other)
    kept = keep_one_of_each(kept)
    assert kept.dtypes == docs.dtypes and kept.where(" or ".join(f"{n} != 'kept'" for n in names)).isEmpty()
    assert 0.5 * docs.count() < kept.count() < docs.count()
