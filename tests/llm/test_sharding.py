"""Shards: equal bytes, gapless places, and maps that move little when edited."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from obsframe.llm.sharding import shard_documents, slot_map, slot_sizes, virtual_slot


def test_shards_are_even_and_places_gapless(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")).alias("text"), F.lit("x").alias("shard"))
    docs = docs.union(spark.createDataFrame([(5, None, "x"), (5, None, "x"), (None, "", "y")], "doc_id long, text string, shard string"))
    rows = shard_documents(docs, 7).collect()
    assert len(rows) == 3003
    size, places = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert sorted(size) == list(range(7)) and max(size.values()) - min(size.values()) < 300
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {r.size for r in rows if r.doc_id == 4} == {24}
    assert shard_documents(docs.limit(0), 7).count() == 0


def test_an_edited_map_moves_few_slots(spark):
    records = spark.range(5000).select(virtual_slot(F.col("id"), 500).alias("virtual_slot"), F.lit(10).cast("long").alias("size"))
    sizes = slot_sizes(records)
    first = slot_map(sizes, 10, 500)
    second = slot_map(sizes, 11, 500, previous=first)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    assert len(before) == len(after) == 500 and {r.version for r in second.select("version").distinct().collect()} == {2}
    assert sum(before[s] != after[s] for s in after) < 90
    loads = [r.b for r in second.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("b")).collect()]
    assert len(loads) == 11 and max(loads) < 1.05 * 50_000 / 11
