"""Deal records to shards of near equal bytes through a stored map of virtual slots.

A record's hash fixes its slot for good; a small table maps slots to shards.
Rebalancing edits that table only, so records of untouched slots stay where
they are. All work is DataFrame expressions: records are only hashed, counted
and joined with the map, whose size is the number of slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.llm import tables

SLOTS = 8192
SHARDS = 40
#: Bytes a record takes beside its text.
RECORD_OVERHEAD = 16


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot that ``records`` (virtual_slot, size) fill."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def _dealt(loose: DataFrame, loads: DataFrame) -> DataFrame:
    """Give each loose slot, the largest first, to the shard that is lightest by then.

    Both tables are folded as one array each; they hold at most a row for each
    slot and each shard.
    """
    slots = loose.agg(F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot"))).alias("slots"))
    shards = loads.agg(F.array_sort(F.collect_list(F.struct("load", "shard"))).alias("shards"))
    nothing = F.array().cast("array<struct<virtual_slot:int,shard:int>>")

    def give(state: Column, slot: Column) -> Column:
        first = F.element_at(state["shards"], 1)
        # An empty slot weighs one byte, so that empty slots spread too.
        heavier = F.struct((first["load"] - F.least(slot["less"], F.lit(-1))).alias("load"), first["shard"].alias("shard"))
        return F.struct(
            F.array_sort(F.concat(F.slice(state["shards"], 2, F.size(state["shards"]) - 1), F.array(heavier))).alias("shards"),
            F.concat(state["dealt"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), first["shard"].alias("shard")))).alias("dealt"),
        )

    folded = F.aggregate("slots", F.struct("shards", nothing.alias("dealt")), give, lambda s: s["dealt"])
    return slots.crossJoin(shards).select(F.inline(folded))  # one row on either side


def slot_map(sizes: DataFrame, shards: int, slots: int = SLOTS, previous: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """A map (version, virtual_slot, shard) that evens out the bytes of the shards.

    Without ``previous`` every slot is dealt anew. With it, a slot keeps its
    shard while that shard still exists and holds no more than its equal part
    of all bytes plus ``slack``; only the rest moves. Versions count from 1.
    """
    spark = sizes.sparkSession
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sized = every.join(sizes, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    all_shards = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    if previous is None:
        return _dealt(sized, all_shards.withColumn("load", F.lit(0).cast("long"))).select(F.lit(1).alias("version"), "virtual_slot", "shard")
    room = F.lit((1 + slack) / shards) * F.sum("bytes").over(Window.partitionBy(F.lit(0)))  # over the slots, whose number is fixed
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    placed = sized.join(previous, "virtual_slot", "left").withColumn("room", room)
    placed = placed.withColumn("stays", F.coalesce((F.col("shard") < shards) & (filled <= F.col("room")), F.lit(False)))
    kept = placed.where("stays")
    loads = all_shards.join(kept.groupBy("shard").agg(F.sum("bytes").alias("load")), "shard", "left").select("shard", F.coalesce("load", F.lit(0)).alias("load"))
    edited = kept.select("virtual_slot", "shard").union(_dealt(placed.where("not stays"), loads))
    version = previous.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
    return edited.crossJoin(F.broadcast(version)).select("version", "virtual_slot", "shard")


def placed_records(records: DataFrame, sizes: DataFrame, mapping: DataFrame, order: list[str]) -> DataFrame:
    """``records`` (virtual_slot, ...) with their ``shard`` and ``slot``, their place in it.

    Places run from 0 without gaps. A slot's records are numbered in ``order``
    and start where the shard's earlier slots end, so no shard is sorted as a
    whole.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = mapping.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_place")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    joined = records.withColumn("place", place).join(F.broadcast(starts), "virtual_slot")  # one row for each slot
    return joined.withColumn("slot", F.col("first_place") + F.col("place")).drop("first_place", "place")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, whatever other columns ``docs`` has.

    Returns doc_id, size (UTF-8 bytes plus the record's own, null as empty),
    text_crc32, law, shard, slot (place in the shard), grown_shard and
    virtual_slot. Repeated rows are records of their own; an empty table gives
    no rows. A record larger than an equal part makes its shard larger too.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select(
        "doc_id", (F.octet_length(raw) + RECORD_OVERHEAD).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), virtual_slot(F.col("doc_id")).alias("virtual_slot")
    )
    records = tables.stored(records, "record-sizes")
    sizes = slot_sizes(records)
    mapping = tables.stored(slot_map(sizes, shards), "slot-map")
    return placed_records(records, sizes, mapping, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard every document of the folder."""
    return shard_documents(tables.read(spark, folder, "documents"))
