"""A manifest of a dataset as a hash tree: one root for all rows, and a proof for each.

Rows are leaves; neighbours are hashed together level by level until one digest
is left, per part of the dataset and then over the parts. Changing, adding or
losing a row changes the root, and a row's proof (the digests beside its way
up) shows that it belongs to the root without reading any other row.

The tree is worked through forward in time: nodes have labels in an order that
puts children first, and each sends its digest to its parent through a queue
ordered by label. The outer part of that queue is a table, sorted and spilled
by Spark, whose blocks hold a bounded number of leaves each; within a block the
queue is a heap that never holds more than one digest a level. The blocks' own
digests are the leaves of the next table. On the way back the labels run in
reverse, and each node hands its children their part of the proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.llm.tables import stored

#: Levels of the tree that one block spans, unless asked otherwise; it has 2 to that power leaves.
SPAN = 12

#: Where the digest beside a step of a proof stands; a node alone in its run has none.
LEFT, RIGHT, ALONE = "<>."


def row_digest(*columns: str) -> Column:
    """SHA-256 (lowercase hex) of a row's values: each null as ``-``, else its length in bytes, ``:`` and the value."""
    texts = (F.col(c).cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Rows with their ``place`` (from 0) within ``part`` (never null), and ``size``, the number of rows there.

    Parts of any size are sorted in ranges; only the numbers of rows that each
    range has of each part are added up. The sorted rows are stored, so that
    ranges stay the same between counting and numbering.
    """
    ranges = rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order)
    ranges = stored(ranges.withColumns({"run": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "leaves")
    runs = ranges.groupBy(part, "run").agg(F.count("*").alias("n"), F.min("at").alias("start"))
    whole = Window.partitionBy(part)
    before = F.sum("n").over(whole.orderBy("run")) - F.col("n") - F.col("start")
    runs = runs.select(part, "run", before.alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranges.join(runs, [part, "run"]).withColumn("place", F.col("at") + F.col("shift")).drop("run", "at", "shift")


def _join(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def sweep(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest over ``leaves`` after ``levels`` levels, and all nodes (level, place, children) in order of label.

    A node's label is (last leaf below it, level): children come before their
    parents, and of the digests on their way at most two a level wait.
    """
    last, root = len(leaves) - 1, leaves[0]
    queue: list[tuple[tuple[int, int], int, str]] = []
    nodes = []

    def send(level: int, place: int, digest: str) -> None:
        if level < levels:
            label = min(((place // 2 + 1) << (level + 1)) - 1, last), level + 1
            heappush(queue, (label, place, digest))

    for leaf, digest in enumerate(leaves):
        send(0, leaf, digest)
        while queue and queue[0][0][0] == leaf:
            label, place, child = heappop(queue)
            children = [child]
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[2])
            root = _join(children)
            nodes.append((label[1], place // 2, children))
            send(label[1], place // 2, root)
    return root, nodes


def hand_down(nodes: list[tuple[int, int, list[str]]], levels: int, sides: str, proof: bytes) -> dict[int, tuple[str, bytes]]:
    """The reversed sweep: each leaf's proof, given that of the topmost node."""
    proofs = {(levels, 0): (sides, proof)}
    for level, place, children in reversed(nodes):
        sides, proof = proofs.pop((level, place))
        if len(children) == 1:
            proofs[level - 1, 2 * place] = ALONE + sides, proof
        else:
            proofs[level - 1, 2 * place] = RIGHT + sides, bytes.fromhex(children[1]) + proof
            proofs[level - 1, 2 * place + 1] = LEFT + sides, bytes.fromhex(children[0]) + proof
    return {place: found for (_, place), found in proofs.items()}


def _blocks(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[tuple[str, int], list[tuple]]]:
    """The rows of one block after the other, as they stream past."""
    rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in ["part", "block", *columns])))
    for key, group in groupby(rows, key=lambda row: row[:2]):
        yield key, [row[2:] for row in group]


def _levels(span: int, size: int) -> int:
    return min(span, (size - 1).bit_length())


def _digests(span: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (part, block), leaves in _blocks(batches, ["size", "digest"]):
        size = leaves[0][0]
        root, _ = sweep([digest for _, digest in leaves], _levels(span, size))
        yield pd.DataFrame({"part": [part], "place": [block], "size": [(size - 1 >> span) + 1], "digest": [root]})


def _proofs(span: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (part, block), rows in _blocks(batches, ["place", "size", "digest", "row_id", "sides", "proof"]):
        (*_, sides, proof), *leaves = rows
        levels = _levels(span, leaves[0][1])
        digests = [leaf[2] for leaf in leaves]
        found = hand_down(sweep(digests, levels)[1], levels, sides, proof)
        proofs = [found[i] for i in range(len(leaves))]
        yield pd.DataFrame({
            "part": part, "place": [leaf[0] for leaf in leaves], "digest": digests, "row_id": [leaf[3] for leaf in leaves],
            "sides": [sides for sides, _ in proofs], "proof": [proof for _, proof in proofs],
        })


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("part", "block").sortWithinPartitions("part", "block", "place")


def _climb(nodes: DataFrame, span: int) -> DataFrame:
    """The blocks of ``nodes`` (part, place, size, digest) as nodes of their own; they are few, and stored."""
    blocks = nodes.select("part", F.shiftright("place", span).alias("block"), "place", "size", "digest")
    return stored(_in_blocks(blocks).mapInPandas(partial(_digests, span), "part string, place long, size long, digest string"), "blocks")


def _descend(nodes: DataFrame, above: DataFrame, span: int) -> DataFrame:
    """Proofs of ``nodes`` from those of their blocks (part, place, sides, proof), which lead each block's rows."""
    leaves = nodes.select("part", F.shiftright("place", span).alias("block"), "place", "size", "digest", "row_id")
    heads = above.select("part", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("size"), "sides", "proof")
    rows = _in_blocks(leaves.unionByName(heads, allowMissingColumns=True))
    return rows.mapInPandas(partial(_proofs, span), "part string, place long, digest string, row_id string, sides string, proof binary")


def _tree(nodes: DataFrame, span: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of nodes from the leaves up, and the one node (part, digest) that each part ends in."""
    tables = [nodes]
    while True:
        tables.append(_climb(tables[-1], span))
        if tables[-1].where("size > 1").isEmpty():
            return tables[:-1], tables[-1].select("part", "digest")


def _prove(tables: list[DataFrame], tops: DataFrame, span: int) -> DataFrame:
    """Hand proofs down from the tops (part, sides, proof) through all tables to the leaves."""
    proofs = tops.withColumn("place", F.lit(0).cast("long"))
    for table in reversed(tables):
        proofs = _descend(table if "row_id" in table.columns else table.withColumn("row_id", F.lit(None).cast("string")), proofs, span)
    return proofs


def merkle_manifest(rows: DataFrame, row_id: str, part: str, columns: list[str], span: int = SPAN) -> DataFrame:
    """One row for each of ``rows``: its id, ``leaf``, ``subroot``, ``root``, ``sides`` and ``proof``.

    ``leaf`` is the ``row_digest`` of ``columns``. Leaves of equal ``part`` (a
    null is a part too, and the first) go by id, then digest; every two
    neighbours become the SHA-256 of their digests, one left over that of its
    own, until the ``subroot`` is left. The subroots, ordered by part as bytes,
    give the ``root`` in the same way. ``proof`` holds the digests beside the
    way up (32 bytes each), ``sides`` where they stand. Without rows there is
    no manifest; repeated rows are leaves of their own. ``span`` is the number of
    levels worked through in one block.
    """
    named = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("-")).alias("part"),
        F.col(row_id).alias("id"), row_digest(*columns).alias("digest"),
    )
    leaves = numbered(named, "part", ["id", "digest"]).withColumn("row_id", F.col("id").cast("string"))
    tables, subroots = _tree(leaves, span)
    parts = numbered(subroots.select(F.lit("").alias("all"), "part", "digest"), "all", ["part"])
    upper, root = _tree(parts.select(F.col("all").alias("part"), "place", "size", "digest", F.col("part").alias("row_id")), span)
    empty = root.select("part", F.lit("").alias("sides"), F.lit(b"").alias("proof"))
    tops = stored(_prove(upper, empty, span).select(F.col("row_id").alias("part"), "sides", "proof", F.col("digest").alias("subroot")), "parts")
    proofs = _prove(tables, tops.drop("subroot"), span)
    return (
        proofs.join(tops.select("part", "subroot"), "part").join(F.broadcast(root.select(F.col("digest").alias("root"))))
        .select(F.col("row_id").cast(rows.schema[row_id].dataType).alias(row_id), F.col("digest").alias("leaf"), "subroot", "root", "sides", "proof")
    )


def folded(leaf: Column, sides: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def step(state: Column, i: Column) -> Column:
        side = F.substring(sides, i, F.lit(1))
        beside = F.lower(F.hex(F.substring(proof, state["at"], F.lit(32))))
        both = F.when(side == LEFT, F.concat(beside, state["digest"])).when(side == RIGHT, F.concat(state["digest"], beside)).otherwise(state["digest"])
        return F.when(i == 0, state).otherwise(
            F.struct(F.sha2(both, 256).alias("digest"), (state["at"] + F.when(side == ALONE, 0).otherwise(32)).alias("at"))
        )

    start = F.struct(leaf.alias("digest"), F.lit(1).alias("at"))
    return F.aggregate(F.sequence(F.lit(0), F.length(sides)), start, step)["digest"]


def verify(rows: DataFrame, manifest: DataFrame, row_id: str, columns: list[str]) -> DataFrame:
    """``manifest`` with what today's ``rows`` lead to: ``folded_root``, and ``verified``, whether that is the root.

    Rows that are gone are not verified and have a null ``folded_root``; new
    rows are not in the manifest. Ids have to be unique.
    """
    today = rows.select(row_id, row_digest(*columns).alias("today"))
    found = manifest.join(today, row_id, "left").withColumn("folded_root", folded(F.col("today"), F.col("sides"), F.col("proof")))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("today")
