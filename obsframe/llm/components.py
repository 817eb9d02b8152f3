"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.llm import tables


def _stars(links: DataFrame) -> DataFrame:
    """Hang every node under the smallest node it or a neighbour touches; components stay the same."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    moved = small.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(small.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of each node that ``links`` (two columns of ids) names.

    A component is called after its smallest node. The number of rounds grows
    with the logarithm of the longest chain; each is written to the shared work
    folder. Links with a null or from a node to itself say nothing.
    """
    a, b = links.columns
    first = links.where(f"{a} != {b}").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, state = tables.stored(first, "links"), None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())
        state, now = after, tables.stored(_stars(now), "links")
