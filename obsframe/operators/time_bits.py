"""Which (station, time) pairs a store has, as one bit for each.

A run over a store that is nearly full needs to know, for every value it reads,
whether the value's station and time are stored already. As rows those pairs
are as many as the store's; as bits, 64 times of a grid are one row, so they
travel to the values and nothing stored is folded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid, ntz, seconds_between
from obsframe.operators.joins import checked_broadcast
from obsframe.session import stored

BITS = 64


def _place(time: Column, times: TimeGrid) -> Column:
    return F.floor(seconds_between(ntz(times.start), time) / times.step_s)


def time_bits(pairs: DataFrame, times: TimeGrid) -> DataFrame:
    """(station_key, word, bits) of the pairs (station_key, obs_time) on the grid; other pairs are left out."""
    on_grid = pairs.filter(times.contains(F.col("obs_time"))).withColumn("__place", _place(F.col("obs_time"), times))
    bit = F.expr(f"shiftleft(1L, cast(pmod(__place, {BITS}) as int))")
    return stored(on_grid.groupBy("station_key", F.floor(F.col("__place") / BITS).alias("word")).agg(F.bit_or(bit).alias("bits")), "time-bits")


def without_pairs(rows: DataFrame, bits: DataFrame, times: TimeGrid) -> DataFrame:
    """The rows (station_key, obs_time on the grid, ...) whose pair has no bit."""
    placed = rows.withColumn("__place", _place(F.col("obs_time"), times)).withColumn("word", F.floor(F.col("__place") / BITS))
    met = placed.join(checked_broadcast(bits), ["station_key", "word"], "left")
    seen = F.expr(f"shiftright(bits, cast(pmod(__place, {BITS}) as int)) & 1") == 1
    return met.filter(~F.coalesce(seen, F.lit(False))).select(*rows.columns)
