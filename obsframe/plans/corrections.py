"""Which cells of surface snapshots later corrections changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.pivot import KEYS
from obsframe.operators.rules import RuleSet
from obsframe.operators.stations import ICAO, SHIP, WMO
from obsframe.plans import rulesets
from obsframe.plans.defaults import hourly_span, metar_span
from obsframe.plans.surface import matched_observations
from obsframe.sources.store import Sources


def corrected_cells(sources: Sources, rules: RuleSet, times: dict[str, TimeGrid]) -> DataFrame:
    """Cells whose value from all versions differs from that of the original values alone.

    ``times`` gives the times of each station type. Returns the cell's keys and
    name with ``first_value`` and ``current_value`` in display units; either is
    NULL if no value counts for it. Stored values are compared, not displayed
    ones. Both winners come out of one fold over one scan, which combines
    before the shuffle.
    """
    parts = []
    for station_type, grid in times.items():
        values = matched_observations(sources, station_type, rules, grid).filter(F.col("name").isNotNull() & F.col("value").isNotNull())
        newest = F.struct("data_version", "valid_to", "observation_master_id", "value", "display_value")
        parts.append(values.groupBy(*KEYS, "name").agg(
            F.max(F.when(F.col("data_version") == 0, newest)).alias("first"), F.max(newest).alias("current")
        ))
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    changed = cells.filter(~F.col("first.value").eqNullSafe(F.col("current.value")))
    return changed.select(*KEYS, "name", F.col("first.display_value").alias("first_value"), F.col("current.display_value").alias("current_value"))


def snapshot_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected temperatures, pressures and winds of the whole archive: what plots and stored snapshots are out of date."""
    times = {WMO: hourly_span(), ICAO: metar_span(), SHIP: hourly_span()}
    return corrected_cells(Sources.from_parquet(spark, folder), rulesets.SURFACE, times)
