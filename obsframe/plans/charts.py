"""Charts of standard pressure levels from upper-air soundings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid, seconds_between
from obsframe.operators.observations import fetch_sounding
from obsframe.operators.rules import convert_units
from obsframe.plans.defaults import synoptic_span
from obsframe.sources.store import Sources

#: Pressures in Pa that charts are drawn for.
STANDARD_LEVELS = (100000, 92500, 85000, 70000, 50000, 40000, 30000, 25000, 20000, 15000, 10000)
ISOBARIC = 1100
PARAMETERS = {"temperature": 1, "dew_point": 2, "height": 14, "wind_speed": 4, "wind_direction": 5}
SOUNDING = ["station_key", "obs_time"]


def measured_levels(sources: Sources, times: TimeGrid) -> DataFrame:
    """(station_key, obs_time, level, one column per parameter): the launch nearest to each time, by pressure.

    Of two launches equally near the earlier is taken; of several versions of a
    value the latest.
    """
    obs = convert_units(fetch_sounding(sources, times).where(F.col("level_type") == ISOBARIC))
    obs = obs.withColumn("launch", F.struct(F.abs(seconds_between(F.col("store_time"), F.col("obs_time"))).alias("apart"), F.col("store_time").alias("tick")))
    nearest = obs.groupBy(*SOUNDING).agg(F.min("launch").alias("launch"))
    known = obs.where("level_from > 0 and display_value is not null").join(nearest, [*SOUNDING, "launch"])
    latest = F.struct("data_version", "valid_to", "observation_master_id", F.col("display_value").alias("v"))
    cells = (F.max(F.when(F.col("parameter_id") == p, latest))["v"].alias(name) for name, p in PARAMETERS.items())
    return known.groupBy(*SOUNDING, F.col("level_from").alias("level")).agg(*cells)


def _between(below: Column, above: Column, field: str, level: Column) -> Column:
    """``field`` at ``level``, linear in the logarithm of pressure between two measured levels."""
    share = (F.log(below["level"]) - F.log(level)) / (F.log(below["level"]) - F.log(above["level"]))
    return below[field] + (above[field] - below[field]) * share


def at_levels(measured: DataFrame, levels: tuple[int, ...] = STANDARD_LEVELS) -> DataFrame:
    """The soundings of ``measured_levels`` at the given pressures; rows without any value are left out.

    A value measured at the level stays as it is. Others lie between the
    nearest measured ones on either side; winds do so as vectors, and count
    only where both speed and a direction from 0 to 360 were measured.
    """
    angle = F.radians("wind_direction")
    wind = F.when(
        F.col("wind_speed").isNotNull() & F.col("wind_direction").between(0, 360),
        F.struct("level", "wind_speed", "wind_direction", (F.col("wind_speed") * F.sin(angle)).alias("east"), (F.col("wind_speed") * F.cos(angle)).alias("north")),
    )
    known = {name: F.when(F.col(name).isNotNull(), F.struct("level", name)) for name in ("temperature", "dew_point", "height")} | {"wind": wind}
    points = measured.select(*SOUNDING, "level", *(value.alias(name) for name, value in known.items()))
    points = points.withColumn("chart", F.explode(F.array(*(F.lit(float(p)) for p in levels))))
    sides = []
    for name in known:
        sides += [F.min(F.when(F.col("level") >= F.col("chart"), F.col(name))).alias(f"{name}_below"), F.max(F.when(F.col("level") <= F.col("chart"), F.col(name))).alias(f"{name}_above")]
    around = points.groupBy(*SOUNDING, "chart").agg(*sides)

    chart = F.col("chart")
    below, above = F.col("wind_below"), F.col("wind_above")
    measured_here = below["level"] == chart
    east, north = (_between(below, above, part, chart) for part in ("east", "north"))
    speed = F.hypot(east, north)
    degrees = F.pmod(F.round(F.degrees(F.atan2(east, north))), F.lit(360.0))
    direction = F.when(speed > 0, F.when(degrees == 0, 360.0).otherwise(degrees))
    values = [
        F.when(F.col(f"{name}_below")["level"] == chart, F.col(f"{name}_below")[name]).otherwise(_between(F.col(f"{name}_below"), F.col(f"{name}_above"), name, chart)).alias(name)
        for name in ("temperature", "dew_point", "height")
    ]
    values += [
        F.when(measured_here, below["wind_speed"]).otherwise(speed).alias("wind_speed"),
        F.when(measured_here, below["wind_direction"]).otherwise(direction).alias("wind_direction"),
    ]
    return around.select(*SOUNDING, chart.alias("level"), *values).where(F.coalesce("temperature", "dew_point", "height", "wind_speed").isNotNull())


def upper_air_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature, dew point, height and wind of every station on the standard levels, four times a day."""
    return at_levels(measured_levels(Sources.from_parquet(spark, source_dir), synoptic_span()))
