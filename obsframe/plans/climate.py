"""Daily climate of land stations: temperatures, rain and wind over a whole archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid, plus_seconds
from obsframe.operators.observations import fetch_land
from obsframe.operators.rules import convert_units, match_first_rule
from obsframe.plans import rulesets
from obsframe.plans.defaults import hourly_span
from obsframe.sources.store import Sources

#: Cells beyond these bounds are faults of an instrument or a message, in °C, m/s and mm.
POSSIBLE = {"temperature": (-90, 60), "highest": (-90, 60), "lowest": (-90, 60), "wind": (0, 120), "rain_1h": (0, 400), "rain_12h": (0, 400)}
#: Cells that sum up the last twelve hours, and the hours at which they are reported.
OF_HALF_DAY, REPORTED_AT = ("highest", "lowest", "rain_12h"), (6, 18)
HALF_DAY_S = 12 * 3600


def climate_cells(sources: Sources, times: TimeGrid) -> DataFrame:
    """(station_key, obs_time, one column per name in ``POSSIBLE``) for every station and hour with values.

    A cell is the station's latest version of that value; impossible ones
    become null, and none takes their place.
    """
    obs = convert_units(match_first_rule(fetch_land(sources, times), rulesets.CLIMATE)).where("display_value is not null")
    rain = F.when(F.col("sampling_s") == 3600, "rain_1h").when(F.col("sampling_s") == HALF_DAY_S, "rain_12h")
    obs = obs.withColumn("cell", F.when(F.col("name") == "rain", rain).otherwise(F.col("name"))).where("cell is not null")
    latest = F.struct("data_version", "valid_to", "observation_master_id", F.col("display_value").alias("v"))
    cells = obs.groupBy("station_key", "obs_time").agg(*(F.max(F.when(F.col("cell") == c, latest))["v"].alias(c) for c in POSSIBLE))

    def counted(cell: str) -> Column:
        fits = F.col(cell).between(*POSSIBLE[cell])
        return F.when(fits & F.hour("obs_time").isin(*REPORTED_AT) if cell in OF_HALF_DAY else fits, F.col(cell)).alias(cell)

    return cells.select("station_key", "obs_time", *map(counted, POSSIBLE))


def climate_days(cells: DataFrame) -> DataFrame:
    """One row per station and climate day, which ends with the report of 18 h.

    Rain is added up over two half-days, that of a half-day from its own
    twelve-hour sum if there is one, else from the hourly sums; ``rain_hours``
    tells how many hours the rain stands for. Days without any value have no row.
    """
    day_time = plus_seconds(F.col("obs_time"), 5 * 3600)  # 19 h of the day before becomes midnight
    known = cells.where(F.coalesce(*POSSIBLE).isNotNull()).withColumns({"day": F.to_date(day_time), "morning": F.hour(day_time) < 12})
    halves = [F.col("morning"), ~F.col("morning")]
    sums = [F.sum(F.when(half, F.col("rain_1h"))) for half in halves]
    hours = [F.count(F.when(half, F.col("rain_1h"))) for half in halves]
    totals = [F.max(F.when(half, F.col("rain_12h"))) for half in halves]
    rain = [F.coalesce(total, hourly) for total, hourly in zip(totals, sums)]
    covered = [F.when(total.isNotNull(), 12).otherwise(n) for total, n in zip(totals, hours)]
    return known.groupBy("station_key", "day").agg(
        F.round(F.avg("temperature"), 6).alias("temp_mean"),
        F.min(F.least("temperature", "highest", "lowest")).alias("temp_min"),
        F.max(F.greatest("temperature", "highest", "lowest")).alias("temp_max"),
        F.count("temperature").alias("n_temperature"),
        F.coalesce(rain[0] + rain[1], *rain).alias("rain"),
        (covered[0] + covered[1]).cast("long").alias("rain_hours"),
        F.max("wind").alias("wind_max"),
    )


def daily_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and extreme temperature, rain and strongest wind of each land station on each day of the archive."""
    days = climate_days(climate_cells(Sources.from_parquet(spark, source_dir), hourly_span()))
    return days.select("station_key", "day", "temp_mean", "temp_min", "temp_max", "n_temperature", "rain", "rain_hours", "wind_max")
