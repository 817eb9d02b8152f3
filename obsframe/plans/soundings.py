"""Upper-air profiles: one array of matched levels per land station and requested time.

Level rows of a launch within three hours of T belong to T, so a launch can
belong to two requested times. Every rule a level row matches yields a level;
the station's levels are gathered, sorted, into one array. Every catalog
station gets a row; stations without matches get an empty array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.observations import fetch_sounding
from obsframe.operators.pivot import collect_levels
from obsframe.operators.rules import DEFAULT_UNITS, RuleSet, convert_units, with_matching_rules
from obsframe.operators.stations import WMO, land_keys
from obsframe.operators.time_bits import without_pairs
from obsframe.sources.store import Sources

PROFILE_COLUMNS = ["station_key", "obs_time", "has_data", "levels"]


def selected_by_number(sources: Sources, wmo_numbers: list[int] | DataFrame) -> DataFrame:
    """Land keys selected by WMO number; an empty list selects none."""
    keys = land_keys(sources.wmo_station_identity)
    if isinstance(wmo_numbers, DataFrame):
        wanted = wmo_numbers.select(F.col("wmo_nr").cast("int").alias("wmo_nr"))
    else:
        spark = sources.wmo_station_identity.sparkSession
        wanted = spark.createDataFrame([(int(n),) for n in wmo_numbers], "wmo_nr int")
    return keys.join(checked_broadcast(wanted.distinct()), "wmo_nr", "left_semi").select("station_key")


def sounding_profiles(
    sources: Sources,
    rules: RuleSet,
    times: TimeGrid,
    selected_keys: DataFrame | None = None,
    include_silent: bool = True,
    units=DEFAULT_UNITS,
    done: DataFrame | None = None,
) -> DataFrame:
    """Profiles of every land station at every requested time.

    ``selected_keys`` (station_key) limits the stations fetched; None fetches
    all. ``done`` (``time_bits``) names pairs that are not wanted.
    Columns: station_key, obs_time, has_data, n_values, levels.
    """
    keys = checked_broadcast(selected_keys) if selected_keys is not None else None
    obs = fetch_sounding(sources, times, keys)
    rows = convert_units(with_matching_rules(obs, rules), units=units)
    if include_silent:
        grid = land_keys(sources.wmo_station_identity).select(
            F.lit(WMO).alias("station_type"), "station_key", times.explode()
        )
        rows = rows.unionByName(grid, allowMissingColumns=True)
    if done is not None:
        rows = without_pairs(rows, done, times)
    folded = collect_levels(rows)
    return folded.select(
        "station_key", "obs_time", (F.col("n_values") > 0).alias("has_data"), "n_values", "levels"
    )
