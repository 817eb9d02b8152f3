"""Fetching values in canonical observation form.

Each fetcher turns one value table into long rows of (station, requested
time, value) for any number of requested times in one plan:

* land stations (WMO): tick = T, real-time rows, identity valid at the tick;
* airports (ICAO, METAR): tick = floor_hour(T) + 1 h and tick - offset = T;
* ships: tick = T, positions from each value row;
* soundings: T - 3 h <= tick <= T + 3 h, levels from each value row.

The value table is only ever filtered and joined to small sides (series
dimension, provider bridge, validity intervals), so the big scan streams
through one stage with literal tick bounds pushed into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.functions.geo import round2
from obsframe.functions.timefuncs import TimeGrid, floor_hour, minus_seconds, ntz, plus_seconds
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.resolve import (
    icao_bridge,
    keep_valid_at_tick,
    land_bridge,
    serves_at,
    ship_bridge,
)
from obsframe.operators.stations import ICAO, SHIP, WMO
from obsframe.sources.store import Sources

SOUNDING = "SOUNDING"
BAND_S = 3 * 3600

# Columns every fetcher returns, in this order.
FETCHED = [
    "station_type",
    "station_key",
    "obs_time",
    "provider_id",
    "observation_master_id",
    "lat",
    "lon",
    "parameter_id",
    "level_type",
    "level_from",
    "level_to",
    "level_unit",
    "statistics_type",
    "value",
    "unit",
    "quality",
    "automation_code",
    "data_version",
    "valid_from",
    "valid_to",
    "ref_time",
    "store_time",
    "sampling_s",
    "offset_s",
]


def series_dimension(sources: Sources, platform: str, how: str = "inner") -> DataFrame:
    """Series of one platform with parameter unit, statistic name and (surface) level.

    With ``how="inner"`` a series whose parameter, statistic or level lookups
    are missing is dropped, as the store's own joins do; ``"left"`` keeps it
    with NULLs. The lookups are fixed, small tables and are broadcast.
    """
    s = sources.series_context.filter(F.col("platform") == platform)
    provider = "sender_id" if platform == "ship" else "position_id"
    s = s.join(F.broadcast(sources.observed_parameter), "parameter_id", how)
    s = s.join(F.broadcast(sources.statistics_formula), "statistics_formula_id", how)
    cols = [
        "observation_master_id",
        F.col(provider).alias("provider_id"),
        "parameter_id",
        F.col("parameter_unit").alias("unit"),
        F.col("statistics_formula_name").alias("statistics_type"),
        F.col("observation_sampling_time_s").cast("long").alias("sampling_s"),
    ]
    if platform != "aerosond":
        levels = sources.level_combination.join(
            F.broadcast(sources.level_parameter), "level_parameter_id", how
        )
        s = s.join(F.broadcast(levels), "level_combination_id", how)
        cols += [
            (F.col("level_parameter_id") + 1000).alias("level_type"),
            "level_from",
            "level_to",
            F.col("unit_name").alias("level_unit"),
        ]
    return s.select(*cols)


def canonical_rows(df: DataFrame, station_type: str) -> DataFrame:
    """Project joined rows onto ``FETCHED``; expects value, series and key columns."""
    return df.select(
        F.lit(station_type).alias("station_type"),
        "station_key",
        "obs_time",
        "provider_id",
        "observation_master_id",
        "lat",
        "lon",
        "parameter_id",
        F.col("level_type").cast("int").alias("level_type"),
        "level_from",
        "level_to",
        "level_unit",
        "statistics_type",
        F.col("observation_value").alias("value"),
        "unit",
        "quality",
        F.col("station_operating_mode").alias("automation_code"),
        F.col("value_version_number").alias("data_version"),
        minus_seconds(F.col("valid_to"), F.col("sampling_s")).alias("valid_from"),
        "valid_to",
        "ref_time",
        F.col("time_tick").alias("store_time"),
        "sampling_s",
        F.col("offset_from_time_tick_s").cast("long").alias("offset_s"),
    )


def with_valid_to(values: DataFrame) -> DataFrame:
    return values.withColumn("valid_to", minus_seconds(F.col("time_tick"), F.col("offset_from_time_tick_s")))


def fetch_land(sources: Sources, times: TimeGrid, keys: DataFrame | None = None, lookups: str = "inner") -> DataFrame:
    """Land-station values filed under each requested whole hour T (tick = T).

    Real-time rows only, from positions serving the key at T, whose position
    has a land identity valid at the tick. ``keys`` (station_key) restricts the
    stations fetched; ``lookups`` "left" also keeps series with unknown codes.
    """
    tick = F.col("time_tick")
    v = sources.stationary_observation_value.filter(F.col("real_time_store") & times.contains(tick))
    v = with_valid_to(v).drop("real_time_store")
    dim = checked_broadcast(series_dimension(sources, "stationary", lookups), sources.series_context)
    o = v.join(dim, "observation_master_id")
    o = keep_valid_at_tick(o, sources.wmo_station_identity, "provider_id", "time_tick")
    bridge = land_bridge(sources.wmo_station_identity)
    if keys is not None:
        bridge = bridge.join(keys.select("station_key"), "station_key", "left_semi")
    b = checked_broadcast(bridge, sources.wmo_station_identity).alias("b")
    o = o.join(b, (F.col("provider_id") == F.col("b.position_id")) & serves_at(tick))
    o = o.withColumns({"obs_time": tick, "ref_time": tick, "lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
    return canonical_rows(o, WMO)


def fetch_icao(sources: Sources, times: TimeGrid, keys: DataFrame | None = None) -> DataFrame:
    """Airport (METAR) values for each requested report time T.

    A report for T is filed under the next whole hour: tick = floor_hour(T) + 1 h
    and tick - offset = T. So T = 12:00 asks for tick 13:00 with offset 3600.
    """
    tick = F.col("time_tick")
    lo = plus_seconds(floor_hour(ntz(times.start)), 3600)
    hi = plus_seconds(floor_hour(ntz(times.last)), 3600)
    v = sources.stationary_observation_value.filter(F.col("real_time_store") & tick.between(lo, hi))
    v = with_valid_to(v).drop("real_time_store")
    v = v.filter((plus_seconds(floor_hour(F.col("valid_to")), 3600) == tick) & times.contains(F.col("valid_to")))
    dim = checked_broadcast(series_dimension(sources, "stationary"), sources.series_context)
    o = v.join(dim, "observation_master_id")
    o = keep_valid_at_tick(o, sources.icao_station_identity, "provider_id", "time_tick")
    bridge = icao_bridge(sources.icao_station_identity)
    if keys is not None:
        bridge = bridge.join(keys.select("station_key"), "station_key", "left_semi")
    b = checked_broadcast(bridge, sources.icao_station_identity).alias("b")
    o = o.join(b, (F.col("provider_id") == F.col("b.position_id")) & serves_at(F.col("valid_to")))
    o = o.withColumns(
        {
            "obs_time": F.col("valid_to"),
            "ref_time": F.col("valid_to"),
            "lat": F.lit(None).cast("double"),
            "lon": F.lit(None).cast("double"),
        }
    )
    return canonical_rows(o, ICAO)


def fetch_ship(sources: Sources, times: TimeGrid, keys: DataFrame | None = None) -> DataFrame:
    """Ship values filed under each requested hour, with each row's own rounded position."""
    tick = F.col("time_tick")
    v = sources.ship_observation_value.filter(times.contains(tick))
    v = with_valid_to(v).withColumns({"lat": round2(F.col("lat")), "lon": round2(F.col("lon"))})
    dim = checked_broadcast(series_dimension(sources, "ship"), sources.series_context)
    o = v.join(dim, "observation_master_id")
    bridge = ship_bridge(sources.ship_sender)
    if keys is not None:
        bridge = bridge.join(keys.select("station_key"), "station_key", "left_semi")
    b = checked_broadcast(bridge, sources.ship_sender).alias("b")
    o = o.join(b, F.col("provider_id") == F.col("b.sender_id"))
    o = o.withColumns({"obs_time": tick, "ref_time": F.col("valid_to")})
    return canonical_rows(o, SHIP)


def with_band_times(values: DataFrame, times: TimeGrid, half_width_s: int = BAND_S, out: str = "obs_time") -> DataFrame:
    """One row per (value row, requested T) with T - h <= tick <= T + h, bounds inclusive.

    The candidate times of a tick are the grid times in [tick - h, tick + h]:
    at most ``2h / step + 1`` of them, generated by arithmetic and exploded, so
    the band join needs neither a times table nor a non-equi join.
    """
    tick = F.col("time_tick")
    v = values.filter(tick.between(ntz(times.start) - F.expr(f"INTERVAL {half_width_s} SECOND"),
                                   ntz(times.last) + F.expr(f"INTERVAL {half_width_s} SECOND")))
    last = times.floor_on_grid(plus_seconds(tick, half_width_s))
    n_back = (2 * half_width_s) // times.step_s
    first = minus_seconds(last, n_back * times.step_s)
    candidates = F.sequence(first, last, F.expr(f"INTERVAL {times.step_s} SECOND"))
    v = v.withColumn(out, F.explode(candidates))
    t = F.col(out)
    return v.filter(
        times.contains(t)
        & (tick >= minus_seconds(t, half_width_s))
        & (tick <= plus_seconds(t, half_width_s))
    )


def fetch_sounding(sources: Sources, times: TimeGrid, keys: DataFrame | None = None) -> DataFrame:
    """Upper-air level rows of land stations in the six-hour band around each requested T."""
    return sounding_rows(sources, with_band_times(sources.aerosond_observation_value, times), keys)


def sounding_rows(sources: Sources, values: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Upper-air values, each with the requested T it belongs to as ``obs_time``, in canonical form.

    Providers are positions serving the key at T; the tick is not tested
    against identity validity. Level type, levels and coordinates come from each
    value row; ref_time is T. A launch within 3 h of two times belongs to both.
    """
    v = with_valid_to(values)
    dim = checked_broadcast(series_dimension(sources, "aerosond"), sources.series_context)
    o = v.join(dim, "observation_master_id")
    lp = F.broadcast(sources.level_parameter.select("level_parameter_id", F.col("unit_name").alias("level_unit")))
    o = o.join(lp, "level_parameter_id")
    bridge = land_bridge(sources.wmo_station_identity)
    if keys is not None:
        bridge = bridge.join(keys.select("station_key"), "station_key", "left_semi")
    b = checked_broadcast(bridge, sources.wmo_station_identity).alias("b")
    o = o.join(b, (F.col("provider_id") == F.col("b.position_id")) & serves_at(F.col("obs_time")))
    o = o.withColumns({"level_type": F.col("level_parameter_id") + 1000, "ref_time": F.col("obs_time")})
    return canonical_rows(o, WMO)


def fetch(sources: Sources, station_type: str, times: TimeGrid, keys: DataFrame | None = None) -> DataFrame:
    fetchers = {WMO: fetch_land, ICAO: fetch_icao, SHIP: fetch_ship, SOUNDING: fetch_sounding}
    return fetchers[station_type](sources, times, keys)
