"""Surface snapshots: one wide row per station and requested time.

One lazy plan serves any number of stations and times. It fetches the values
of each station type, gives each to its first matching rule, converts units,
and then folds everything in a single aggregation per (type, key, time). The catalog grid (every station at
every requested time, with the station's coordinates at that time) is unioned
into that same aggregation instead of being joined afterwards, so silent
stations cost no extra shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.observations import fetch
from obsframe.operators.pivot import first_place, fold_snapshot
from obsframe.operators.rules import DEFAULT_UNITS, RuleSet, convert_units, match_first_rule
from obsframe.operators.stations import (
    ICAO,
    SHIP,
    WMO,
    icao_identity,
    icao_keys,
    identity_places,
    land_identity,
    land_keys,
    ship_keys,
    valid_at,
)
from obsframe.operators.time_bits import without_pairs
from obsframe.sources.store import Sources

HEADER = ["station_type", "station_key", "obs_time", "report_time", "lat", "lon", "has_data", "environment_id"]


def matched_observations(
    sources: Sources, station_type: str, rules: RuleSet, times: TimeGrid, keys: DataFrame | None = None, units=DEFAULT_UNITS
) -> DataFrame:
    """Fetched rows of one type, each with its first matching rule and display value."""
    obs = fetch(sources, station_type, times, keys)
    return convert_units(match_first_rule(obs, rules), units=units)


def catalog_grid(sources: Sources, station_type: str, times: TimeGrid, with_coordinates: bool = True) -> DataFrame:
    """Every catalog station at every requested time.

    For land stations and airports, ``cat_coord`` is the position with the
    smallest id among identity rows valid at that time, with its rounded
    coordinates. Each identity row is expanded over the requested times, so
    the grid is built by a generator per row rather than a join.
    """
    t = F.col("obs_time")
    if station_type == SHIP:
        keys = ship_keys(sources.ship_sender)
        return keys.select(F.lit(SHIP).alias("station_type"), "station_key", times.explode())
    if station_type == WMO:
        identity, keys = land_identity(sources.wmo_station_identity), land_keys(sources.wmo_station_identity)
    else:
        identity, keys = icao_identity(sources.icao_station_identity), icao_keys(sources.icao_station_identity)
    if not with_coordinates:
        return keys.select(F.lit(station_type).alias("station_type"), "station_key", times.explode())
    rows = identity_places(identity, sources.observation_place)
    rows = rows.select(
        "station_key", "position_id", "lat", "lon", "validtime_from", "validtime_to", times.explode()
    )
    return rows.select(
        F.lit(station_type).alias("station_type"),
        "station_key",
        "obs_time",
        F.when(valid_at(t), F.struct("position_id", "lat", "lon")).alias("cat_coord"),
    )


def _finish(folded: DataFrame, rules: RuleSet) -> DataFrame:
    """Header and cells of each station type; airports report for the requested time, others for their first value's."""
    has_data = F.col("n_values") > 0
    is_ship, is_airport = F.col("station_type") == SHIP, F.col("station_type") == ICAO

    def coordinate(name: str) -> Column:
        of_ship = F.when(has_data, F.col(f"place.{name}")).otherwise(F.lit(0.0)) if "place" in folded.columns else F.lit(None)
        of_catalog = F.col(f"cat_coord.{name}") if "cat_coord" in folded.columns else F.lit(None).cast("double")
        return F.when(is_ship, of_ship).otherwise(of_catalog).cast("double").alias(name)

    return folded.select(
        "station_type",
        "station_key",
        "obs_time",
        F.when(is_airport, F.col("obs_time")).otherwise(F.coalesce("earliest_valid_to", "obs_time")).alias("report_time"),
        coordinate("lat"),
        coordinate("lon"),
        has_data.alias("has_data"),
        F.when(has_data, F.col("first.automation_code")).otherwise(F.lit(0)).alias("environment_id"),
        "n_values",
        *rules.names,
    )


def surface_snapshot(
    sources: Sources,
    rules: RuleSet,
    times: TimeGrid,
    station_types: tuple[str, ...] = (WMO, ICAO, SHIP),
    selected_keys: DataFrame | None = None,
    include_silent: bool = True,
    with_coordinates: bool = True,
    units=DEFAULT_UNITS,
    done: DataFrame | None = None,
) -> DataFrame:
    """Snapshot rows for every station of the given types at every requested time.

    Columns: station_type, station_key, obs_time, report_time, lat, lon,
    has_data, environment_id, n_values, then one column per rule.
    ``selected_keys`` (station_type, station_key) limits which stations are
    fetched; with ``include_silent`` every catalog station still gets a row,
    unselected ones looking exactly like silent ones. Without it only stations
    with fetched values appear. ``done`` (the ``time_bits`` of one station type)
    names pairs that are not wanted; their values are not folded.
    """
    parts = []
    for st in station_types:
        keys = None
        if selected_keys is not None:
            keys = checked_broadcast(selected_keys.filter(F.col("station_type") == st).select("station_key"))
        parts.append(fetch(sources, st, times, keys))
    rows = convert_units(match_first_rule(reduce(DataFrame.unionByName, parts), rules), units=units)
    if include_silent:
        for st in station_types:
            grid = catalog_grid(sources, st, times, with_coordinates and st != SHIP)
            rows = rows.unionByName(grid, allowMissingColumns=True)
    if done is not None:
        rows = without_pairs(rows, done, times)
    extra = [F.min("cat_coord").alias("cat_coord")] if "cat_coord" in rows.columns else []
    if SHIP in station_types:
        extra.append(first_place())
    return _finish(fold_snapshot(rows, rules, extra=extra), rules)
