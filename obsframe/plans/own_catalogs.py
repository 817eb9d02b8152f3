"""Snapshots and profiles for the stations of a user's own catalog.

The catalog is a table like ``obsframe.sources.catalogs.read_catalog`` gives:
station_type, station_id, station_key, name, lat, lon, height. Its stations
keep their ids, names and coordinates; only the observations come from the
store. Stations that the store does not know, or without a key, are silent.
Repeated stations are fetched once and answered each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.rules import RuleSet
from obsframe.operators.stations import SHIP, WMO, ship_key
from obsframe.plans.soundings import sounding_profiles
from obsframe.plans.surface import surface_snapshot
from obsframe.schemas import LEVEL
from obsframe.sources.store import Sources

STATION = ["station_id", "station_type", "station_key", "name"]


def _requested(catalog: DataFrame, times: TimeGrid) -> DataFrame:
    """Every catalog station at every time; ``fetch_key`` is its key as the store writes it."""
    key = F.col("station_key")
    fetch_key = F.when(F.col("station_type") == SHIP, ship_key(key)).otherwise(key)
    return catalog.select(*STATION, "lat", "lon", fetch_key.alias("fetch_key"), times.explode())


def _keys(catalog: DataFrame) -> DataFrame:
    at_once = _requested(catalog, TimeGrid.single("2000-01-01"))
    return at_once.where("fetch_key is not null").select("station_type", F.col("fetch_key").alias("station_key")).distinct()


def catalog_snapshot(sources: Sources, catalog: DataFrame, rules: RuleSet, times: TimeGrid) -> DataFrame:
    """One row per catalog station and requested time, with the catalog's ids and coordinates.

    A ship that reported is placed where it reported from.
    """
    found = surface_snapshot(sources, rules, times, selected_keys=_keys(catalog), include_silent=False, with_coordinates=False)
    found = found.withColumnsRenamed({"station_key": "fetch_key", "lat": "seen_lat", "lon": "seen_lon"})
    rows = _requested(catalog, times).join(found, ["station_type", "fetch_key", "obs_time"], "left")
    at_sea = (F.col("station_type") == SHIP) & F.col("has_data")
    return rows.select(
        *STATION,
        "obs_time",
        F.coalesce("report_time", "obs_time").alias("report_time"),
        *[F.when(at_sea, F.col(f"seen_{c}")).otherwise(F.col(c)).alias(c) for c in ("lat", "lon")],
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.coalesce("environment_id", F.lit(0)).alias("environment_id"),
        *rules.names,
    )


def catalog_profiles(sources: Sources, catalog: DataFrame, rules: RuleSet, times: TimeGrid) -> DataFrame:
    """The profile of each land station of the catalog at each requested time; silent ones have no levels."""
    land = catalog.where(F.col("station_type") == WMO)
    found = sounding_profiles(sources, rules, times, _keys(land).select("station_key"), include_silent=False)
    found = found.withColumnRenamed("station_key", "fetch_key")
    return _requested(land, times).join(found, ["fetch_key", "obs_time"], "left").select(
        *STATION,
        "obs_time",
        "lat",
        "lon",
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.coalesce("levels", F.array().cast(f"array<{LEVEL.simpleString()}>")).alias("levels"),
    )
