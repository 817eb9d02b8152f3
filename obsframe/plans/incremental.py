"""Stored snapshot and profile tables, filled incrementally.

A store is a Parquet table keyed by (station_key, obs_time) and partitioned
by observation date. A refresh computes only the requested (station, time)
pairs the store lacks, appends those with data, and answers every catalog
station at every requested time from the store, the fresh computation or a
placeholder. Keys, never catalog positions, identify stations, so a store
outlives edits of the catalog. A late first report is picked up by a later
run; a correction of a stored row only with ``refresh=True``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe import session
from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.pivot import KEYS
from obsframe.operators.resolve import first_place_at, icao_bridge, served_places
from obsframe.operators.rules import RuleSet
from obsframe.operators.stations import ICAO, SHIP, WMO, icao_keys, land_keys, ship_keys
from obsframe.operators.time_bits import time_bits, without_pairs
from obsframe.plans.soundings import sounding_profiles
from obsframe.plans.surface import surface_snapshot
from obsframe.plans.tables import DATE_COLUMN, write_by_date
from obsframe.schemas import LEVEL
from obsframe.sources.store import Sources

PAIR = ["station_key", "obs_time"]


def snapshot_store_schema(rules: RuleSet) -> T.StructType:
    fields = [
        T.StructField("station_key", T.StringType()),
        T.StructField("obs_time", T.TimestampNTZType()),
        T.StructField("report_time", T.TimestampNTZType()),
        T.StructField("has_data", T.BooleanType()),
    ]
    fields += [T.StructField(n, T.DoubleType()) for n in rules.names]
    return T.StructType(fields)


PROFILE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("station_key", T.StringType()),
        T.StructField("obs_time", T.TimestampNTZType()),
        T.StructField("has_data", T.BooleanType()),
        T.StructField("levels", T.ArrayType(LEVEL)),
    ]
)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows, or an empty frame when the store does not exist yet."""
    try:
        rows = spark.read.parquet(path).where("station_key is not null")
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _requested(keys: DataFrame, times: TimeGrid, stored: DataFrame) -> DataFrame:
    """Stored rows of the catalog at the requested times."""
    return stored.filter(times.contains(F.col("obs_time"))).join(keys, "station_key", "left_semi")


def _save(spark: SparkSession, path: str, stored: DataFrame, fresh: DataFrame, replaced: DataFrame | None) -> None:
    """Store the fresh rows (all with data).

    Without ``replaced`` they are appended. With it, the stored rows of the
    ``replaced`` pairs (the store's key columns) give way to the fresh ones: the
    merged dates are first materialised with ``checkpoint()`` in the shared
    checkpoint folder, so the files they overwrite are no longer read.
    """
    if replaced is None:
        write_by_date(fresh, path, mode="append")
        return
    touched = replaced.select(F.to_date("obs_time").alias(DATE_COLUMN)).distinct()
    old = stored.withColumn(DATE_COLUMN, F.to_date("obs_time")).join(touched, DATE_COLUMN, "left_semi")
    merged = old.drop(DATE_COLUMN).join(replaced, replaced.columns, "left_anti").unionByName(fresh)
    merged = merged.checkpoint()
    # A date left without rows would keep its old files, so it gets a row of no station.
    emptied = touched.join(merged.select(F.to_date("obs_time").alias(DATE_COLUMN)), DATE_COLUMN, "left_anti")
    merged = merged.unionByName(emptied.select(F.col(DATE_COLUMN).cast("timestamp_ntz").alias("obs_time")), allowMissingColumns=True)
    write_by_date(merged, path, mode="overwrite")


def _answer(keys: DataFrame, times: TimeGrid, stored: DataFrame, placeholder: list) -> DataFrame:
    """Every catalog key at every requested time: the stored row, else a placeholder.

    A computed row without data equals the placeholder, so only rows with data
    are ever stored and the answer needs no second computation.
    """
    after = _requested(keys, times, stored)
    grid = keys.select("station_key", times.explode())
    missing = grid.join(after.select(*PAIR), PAIR, "left_anti").select(*PAIR, *placeholder)
    return after.unionByName(missing)


def refresh_land_snapshots(
    sources: Sources,
    store_path: str,
    rules: RuleSet,
    times: TimeGrid,
    selected_keys: DataFrame | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Fill the land snapshot store for the requested hours and answer them all.

    ``selected_keys`` (station_key) limits what is computed; None means every
    station. Only pairs missing from the store are computed (all selected pairs
    with ``refresh``), and only rows with data are stored. Returns one row per
    catalog key and requested hour.
    """
    spark = sources.wmo_station_identity.sparkSession
    schema = snapshot_store_schema(rules)
    keys = land_keys(sources.wmo_station_identity).select("station_key")
    stored = read_store(spark, store_path, schema)
    chosen = keys if selected_keys is None else keys.join(selected_keys.select("station_key"), "station_key", "left_semi")
    selection = None if selected_keys is None else chosen.select(F.lit(WMO).alias("station_type"), "station_key")
    done = None if refresh else time_bits(stored, times)
    fresh = surface_snapshot(sources, rules, times, (WMO,), selection, include_silent=False, with_coordinates=False, done=done)
    fresh = fresh.filter("has_data").select(*schema.fieldNames())
    _save(spark, store_path, stored, fresh, chosen.select("station_key", times.explode()) if refresh else None)
    placeholder = [
        F.col("obs_time").alias("report_time"),
        F.lit(False).alias("has_data"),
        *[F.lit(None).cast("double").alias(n) for n in rules.names],
    ]
    return _answer(keys, times, read_store(spark, store_path, schema), placeholder)


def refresh_profiles(
    sources: Sources,
    store_path: str,
    rules: RuleSet,
    times: TimeGrid,
    selected_keys: DataFrame | None,
    refresh: bool = False,
) -> DataFrame:
    """Fill the profile store for the requested times and answer them all.

    Only ``selected_keys`` are computed (None selects none). A computed profile
    with data is stored even when no level matched. Returns one row per catalog
    key and requested time: stored, else an empty placeholder.
    """
    spark = sources.wmo_station_identity.sparkSession
    keys = land_keys(sources.wmo_station_identity).select("station_key")
    stored = read_store(spark, store_path, PROFILE_STORE_SCHEMA)
    if selected_keys is not None:
        chosen = keys.join(selected_keys.select("station_key"), "station_key", "left_semi")
        done = None if refresh else time_bits(stored, times)
        fresh = sounding_profiles(sources, rules, times, selected_keys=chosen, include_silent=False, done=done)
        fresh = fresh.filter("has_data").select(*PROFILE_STORE_SCHEMA.fieldNames())
        _save(spark, store_path, stored, fresh, chosen.select("station_key", times.explode()) if refresh else None)
    placeholder = [F.lit(False).alias("has_data"), F.array().cast(T.ArrayType(LEVEL)).alias("levels")]
    return _answer(keys, times, read_store(spark, store_path, PROFILE_STORE_SCHEMA), placeholder)


def _placed_schema(rules: RuleSet) -> T.StructType:
    """Stores of several station types also keep the type and the coordinates."""
    own = snapshot_store_schema(rules)
    placed = [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
    return T.StructType([T.StructField("station_type", T.StringType()), *own.fields[:3], *placed, *own.fields[3:]])


def refresh_snapshots(sources: Sources, store_path: str, rules: RuleSet, times: dict[str, TimeGrid], refresh: bool = False) -> DataFrame:
    """Fill a store of snapshots of several station types, and answer every station at its type's ``times``.

    Only pairs that the store lacks are computed (all of them with
    ``refresh``), and only rows with data are stored; with ``refresh`` a stored
    row for which nothing is fetched any more goes. Returns the stored row of
    each station and time, else the computed one.
    """
    spark = sources.wmo_station_identity.sparkSession
    schema = _placed_schema(rules)
    before = read_store(spark, store_path, schema)
    computed, known = [], []
    for station_type, grid in times.items():
        mine = before.filter((F.col("station_type") == station_type) & grid.contains(F.col("obs_time")))
        done = None if refresh else time_bits(mine, grid)
        computed.append(surface_snapshot(sources, rules, grid, (station_type,), done=done).select(*schema.fieldNames()))
        catalog = {WMO: lambda: land_keys(sources.wmo_station_identity), ICAO: lambda: icao_keys(sources.icao_station_identity), SHIP: lambda: ship_keys(sources.ship_sender)}
        known.append(mine.join(catalog[station_type]().select("station_key"), "station_key", "left_semi").select(*schema.fieldNames()))
    answer = session.stored(reduce(DataFrame.unionByName, computed), "computed")
    fresh = answer.filter("has_data")
    if refresh:
        _save(spark, store_path, before, fresh, answer.select(*KEYS))
        return answer
    # What the store already has is read before it grows.
    answer = answer.unionByName(session.stored(reduce(DataFrame.unionByName, known), "known"))
    _save(spark, store_path, before, fresh, None)
    return answer


def placed_skeleton(sources: Sources, stored_rows: DataFrame, rules: RuleSet, times: dict[str, TimeGrid]) -> DataFrame:
    """Rows of airports and ships to show before fetching: the stored one, else a placeholder.

    A placeholder has no data; airports are placed at their first position then, ships at 0, 0.
    Which pairs are stored reaches the placeholders as bits, so no row per station and time is joined.
    """
    names = _placed_schema(rules).fieldNames()
    rows = []
    for station_type, grid in times.items():
        if station_type == SHIP:
            keys = ship_keys(sources.ship_sender)
            places = {"lat": F.lit(0.0), "lon": F.lit(0.0)}
        else:
            served = served_places(icao_bridge(sources.icao_station_identity), sources.observation_place)
            keys = icao_keys(sources.icao_station_identity).join(checked_broadcast(served, sources.icao_station_identity), "station_key", "left")
            places = {c: first_place_at(F.col("obs_time"), c) for c in ("lat", "lon")}
        keys = keys.repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), "station_key")
        stored = _requested(keys, grid, stored_rows.filter(F.col("station_type") == station_type))
        placed = without_pairs(keys.select("*", grid.explode()), time_bits(stored, grid), grid).withColumns(places)
        empty = placed.withColumns({
            "station_type": F.lit(station_type), "report_time": F.col("obs_time"), "has_data": F.lit(False), **{n: F.lit(None).cast("double") for n in rules.names},
        })
        rows += [stored.select(*names), empty.select(*names)]
    return reduce(DataFrame.unionByName, rows)


def snapshot_skeleton(sources: Sources, stored: DataFrame, rules: RuleSet, times: TimeGrid) -> DataFrame:
    """Rows to show before fetching: the stored row where one exists, else a placeholder.

    A placeholder has report_time T, the catalog coordinates at T, has_data
    false and NULL cells. Reads no values; duplicate catalog keys give one row.
    """
    from obsframe.plans.surface import catalog_grid

    grid = catalog_grid(sources, WMO, times, with_coordinates=True)
    placed = grid.groupBy("station_key", "obs_time").agg(F.min("cat_coord").alias("c"))
    placeholders = placed.select(
        *PAIR,
        F.col("obs_time").alias("report_time"),
        F.col("c.lat").alias("lat"),
        F.col("c.lon").alias("lon"),
        F.lit(False).alias("has_data"),
        *[F.lit(None).cast("double").alias(n) for n in rules.names],
    )
    keep = _requested(land_keys(sources.wmo_station_identity).select("station_key"), times, stored)
    cols = ["station_key", "obs_time", "report_time", "lat", "lon", "has_data", *rules.names]
    return keep.select(*cols).unionByName(without_pairs(placeholders, time_bits(keep, times), times).select(*cols))
