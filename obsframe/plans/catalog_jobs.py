"""Station catalogs built from the identity tables, and what is done with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import ntz
from obsframe.operators.stations import (
    ICAO,
    SHIP,
    WMO,
    catalog_at,
    conform_stations,
    dedupe_stations,
    icao_identity,
    identity_places,
    land_identity,
    number_by_key,
    ship_keys,
)
from obsframe.sources.store import Sources

CATALOG_NOW = "2025-02-01 00:00:00"
CATALOG_COLUMNS = ["station_type", "station_id", "station_key", "name", "lat", "lon", "height"]


def catalogs_at(sources: Sources, now: str = CATALOG_NOW) -> DataFrame:
    """Land, airport and ship catalogs as of ``now``, numbered 1..N per type in key order.

    Land stations: keys with an identity row valid at ``now``. Airports: every
    code as stored. Ships: every trimmed call sign, at 0, 0, 0. Name and
    coordinates come from the valid row with the smallest position.
    """
    t = ntz(now)
    land = catalog_at(identity_places(land_identity(sources.wmo_station_identity), sources.observation_place), t)
    land = land.filter(F.col("position_id").isNotNull()).withColumn("station_type", F.lit(WMO))
    air = catalog_at(identity_places(icao_identity(sources.icao_station_identity), sources.observation_place), t)
    air = air.withColumn("station_type", F.lit(ICAO))
    ships = ship_keys(sources.ship_sender).select(
        "station_key",
        F.lit(None).cast("long").alias("position_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(0.0).alias("lat"),
        F.lit(0.0).alias("lon"),
        F.lit(0.0).alias("height"),
        F.lit(SHIP).alias("station_type"),
    )
    all_types = land.unionByName(air).unionByName(ships)
    return number_by_key(all_types, "station_id").select(*CATALOG_COLUMNS)


def query_catalogs(spark: SparkSession, source_dir: str, now: str = CATALOG_NOW) -> DataFrame:
    """Catalogs of every type as of ``now`` (default 2025-02-01)."""
    return catalogs_at(Sources.from_parquet(spark, source_dir), now)


def full_station_rows(catalog: DataFrame, catalog_name: str) -> DataFrame:
    """A (station_type, station_id, station_key, name, lat, lon, height) catalog in the full station schema."""
    st, key = F.col("station_type"), F.col("station_key")
    return conform_stations(
        catalog.withColumns(
            {
                "catalog": F.lit(catalog_name),
                "wmo_nr": F.when(st == WMO, key.try_cast("int")),
                "icao_id": F.when(st == ICAO, key),
                "call_sign": F.when(st == SHIP, key),
            }
        )
    )


def normalized_catalogs(spark: SparkSession, source_dir: str, now: str = CATALOG_NOW) -> DataFrame:
    """The query catalogs as of ``now`` conformed to the 19-column station schema."""
    return full_station_rows(query_catalogs(spark, source_dir, now), "query")


def exported_stations(spark: SparkSession, source_dir: str, now: str = CATALOG_NOW, out_path: str | None = None) -> DataFrame:
    """Every land key, airport code and call sign as one SQL value tuple, also written as text.

    Coordinates and names are those of the smallest position valid at ``now``;
    ships have none. Environment id and both flags are 0.
    """
    from obsframe.plans.export import station_tuples
    from obsframe.session import new_work_dir, stored

    sources = Sources.from_parquet(spark, source_dir)
    t = ntz(now)
    land = catalog_at(identity_places(land_identity(sources.wmo_station_identity), sources.observation_place, rounded=False), t)
    air = catalog_at(identity_places(icao_identity(sources.icao_station_identity), sources.observation_place, rounded=False), t)
    ships = ship_keys(sources.ship_sender).select(
        "station_key", *[F.lit(None).cast(c).alias(n) for n, c in (("name", "string"), ("lat", "double"), ("lon", "double"), ("height", "double"))]
    )
    catalog = (
        land.withColumn("station_type", F.lit(WMO))
        .unionByName(air.withColumn("station_type", F.lit(ICAO)))
        .unionByName(ships.withColumn("station_type", F.lit(SHIP)), allowMissingColumns=True)
    )
    numbered = number_by_key(catalog, "station_id").select(*CATALOG_COLUMNS)
    rows = full_station_rows(numbered, "export").withColumn("is_static", F.lit(False))
    out = stored(station_tuples(rows).select("station_type", "station_key", "tuple"), "tuples")
    path = out_path or new_work_dir(spark, "stations_export") + "/text"
    out.select("tuple").write.mode("overwrite").text(path)
    return out


def mixed_catalog(catalog: DataFrame) -> DataFrame:
    """Number a catalog of several types 1..N as one list, as a mixed station file is:
    land stations first, then airports, then ships, each type in its own order."""
    later = F.when(F.col("station_type") == WMO, F.array(F.lit(ICAO), F.lit(SHIP))).when(F.col("station_type") == ICAO, F.array(F.lit(SHIP)))
    sizes = catalog.groupBy("station_type").count()
    before = sizes.select(F.explode(later).alias("station_type"), "count").groupBy("station_type").agg(F.sum("count").alias("before"))
    placed = catalog.join(F.broadcast(before), "station_type", "left")  # at most one row for each type
    return placed.withColumn("station_id", F.col("station_id") + F.coalesce("before", F.lit(0))).drop("before")


def deduplicated_catalogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogs of the archive's first day, a month in and its last day, merged, with stations
    equal on their identifying fields collapsed to their first occurrence.

    Each day's catalog lists land stations, airports and ships numbered 1..N as one list.
    """
    sources = Sources.from_parquet(spark, source_dir)
    merged = None
    for name, now in (("day_first", "2025-01-01 00:00:00"), ("day_month", "2025-02-01 00:00:00"), ("day_last", "2025-03-31 23:00:00")):
        rows = full_station_rows(mixed_catalog(catalogs_at(sources, now)), name)
        merged = rows if merged is None else merged.unionByName(rows)
    return dedupe_stations(merged).select("catalog", "station_id", "station_type", "station_key", "n_copies")
