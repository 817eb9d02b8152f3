"""Station catalogs, keys and catalog-level operations.

A station key is the land station's WMO number block*1000+number as a decimal
string, the airport code exactly as stored, or the ship call sign with
surrounding spaces removed. Keys, never catalog positions, join results to
stations, so stored tables survive edits of a catalog file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsframe.functions.geo import point_coordinates
from obsframe.functions.timefuncs import ntz
from obsframe.operators.joins import checked_broadcast
from obsframe.schemas import STATION
from obsframe.session import stored

WMO, ICAO, SHIP = "WMO", "ICAO", "SHIP"
FAR_FUTURE = "9999-12-31 23:59:59"


def wmo_number(block: Column, number: Column) -> Column:
    return block * 1000 + number


def wmo_block(wmo_nr: Column) -> Column:
    return F.floor(wmo_nr / 1000).cast("int")


def wmo_station(wmo_nr: Column) -> Column:
    return F.pmod(wmo_nr, F.lit(1000)).cast("int")


def land_key(block: Column, number: Column) -> Column:
    return wmo_number(block, number).cast("string")


def ship_key(ship_id: Column) -> Column:
    return F.trim(ship_id)


def land_identity(wmo_identity: DataFrame) -> DataFrame:
    """Land identity rows with their station key and WMO number."""
    return wmo_identity.select(
        land_key(F.col("wmo_block_number"), F.col("wmo_station_number")).alias("station_key"),
        wmo_number(F.col("wmo_block_number"), F.col("wmo_station_number")).alias("wmo_nr"),
        F.col("wmo_station_name").alias("name"),
        "position_id",
        "validtime_from",
        "validtime_to",
    )


def icao_identity(icao_table: DataFrame) -> DataFrame:
    """Airport identity rows keyed by the code exactly as stored."""
    return icao_table.select(
        F.col("icao_code").alias("station_key"),
        F.col("icao_station_name").alias("name"),
        "position_id",
        "validtime_from",
        "validtime_to",
    )


def land_keys(wmo_identity: DataFrame) -> DataFrame:
    """Distinct land station keys (station_key, wmo_nr)."""
    return land_identity(wmo_identity).select("station_key", "wmo_nr").distinct()


def icao_keys(icao_table: DataFrame) -> DataFrame:
    return icao_table.select(F.col("icao_code").alias("station_key")).distinct()


def ship_keys(ship_sender: DataFrame) -> DataFrame:
    return ship_sender.select(ship_key(F.col("ship_id")).alias("station_key")).distinct()


def station_keys(wmo_identity: DataFrame, icao_table: DataFrame, ship_sender: DataFrame) -> DataFrame:
    """One row per distinct identity: its source key, WMO number and output key."""
    land = wmo_identity.select(
        F.lit(WMO).alias("station_type"),
        F.concat_ws(
            ";", F.col("wmo_block_number").cast("string"), F.col("wmo_station_number").cast("string")
        ).alias("source_key"),
        wmo_number(F.col("wmo_block_number"), F.col("wmo_station_number")).alias("wmo_nr"),
    )
    airports = icao_table.select(
        F.lit(ICAO).alias("station_type"), F.col("icao_code").alias("source_key"), F.lit(None).cast("int").alias("wmo_nr")
    )
    ships = ship_sender.select(
        F.lit(SHIP).alias("station_type"), F.col("ship_id").alias("source_key"), F.lit(None).cast("int").alias("wmo_nr")
    )
    out = land.unionByName(airports).unionByName(ships).distinct()
    key = (
        F.when(F.col("station_type") == WMO, F.col("wmo_nr").cast("string"))
        .when(F.col("station_type") == SHIP, ship_key(F.col("source_key")))
        .otherwise(F.col("source_key"))
    )
    return out.withColumn("station_key", key)


def valid_at(t: Column) -> Column:
    """Identity row valid at ``t``: from <= t <= to, an unset end counting as open."""
    return (F.col("validtime_from") <= t) & (F.coalesce(F.col("validtime_to"), ntz(FAR_FUTURE)) >= t)


def identity_places(identity: DataFrame, place: DataFrame, rounded: bool = True) -> DataFrame:
    """Identity rows with the coordinates of their position (NULL without a place row), rounded or as stored."""
    point = F.col("stationary_position")
    lat, lon, height = point_coordinates(point) if rounded else (point["y"], point["x"], point["z"])
    places = place.select("position_id", lat.alias("lat"), lon.alias("lon"), height.alias("height"))
    return identity.join(checked_broadcast(places, place), "position_id", "left")


def catalog_at(identity_with_places: DataFrame, now: Column) -> DataFrame:
    """Per key: name and coordinates of the identity row valid at ``now`` with the smallest position."""
    first = F.min(
        F.when(valid_at(now), F.struct("position_id", "name", "lat", "lon", "height"))
    ).alias("first")
    return identity_with_places.groupBy("station_key").agg(first).select(
        "station_key",
        F.col("first.position_id").alias("position_id"),
        F.col("first.name").alias("name"),
        F.col("first.lat").alias("lat"),
        F.col("first.lon").alias("lon"),
        F.col("first.height").alias("height"),
    )


def number_in_order(
    df: DataFrame,
    partition_cols: list[str],
    bucket: Column,
    order_cols: list[Column],
    out: str,
    start: int = 1,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` per ``partition_cols`` in ``order_cols`` order.

    ``bucket`` must be a prefix of the order (rows of a lower bucket come
    first). Rows are ranked inside their bucket, and each bucket's offset
    is a running total over the small table of bucket sizes. So no single
    task sees a whole catalog; a task sees one bucket, such as one WMO block
    or one file split.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    sizes = with_bucket.groupBy(*partition_cols, b).count()
    running = Window.partitionBy(*partition_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *partition_cols, b, F.coalesce(F.sum("count").over(running), F.lit(0)).alias("__offset")
    )
    in_bucket = Window.partitionBy(*partition_cols, b).orderBy(*order_cols)
    ranked = with_bucket.withColumn("__rank", F.row_number().over(in_bucket))
    joined = ranked.join(checked_broadcast(offsets), [*partition_cols, b])
    return joined.withColumn(out, (F.col("__offset") + F.col("__rank") + (start - 1)).cast("long")).drop(
        b, "__offset", "__rank"
    )


def key_order(station_type: Column, station_key: Column) -> list[Column]:
    """Catalog order: land keys as numbers, other keys as strings by code point."""
    land_number = F.when(station_type == WMO, station_key.try_cast("bigint"))
    return [land_number.asc_nulls_last(), F.encode(station_key, "UTF-8")]


def number_by_key(df: DataFrame, out: str, start: int = 1, partition_cols: list[str] | None = None) -> DataFrame:
    """Number a keyed catalog per station type in key order.

    The catalog is dealt into ranges of keys of about equal size, whatever the
    keys look like, and stored, so that the ranges stay as they are while their
    rows are counted and ranked.
    """
    parts = partition_cols if partition_cols is not None else ["station_type"]
    order = key_order(F.col("station_type"), F.col("station_key"))
    ranges = stored(df.repartitionByRange(*parts, *order).withColumn("__range", F.spark_partition_id()), "ranges")
    return number_in_order(ranges, parts, F.col("__range"), order, out, start).drop("__range")


def conform_stations(df: DataFrame) -> DataFrame:
    """Give any station-like frame the full station schema.

    Missing columns become NULL, except the flags (false), the environment id
    (0) and from_time (1970-01-01). Sentinel numbers and empty strings become
    NULL.
    """
    defaults: dict[str, Column] = {
        "environment_id": F.lit(0),
        "is_static": F.col("station_type").isin(WMO, ICAO),
        "has_data": F.lit(False),
        "from_time": ntz("1970-01-01 00:00:00"),
    }
    cols = []
    for field in STATION.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
        elif field.name in defaults:
            c = defaults[field.name].cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.dataType.typeName() == "string":
            c = F.when(c == "", F.lit(None)).otherwise(c)
        elif field.dataType.typeName() in ("double", "integer"):
            c = F.when(c.isin(-32767, -23767, 2147483647, 3.4028234663852886e38), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def dedupe_stations(stations: DataFrame) -> DataFrame:
    """Collapse stations equal on type, WMO and national number, ICAO id, call sign, flight number
    and station string (NULL equal to NULL), keeping the member with the smallest (catalog,
    station_id) and counting the class in ``n_copies``. Grouping aggregates partially before
    the shuffle, so a large class costs no more than a small one.
    """
    keys = ["station_type", "wmo_nr", "national_nr", "icao_id", "call_sign", "flight_no", "station_str"]
    rest = [c for c in stations.columns if c not in keys and c not in ("catalog", "station_id")]
    first = F.min(F.struct("catalog", "station_id", *rest)).alias("first")
    grouped = stations.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        F.col("first.catalog").alias("catalog"),
        F.col("first.station_id").alias("station_id"),
        *keys,
        *[F.col(f"first.{c}").alias(c) for c in rest],
        "n_copies",
    )
