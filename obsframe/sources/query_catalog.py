"""Station catalogs from a user's SQL query file.

The file's first line that is neither blank nor a directive (``obssource``)
is the query. It runs against the store's tables, registered as temporary
views under their names, with each ``%s`` bound to the current time as a
named parameter (never spliced into the text). Columns are read by name:

* land:    wmo_block, wmo_number, station_name, lat, lon, height_above_mean_sea_level
* airport: icao_code, station_name, lat, lon, height_above_mean_sea_level
* ship:    ship_id (trimmed; the ship is placed at 0, 0, 0)

Stations are numbered 1..N in key order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.operators.stations import ICAO, SHIP, WMO, number_by_key
from obsframe.sources.store import Sources
from obsframe.sources.text_lines import read_numbered_lines


def query_text(spark: SparkSession, path: str) -> str:
    """The first non-blank, non-directive line of a small query file."""
    line = F.trim("line")
    first = read_numbered_lines(spark, path).where((line != "") & ~line.contains("obssource")).orderBy("line_no").select(line.alias("line")).first()
    if first is None:
        raise ValueError(f"no query in {path}")
    return first.line


def stations_from_query_file(
    spark: SparkSession, sources: Sources, path: str, station_type: str, now: dt.datetime | None = None
) -> DataFrame:
    """Run the query file and conform its rows to (station_type, station_id, station_key, name, lat, lon, height)."""
    for name in Sources.table_names():
        getattr(sources, name).createOrReplaceTempView(name)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    text = query_text(spark, path).rstrip(";").replace("%s", "CAST(:now AS TIMESTAMP_NTZ)")
    rows = spark.sql(text, args={"now": now.strftime("%Y-%m-%d %H:%M:%S")})
    if station_type == WMO:
        out = rows.select(
            (F.col("wmo_block") * 1000 + F.col("wmo_number")).cast("string").alias("station_key"),
            F.col("station_name").alias("name"),
            F.col("lat").cast("double").alias("lat"),
            F.col("lon").cast("double").alias("lon"),
            F.col("height_above_mean_sea_level").cast("double").alias("height"),
        )
    elif station_type == ICAO:
        out = rows.select(
            F.col("icao_code").alias("station_key"),
            F.col("station_name").alias("name"),
            F.col("lat").cast("double").alias("lat"),
            F.col("lon").cast("double").alias("lon"),
            F.col("height_above_mean_sea_level").cast("double").alias("height"),
        )
    elif station_type == SHIP:
        out = rows.select(
            F.trim("ship_id").alias("station_key"),
            F.lit(None).cast("string").alias("name"),
            F.lit(0.0).alias("lat"),
            F.lit(0.0).alias("lon"),
            F.lit(0.0).alias("height"),
        )
    else:
        raise ValueError(f"unknown station type {station_type}")
    out = out.withColumn("station_type", F.lit(station_type))
    return number_by_key(out, "station_id").select(
        "station_type", "station_id", "station_key", "name", "lat", "lon", "height"
    )
