"""One entry point for station catalogs, whatever file they come from.

A path that names ``.sql`` in any case is a query file whose first
non-directive line runs against the store (``query_catalog``); any other path
is a station text file, possibly mixed (``station_files``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsframe.operators.stations import WMO
from obsframe.sources.query_catalog import stations_from_query_file
from obsframe.sources.station_files import read_station_files
from obsframe.sources.store import Sources

CATALOG_COLUMNS = ["station_type", "station_id", "station_key", "name", "lat", "lon", "height"]


def is_query_file(path: str) -> bool:
    return ".sql" in path.lower()


def read_catalog(
    spark: SparkSession,
    path: str,
    sources: Sources | None = None,
    station_type: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Stations of one catalog file: (station_type, station_id, station_key, name, lat, lon, height).

    A query file needs the store (``sources``) and is read as ``station_type``
    (land by default) as of ``now``; a text file takes its types from the
    lines' directives unless ``station_type`` is given.
    """
    if is_query_file(path):
        if sources is None:
            raise ValueError(f"{path} is a query file; give the store to run it against")
        return stations_from_query_file(spark, sources, path, station_type or WMO, now).select(*CATALOG_COLUMNS)
    return read_station_files(spark, path, station_type).select(*CATALOG_COLUMNS)
