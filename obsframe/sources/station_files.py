"""Station catalog text files.

Formats, one station per line, fields separated by ';' (extra fields ignored):

* land:    block;number;name;lat;lon;height    key block*1000+number
* airport: icao;name;lat;lon;height            key the code as written
* ship:    call_sign;...                       key the call sign, untrimmed; at 0, 0, 0
* legacy:  wmonr,name,lat,lon,unused,height    a line without ';' (land, key wmonr)

A mixed file switches type with directive lines containing ``obssource``;
the type is found by case-sensitive substring with precedence FLIGHT > SHIP >
ICAO > WMO, and is WMO before any directive. Directive and blank lines are not
stations. Names keep their quotes and spaces; numbers that are empty or do
not parse are NULL; in legacy lines and mixed files coordinates may also be
degrees and minutes ('54 14N').
Stations are numbered 1..N per file in line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.operators.stations import ICAO, SHIP, WMO
from obsframe.sources.text_lines import carry_forward, number_lines, read_numbered_lines

FLIGHT = "FLIGHT"
DIRECTIVE = "obssource"

_DM = r"^\s*(\d+)\s+(\d+(?:\.\d+)?)\s*([NSEWnsew])\s*$"


def decimal_field(text: Column) -> Column:
    """A decimal number, or NULL when empty or unparseable."""
    return F.trim(text).try_cast("double")


def coordinate_field(text: Column) -> Column:
    """A decimal, or degrees and minutes with hemisphere ('06 30W' = -6.5); else NULL."""
    deg = F.regexp_extract(text, _DM, 1).try_cast("double")
    minutes = F.regexp_extract(text, _DM, 2).try_cast("double")
    hemi = F.upper(F.regexp_extract(text, _DM, 3))
    dm = (deg + minutes / 60.0) * F.when(hemi.isin("S", "W"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.coalesce(decimal_field(text), F.when(text.rlike(_DM), dm))


def integer_field(text: Column) -> Column:
    return F.trim(text).try_cast("int")


def directive_type(line: Column) -> Column:
    return (
        F.when(line.contains(FLIGHT), F.lit(FLIGHT))
        .when(line.contains(SHIP), F.lit(SHIP))
        .when(line.contains(ICAO), F.lit(ICAO))
        .otherwise(F.lit(WMO))
    )


def f(arr: Column, i: int) -> Column:
    """Field ``i`` of a split line, NULL when the line has fewer fields."""
    return F.get(arr, i)


def _parsed(line: Column, station_type: Column, legacy_without_semicolon: bool, mixed: bool) -> dict[str, Column]:
    degrees = coordinate_field if mixed else decimal_field
    semi = F.split(line, ";")
    comma = F.split(line, ",")
    is_legacy = ~line.contains(";") if legacy_without_semicolon else F.lit(False)
    block, number = integer_field(f(semi, 0)), integer_field(f(semi, 1))
    wmo_nr = F.when(is_legacy, integer_field(f(comma, 0))).when(station_type == WMO, block * 1000 + number)
    key = (
        F.when(is_legacy | (station_type == WMO), wmo_nr.cast("string"))
        .when(station_type == ICAO, f(semi, 0))
        .when(station_type == SHIP, F.when(line.contains(";"), f(semi, 0)))
    )
    name = (
        F.when(is_legacy, f(comma, 1))
        .when(station_type == WMO, f(semi, 2))
        .when(station_type == ICAO, f(semi, 1))
    )
    lat = (
        F.when(is_legacy, coordinate_field(f(comma, 2)))
        .when(station_type == WMO, degrees(f(semi, 3)))
        .when(station_type == ICAO, degrees(f(semi, 2)))
        .when(station_type == SHIP, F.lit(0.0))
    )
    lon = (
        F.when(is_legacy, coordinate_field(f(comma, 3)))
        .when(station_type == WMO, degrees(f(semi, 4)))
        .when(station_type == ICAO, degrees(f(semi, 3)))
        .when(station_type == SHIP, F.lit(0.0))
    )
    height = (
        F.when(is_legacy, decimal_field(f(comma, 5)))
        .when(station_type == WMO, decimal_field(f(semi, 5)))
        .when(station_type == ICAO, decimal_field(f(semi, 4)))
        .when(station_type == SHIP, F.lit(0.0))
    )
    return {
        "station_type": F.when(is_legacy, F.lit(WMO)).otherwise(station_type),
        "station_key": key,
        "wmo_nr": wmo_nr,
        "name": name,
        "lat": lat,
        "lon": lon,
        "height": height,
    }


def parse_station_lines(lines: DataFrame, station_type: str | None = None, legacy_without_semicolon: bool = True) -> DataFrame:
    """Stations of numbered lines (see ``read_numbered_lines``).

    With ``station_type`` every line has that type; without it, directive lines
    set the type of the lines after them. Returns path, file, line_no,
    station_id, station_type, station_key, wmo_nr, name, lat, lon, height.
    """
    line = F.col("line")
    is_directive = line.contains(DIRECTIVE)
    if station_type is None:
        typed = carry_forward(lines, F.when(is_directive, directive_type(line)), "__type")
        typed = typed.withColumn("__type", F.coalesce(F.col("__type"), F.lit(WMO)))
    else:
        typed = lines.withColumn("__type", F.lit(station_type))
    stations = typed.filter(~is_directive & (F.trim(line) != ""))
    stations = number_lines(stations, "station_id")
    fields = _parsed(line, F.col("__type"), legacy_without_semicolon, mixed=station_type is None)
    return stations.select("path", "file", "line_no", "station_id", *[c.alias(n) for n, c in fields.items()])


def read_station_files(
    spark: SparkSession, paths: str | list[str], station_type: str | None = None, legacy_without_semicolon: bool = True
) -> DataFrame:
    """Read and parse station catalog files; see ``parse_station_lines``."""
    return parse_station_lines(read_numbered_lines(spark, paths), station_type, legacy_without_semicolon)
