"""Station and rule text files. The file contents here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.rules import RuleSet
from obsframe.operators.stations import WMO
from obsframe.plans.surface import surface_snapshot
from obsframe.sources.query_catalog import query_text, stations_from_query_file
from obsframe.sources.rule_files import read_rule_files
from obsframe.sources.station_files import read_station_files
from tests.tiny_store import T12, tiny_sources


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r.file, r.station_id))


def test_land_file_fields_blank_lines_and_coordinates(spark, tmp_path):
    path = _write(tmp_path / "land.txt", ["1;1;Old Field;60.50;10.50;6;extra", "1;2;'Quoted' ;54 14N;06 30W;", "", "3;5;Short"])
    rows = _rows(read_station_files(spark, path, WMO))
    assert [r.station_id for r in rows] == [1, 2, 3]
    assert [r.station_key for r in rows] == ["1001", "1002", "3005"]
    assert [r.name for r in rows] == ["Old Field", "'Quoted' ", "Short"]
    assert rows[0].lat == 60.5 and rows[0].lon == 10.5 and rows[0].height == 6.0
    assert rows[1].lat is None and rows[1].lon is None and rows[1].height is None
    # Degrees and minutes are for legacy lines and mixed files.
    mixed = _rows(read_station_files(spark, path))
    assert mixed[1].lat == pytest.approx(54 + 14 / 60) and mixed[1].lon == pytest.approx(-6.5)
    assert rows[2].lat is None and rows[2].height is None


def test_mixed_file_directives_switch_the_type(spark, tmp_path):
    path = _write(
        tmp_path / "mixed.txt",
        [
            "1;1;Land;60;10;5",
            "obssource ICAO",
            "ENGM;Gardermoen;60.2;11.1;200",
            "obssource SHIP",
            "LMXQ ;anything",
            "NOSEMICOLON",  # no ';': a legacy line, whatever the directive
            "obssource FLIGHT SHIP",
            "AB123;x",
            "1492,Oslo,59.94,10.72,x,94",
        ],
    )
    rows = _rows(read_station_files(spark, path))
    got = [(r.station_id, r.station_type, r.station_key) for r in rows]
    assert got == [
        (1, "WMO", "1001"),
        (2, "ICAO", "ENGM"),
        (3, "SHIP", "LMXQ "),
        (4, "WMO", None),
        (5, "FLIGHT", None),
        (6, "WMO", "1492"),
    ]
    ship = rows[2]
    assert (ship.lat, ship.lon, ship.height) == (0.0, 0.0, 0.0)
    legacy = rows[5]
    assert (legacy.name, legacy.lat, legacy.lon, legacy.height) == ("Oslo", 59.94, 10.72, 94.0)


def test_numbering_does_not_depend_on_the_split_size(spark, tmp_path):
    lines = [f"{1 + i // 1000};{i % 1000};Station {i};{i % 90};{i % 180};{i}" for i in range(400)]
    path = _write(tmp_path / "many.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        small = _rows(read_station_files(spark, path, WMO))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.station_id for r in small] == list(range(1, 401))
    assert [r.name for r in small] == [f"Station {i}" for i in range(400)]


RULE_HEADER = "rule_order;name;parameter_id;level_type;level_from;level_to;statistics_type;valid_from_delta;valid_to_delta;unit"


def test_rule_file_loads_ages_aliases_and_validity(spark, tmp_path):
    path = _write(
        tmp_path / "surface.rules",
        [
            RULE_HEADER,
            "1;temperature;1;1006;2;2;RDKInst;;;",
            "2;rain_1h;9;1006;0;0;Sum;-1h;0;",
            "3;temperature;1;;;;;;;",
            "4;bad;x;;;;;;;",
            "5;ages;1;;;;;-30m;90s;",
            "6;wind_speed;4;1006;10;10;Mean;;;",
        ],
    )
    rules = {r.rule_order: r for r in read_rule_files(spark, path).collect()}
    assert {r.rule_set for r in rules.values()} == {"surface"}
    assert rules[1].statistics_type == "Instantaneous" and rules[1].is_valid
    assert (rules[2].valid_from_delta_s, rules[2].valid_to_delta_s) == (-3600, 0)
    assert not rules[3].is_valid  # a repeated name
    assert not rules[4].is_valid  # an unparseable parameter id
    assert (rules[5].valid_from_delta_s, rules[5].valid_to_delta_s, rules[5].is_valid) == (-1800, 90, True)


def test_loaded_rules_drive_a_snapshot(spark, tmp_path):
    path = _write(tmp_path / "land.rules", [RULE_HEADER, "1;temperature;1;1006;2;2;RDKInst;;;", "2;wind_speed;4;1006;10;10;Mean;;;"])
    rules = RuleSet.from_frame(read_rule_files(spark, path), "land")
    assert rules.names == ["temperature", "wind_speed"]
    rows = {r.station_key: r for r in surface_snapshot(tiny_sources(spark), rules, TimeGrid.single(T12), (WMO,)).collect()}
    assert rows["1001"].temperature == pytest.approx(11.0) and rows["1001"].wind_speed == pytest.approx(5.0)


def test_query_file_binds_the_current_time(spark, tmp_path):
    sql = (
        "SELECT wmo_block_number AS wmo_block, wmo_station_number AS wmo_number, wmo_station_name AS station_name,"
        " 0.0 AS lat, 0.0 AS lon, 0.0 AS height_above_mean_sea_level FROM wmo_station_identity"
        " WHERE validtime_from <= %s AND validtime_to > %s"
    )
    path = _write(tmp_path / "land.sql", ["obssource WMO", sql])
    sources = tiny_sources(spark)
    before = stations_from_query_file(spark, sources, path, WMO, now=dt.datetime(2025, 2, 1, 11, 0, 0)).collect()
    after = stations_from_query_file(spark, sources, path, WMO, now=dt.datetime(2025, 2, 1, 13, 0, 0)).collect()
    assert sorted((r.station_id, r.station_key, r.name) for r in before) == [(1, "1001", "Old Field"), (2, "2002", "Quiet Hill")]
    assert sorted((r.station_id, r.station_key, r.name) for r in after) == [(1, "1001", "New Field"), (2, "2002", "Quiet Hill")]


def test_catalog_reader_picks_the_file_kind(spark, tmp_path):
    from obsframe.sources.catalogs import is_query_file, read_catalog

    text = _write(tmp_path / "stations.txt", ["1;1;Land;60;10;5", "obssource ICAO", "ENGM;Gardermoen;60.2;11.1;200"])
    query = _write(tmp_path / "Stations.SQL", ["SELECT icao_code, icao_station_name AS station_name, 1.0 AS lat, 2.0 AS lon, 3.0 AS height_above_mean_sea_level FROM icao_station_identity"])
    assert is_query_file(query) and not is_query_file(text)
    from_text = sorted((r.station_type, r.station_key) for r in read_catalog(spark, text).collect())
    assert from_text == [("ICAO", "ENGM"), ("WMO", "1001")]
    from_query = sorted((r.station_id, r.station_key) for r in read_catalog(spark, query, tiny_sources(spark), "ICAO").collect())
    assert from_query == [(1, "ENGM"), (2, "engm ")]
    with pytest.raises(ValueError):
        read_catalog(spark, query)


def test_query_after_many_blank_lines_is_found(spark, tmp_path):
    path = _write(tmp_path / "late.sql", [""] * 1500 + ["obssource=WMO", "SELECT 1", "SELECT 2"])
    assert query_text(spark, path) == "SELECT 1"


def test_short_rule_lines_have_null_fields(spark, tmp_path):
    path = _write(tmp_path / "short.txt", ["rule_order;name;parameter_id;unit", "1;wind;4;metre_per_second", "2;cut", "3;dew;2"])
    rows = {r.name: (r.parameter_id, r.unit, r.is_valid) for r in read_rule_files(spark, path).collect()}
    assert rows == {"wind": (4, "metre_per_second", True), "cut": (None, None, False), "dew": (2, None, True)}


def test_rule_file_columns_without_a_name_or_with_a_repeated_one(spark, tmp_path):
    path = _write(tmp_path / "odd.txt", ["rule_order;name;parameter_id;name;;", "1;temperature;1;other;x;y", "2;wind;4"])
    rows = {r.rule_order: (r.name, r.parameter_id, r.is_valid) for r in read_rule_files(spark, path).collect()}
    assert rows == {1: ("temperature", 1, True), 2: ("wind", 4, True)}
