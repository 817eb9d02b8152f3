"""Building blocks on small hand-built frames: time arithmetic, filters, rules, folds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsframe.functions.geo import round2
from obsframe.functions.timefuncs import TimeGrid, floor_hour, ntz
from obsframe.operators.observations import with_band_times
from obsframe.operators.pivot import fold_snapshot
from obsframe.operators.resolve import keep_valid_at_tick, provider_lists
from obsframe.operators.rules import Rule, RuleSet, convert_units, match_all_rules, match_first_rule
from obsframe.operators.stations import dedupe_stations, number_by_key, station_keys, wmo_block, wmo_station
from obsframe.plans import rulesets
from obsframe.plans.operator_jobs import value_table_checks
from obsframe.plans.surface import surface_snapshot
from obsframe.schemas import SOURCE_SCHEMAS
from tests.tiny_store import T12, tiny_sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_time_grid_membership_and_floor(spark):
    grid = TimeGrid.of("2025-01-01 00:00:00", "2025-01-02 00:00:00", 6 * 3600)
    assert len(grid) == 5 and grid.last == ts("2025-01-02 00:00:00")
    df = spark.createDataFrame(
        [(ts("2025-01-01 06:00:00"),), (ts("2025-01-01 07:00:00"),), (ts("2025-01-02 06:00:00"),), (ts("2024-12-31 18:00:00"),)],
        "t timestamp_ntz",
    )
    got = df.select(grid.contains(F.col("t")).alias("in"), floor_hour(F.col("t") + F.expr("INTERVAL 59 MINUTES")).alias("h")).collect()
    assert [r["in"] for r in got] == [True, False, False, False]
    assert got[1]["h"] == ts("2025-01-01 07:00:00")
    assert TimeGrid.of("2025-01-02", "2025-01-01").times() == []


def _aerosond(spark, ticks):
    rows = [(1, ts(t), 0, 1.0, None, 0, 0, None, None, 100, 1.0, 1.0) for t in ticks]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["aerosond_observation_value"])


def test_band_join_assigns_each_tick_to_every_time_within_three_hours(spark):
    grid = TimeGrid.of("2025-02-01 00:00:00", "2025-02-01 18:00:00", 6 * 3600)
    values = _aerosond(spark, ["2025-02-01 03:00:00", "2025-02-01 09:00:00", "2025-02-01 09:00:01", "2025-01-31 20:59:59", "2025-01-31 21:00:00"])
    got = sorted((r.time_tick, r.obs_time) for r in with_band_times(values, grid).collect())
    assert got == [
        (ts("2025-01-31 21:00:00"), ts("2025-02-01 00:00:00")),
        (ts("2025-02-01 03:00:00"), ts("2025-02-01 00:00:00")),
        (ts("2025-02-01 03:00:00"), ts("2025-02-01 06:00:00")),
        (ts("2025-02-01 09:00:00"), ts("2025-02-01 06:00:00")),
        (ts("2025-02-01 09:00:00"), ts("2025-02-01 12:00:00")),
        (ts("2025-02-01 09:00:01"), ts("2025-02-01 12:00:00")),
    ]


def test_validity_at_tick_is_inclusive_and_never_duplicates(spark):
    identity = spark.createDataFrame(
        [(7, ts("2025-01-01 00:00:00"), ts("2025-01-10 00:00:00")), (7, ts("2025-01-01 00:00:00"), ts("2025-01-10 00:00:00")),
         (7, ts("2025-01-05 00:00:00"), ts("2025-01-20 00:00:00"))],
        "position_id bigint, validtime_from timestamp_ntz, validtime_to timestamp_ntz",
    )
    values = spark.createDataFrame(
        [(7, ts("2025-01-01 00:00:00")), (7, ts("2025-01-20 00:00:00")), (7, ts("2025-01-20 00:00:01")), (8, ts("2025-01-02 00:00:00"))],
        "position_id bigint, time_tick timestamp_ntz",
    )
    kept = sorted(r.time_tick for r in keep_valid_at_tick(values, identity, "position_id", "time_tick").collect())
    assert kept == [ts("2025-01-01 00:00:00"), ts("2025-01-20 00:00:00")]


OBS = (
    "parameter_id int, level_type int, level_from double, level_to double, unit string, statistics_type string,"
    " data_version int, valid_from timestamp_ntz, valid_to timestamp_ntz, ref_time timestamp_ntz, value double"
)


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


def test_first_rule_wins_and_unset_fields_are_wildcards(spark):
    t = ts("2025-02-01 12:00:00")
    h = ts("2025-02-01 11:00:00")
    rules = RuleSet(
        "r",
        (
            Rule(1, "t2m", 1, 1006, 2.0, 2.0, statistics_type="Instantaneous"),
            Rule(2, "t_any", 1),
            Rule(3, "rain_1h", 9, valid_from_delta_s=-3600, valid_to_delta_s=0),
        ),
    )
    obs = _obs(
        spark,
        [
            (1, 1006, 2.0, 2.0, "kelvin", "Instantaneous", 0, t, t, t, 280.0),
            (1, 1006, 10.0, 10.0, "kelvin", "Instantaneous", 0, t, t, t, 281.0),
            (9, 1006, 0.0, 0.0, "millimetre", "Sum", 0, h, t, t, 0.4),
            (9, 1006, 0.0, 0.0, "millimetre", "Sum", 0, ts("2025-02-01 06:00:00"), t, t, 3.0),
            (4, 1006, 10.0, 10.0, "metre_per_second", "Mean", 0, t, t, t, 5.0),
        ],
    )
    got = sorted((r.value, r["name"]) for r in match_first_rule(obs, rules).collect())
    assert got == [(0.4, "rain_1h"), (3.0, None), (5.0, None), (280.0, "t2m"), (281.0, "t_any")]
    every = sorted((r.value, r["name"]) for r in match_all_rules(obs, rules).collect())
    assert every == [(0.4, "rain_1h"), (280.0, "t2m"), (280.0, "t_any"), (281.0, "t_any")]


def test_units_convert_from_the_stored_value(spark):
    df = spark.createDataFrame([(273.15, "kelvin"), (101325.0, "pascal"), (5.0, "metre_per_second"), (1.0, None)], "value double, unit string")
    got = [(r.display_value, r.display_unit) for r in convert_units(df).collect()]
    assert got[0][0] == pytest.approx(0.0) and got[0][1] == "celsius"
    assert got[1] == (1013.25, "hectopascal")
    assert got[2] == (5.0, "metre_per_second") and got[3] == (1.0, None)


def test_fold_takes_the_greatest_order_and_skips_nulls(spark):
    rules = RuleSet("r", (Rule(1, "temperature", 1),))
    t = ts("2025-02-01 12:00:00")
    schema = (
        "station_type string, station_key string, obs_time timestamp_ntz, rule_order int, display_value double,"
        " data_version int, valid_to timestamp_ntz, observation_master_id bigint, value double, automation_code int,"
        " lat double, lon double, store_time timestamp_ntz, sampling_s bigint, offset_s bigint"
    )
    rows = [
        ("WMO", "1", t, 1, 1.0, 0, t, 5, 1.0, 1, None, None, t, 0, 0),
        ("WMO", "1", t, 1, 2.0, 1, ts("2025-02-01 11:00:00"), 4, 2.0, 0, None, None, t, 0, 3600),
        ("WMO", "1", t, 1, None, 2, t, 4, None, 0, None, None, t, 0, 0),
        ("WMO", "1", t, None, 9.0, 0, ts("2025-02-01 10:00:00"), 9, 9.0, 2, None, None, t, 0, 7200),
        ("WMO", "2", t, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    out = {r.station_key: r for r in fold_snapshot(spark.createDataFrame(rows, schema), rules).collect()}
    assert out["1"].temperature == 2.0
    assert out["1"].n_values == 4
    assert out["1"].earliest_valid_to == ts("2025-02-01 10:00:00")
    assert out["1"].first.observation_master_id == 9
    assert out["2"].n_values == 0 and out["2"].temperature is None


def test_coordinates_round_as_decimals(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (60.639999,), (None,)], "x double")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [1.01, -1.01, 60.64, None]


def test_station_keys_and_numbers(spark):
    wmo = spark.createDataFrame([(1, 492, "Oslo", 1, ts("2025-01-01 00:00:00"), None), (0, 492, None, 2, ts("2025-01-01 00:00:00"), None)], SOURCE_SCHEMAS["wmo_station_identity"])
    icao = spark.createDataFrame([("ENGM", None, 3, ts("2025-01-01 00:00:00"), ts("2026-01-01 00:00:00"))], SOURCE_SCHEMAS["icao_station_identity"])
    ships = spark.createDataFrame([("LMXQ      ", 4)], SOURCE_SCHEMAS["ship_sender"])
    keys = {(r.station_type, r.station_key, r.wmo_nr) for r in station_keys(wmo, icao, ships).collect()}
    assert keys == {("WMO", "1492", 1492), ("WMO", "492", 492), ("ICAO", "ENGM", None), ("SHIP", "LMXQ", None)}
    nr = spark.createDataFrame([(1492,), (492,), (99001,)], "n int")
    assert [tuple(r) for r in nr.select(wmo_block(F.col("n")), wmo_station(F.col("n"))).collect()] == [(1, 492), (0, 492), (99, 1)]
    cat = spark.createDataFrame([("WMO", "1492"), ("WMO", "492"), ("WMO", "10001"), ("ICAO", "ESSA"), ("ICAO", "ENGM")], "station_type string, station_key string")
    numbered = {(r.station_type, r.station_key): r.station_id for r in number_by_key(cat, "station_id").collect()}
    assert numbered == {("WMO", "492"): 1, ("WMO", "1492"): 2, ("WMO", "10001"): 3, ("ICAO", "ENGM"): 1, ("ICAO", "ESSA"): 2}


def test_provider_lists_are_sorted_and_empty_when_unresolved(spark):
    cat = spark.createDataFrame([("WMO", "1"), ("WMO", "2")], "station_type string, station_key string")
    prov = spark.createDataFrame([("WMO", "1", 9), ("WMO", "1", 3), ("WMO", "1", 9)], "station_type string, station_key string, provider_id bigint")
    assert {r.station_key: r.providers for r in provider_lists(cat, prov).collect()} == {"1": [3, 9], "2": []}


def test_dedupe_keeps_the_first_of_equal_stations(spark):
    schema = "catalog string, station_id bigint, station_type string, wmo_nr int, national_nr int, icao_id string, call_sign string, flight_no string, station_str string, name string"
    rows = [
        ("b", 1, "WMO", 1492, None, None, None, None, None, "later catalog"),
        ("a", 2, "WMO", 1492, None, None, None, None, None, "first"),
        ("a", 3, "WMO", 1493, None, None, None, None, None, "other"),
    ]
    out = {r.wmo_nr: r for r in dedupe_stations(spark.createDataFrame(rows, schema)).collect()}
    assert (out[1492].catalog, out[1492].station_id, out[1492].name, out[1492].n_copies) == ("a", 2, "first", 2)
    assert out[1493].n_copies == 1


def test_ntz_literals_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(floor_hour(ntz("2025-03-09 02:30:00")).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ts("2025-03-09 02:00:00")


def test_frames_from_a_database_are_conformed(spark):
    from obsframe.sources.store import Sources
    from tests.tiny_store import tiny_sources

    tiny = tiny_sources(spark)
    frames = {n: getattr(tiny, n) for n in Sources.table_names()}
    # A database returns the point as three columns and the ids with wider types.
    frames["observation_place"] = tiny.observation_place.select(
        F.col("position_id").cast("decimal(20,0)").alias("position_id"),
        "stationary_position.x", "stationary_position.y", "stationary_position.z", "barometer_height",
    )
    conformed = Sources.from_frames(frames)
    assert conformed.observation_place.schema.simpleString() == tiny.observation_place.schema.simpleString()
    assert sorted(conformed.observation_place.collect()) == sorted(tiny.observation_place.collect())


def test_only_land_keys_sort_as_numbers(spark):
    cat = spark.createDataFrame(
        [("SHIP", "9A"), ("SHIP", "10"), ("SHIP", "2"), ("WMO", "10"), ("WMO", "9")], "station_type string, station_key string"
    )
    numbered = {(r.station_type, r.station_key): r.station_id for r in number_by_key(cat, "station_id").collect()}
    assert numbered == {("SHIP", "10"): 1, ("SHIP", "2"): 2, ("SHIP", "9A"): 3, ("WMO", "9"): 1, ("WMO", "10"): 2}


def test_ships_are_placed_by_position_when_only_the_automation_code_differs(spark):
    """Two values equal in all that orders them: the smaller latitude wins, whatever the automation code."""
    store = tiny_sources(spark)
    series = store.series_context.filter("platform = 'ship'").first().observation_master_id
    rows = [(series, T12, 0, 280.0, "", mode, 0, lat, 5.0) for mode, lat in ((0, 60.0), (1, 50.0))]
    ships = spark.createDataFrame(rows, SOURCE_SCHEMAS["ship_observation_value"])
    snap = surface_snapshot(store.replace(ship_observation_value=ships), rulesets.SHIP, TimeGrid.single(T12), ("SHIP",))
    assert [r.lat for r in snap.collect() if r.has_data] == [50.0]


def test_files_without_declared_columns_end_the_check(spark, sf_small, tmp_path):
    for name in ("stationary_observation_value", "ship_observation_value", "aerosond_observation_value", "series_context"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet").limit(5)
        renamed = rows.withColumnRenamed("observation_value", "value") if name.startswith("ship") else rows
        renamed.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="ship_observation_value.*observation_value"):
        value_table_checks(spark, str(tmp_path))
