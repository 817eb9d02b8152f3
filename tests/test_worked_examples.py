"""Snapshots and profiles of the hand-built store, checked against worked-out answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.stations import ICAO, SHIP, WMO
from obsframe.plans import rulesets
from obsframe.plans.soundings import sounding_profiles
from obsframe.plans.surface import surface_snapshot
from tests.tiny_store import T12, at, tiny_sources


@pytest.fixture(scope="module")
def tiny(spark):
    return tiny_sources(spark)


def by_key(df, key="station_key"):
    return {r[key]: r for r in df.collect()}


def test_land_snapshot_at_the_relocation_hour(tiny):
    rules = rulesets.LAND_FULL
    rows = by_key(surface_snapshot(tiny, rules, TimeGrid.single(T12), (WMO,)))
    assert set(rows) == {"1001", "2002"}
    r = rows["1001"]
    # Only the new position serves at 12:00; the archive-feed pressure row is not fetched.
    assert r.has_data and r.n_values == 5
    # The correction beats the original; the NULL correction never wins a cell.
    assert r.temperature == pytest.approx(11.0)
    assert r.wind_speed == pytest.approx(5.0)
    assert r.dew_point is None and r.pressure is None and r.wind_shadowed is None
    # Report time: the earliest validity end among fetched rows (the wind mean ends 11:50).
    assert r.report_time == at(11, 50)
    assert r.environment_id == 0
    # Catalog position: smallest position id valid at T, bounds inclusive, rounded as a decimal.
    assert (r.lat, r.lon) == (60.01, 10.0)
    q = rows["2002"]
    assert not q.has_data and q.report_time == T12 and q.temperature is None
    assert (q.lat, q.lon) == (61.0, 11.0)


def test_land_snapshot_next_hour_uses_the_new_position(tiny):
    rows = by_key(surface_snapshot(tiny, rulesets.SURFACE, TimeGrid.single(at(13)), (WMO,)))
    r = rows["1001"]
    assert r.temperature == pytest.approx(7.0) and r.report_time == at(13)
    assert (r.lat, r.lon) == (60.5, 10.5)


def test_many_hours_equal_the_union_of_single_hours(tiny):
    rules = rulesets.SURFACE
    grid = TimeGrid.of(at(11), at(14))
    many = sorted(surface_snapshot(tiny, rules, grid, (WMO, ICAO, SHIP)).collect())
    single = []
    for t in grid.times():
        single += surface_snapshot(tiny, rules, TimeGrid.single(t), (WMO, ICAO, SHIP)).collect()
    assert many == sorted(single)
    assert len(many) == 4 * (2 + 2 + 1)


def test_airport_report_is_filed_under_the_next_hour(tiny):
    rules = rulesets.AIRPORT
    noon = by_key(surface_snapshot(tiny, rules, TimeGrid.single(T12), (ICAO,), with_coordinates=False))
    # Codes are kept exactly as stored; both codes share position 30.
    assert set(noon) == {"ENGM", "engm "}
    assert noon["ENGM"].temperature == pytest.approx(0.0)
    assert noon["engm "].temperature == pytest.approx(0.0)
    assert noon["ENGM"].report_time == T12
    ten_to = by_key(surface_snapshot(tiny, rules, TimeGrid.single(at(11, 50)), (ICAO,)))
    assert ten_to["ENGM"].temperature == pytest.approx(1.0)
    eleven = by_key(surface_snapshot(tiny, rules, TimeGrid.single(at(11)), (ICAO,)))
    assert eleven["ENGM"].temperature == pytest.approx(2.0)
    half_past = by_key(surface_snapshot(tiny, rules, TimeGrid.single(at(12, 30)), (ICAO,)))
    assert not half_past["ENGM"].has_data


def test_ship_takes_the_position_of_its_first_value(tiny):
    rules = rulesets.SHIP
    noon = by_key(surface_snapshot(tiny, rules, TimeGrid.single(T12), (SHIP,)))
    # Call signs are trimmed; the silent second sender adds nothing.
    r = noon["LMXQ"]
    assert (r.lat, r.lon) == (59.12, 5.46)
    assert r.temperature == pytest.approx(17.0)
    assert r.sea_temperature == pytest.approx(7.0)
    assert r.report_time == T12
    one = by_key(surface_snapshot(tiny, rules, TimeGrid.single(at(13)), (SHIP,)))["LMXQ"]
    assert one.report_time == at(12, 30) and (one.lat, one.lon) == (59.3, 5.6)
    silent = by_key(surface_snapshot(tiny, rules, TimeGrid.single(at(9)), (SHIP,)))["LMXQ"]
    assert not silent.has_data and (silent.lat, silent.lon) == (0.0, 0.0)


def test_profile_pairs_each_level_with_every_matching_rule(tiny):
    prof = by_key(sounding_profiles(tiny, rulesets.PROFILE, TimeGrid.single(T12)))
    levels = [(x.rule_order, x.level_from, round(x.value, 6), x.valid_to) for x in prof["1001"].levels]
    assert levels == [
        (1, 50000.0, -23.0, at(11, 10)),
        (1, 50000.0, -23.0, at(11, 10)),
        (1, 100000.0, -3.0, at(11)),
        (3, 50000.0, -23.0, at(11, 10)),
        (3, 50000.0, -23.0, at(11, 10)),
    ]
    assert prof["1001"].has_data
    assert not prof["2002"].has_data and prof["2002"].levels == []


def test_profile_band_is_inclusive_and_six_hours_wide(tiny):
    # Tick 11:00 lies on the edge of the band of 14:00 and of 08:00, and outside 07:00 and 15:00.
    for hour, expected in ((14, True), (8, True), (7, False), (15, False)):
        prof = by_key(sounding_profiles(tiny, rulesets.PROFILE, TimeGrid.single(at(hour))))
        assert prof["1001"].has_data is expected, hour


def test_profiles_for_many_times_equal_single_times(tiny):
    grid = TimeGrid.of(dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1, 18), 6 * 3600)
    many = sorted(sounding_profiles(tiny, rulesets.PROFILE, grid).collect())
    single = []
    for t in grid.times():
        single += sounding_profiles(tiny, rulesets.PROFILE, TimeGrid.single(t)).collect()
    assert many == sorted(single)


def test_selected_keys_limit_fetching_but_not_the_catalog(tiny, spark):
    keys = spark.createDataFrame([(WMO, "2002")], "station_type string, station_key string")
    rows = by_key(surface_snapshot(tiny, rulesets.SURFACE, TimeGrid.single(T12), (WMO,), selected_keys=keys))
    assert set(rows) == {"1001", "2002"}
    assert not rows["1001"].has_data and rows["1001"].temperature is None


def test_result_does_not_depend_on_partitioning(tiny, spark):
    grid = TimeGrid.of(at(11), at(13))
    base = sorted(surface_snapshot(tiny, rulesets.SURFACE, grid).collect())
    shuffled = tiny.replace(
        stationary_observation_value=tiny.stationary_observation_value.repartition(5, F.rand(7)),
        ship_observation_value=tiny.ship_observation_value.repartition(3),
    )
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(surface_snapshot(shuffled, rulesets.SURFACE, grid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
