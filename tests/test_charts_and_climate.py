"""Standard pressure levels and climate days on a few rows with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from obsframe.plans.charts import at_levels
from obsframe.plans.climate import POSSIBLE, climate_days

T = dt.datetime(2025, 1, 5, 12)
LEVELS = "station_key string, obs_time timestamp_ntz, level double, temperature double, dew_point double, height double, wind_speed double, wind_direction double"
CELLS = "station_key string, obs_time timestamp_ntz, " + ", ".join(f"{c} double" for c in POSSIBLE)


def charts(spark, rows, levels):
    measured = spark.createDataFrame([("1", T, *r) for r in rows], LEVELS)
    return {r["level"]: r for r in at_levels(measured, levels).collect()}


def test_values_between_levels_are_linear_in_the_logarithm_of_pressure(spark):
    found = charts(spark, [(80000.0, 10.0, None, 2000.0, None, None), (20000.0, -50.0, None, 12000.0, None, None)], (80000, 40000, 10000))
    assert set(found) == {80000.0, 40000.0}  # nothing was measured above 20000 Pa
    assert found[80000.0]["temperature"] == 10.0
    assert found[40000.0]["temperature"] == pytest.approx(-20.0)
    assert found[40000.0]["height"] == pytest.approx(7000.0)


def test_winds_turn_the_short_way_and_calm_has_no_direction(spark):
    found = charts(spark, [(80000.0, None, None, None, 10.0, 350.0), (20000.0, None, None, None, 10.0, 10.0)], (40000,))
    assert found[40000.0]["wind_direction"] == 360.0
    assert found[40000.0]["wind_speed"] == pytest.approx(10 * math.cos(math.radians(10)))
    calm = charts(spark, [(80000.0, None, None, None, 0.0, 90.0), (20000.0, None, None, None, 0.0, 10.0)], (80000, 40000))
    assert (calm[40000.0]["wind_speed"], calm[40000.0]["wind_direction"]) == (0.0, None)
    assert calm[80000.0]["wind_direction"] == 90.0  # as measured


def test_winds_need_speed_and_a_possible_direction(spark):
    rows = [(80000.0, 1.0, None, None, 5.0, -1.0), (50000.0, 1.0, None, None, 5.0, None), (20000.0, None, None, None, None, 20.0)]
    found = charts(spark, rows, (80000, 50000, 20000))
    assert set(found) == {80000.0, 50000.0}
    assert all(r["wind_speed"] is None and r["wind_direction"] is None for r in found.values())


def days(spark, *rows):
    cells = [("1", when, *(values.get(c) for c in POSSIBLE)) for when, values in rows]
    return {r["day"].day: r for r in climate_days(spark.createDataFrame(cells, CELLS)).collect()}


def test_a_day_ends_with_the_report_of_18_h(spark):
    found = days(spark, (dt.datetime(2025, 1, 5, 18), {"temperature": 1.0}), (dt.datetime(2025, 1, 5, 19), {"temperature": 2.0, "wind": 3.0}), (dt.datetime(2025, 1, 8, 1), {}))
    assert {day: r["temp_mean"] for day, r in found.items()} == {5: 1.0, 6: 2.0}
    assert (found[5]["rain"], found[5]["rain_hours"], found[5]["wind_max"], found[6]["wind_max"]) == (None, 0, None, 3.0)


def test_twelve_hour_rain_stands_for_the_hours_of_its_half_day(spark):
    at = lambda hour: dt.datetime(2025, 1, 5, hour)
    found = days(spark, (at(5), {"rain_1h": 9.0}), (at(6), {"rain_12h": 4.0, "lowest": -7.0}), (at(7), {"rain_1h": 1.0}), (at(18), {"rain_1h": 0.5, "temperature": -2.0}))
    assert (found[5]["rain"], found[5]["rain_hours"]) == (5.5, 14)
    assert (found[5]["temp_min"], found[5]["temp_max"], found[5]["n_temperature"]) == (-7.0, -2.0, 1)
