"""Lines, stores and skeletons of airports and ships, and profiles with winds by height."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid, ntz
from obsframe.operators.resolve import resolve_icao
from obsframe.operators.stations import ICAO, SHIP
from obsframe.plans import rulesets
from obsframe.plans.incremental import placed_skeleton, refresh_snapshots
from obsframe.plans.surface import surface_snapshot
from obsframe.sources.store import Sources
from tests.compare import rows_of
from tests.tiny_store import tiny_sources

TIMES = {ICAO: TimeGrid.of("2025-02-01 00:20:00", "2025-02-02 23:50:00", 1800), SHIP: TimeGrid.of("2025-02-01", "2025-02-02 23:00:00")}


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return Sources.from_parquet(spark, odd_dir)


def positions(sources, time):
    """Code -> place of the smallest position that serves it at ``time``."""
    rows = resolve_icao(sources.icao_station_identity, sources.observation_place, ntz(time)).collect()
    return {r.station_key: (r.lat, r.lon) for r in sorted(rows, key=lambda r: -r.position_id)}


def test_store_computes_only_what_it_lacks(spark, sources, tmp_path):
    path, rules = str(tmp_path / "store"), rulesets.SURFACE
    first_day = {kind: TimeGrid(grid.start, grid.start.replace(hour=12), grid.step_s) for kind, grid in TIMES.items()}
    refresh_snapshots(sources, path, rules, first_day)
    spark.read.parquet(path).withColumn("temperature", F.lit(99.0)).write.partitionBy("obs_date").parquet(str(tmp_path / "marked"))
    marked = str(tmp_path / "marked")
    got = refresh_snapshots(sources, marked, rules, TIMES)
    direct = surface_snapshot(sources, rules, TIMES[ICAO], (ICAO,)).union(surface_snapshot(sources, rules, TIMES[SHIP], (SHIP,))).select(got.columns)
    early = (F.col("obs_time") <= F.when(F.col("station_type") == ICAO, ntz(first_day[ICAO].last)).otherwise(ntz(first_day[SHIP].last))) & F.col("has_data")
    assert rows_of(got) == rows_of(direct.withColumn("temperature", F.when(early, 99.0).otherwise(F.col("temperature"))))
    size = spark.read.parquet(marked).count()
    assert rows_of(refresh_snapshots(sources, marked, rules, TIMES)) == rows_of(got) and spark.read.parquet(marked).count() == size
    assert rows_of(refresh_snapshots(sources, marked, rules, TIMES, refresh=True)) == rows_of(direct)
    assert spark.read.parquet(marked).where("temperature = 99").isEmpty()

    stored = direct.filter(early)
    skeleton = placed_skeleton(sources, stored, rules, TIMES)
    rows = {(r.station_type, r.station_key, r.obs_time): r for r in skeleton.collect()}
    assert len(rows) == skeleton.count() == direct.count()
    kept = {(r.station_type, r.station_key, r.obs_time): r for r in stored.collect()}
    places = {t: positions(sources, t) for t in TIMES[ICAO].times()}
    for key, row in rows.items():
        if key in kept:
            assert row == kept[key]
        else:
            place = (0.0, 0.0) if key[0] == SHIP else places[key[2]].get(key[1], (None, None))
            assert (row.report_time, row.has_data, row.lat, row.lon, row.temperature) == (key[2], False, *place, None)


def test_skeleton_joins_nothing_per_station_and_time(spark):
    """Rows of a grid are made from small tables, so Spark takes them for small and would broadcast all of them."""
    sources, rules = tiny_sources(spark), rulesets.SURFACE
    stored = surface_snapshot(sources, rules, TIMES[SHIP], (SHIP,)).filter("has_data")
    plan = placed_skeleton(sources, stored, rules, TIMES)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if " Join " in line or line.startswith("Join ")]
    assert joins and not [line for line in joins if "obs_time" in line]
