"""Stored snapshot and profile tables: incremental fills, skeletons and the value stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.stations import WMO
from obsframe.operators.time_bits import time_bits, without_pairs
from obsframe.plans import rulesets
from obsframe.plans.incremental import refresh_land_snapshots, refresh_profiles, snapshot_skeleton
from obsframe.plans.surface import surface_snapshot
from obsframe.schemas import SOURCE_SCHEMAS
from obsframe.streaming.jobs import land_snapshot_stream, profile_stream
from tests.tiny_store import ROWS, T12, at, tiny_sources

RULES = rulesets.SURFACE
HOURS = TimeGrid.of(at(11), at(13))


def rows_by_pair(df):
    return {(r.station_key, r.obs_time): r for r in df.collect()}


def stored(spark, path):
    return rows_by_pair(spark.read.parquet(path))


def test_incremental_fill_stores_rows_with_data_once(spark, tmp_path):
    sources = tiny_sources(spark)
    path = str(tmp_path / "store")
    first = rows_by_pair(refresh_land_snapshots(sources, path, RULES, HOURS))
    assert len(first) == 2 * 3
    assert set(stored(spark, path)) == {("1001", at(12)), ("1001", at(13))}
    second = rows_by_pair(refresh_land_snapshots(sources, path, RULES, HOURS))
    assert second == first
    assert spark.read.parquet(path).count() == 2
    batch = rows_by_pair(surface_snapshot(sources, RULES, HOURS, (WMO,)).select(*first[("1001", T12)].asDict()))
    assert batch == first


def test_late_first_report_is_picked_up_and_corrections_need_refresh(spark, tmp_path):
    sources = tiny_sources(spark)
    path = str(tmp_path / "store")
    refresh_land_snapshots(sources, path, RULES, HOURS).count()
    schema = SOURCE_SCHEMAS["stationary_observation_value"]
    extra_series = spark.createDataFrame([(200, "stationary", 20, None, 1, 1, 1, 0)], SOURCE_SCHEMAS["series_context"])
    late = spark.createDataFrame(
        [(200, at(12), 0, 263.15, "q", 1, 0, True), (100, at(12), 0, 300.15, "q", 1, 9, True)], schema
    )
    changed = sources.replace(
        series_context=sources.series_context.unionByName(extra_series),
        stationary_observation_value=sources.stationary_observation_value.unionByName(late),
    )
    plain = rows_by_pair(refresh_land_snapshots(changed, path, RULES, HOURS))
    assert plain[("2002", T12)].temperature == pytest.approx(-10.0)
    assert plain[("1001", T12)].temperature == pytest.approx(11.0)
    refreshed = rows_by_pair(refresh_land_snapshots(changed, path, RULES, HOURS, refresh=True))
    assert refreshed[("1001", T12)].temperature == pytest.approx(27.0)
    assert stored(spark, path)[("1001", T12)].temperature == pytest.approx(27.0)
    assert spark.read.parquet(path).count() == 3


def test_profile_store_computes_only_selected_keys(spark, tmp_path):
    sources = tiny_sources(spark)
    path = str(tmp_path / "profiles")
    times = TimeGrid.single(T12)
    none = rows_by_pair(refresh_profiles(sources, path, rulesets.PROFILE, times, None))
    assert {k: (r.has_data, r.levels) for k, r in none.items()} == {("1001", T12): (False, []), ("2002", T12): (False, [])}
    keys = spark.createDataFrame([("1001",)], "station_key string")
    chosen = rows_by_pair(refresh_profiles(sources, path, rulesets.PROFILE, times, keys))
    assert chosen[("1001", T12)].has_data and len(chosen[("1001", T12)].levels) == 5
    again = rows_by_pair(refresh_profiles(sources, path, rulesets.PROFILE, times, keys))
    assert again == chosen and spark.read.parquet(path).count() == 1


def test_skeleton_uses_stored_rows_else_placeholders(spark, tmp_path):
    sources = tiny_sources(spark)
    rules = rulesets.TEMPERATURE_PRESSURE
    snap = surface_snapshot(sources, rules, TimeGrid.single(T12), (WMO,)).filter("has_data")
    cols = ["station_key", "obs_time", "report_time", "lat", "lon", "has_data", *rules.names]
    snap.select(*cols).write.parquet(str(tmp_path / "stored"))
    skeleton = rows_by_pair(snapshot_skeleton(sources, spark.read.parquet(str(tmp_path / "stored")), rules, HOURS))
    assert len(skeleton) == 6
    assert skeleton[("1001", T12)].has_data and skeleton[("1001", T12)].report_time == at(11, 50)
    placeholder = skeleton[("1001", at(13))]
    assert (placeholder.has_data, placeholder.report_time, placeholder.lat, placeholder.temperature) == (False, at(13), 60.5, None)


def test_stream_in_batches_equals_batch_and_survives_restart(spark, tmp_path):
    tables = tmp_path / "tables"
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(str(tables / f"{name}.parquet"))
    # The value rows arrive in three files: a report split across them, and a late correction last.
    values = ROWS["stationary_observation_value"]
    parts = [values[:2] + values[7:], values[2:5], values[5:7] + [(100, at(12), 0, 286.15, "q", 1, 5, True)]]
    stream_dir = tmp_path / "arriving"
    for i, part in enumerate(parts):
        spark.createDataFrame(part, SOURCE_SCHEMAS["stationary_observation_value"]).coalesce(1).write.parquet(
            str(stream_dir / f"part{i}")
        )
    files = sorted(str(p) for p in stream_dir.glob("part*/*.parquet"))
    source = tmp_path / "source"
    source.mkdir()
    for i, f in enumerate(files):
        (source / f"{i:03d}.parquet").write_bytes(open(f, "rb").read())
    work = str(tmp_path / "work")
    table = rows_by_pair(land_snapshot_stream(spark, str(tables), work_dir=work, source_path=str(source), max_files_per_trigger=1))
    everything = spark.read.parquet(str(source))
    batch_sources = tiny_sources(spark).replace(stationary_observation_value=everything)
    batch = surface_snapshot(batch_sources, RULES, TimeGrid.of(at(12), at(13)), (WMO,))
    want = rows_by_pair(batch.select("station_key", "obs_time", "report_time", "has_data", *RULES.names))
    assert table == want
    assert table[("1001", T12)].temperature == pytest.approx(13.0)
    again = rows_by_pair(land_snapshot_stream(spark, str(tables), work_dir=work, source_path=str(source), max_files_per_trigger=1))
    assert again == table
    assert spark.read.parquet(work + "/table").filter(F.col("station_key") == "1001").count() == 2


@pytest.mark.parametrize("table, job", [("stationary_observation_value", land_snapshot_stream), ("aerosond_observation_value", profile_stream)])
def test_dates_in_many_waiting_files_are_computed_once(spark, tmp_path, table, job):
    for name, rows in ROWS.items():
        n_files = 3 if name == table else 1
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).repartition(n_files).write.parquet(str(tmp_path / f"tables/{name}.parquet"))
    assert job(spark, str(tmp_path / "tables"), work_dir=str(tmp_path / "work")).filter("has_data").count() > 0
    assert [path.name for path in (tmp_path / "work" / "raw").glob("batch=*")] == ["batch=0"]


def test_refresh_clears_a_date_that_lost_its_values(spark, tmp_path):
    sources = tiny_sources(spark)
    path = str(tmp_path / "store")
    assert rows_by_pair(refresh_land_snapshots(sources, path, RULES, HOURS))[("1001", T12)].has_data
    emptied = sources.replace(stationary_observation_value=sources.stationary_observation_value.limit(0))
    again = rows_by_pair(refresh_land_snapshots(emptied, path, RULES, HOURS, refresh=True))
    assert len(again) == 6 and not any(r.has_data for r in again.values())


def test_late_rows_of_distant_dates_keep_the_profiles_between(spark, sf_small, tmp_path):
    levels = spark.read.parquet(f"{sf_small}/aerosond_observation_value.parquet").where("time_tick < '2025-01-27'")
    late = F.to_date("time_tick").isin("2025-01-05", "2025-01-25") & (F.col("observation_master_id") % 2 == 0)
    got = []
    for name, parts in (("whole", [levels]), ("late", [levels.where(~late), levels.where(late)])):
        source = tmp_path / name
        source.mkdir()
        for i, part in enumerate(parts):
            part.toPandas().to_parquet(source / f"{i}.parquet", coerce_timestamps="us")
        rows = profile_stream(spark, sf_small, work_dir=str(tmp_path / f"{name}-work"), source_path=str(source), max_files_per_trigger=1)
        got.append({(r.station_key, r.obs_time, r.has_data, len(r.levels)) for r in rows.collect()})
    assert got[0] == got[1]


def test_no_value_of_a_stored_pair_is_folded_again(spark):
    """Bits against the pairs themselves, over more times than one word holds."""
    grid = TimeGrid.of("2025-01-01 00:30:00", "2025-01-20 00:30:00")
    pairs = spark.createDataFrame([(k, t) for k in "ab" for i, t in enumerate(grid.times()) if (i * 7 + ord(k)) % 5], "station_key string, obs_time timestamp_ntz")
    off_grid = spark.createDataFrame([("a", at(12))], pairs.schema)
    rows = spark.createDataFrame([(k,) for k in "abc"], "station_key string").select("station_key", grid.explode())
    left = without_pairs(rows, time_bits(pairs.union(off_grid), grid), grid)
    assert {tuple(r) for r in left.collect()} == {tuple(r) for r in rows.join(pairs, ["station_key", "obs_time"], "left_anti").collect()}
    assert left.filter("station_key = 'c'").count() == len(grid)
