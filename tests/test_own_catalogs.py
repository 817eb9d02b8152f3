"""A catalog of the user's own: its ids and coordinates, the store's observations. Stations are made up where unknown."""

from __future__ import annotations

from obsframe.functions.timefuncs import TimeGrid
from obsframe.plans import rulesets
from obsframe.plans.defaults import DEFAULT_T
from obsframe.plans.catalog_jobs import catalogs_at, mixed_catalog
from obsframe.plans.own_catalogs import catalog_profiles, catalog_snapshot
from obsframe.plans.soundings import sounding_profiles
from obsframe.plans.surface import surface_snapshot
from obsframe.sources.store import Sources

COLUMNS = "station_type string, station_id bigint, station_key string, name string, lat double, lon double, height double"


def own_catalog(spark, known) -> list[tuple]:
    rows = [(r.station_type, 100 + i, r.station_key + ("  " if r.station_type == "SHIP" else ""), f"s{i}", i / 10, -i / 10, 1.0) for i, r in enumerate(known)]
    first = rows[0]
    return rows + [(first[0], 900, first[2], "again", 1.5, 2.5, None), ("WMO", 901, "99999", "unknown", 3.5, 4.5, None), ("WMO", 902, None, None, None, None, None)]


def test_snapshot_keeps_the_catalogs_stations(spark, sf_small):
    sources, times, rules = Sources.from_parquet(spark, sf_small), TimeGrid.single(DEFAULT_T), rulesets.SURFACE
    batch = {(r.station_type, r.station_key): r for r in surface_snapshot(sources, rules, times).collect()}
    rows = own_catalog(spark, sorted(batch.values(), key=lambda r: (not r.has_data, r.station_type, r.station_key)))
    got = {r.station_id: r for r in catalog_snapshot(sources, spark.createDataFrame(rows, COLUMNS), rules, times).collect()}
    assert sorted(got) == sorted(r[1] for r in rows)
    for kind, number, key, name, lat, lon, _ in rows:
        have, want = got[number], batch.get((kind, (key or "").strip()))
        assert (have.station_key, have.name) == (key, name)
        at_sea = kind == "SHIP" and want is not None and want.has_data
        assert (have.lat, have.lon) == ((want.lat, want.lon) if at_sea else (lat, lon))
        assert have.has_data == bool(want and want.has_data)
        assert [have[n] for n in rules.names] == [want[n] if want else None for n in rules.names]
    assert any(r.has_data for r in got.values())


def test_profiles_keep_the_catalogs_stations(spark, sf_small):
    sources, times, rules = Sources.from_parquet(spark, sf_small), TimeGrid.single(DEFAULT_T), rulesets.PROFILE
    batch = {r.station_key: r for r in sounding_profiles(sources, rules, times).collect()}
    rows = [("WMO", i, k, None, 1.0, 2.0, 3.0) for i, k in enumerate([*batch, "99999", None])]
    got = {r.station_id: r for r in catalog_profiles(sources, spark.createDataFrame(rows, COLUMNS), rules, times).collect()}
    assert len(got) == len(rows) and any(r.levels for r in got.values())
    assert all(got[i].levels == (batch[k].levels if k in batch else []) for _, i, k, *_ in rows)


def test_mixed_catalog_numbers_types_one_after_the_other(spark, sf_small):
    rows = mixed_catalog(catalogs_at(Sources.from_parquet(spark, sf_small))).orderBy("station_id").collect()
    assert [r.station_id for r in rows] == list(range(1, len(rows) + 1))
    kinds = [r.station_type for r in rows]
    assert kinds == sorted(kinds, key=["WMO", "ICAO", "SHIP"].index)
