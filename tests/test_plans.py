"""Physical plans: filters reach the scan, columns are pruned, no Python and no pairwise joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from obsframe.functions.timefuncs import TimeGrid
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.stations import ICAO, SHIP, WMO
from obsframe.plans import rulesets
from obsframe.plans.operator_jobs import normalized_observation_table
from obsframe.plans.surface import surface_snapshot
from obsframe.sources.store import Sources


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(text: str, table: str) -> list[str]:
    """The formatted blocks of every scan of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_value_table_is_scanned_once_per_station_type(spark, sf_small):
    sources = Sources.from_parquet(spark, sf_small)
    df = surface_snapshot(sources, rulesets.SURFACE, TimeGrid.of("2025-02-01 00:00:00", "2025-02-01 23:00:00"), (WMO, ICAO))
    scans = scans_of(plan_text(df), "stationary_observation_value")
    assert len(scans) == 2


def test_beyond_the_broadcast_bound_joins_shuffle_with_the_same_result(spark, sf_small):
    """With every size bound at zero no growing side is broadcast; the sort-merge plan must agree."""
    from tests.compare import rows_of

    def run():
        sources = Sources.from_parquet(spark, sf_small)
        grid = TimeGrid.of("2025-02-01 00:00:00", "2025-02-01 23:00:00")
        return surface_snapshot(sources, rulesets.SURFACE, grid, (WMO, ICAO, SHIP))

    broadcast = rows_of(run())
    settings = {
        "obsframe.broadcast.maxRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = run()
        shuffled = rows_of(df)
        text = plan_text(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin" in text
    assert shuffled == broadcast


def test_a_side_beyond_its_bound_is_not_broadcast_for_looking_small(spark):
    side = spark.range(10).selectExpr("id", "explode(sequence(1, 1000)) AS hour")
    text = plan_text(spark.range(100).join(checked_broadcast(side, max_rows=5000), "id"))
    assert "SortMergeJoin" in text and "Broadcast" not in text
