"""Keeping snapshot and profile tables current while values arrive as a stream.

A report is many value rows and may straddle micro-batches; late rows and
corrections arrive days after their tick. So each micro-batch

1. stores its raw rows under a folder named for its batch id, partitioned by
   tick date (a replayed batch overwrites its own folder, never duplicates);
2. finds the dates whose requested times it touches;
3. recomputes those dates' rows against every row stored so far, reading
   only the touched tick dates (partition pruning); and
4. overwrites exactly those date partitions of the result table.

The state is therefore the stored tables themselves: no watermark is needed,
and a stopped stream resumes from its checkpoint with the same result as an
uninterrupted one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import TimeGrid, minus_seconds, plus_seconds
from obsframe.operators.observations import BAND_S
from obsframe.operators.rules import RuleSet
from obsframe.operators.stations import WMO
from obsframe.plans.soundings import sounding_profiles
from obsframe.plans.surface import surface_snapshot
from obsframe.plans.tables import write_by_date
from obsframe.schemas import SOURCE_SCHEMAS
from obsframe.sources.store import Sources

TICK_DATE = "tick_date"


def _store_raw(batch: DataFrame, raw_path: str, batch_id: int) -> None:
    out = batch.withColumn(TICK_DATE, F.to_date("time_tick"))
    out.write.mode("overwrite").partitionBy(TICK_DATE).parquet(f"{raw_path}/batch={batch_id}")


def _raw_on_dates(spark: SparkSession, raw_path: str, table: str, dates: list[dt.date]) -> DataFrame:
    cols = SOURCE_SCHEMAS[table].fieldNames()
    raw = spark.read.parquet(raw_path).filter(F.col(TICK_DATE).isin(dates))
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[table].fields]).select(*cols)


def _day_grid(dates: list[dt.date], step_s: int) -> TimeGrid:
    start = dt.datetime.combine(min(dates), dt.time())
    end = dt.datetime.combine(max(dates), dt.time(23, 59, 59))
    return TimeGrid(start, end, step_s)


def land_snapshot_batch(
    sources: Sources, rules: RuleSet, times: TimeGrid, raw_path: str, table_path: str, batch: DataFrame, batch_id: int
) -> None:
    """Fold one micro-batch of surface values into the land snapshot table."""
    spark = batch.sparkSession
    _store_raw(batch, raw_path, batch_id)
    on_grid = batch.filter(times.contains(F.col("time_tick")))
    dates = sorted(r[0] for r in on_grid.select(F.to_date("time_tick")).distinct().collect())
    if not dates:
        return
    raw = _raw_on_dates(spark, raw_path, "stationary_observation_value", dates)
    day_times = _day_grid(dates, times.step_s)
    arrived = (
        raw.filter(times.contains(F.col("time_tick")) & F.to_date("time_tick").isin(dates))
        .select(F.col("time_tick").alias("obs_time"))
        .distinct()
    )
    snap = surface_snapshot(sources.replace(stationary_observation_value=raw), rules, day_times, (WMO,), with_coordinates=False)
    snap = snap.join(F.broadcast(arrived), "obs_time", "left_semi")  # at most the requested times
    cols = ["station_key", "obs_time", "report_time", "has_data", *rules.names]
    write_by_date(snap.select(*cols), table_path, mode="overwrite")


def profile_batch(
    sources: Sources, rules: RuleSet, times: TimeGrid, raw_path: str, table_path: str, batch: DataFrame, batch_id: int
) -> None:
    """Fold one micro-batch of upper-air level rows into the profile table."""
    spark = batch.sparkSession
    _store_raw(batch, raw_path, batch_id)
    tick = F.col("time_tick")
    near = batch.select(
        F.to_date(minus_seconds(tick, BAND_S)).alias("a"), F.to_date(plus_seconds(tick, BAND_S)).alias("b")
    ).distinct().collect()
    dates = sorted({d for r in near for d in (r.a, r.b)})
    if not dates:
        return
    read_dates = sorted({d + dt.timedelta(days=k) for d in dates for k in (-1, 0, 1)})
    raw = _raw_on_dates(spark, raw_path, "aerosond_observation_value", read_dates)
    day_times = _day_grid(dates, times.step_s)
    day_times = TimeGrid(max(day_times.start, times.start), min(day_times.end, times.last), times.step_s)
    if len(day_times) == 0:
        return
    from obsframe.operators.observations import with_band_times

    # Only the touched dates were read in full; others keep what is stored for them.
    arrived = with_band_times(raw, day_times).where(F.to_date("obs_time").isin(dates)).select("obs_time").distinct()
    prof = sounding_profiles(sources.replace(aerosond_observation_value=raw), rules, day_times).join(F.broadcast(arrived), "obs_time", "left_semi")
    write_by_date(prof.select("station_key", "obs_time", "has_data", "levels"), table_path, mode="overwrite")


def run_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    on_batch,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start a file stream over ``source_path`` (files read in order) and feed each batch to ``on_batch``.

    A batch takes all files that have arrived, since it recomputes every date
    that it touches: files that each hold many dates would otherwise recompute
    the same dates once a file. ``max_files_per_trigger`` bounds it.
    With ``available_now`` the query processes what is there and stops; the
    checkpoint lets a later run resume where it stopped.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
