"""Ready-made streaming jobs over the store's folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obsframe.plans import rulesets
from obsframe.plans.defaults import hourly_span, synoptic_span
from obsframe.session import new_work_dir
from obsframe.sources.store import Sources
from obsframe.streaming.stored_streams import land_snapshot_batch, profile_batch, run_stream


def land_snapshot_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the surface value files and keep the land snapshot table current; returns the table."""
    work = work_dir or new_work_dir(spark, "snapshot_stream")
    sources = Sources.from_parquet(spark, source_dir)
    rules = rulesets.SURFACE
    on_batch = partial(land_snapshot_batch, sources, rules, hourly_span(), f"{work}/raw", f"{work}/table")
    src = source_path or f"{source_dir.rstrip('/')}/stationary_observation_value*.parquet"
    run_stream(spark, src, "stationary_observation_value", on_batch, f"{work}/checkpoint", max_files_per_trigger).awaitTermination()
    return spark.read.parquet(f"{work}/table").select("station_key", "obs_time", "report_time", "has_data", *rules.names)


def profile_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the upper-air level files and keep the profile table current; returns the table."""
    work = work_dir or new_work_dir(spark, "sounding_stream")
    sources = Sources.from_parquet(spark, source_dir)
    on_batch = partial(profile_batch, sources, rulesets.PROFILE, synoptic_span(), f"{work}/raw", f"{work}/table")
    src = source_path or f"{source_dir.rstrip('/')}/aerosond_observation_value*.parquet"
    run_stream(spark, src, "aerosond_observation_value", on_batch, f"{work}/checkpoint", max_files_per_trigger).awaitTermination()
    return spark.read.parquet(f"{work}/table").select("station_key", "obs_time", "has_data", "levels")
