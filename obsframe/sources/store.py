"""The observation store as a bundle of DataFrames, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """The twelve relations every job reads from.

    Each field is a lazy DataFrame, so a job that touches three tables only
    scans three, and Catalyst pushes each job's filters and column choices
    into the scans.
    """

    wmo_station_identity: DataFrame
    icao_station_identity: DataFrame
    ship_sender: DataFrame
    observation_place: DataFrame
    observed_parameter: DataFrame
    statistics_formula: DataFrame
    level_parameter: DataFrame
    level_combination: DataFrame
    series_context: DataFrame
    stationary_observation_value: DataFrame
    ship_observation_value: DataFrame
    aerosond_observation_value: DataFrame

    @classmethod
    def table_names(cls) -> list[str]:
        return [f.name for f in fields(cls)]

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read ``<folder>/<table>.parquet`` for every relation."""
        folder = folder.rstrip("/")
        return cls(
            **{
                name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
                for name in cls.table_names()
            }
        )

    @classmethod
    def verified_parquet(cls, spark: SparkSession, folder: str, tables: list[str]) -> "Sources":
        """``from_parquet``, after making sure that the files of ``tables`` have the declared columns and types.

        Reading with a declared schema alone fills a column that a file lacks with NULLs.
        """
        for name in tables:
            found = {f.name: f.dataType for f in spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema}
            wrong = [f.name for f in SOURCE_SCHEMAS[name] if found.get(f.name) != f.dataType]
            if wrong:
                raise ValueError(f"{name} does not have its declared columns: {', '.join(wrong)}")
        return cls.from_parquet(spark, folder)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        options: dict[str, str],
        tick_bounds: tuple[str, str],
        num_partitions: int = 64,
        relations: dict[str, str] | None = None,
    ) -> "Sources":
        """Read every relation from a relational database over JDBC.

        ``options`` carries the driver class, user and password; they go to the
        reader only and are never logged. ``relations`` maps a table name to the
        database relation or subquery to read (default: the same name); a point
        or interval column must be exposed by that subquery as ``x, y, z`` or
        seconds, since Spark has no geometry type. The three value tables are
        read in ``num_partitions`` parallel ranges of ``time_tick`` between
        ``tick_bounds``; the other relations are small and read whole. Filters
        of the jobs (tick bounds, feed flag) are pushed into each range query.
        """
        relations = relations or {}
        frames = {}
        for name in cls.table_names():
            reader = spark.read.format("jdbc").option("url", url).options(**options)
            reader = reader.option("dbtable", relations.get(name, name))
            if name.endswith("_observation_value"):
                reader = (
                    reader.option("partitionColumn", "time_tick")
                    .option("lowerBound", tick_bounds[0])
                    .option("upperBound", tick_bounds[1])
                    .option("numPartitions", str(num_partitions))
                )
            frames[name] = reader.load()
        return cls.from_frames(frames)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Sources":
        """Wrap already loaded DataFrames (JDBC, tests), conforming them to the schemas."""
        out = {}
        for name in cls.table_names():
            schema = SOURCE_SCHEMAS[name]
            df = frames[name]
            if "stationary_position" in schema.fieldNames() and "stationary_position" not in df.columns:
                # A database exposes the point as three number columns.
                df = df.withColumn("stationary_position", F.struct("x", "y", "z"))
            out[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return cls(**out)

    def replace(self, **frames: DataFrame) -> "Sources":
        current = {name: getattr(self, name) for name in self.table_names()}
        current.update(frames)
        return Sources(**current)
