"""Users' own station lists and parameter rules, kept as tables of lines, and their requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.schemas import USER_SCHEMAS
from obsframe.sources.rule_files import parse_rule_lines
from obsframe.sources.station_files import FLIGHT, parse_station_lines
from obsframe.sources.text_lines import numbered_table


@dataclass(frozen=True)
class UserFiles:
    station_list_line: DataFrame
    parameter_rule_line: DataFrame
    plot_request: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "UserFiles":
        return cls(**{
            name: spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
            for name, schema in USER_SCHEMAS.items()
        })

    def stations(self) -> DataFrame:
        """Stations of every list (list_id, station_id, station_type, station_key, lat, lon), read as a mixed file.

        Flights have a number but are not returned, since nothing reports for them.
        """
        stations = parse_station_lines(numbered_table(self.station_list_line, "list_id")).filter(F.col("station_type") != FLIGHT)
        return stations.select(F.col("path").alias("list_id"), "station_id", "station_type", "station_key", "lat", "lon")

    def rules(self) -> DataFrame:
        """Valid rules of every file, with ``position`` 1..N in the order in which they are tried."""
        rules = parse_rule_lines(numbered_table(self.parameter_rule_line, "rule_file_id")).filter("is_valid")
        in_turn = Window.partitionBy("path").orderBy("rule_order", "line_no")
        return rules.select(F.col("path").alias("rule_file_id"), F.row_number().over(in_turn).alias("position"), "*").drop(
            "path", "line_no", "rule_set", "is_valid"
        )
