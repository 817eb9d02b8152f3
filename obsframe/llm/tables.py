"""Reading the corpus tables and writing intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    What follows starts from the files, so a lost executor costs only the
    tasks it ran, and several readers do not compute the frame again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """(row, text): every other column inside one struct, where no name can clash with those of a later step."""
    others = (F.col(f"`{c}`") for c in docs.columns if c != "text")
    return docs.select(F.struct(*others, F.lit(None).cast("boolean").alias("no column")).alias("row"), "text")


def unpacked(columns: list[str]) -> list[Column]:
    """The original columns of a ``packed`` frame, in their order."""
    return [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns]
