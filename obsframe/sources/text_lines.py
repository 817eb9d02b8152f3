"""Reading text files as numbered lines, in parallel.

``read.text`` has no line numbers. Every line knows its file and the start of
the split that read it, and rows of a split keep their order in the scan. So
line numbers are ranks inside a split plus the line count of the file's
earlier splits (a running total over the small table of split sizes): files
are read in parallel, and no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.operators.joins import checked_broadcast
from obsframe.operators.stations import number_in_order


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, file, split, line_no, line) for every line of the files; line_no is 1-based per file."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("__scan_row"),
        F.col("value").alias("line"),
    )
    numbered = number_in_order(raw, ["path"], F.col("split"), [F.col("__scan_row")], "line_no")
    return numbered.drop("__scan_row")


def numbered_table(rows: DataFrame, file: str, order: str = "line_id", line: str = "line") -> DataFrame:
    """Lines that are kept as table rows, in the form of ``read_numbered_lines``.

    ``order`` is a unique whole number that ascends through each file; the rows
    may come in any order. Runs of 65,536 such numbers are the splits, so no
    task ever holds more of a file than that.
    """
    return rows.select(
        F.col(file).alias("path"), F.col(file).cast("string").alias("file"), F.shiftright(order, 16).alias("split"),
        F.col(order).alias("line_no"), F.col(line).alias("line"),
    )


def number_lines(lines: DataFrame, out: str) -> DataFrame:
    """Number the given (already filtered) lines 1..N per file, in line order."""
    return number_in_order(lines, ["path"], F.col("split"), [F.col("line_no")], out)


def carry_forward(lines: DataFrame, value: Column, out: str) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each line of its file.

    Inside a split a window finds it; across splits a window over the small
    table of each split's last value carries it on.
    """
    v = "__carry_value"
    df = lines.withColumn(v, value)
    in_split = Window.partitionBy("path", "split").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("__in_split", F.last(v, ignorenulls=True).over(in_split))
    last_per_split = df.filter(F.col(v).isNotNull()).groupBy("path", "split").agg(
        F.max_by(v, "line_no").alias("__split_last")
    )
    splits = df.select("path", "split").distinct().join(last_per_split, ["path", "split"], "left")
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    carried = splits.select("path", "split", F.last("__split_last", ignorenulls=True).over(before).alias("__carried"))
    out_df = df.join(checked_broadcast(carried), ["path", "split"], "left")
    return out_df.withColumn(out, F.coalesce(F.col("__in_split"), F.col("__carried"))).drop(
        v, "__in_split", "__carried"
    )
