"""Coordinate rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Round half away from zero to 2 decimals, on the value as written to 6 decimals.

    Casting to DECIMAL(18,6) first makes 1.005 round to 1.01, as a database does
    with a numeric column, instead of to 1.0 as the binary double would.
    """
    return F.round(col.cast("decimal(18,6)"), 2).cast("double")


def point_coordinates(point: Column) -> tuple[Column, Column, Column]:
    """lat = y, lon = x, height = z of a position point, each rounded to 2 decimals."""
    return round2(point["y"]), round2(point["x"]), round2(point["z"])
