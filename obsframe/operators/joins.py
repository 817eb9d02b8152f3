"""Broadcasting a join side only behind a checked size bound.

Fixed lookup tables (parameter, statistic, level codes) and rule or unit
tables never grow with the store and are broadcast directly. Sides that do
grow (series, station bridges, validity intervals, places, selections) are
broadcast only when the table they derive from has at most ``max_rows`` rows;
beyond that the join is left to a sort-merge join, whose skewed partitions
adaptive execution splits.

The check counts the base table once (in parallel, and for Parquet from the
files' footers) and remembers the answer for that DataFrame, so a plan with several
sides derived from the same table pays for one small job. Deriving a side by
filtering, grouping, projecting or joining lookups on their unique keys never
adds rows, so the base table's bound holds for the side too.

A static estimate cannot replace the check here: without column statistics
the planner estimates a join as the product of its inputs, so it would plan a
shuffle of the value table before measuring the small side.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a growing side's base table may have and still be broadcast.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

_checked: "weakref.WeakKeyDictionary[DataFrame, tuple[int, bool]]" = weakref.WeakKeyDictionary()


def broadcast_max_rows(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("obsframe.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_MAX_ROWS


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counted once per DataFrame and bound."""
    known = _checked.get(df)
    if known is None or known[0] != max_rows:
        known = (max_rows, df.count() <= max_rows)
        _checked[df] = known
    return known[1]


def checked_broadcast(side: DataFrame, bounded_by: DataFrame | None = None, max_rows: int | None = None) -> DataFrame:
    """``broadcast(side)`` when ``bounded_by`` (default: ``side``) has at most ``max_rows`` rows.

    ``bounded_by`` is the base table ``side`` derives from without adding rows.
    Otherwise it joins by shuffle. That is hinted too, since Spark takes rows that
    were exploded or that compress well for few and would broadcast them all.
    """
    base = side if bounded_by is None else bounded_by
    limit = broadcast_max_rows(base) if max_rows is None else max_rows
    return F.broadcast(side) if has_at_most(base, limit) else side.hint("merge")
