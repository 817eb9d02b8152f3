"""Folds of matched observations into one row per station and requested time.

All folds are ordinary aggregates (``min``/``max`` of structs, ``count``),
so Spark combines them partially before the shuffle: a station or hour with
a third of all rows still sends one partial row per task to the reducer.

Orders used throughout, as (data_version, valid_to, observation_master_id,
value, automation_code, lat, lon):

* a cell takes the non-null value of its rule with the greatest order;
* the first observation, which gives the header (report time, ship
  position, environment id), is the one with the smallest order, NULLs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.operators.rules import RuleSet
from obsframe.schemas import LEVEL

KEYS = ["station_type", "station_key", "obs_time"]


def first_order() -> Column:
    """The header order; trailing fields only carry values of the chosen row."""
    return F.struct(
        "data_version",
        "valid_to",
        "observation_master_id",
        "value",
        "automation_code",
        "lat",
        "lon",
        "store_time",
        "sampling_s",
        "offset_s",
    )


def first_place() -> Column:
    """Where a ship's first value was taken; of values equal but for the automation code, the smallest place."""
    taken = F.struct("data_version", "valid_to", "observation_master_id", "value", "lat", "lon")
    return F.min(F.when(F.col("observation_master_id").isNotNull(), taken)).alias("place")


def cell_aggregates(rules: RuleSet, value: str = "display_value") -> list[Column]:
    """One aggregate per rule: the value of its winning observation."""
    out = []
    for r in rules.ordered:
        wins = (F.col("rule_order") == r.order) & F.col(value).isNotNull()
        best = F.max(
            F.when(wins, F.struct("data_version", "valid_to", "observation_master_id", F.col(value).alias("v")))
        )
        out.append(best["v"].alias(r.name))
    return out


def header_aggregates() -> list[Column]:
    """Count, first observation and earliest validity of the fetched rows."""
    is_obs = F.col("observation_master_id").isNotNull()
    return [
        F.count(F.when(is_obs, F.lit(1))).alias("n_values"),
        F.min(F.when(is_obs, first_order())).alias("first"),
        F.min(F.when(is_obs, F.col("valid_to"))).alias("earliest_valid_to"),
    ]


def fold_snapshot(rows: DataFrame, rules: RuleSet, keys: list[str] = KEYS, extra: list[Column] | None = None) -> DataFrame:
    """Group matched rows (and catalog placeholder rows, if any) per key.

    Placeholder rows carry NULL ``observation_master_id`` and only make a key
    appear; output: keys, ``n_values``, ``first``, ``earliest_valid_to``, any
    ``extra`` aggregates, then one column per rule in rule order.
    """
    aggs = header_aggregates() + list(extra or []) + cell_aggregates(rules)
    return rows.groupBy(*keys).agg(*aggs)


def collect_levels(rows: DataFrame, keys: list[str] = KEYS, value: str = "display_value", fields: list[str] = LEVEL.names) -> DataFrame:
    """Gather the matched levels of each key into one array, sorted by
    (rule_order, level_from, valid_to, value), repeats kept.

    Each fetched row carries ``matches`` (its matching rules, possibly empty);
    placeholder rows have NULL ``observation_master_id`` and count for nothing.
    ``n_values`` counts fetched rows, matched or not. The array is the profile
    itself: its size is that of the station's own launches in the band.
    ``fields`` are those of a level, in their order.
    """
    sorted_by = ["rule_order", "level_from", "valid_to", "value", "name", "lat", "lon"]
    in_order = sorted_by + [name for name in fields if name not in sorted_by]

    def level(rule: Column) -> Column:
        own = {"rule_order": rule["rule_order"], "name": rule["name"], "value": F.col(value)}
        return F.struct(*(own.get(name, F.col(name)).alias(name) for name in in_order))

    gathered = rows.withColumn("__levels", F.transform(F.coalesce(F.col("matches"), F.array()), level)).groupBy(*keys).agg(
        F.count(F.when(F.col("observation_master_id").isNotNull(), F.lit(1))).alias("n_values"),
        F.array_sort(F.flatten(F.collect_list("__levels"))).alias("__levels"),
    )
    reordered = F.transform(F.col("__levels"), lambda x: F.struct(*(x[name].alias(name) for name in fields)))
    return gathered.withColumn("levels", reordered).drop("__levels")
