"""Rules as data: many users' rule files tested in one plan.

A ``RuleSet`` compiles one file into column expressions. Here rules stay rows:
they are indexed by file and parameter, and a value that meets an index row is
tested against that file's few rules for its parameter. So one plan answers for
any number of files, and a new file changes no plan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.timefuncs import seconds_between

# What a rule may ask of a value besides its parameter. Unset, it matches anything; a NULL value matches only that.
TESTED = [
    "level_type",
    "level_from",
    "level_to",
    "statistics_type",
    "data_version",
    "unit",
    "valid_from_delta_s",
    "valid_to_delta_s",
]


def index_rules(rules: DataFrame) -> DataFrame:
    """(rule_file_id, parameter_id, rules): each file's rules for a parameter, in the order in which they are tried."""
    entry = F.struct("position", "rule_order", "name", *TESTED)
    return rules.groupBy("rule_file_id", "parameter_id").agg(F.array_sort(F.collect_list(entry)).alias("rules"))


def with_deltas(obs: DataFrame, since: str = "ref_time") -> DataFrame:
    """Add the value's validity as seconds after ``since``, as rules give it."""
    return obs.withColumns({f"{end}_delta_s": seconds_between(F.col(since), F.col(end)) for end in ("valid_from", "valid_to")})


def matching_rules(rules: Column | str = "rules") -> Column:
    """Those of a row's indexed rules that the row matches, in order."""

    def matches(rule: Column) -> Column:
        return reduce(and_, (rule[name].isNull() | F.coalesce(rule[name] == F.col(name), F.lit(False)) for name in TESTED))

    return F.filter(rules, matches)
