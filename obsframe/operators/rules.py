"""Parameter rules: which observations feed which named output cell.

A rule names a parameter and, optionally, a level type, levels, unit,
statistic, data version and validity offsets relative to the reference time.
An unset field matches anything. Surface snapshots give each observation to
the first matching rule in rule order; profiles pair it with every match.

Rules are configuration: a set has a handful of entries, so a ``RuleSet``
lives on the driver, names the output columns, and compiles into column
expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.functions.timefuncs import seconds_between

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("parameter_id", T.IntegerType()),
        T.StructField("level_type", T.IntegerType()),
        T.StructField("level_from", T.DoubleType()),
        T.StructField("level_to", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("statistics_type", T.StringType()),
        T.StructField("data_version", T.IntegerType()),
        T.StructField("valid_from_delta_s", T.LongType()),
        T.StructField("valid_to_delta_s", T.LongType()),
    ]
)

# Rule fields compared with the observation's field of the same name.
_EQUAL_FIELDS = ["level_type", "level_from", "level_to", "unit", "statistics_type", "data_version"]


@dataclass(frozen=True)
class Rule:
    order: int
    name: str
    parameter_id: int
    level_type: int | None = None
    level_from: float | None = None
    level_to: float | None = None
    unit: str | None = None
    statistics_type: str | None = None
    data_version: int | None = None
    valid_from_delta_s: int | None = None
    valid_to_delta_s: int | None = None

    @staticmethod
    def at_level(order: int, name: str, parameter_id: int, level_type: int, level: float, statistic: str | None = None, **kw) -> "Rule":
        """A rule for one level (level_from = level_to = ``level``)."""
        return Rule(order, name, parameter_id, level_type, float(level), float(level), statistics_type=statistic, **kw)


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def __post_init__(self):
        names = [r.name for r in self.rules]
        if len(set(names)) != len(names):
            raise ValueError(f"rule names repeat in set {self.name}: {names}")

    @property
    def ordered(self) -> list[Rule]:
        return sorted(self.rules, key=lambda r: r.order)

    @property
    def names(self) -> list[str]:
        return [r.name for r in self.ordered]

    @property
    def parameter_ids(self) -> list[int]:
        return sorted({r.parameter_id for r in self.rules})

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for r in self.ordered:
            d = asdict(r)
            rows.append(
                (
                    self.name,
                    d["order"],
                    d["name"],
                    d["parameter_id"],
                    d["level_type"],
                    d["level_from"],
                    d["level_to"],
                    d["unit"],
                    d["statistics_type"],
                    d["data_version"],
                    d["valid_from_delta_s"],
                    d["valid_to_delta_s"],
                )
            )
        return spark.createDataFrame(rows, RULE_SCHEMA)

    @classmethod
    def from_frame(cls, rules: DataFrame, rule_set: str) -> "RuleSet":
        """The valid rules of one set of a loaded rule table (see ``sources.rule_files``)."""
        rows = (
            rules.filter((F.col("rule_set") == rule_set) & F.col("is_valid"))
            .orderBy("rule_order")
            .collect()
        )
        return cls(
            rule_set,
            tuple(
                Rule(
                    r.rule_order,
                    r.name,
                    r.parameter_id,
                    r.level_type,
                    r.level_from,
                    r.level_to,
                    getattr(r, "unit", None),
                    r.statistics_type,
                    getattr(r, "data_version", None),
                    r.valid_from_delta_s,
                    r.valid_to_delta_s,
                )
                for r in rows
            ),
        )


def rule_matches(rule: Rule) -> Column:
    """The observation row matches ``rule``: parameter equal, and each set field of the rule
    equal to the row's field of the same name; validity offsets compare with the row's
    valid_from and valid_to relative to its ref_time, in seconds. Unset fields match
    anything; a comparison with a NULL field of the row does not match.
    """
    cond = F.col("parameter_id") == F.lit(rule.parameter_id)
    for name in _EQUAL_FIELDS:
        wanted = getattr(rule, name)
        if wanted is not None:
            cond = cond & (F.col(name) == F.lit(wanted))
    if rule.valid_from_delta_s is not None:
        cond = cond & (seconds_between(F.col("ref_time"), F.col("valid_from")) == F.lit(rule.valid_from_delta_s))
    if rule.valid_to_delta_s is not None:
        cond = cond & (seconds_between(F.col("ref_time"), F.col("valid_to")) == F.lit(rule.valid_to_delta_s))
    return F.coalesce(cond, F.lit(False))


_MATCH = T.StructType([T.StructField("rule_order", T.IntegerType()), T.StructField("name", T.StringType())])


def with_matching_rules(obs: DataFrame, rules: RuleSet, out: str = "matches") -> DataFrame:
    """Add ``out``: the array of (rule_order, name) of every rule the row matches, in rule order.

    A rule set is a handful of driver-side entries, so it compiles into one column
    expression per rule: no join, and the test runs inside whole-stage code
    generation. Rows matching nothing get an empty array.
    """
    hits = [
        F.when(rule_matches(r), F.struct(F.lit(r.order).cast("int").alias("rule_order"), F.lit(r.name).alias("name")))
        for r in rules.ordered
    ]
    matches = F.array_compact(F.array(*hits)) if hits else F.array().cast(T.ArrayType(_MATCH))
    return obs.withColumn(out, matches)


def match_first_rule(obs: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``rule_order`` and ``name`` of the first rule, in rule order, that each row matches.

    The rules compile into one CASE expression, tested in rule order; unmatched
    rows are kept with NULLs.
    """
    order = F.lit(None).cast("int")
    name = F.lit(None).cast("string")
    for r in reversed(rules.ordered):
        m = rule_matches(r)
        order = F.when(m, F.lit(r.order).cast("int")).otherwise(order)
        name = F.when(m, F.lit(r.name)).otherwise(name)
    return obs.withColumns({"rule_order": order, "name": name})


def match_all_rules(obs: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per (observation, matching rule); observations matching nothing drop out."""
    m = with_matching_rules(obs, rules, "__matches")
    return m.withColumn("__m", F.explode("__matches")).withColumns(
        {"rule_order": F.col("__m.rule_order"), "name": F.col("__m.name")}
    ).drop("__matches", "__m")


@dataclass(frozen=True)
class UnitConversion:
    unit: str
    display_unit: str
    divisor: float
    shift: float


# Source unit -> display unit: value / divisor + shift. Units compare exactly.
DEFAULT_UNITS: tuple[UnitConversion, ...] = (
    UnitConversion("kelvin", "celsius", 1.0, -273.15),
    UnitConversion("pascal", "hectopascal", 100.0, 0.0),
)


def converted_value(value: Column, unit: Column, units=DEFAULT_UNITS) -> Column:
    """The value in display units; unlisted or NULL units pass through unchanged."""
    out = None
    for u in units:
        branch = value / F.lit(u.divisor) + F.lit(u.shift)
        out = F.when(unit == u.unit, branch) if out is None else out.when(unit == u.unit, branch)
    return value if out is None else out.otherwise(value)


def display_unit(unit: Column, units=DEFAULT_UNITS) -> Column:
    out = None
    for u in units:
        out = F.when(unit == u.unit, F.lit(u.display_unit)) if out is None else out.when(unit == u.unit, F.lit(u.display_unit))
    return unit if out is None else out.otherwise(unit)


def convert_units(df: DataFrame, value: str = "value", unit: str = "unit", units=DEFAULT_UNITS) -> DataFrame:
    """Add ``display_value`` and ``display_unit``; each starts from the stored value."""
    return df.withColumns(
        {
            "display_value": converted_value(F.col(value), F.col(unit), units),
            "display_unit": display_unit(F.col(unit), units),
        }
    )
