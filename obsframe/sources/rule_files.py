"""Parameter rule files.

A rule file is ';'-separated text whose first line names the columns (in any
order): rule_order, name, parameter_id, level_type, level_from, level_to,
statistics_type, data_version, valid_from_delta, valid_to_delta, unit. The
rule set is the file name without its extension. Empty fields are NULL.

Ages (the two deltas) are a signed integer with an optional unit s, m, h or d,
in seconds. Statistic names go through a case-insensitive alias table; unknown
names pass through. A rule is valid when name, rule_order and parameter_id are
present and every non-empty field parses; a name repeated within a set makes
its later rows invalid. Invalid rows are kept, flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsframe.operators.joins import checked_broadcast
from obsframe.sources.text_lines import read_numbered_lines

# Statistic aliases, compared case-insensitively: alias -> statistic name.
STATISTIC_ALIASES = {"rdkinst": "Instantaneous"}

# Seconds per age unit.
AGE_UNITS = {"": 1, "s": 1, "m": 60, "h": 3600, "d": 86400}

_AGE = r"^([+-]?\d+)([smhd]?)$"

INT_FIELDS = ["rule_order", "parameter_id", "level_type", "data_version"]
DOUBLE_FIELDS = ["level_from", "level_to"]
AGE_FIELDS = {"valid_from_delta": "valid_from_delta_s", "valid_to_delta": "valid_to_delta_s"}
TEXT_FIELDS = ["name", "statistics_type", "unit"]

RULE_COLUMNS = [
    "rule_set",
    "rule_order",
    "name",
    "parameter_id",
    "level_type",
    "level_from",
    "level_to",
    "statistics_type",
    "data_version",
    "unit",
    "valid_from_delta_s",
    "valid_to_delta_s",
    "is_valid",
]


def age_seconds(text: Column) -> Column:
    """'-1h' -> -3600, '30m' -> 1800, '90' -> 90; NULL when it does not parse."""
    t = F.trim(text)
    number = F.regexp_extract(t, _AGE, 1).try_cast("long")
    unit = F.regexp_extract(t, _AGE, 2)
    factor = F.create_map(*[x for k, v in AGE_UNITS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(t.rlike(_AGE), number * F.element_at(factor, unit))


def statistic_name(text: Column) -> Column:
    aliases = F.create_map(*[x for k, v in STATISTIC_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(aliases, F.lower(F.trim(text))), text)


def parse_rule_lines(lines: DataFrame) -> DataFrame:
    """The rule table (``path``, ``line_no`` and ``RULE_COLUMNS``) of numbered lines (path, file, line_no, line).

    The first line of each path is its header. Of columns with one name the
    first counts, and columns without a name are never read.
    """
    headers = lines.groupBy("path").agg(
        F.min("line_no").alias("__first"),
        F.transform(F.split(F.min_by("line", "line_no"), ";"), lambda h: F.lower(F.trim(h))).alias("__header"),
    )
    data = lines.filter(F.trim("line") != "").join(checked_broadcast(headers), "path").filter(F.col("line_no") > F.col("__first"))
    data = data.withColumn("__cells", F.split("line", ";"))

    def cell(name: str) -> Column:
        place = F.array_position("__header", F.lit(name)).cast("int") - 1
        raw = F.when(place >= 0, F.get("__cells", place))
        return F.when(F.trim(raw) != "", raw)

    parsed = {
        "rule_set": F.regexp_replace(F.col("file"), r"\.[^.]*$", ""),
        **{n: F.trim(cell(n)).try_cast("int") for n in INT_FIELDS},
        **{n: F.trim(cell(n)).try_cast("double") for n in DOUBLE_FIELDS},
        **{out: age_seconds(cell(n)) for n, out in AGE_FIELDS.items()},
        "name": cell("name"),
        "statistics_type": statistic_name(cell("statistics_type")),
        "unit": cell("unit"),
    }
    parses = F.lit(True)
    for n in INT_FIELDS + DOUBLE_FIELDS:
        parses = parses & (cell(n).isNull() | parsed[n].isNotNull())
    for n, out in AGE_FIELDS.items():
        parses = parses & (cell(n).isNull() | parsed[out].isNotNull())
    present = cell("name").isNotNull() & parsed["rule_order"].isNotNull() & parsed["parameter_id"].isNotNull()
    rules = data.select("path", "line_no", *[c.alias(n) for n, c in parsed.items()], (parses & present).alias("__ok"))
    first_of_name = Window.partitionBy("rule_set", "name").orderBy("path", "line_no")
    repeated = F.col("name").isNotNull() & (F.row_number().over(first_of_name) > 1)
    return rules.withColumn("is_valid", F.col("__ok") & ~repeated).select("path", "line_no", *RULE_COLUMNS)


def read_rule_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Load rule files into the rule table (``RULE_COLUMNS``), one row per data line.

    A file that Spark wrote is a folder of parts, and is called after the folder.
    """
    lines = read_numbered_lines(spark, paths)
    folder = F.element_at(F.split("path", "/"), -2)
    lines = lines.withColumn("file", F.when(F.col("file").startswith("part-"), folder).otherwise(F.col("file")))
    return parse_rule_lines(lines).select(*RULE_COLUMNS)
