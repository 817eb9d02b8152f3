"""Allow or block web addresses by rules, and by a learned model where no rule speaks.

The model is a logistic regression over hashed character n-grams of host and
path, trained from a small table of labelled addresses. Everything runs as
DataFrame expressions and Spark's own machine-learning stages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables

FEATURES = 1 << 15
MAX_LABELLED = 20_000


class Rule(NamedTuple):
    """``verdict`` for all addresses of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.text)).alias("length"), F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def _grams(column: str, mark: str, sizes: tuple[int, ...] = (3, 4)) -> str:
    """SQL for the character n-grams of a column, with its ends marked and runs of digits as one 0."""
    text = f"concat('^', regexp_replace({column}, '[0-9]+', '0'), '$')"
    return f"concat({', '.join(f"transform(regexp_extract_all({text}, '(?s)(?=(.{{{n}}}))', 1), g -> concat('{mark}', g))" for n in sizes)})"


def train_url_model(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit on ``labelled`` (host, path, blocked 0/1), of which about ``max_rows`` rows are used.

    Returns None unless both labels occur.
    """
    counts = {r.blocked: r["count"] for r in labelled.where("blocked is not null").groupBy("blocked").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, max_rows / sum(counts.values()))
    steps = 1 << 20
    sample = labelled.where("blocked is not null").where(F.pmod(F.xxhash64("host", "path"), F.lit(steps)) < round(share * steps))
    grams = SQLTransformer(statement=f"SELECT *, concat({_grams('host', 'h')}, {_grams('path', 'p')}) AS url_grams FROM __THIS__")
    hashed = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=FEATURES, binary=True)
    fit = LogisticRegression(
        featuresCol="url_features", labelCol="blocked", predictionCol="url_blocked", probabilityCol="url_odds", rawPredictionCol="url_margin", maxIter=40, regParam=1e-3
    )
    return Pipeline(stages=[grams, hashed, fit]).fit(sample.withColumn("blocked", F.col("blocked").cast("double")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url, other columns).

    Returns page_id, host, path, rule, verdict and ``by`` (rule or model). The
    longest fitting rule decides. The model decides the rest; it learns from
    ``labelled`` (url, blocked), by default the addresses that the rules decide.
    Where there is nothing to learn from, addresses without a rule are allowed.
    Null addresses and those without a host are judged like empty ones.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = ruled.where("fit is not null").select("host", "path", (F.col("fit.verdict") == "block").cast("int").alias("blocked"))
    else:
        host, path = host_and_path(F.col("url"))
        known = labelled.select(host.alias("host"), path.alias("path"), "blocked")
    model = train_url_model(known)
    scored = model.transform(ruled) if model else ruled.withColumn("url_blocked", F.lit(0.0))
    learned = F.when(F.col("url_blocked") == 1, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"),
        F.when(F.col("fit").isNull(), "model").otherwise("rule").alias("by"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page of the folder."""
    return judge_urls(tables.read(spark, folder, "pages").select("page_id", "url"))
