"""Rates for documents so that the mix of domains meets target weights.

A document need not belong to one domain: a naive Bayes classifier over hashed
words, learned from a labelled table, gives its membership in each. Projected
gradient descent then fits one rate per document, none below zero, so that the
expected tokens of every domain come to its target. Each step is one
aggregation over a narrow table of memberships; only one number per domain
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.llm import tables

BUCKETS = 1 << 14
#: A text's words count as at most this many independent ones, which keeps mixed texts mixed.
EVIDENCE_WORDS = 40

Targets = Callable[[dict[str, float]], dict[str, float]]


def _words(docs: DataFrame, *keep: str) -> DataFrame:
    word = F.explode(F.split(F.lower("text"), r"[\s\p{Punct}]+"))
    return docs.select(*keep, word.alias("word")).where("word != ''").select(*keep, F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def train_domains(labelled: DataFrame, max_rows: int = 20_000) -> tuple[list[str], DataFrame]:
    """Domains and their log weights by bucket, from ``labelled`` (doc_id, text, domain).

    About ``max_rows`` rows are used at most, chosen by a hash of their id; rows
    without text or domain teach nothing. The result has at most ``BUCKETS``
    rows: bucket, and one array ``weights`` in the order of the domains.
    """
    known = labelled.where("text is not null and domain is not null")
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 20)) < round(share * (1 << 20)))
    counts = tables.stored(_words(sample, "domain").groupBy("bucket", "domain").count(), "domain-words")
    totals = {r.domain: r.total for r in counts.groupBy("domain").agg(F.sum("count").alias("total")).collect()}
    domains = sorted(totals)
    in_domain = [F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)) for d in domains]
    logs = [F.log((n + 0.5) / (totals[d] + 0.5 * BUCKETS)) for n, d in zip(in_domain, domains)]
    return domains, counts.groupBy("bucket").agg(F.array(*logs).cast("array<double>").alias("weights"))


def memberships(docs: DataFrame, domains: list[str], weights: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, membership) for each document; ``membership`` adds up to 1.

    Texts without known words belong to all domains alike. Rows that share a
    doc_id count as one text.
    """
    evidence = [F.sum(F.col("weights")[k]).alias(f"e{k}") for k in range(len(domains))]
    scored = _words(docs, "doc_id").join(F.broadcast(weights), "bucket", "left")  # at most BUCKETS rows
    scored = scored.groupBy("doc_id").agg(F.count("*").alias("n"), F.count("weights").alias("known"), *evidence)
    scale = F.least(F.lit(1.0), F.lit(EVIDENCE_WORDS) / F.greatest("known", F.lit(1)))
    best = F.greatest(*(F.col(f"e{k}") for k in range(len(domains))), F.lit(float("-inf")))
    odds = [F.coalesce(F.exp((F.col(f"e{k}") - best) * scale), F.lit(1.0)) for k in range(len(domains))]
    scored = scored.select("doc_id", "n", *(o.alias(f"o{k}") for k, o in enumerate(odds)))
    total = sum((F.col(f"o{k}") for k in range(len(domains))), F.lit(0.0))
    scored = scored.select(F.col("doc_id").alias("scored_id"), "n", F.array(*(F.col(f"o{k}") / total for k in range(len(domains)))).alias("m"))
    ids = docs.select("doc_id").distinct()
    even = F.array(*(F.lit(1.0 / len(domains)) for _ in domains))
    return ids.join(scored, F.col("doc_id").eqNullSafe(F.col("scored_id")), "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_tokens"), F.coalesce("m", even).alias("membership")
    )


def fit_rates(members: DataFrame, domains: list[str], targets: Targets, least: float = 0.0, steps: int = 25, close: float = 1e-3) -> Column:
    """The rate of each row of ``members`` as an expression over its membership.

    Minimises the squared gaps between expected and wanted domain tokens, each
    relative to the domain's size, starting from a rate of 1 everywhere. A step
    adds the memberships' mean of the relative gaps and clips at ``least``; it
    stops when every gap is below ``close``, when totals hardly move because
    rates may not fall further, or after ``steps`` steps.
    """
    rate, wanted, size, before = F.lit(1.0), {}, {}, {}
    for _ in range(steps):
        sums = [F.sum(F.col("n_tokens") * F.col("membership")[k] * rate) for k in range(len(domains))]
        now = {d: v or 0.0 for d, v in zip(domains, members.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first())}
        size = size or now
        wanted = wanted or targets(now)
        gaps = {d: (wanted[d] - now[d]) / size[d] if size[d] else 0.0 for d in domains}
        still = bool(before) and all(abs(now[d] - before[d]) <= size[d] * close / 10 for d in domains)
        if still or all(abs(g) < close for g in gaps.values()):
            break
        before = now
        rate = F.greatest(F.lit(least), rate + sum((F.col("membership")[k] * gaps[d] for k, d in enumerate(domains)), F.lit(0.0)))
    return rate


def smoothed(exponent: float = 0.7) -> Targets:
    """Targets that raise rare domains: weights are the shares to the power ``exponent``.

    The token budget is the smallest at which no domain shrinks.
    """

    def targets(now: dict[str, float]) -> dict[str, float]:
        weights = {d: v**exponent for d, v in now.items()}
        budget = max((now[d] / w for d, w in weights.items() if w), default=0.0)
        return {d: w * budget for d, w in weights.items()}

    return targets


def document_rates(docs: DataFrame, labelled: DataFrame, targets: Targets, least: float = 0.0) -> DataFrame:
    """(doc_id, n_tokens, membership by domain, domain, rate, copies) for every document.

    ``copies`` is the rate rounded up or down by a hash of the id, so that it is
    right on average and the same in every run. No rate is below ``least``.
    Without labelled rows every rate is 1. Null and empty texts have no tokens and share in all domains.
    """
    domains, weights = train_domains(labelled)
    if not domains:
        return docs.select("doc_id").distinct().select(
            "doc_id", F.lit(0).cast("long").alias("n_tokens"), F.create_map().cast("map<string,double>").alias("membership"),
            F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"), F.lit(1).cast("int").alias("copies"),
        )
    members = tables.stored(memberships(docs, domains, weights), "memberships")
    names = F.array(*map(F.lit, domains))
    rated = members.withColumn("rate", fit_rates(members, domains, targets, least))
    chance = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    return rated.select(
        "doc_id", "n_tokens", F.map_from_arrays(names, "membership").alias("membership"),
        F.element_at(names, F.array_position("membership", F.array_max("membership")).cast("int")).alias("domain"),
        "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviewed documents, with their language as the domain."""
    return docs.join(labels.select("doc_id").distinct(), "doc_id").select("doc_id", "text", F.col("lang").alias("domain"))


def mixed_documents(docs: DataFrame, labels: DataFrame, targets: Targets) -> DataFrame:
    """``docs`` with each row repeated as often as its rate says, at least once, columns unchanged."""
    copies = document_rates(docs, labelled_languages(docs, labels), targets, least=1.0).select(F.col("doc_id").alias("rated_id"), F.col("copies"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("rated_id")))
    repeated = joined.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that raise the rarer languages of the folder's documents."""
    docs = tables.read(spark, folder, "documents")
    return document_rates(docs, labelled_languages(docs, tables.read(spark, folder, "labels")), smoothed())
