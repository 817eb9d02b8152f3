"""Address rules against a plain reading of them, and the model on held-out addresses. Addresses are made up."""

from __future__ import annotations

import re

from obsframe.llm.url_filter import RULES, judge_urls

ODD = [
    None, "", "no scheme", "://", "HTTP://A.Example.ORG/es/1", "https://example.org/en/12?x#y", "https://notexample.org/es/", "https://x.com/fr/?q=/de/",
    "https://x.com#/de/", "https://org", "https://org/", "https://É.com/de/a://b.org/", "a?b://c.com/de/\nnext", "https://x.net/" + "a" * 50_000,
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host) :]).group()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_rules_decide_as_written(spark):
    pages = spark.createDataFrame(list(enumerate(ODD)), "page_id long, url string").selectExpr("*", "1 as host", "2 as blocked")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(ODD)
    for i, url in enumerate(ODD):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].by == "model"


def test_model_judges_unseen_hosts(spark):
    rows = [(f"https://{w}{i}.net/{p}/{i}", int(w == "casino" or p == "win")) for i in range(200) for w in ("casino", "news", "shop") for p in ("a", "win", "read")]
    labelled = spark.createDataFrame(rows, "url string, blocked int")
    pages = spark.createDataFrame([(i, u.replace(".net", "x.net")) for i, (u, _) in enumerate(rows)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, labelled=labelled).collect()}
    assert sum((got[i] == "block") == bool(b) for i, (_, b) in enumerate(rows)) > 0.97 * len(rows)
    assert judge_urls(pages.limit(0)).count() == 0
