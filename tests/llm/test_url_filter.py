from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dailypanel.llm import url_filter

URLS = [None, "", "no scheme", "http://a.com", "http://A.Com/", "https://WWW.Example.com/en/1?x#y", "http://example.com/en/",
        "http://x.example.com/en", "http://x.example.com/en/a", "ftp://a.net/es/?q", "http://a.net/fr", "http://net/fr/x",
        "http://b.org/x://c.net/es/", "//a.com/", "http://?a://b.com/", "x\n://m.com:80/p\nq#f", "http://notexample.com/en/"]


def expected(url):
    """Host, path and rule, by plain string search."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_equal_plain_search(spark):
    real = [r.url for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/pages.parquet").collect()]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS + real)], "page_id long, url string, good boolean")
    for row in url_filter.judge_urls(pages).collect():
        host, path, rule, verdict = expected((URLS + real)[row.page_id])
        assert tuple(row)[1:] == (host, path, rule, verdict or "allow")


def test_reputation_is_shrunk_to_the_domain(spark):
    """Made-up outcomes: every host of bad.org is bad, also one that has no labelled page."""
    rows = [(f"h{i}.good{i % 9}.org", i % 10 > 0) for i in range(500)] + [(f"h{i}.bad.org", False) for i in range(40)]
    rows += [("new.bad.org", None), ("new.good1.org", None), ("fresh.org", None), ("bad.io", False)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert got["new.bad.org"].mean < 0.2 < 0.7 < got["new.good1.org"].mean
    assert got["bad.io"].mean > 0.3
    pages = spark.createDataFrame([(i, f"http://{h}/", g) for i, (h, g) in enumerate(rows)], "page_id long, url string, good boolean")
    verdicts = {r.host: r.verdict for r in url_filter.judge_urls(pages, rules=()).collect()}
    assert verdicts["new.bad.org"] == "block" and verdicts["new.good1.org"] == verdicts["bad.io"] == "allow"


def plain_strength(members):
    """Prior strength from {parent: [(n, good), ...]}, by plain sums."""
    excess = possible = 0.0
    for tallies in members.values():
        tallies = [(n, good) for n, good in tallies if n]
        size = sum(n for n, _ in tallies)
        if size < 2:
            continue
        rate = sum(good for _, good in tallies) / size
        chance = rate * (1 - rate) * size / (size - 1)
        excess += sum(n * (good / n - rate) ** 2 for n, good in tallies) - (len(tallies) - 1) * chance
        possible += chance * (size - sum(n * n for n, _ in tallies) / size - (len(tallies) - 1))
    if possible < 1e-9:
        return 10.0
    return min(1000.0, max(1.0, possible / excess - 1)) if excess > 0 else 1000.0


def plain_means(rows, levels):
    """Posterior mean of every host from (host, good) rows; ``levels`` maps a host to its domain and suffix."""
    tally = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for host, good in rows:
        path = [("web",), ("suffix", levels[host][1]), ("domain", *levels[host]), ("host", host)]
        for up, node in zip(path, path[1:]):
            children[up].add(node)
        for node in path:
            tally[node][0] += good is not None
            tally[node][1] += good is True
    strength = {kind: plain_strength({up: [tally[c] for c in below] for up, below in children.items() if up[0] == parent})
                for parent, kind in (("web", "suffix"), ("suffix", "domain"), ("domain", "host"))}
    n, good = tally[("web",)]
    prior, means = {node: (good + 1) / (n + 2) for node in children[("web",)]}, {}
    for kind in ("suffix", "domain"):
        for up in [u for u in children if u[0] == kind]:
            for node in children[up]:
                others = [tally[up][i] - tally[node][i] for i in (0, 1)]
                prior[node] = (strength[kind] * prior[up] + others[1]) / (strength[kind] + others[0])
    for node in prior:
        if node[0] == "host":
            means[node[1]] = (strength["host"] * prior[node] + tally[node][1]) / (strength["host"] + tally[node][0])
    return means


def test_reputation_equals_plain_sums(spark):
    """Made-up outcomes: domains with rates of their own, hosts that stray from them, hosts without labels."""
    rng = random.Random(5)
    rows, levels = [], {}
    for suffix in ("com", "org", "co.uk"):
        for d in range(12):
            rate = rng.betavariate(2, 2)
            for h in range(rng.randrange(1, 6)):
                host = f"h{h}.d{d}.{suffix}"
                levels[host] = (f"d{d}.{suffix}", suffix)
                own = min(1, max(0, rng.gauss(rate, 0.1)))
                rows += [(host, rng.choice([None, rng.random() < own, rng.random() < own])) for _ in range(rng.randrange(1, 30))]
    got = {r.host: r["mean"] for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert got == pytest.approx(plain_means(rows, levels))


def test_registered_domains(spark):
    hosts = {"a.b.com": ("com", "b.com"), "a.b.co.uk:80": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "com": ("com", "com"),
             "10.0.0.1": ("", "10.0.0.1"), "": ("", ""), "x.me.github.io": ("io", "github.io")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: (r.suffix, r.domain) for r in url_filter.with_levels(table).collect()} == hosts
    own = url_filter.with_levels(table, ["github.io", "a.b.com"]).collect()
    assert {r.host: r.domain for r in own if "b.co" in r.host or "io" in r.host} == {
        "a.b.com": "a.b.com", "a.b.co.uk:80": "co.uk", "x.me.github.io": "me.github.io"}


def test_empty_table_and_repeated_rows(spark):
    schema = "page_id long, url string, good boolean, rule string, host string"
    assert url_filter.judge_urls(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(None, "http://a.org/", None, "x", "y")] * 2, schema)
    assert [r.verdict for r in url_filter.judge_urls(twice).collect()] == ["allow"] * 2


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_page_has_a_verdict(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    got = url_filter.page_verdicts(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert got.where(F.col("verdict").isNull()).isEmpty()
