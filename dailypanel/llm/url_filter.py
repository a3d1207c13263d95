"""URL filter: allow and block rules, and host reputation for every other page.

A host with few labelled pages says little about itself. Its reputation is
therefore shrunk to that of its registered domain, which is shrunk to that of
its suffix, each through a beta-binomial prior whose strength is estimated
from how much members of one parent really differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Rules of the crawl; a rule also covers all subdomains of its host.
RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: Second-level labels under which domains are registered, by country.
REGISTRIES = {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov idv net org", "id": "ac co go or sch web", "il": "ac co gov net org", "in": "ac co edu firm gen gov ind net org",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org",
    "my": "com edu gov net org", "ng": "com edu gov net org", "nz": "ac co geek govt net org school", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or",
    "tr": "com edu gov net org", "tw": "com edu gov idv net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net org plc sch",
    "vn": "com edu gov net org", "za": "ac co gov net org web",
}
#: Suffixes of several labels; any other suffix is the last label. A full list of public suffixes can take its place.
PUBLIC_SUFFIXES = tuple(f"{label}.{country}" for country, labels in REGISTRIES.items() for label in labels.split())


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that covers an address, as (rule, verdict); null if none does."""
    tests = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*tests, F.lit(None).cast("struct<rule: string, verdict: string>"))


def with_levels(hosts: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Add the suffix (the longest listed one, else the last label) and the registered domain of each host.

    A port does not count. An IPv4 address is its own domain, and its suffix is empty.
    """
    name = F.regexp_replace("host", ":[0-9]*$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), F.lit(n)), ".")
    by_length: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_length.setdefault(suffix.count(".") + 1, []).append(suffix)
    tests = [(name.rlike(r"^[0-9]+(\.[0-9]+){3}$"), F.lit(""), name)]
    tests += [(last(n).isin(by_length[n]), last(n), last(n + 1)) for n in sorted(by_length, reverse=True)]
    return hosts.withColumns({
        "suffix": F.coalesce(*[F.when(test, suffix) for test, suffix, _ in tests], last(1)),
        "domain": F.coalesce(*[F.when(test, domain) for test, _, domain in tests], last(2))})


def prior_strength(members: DataFrame, parent: str) -> float:
    """Strength of the priors that parents give their members, in pages, by the method of moments; from 1 to 1000.

    Compares how far the rates of one parent's members spread with the spread that chance alone
    gives there; 10 pages where there is nothing to compare.
    """
    n, good = F.col("n").cast("double"), F.col("good").cast("double")
    parents = members.where("n > 0").groupBy(parent).agg(
        F.sum(n).alias("n"), F.sum(good).alias("good"), (F.count("*") - 1).alias("others"),
        F.sum(n * n).alias("squares"), F.sum(good * good / n).alias("within")).where("n > 1")
    chance = good * (n - good) / (n * (n - 1))
    excess = F.col("within") - good * good / n - F.col("others") * chance
    total = parents.agg(F.sum(excess).alias("excess"),
                        F.sum(chance * (n - F.col("squares") / n - F.col("others"))).alias("possible")).first()
    if not total.possible or total.possible < 1e-9:
        return 10.0
    alike = total.excess / total.possible
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Posterior share of good pages for every host of ``pages`` (host, good: true, false or null if not labelled).

    Returns ``host``, ``n`` and ``good`` (its labelled pages), ``mean`` and
    ``deviation`` of the posterior. A member's own pages are left out of the
    prior that its parent gives it, so no page counts twice. The counts of each host are written once.
    """
    count = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = stored(with_levels(pages.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.count_if("good"), F.lit(0)).alias("good")), suffixes), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*count)
    tops = domains.groupBy("suffix").agg(*count).withColumn("web", F.lit(0))
    total = tops.agg(*count).first()
    overall = (total.good + 1) / (total.n + 2) if total.n else 0.5

    def shrunk(members: DataFrame, parents: DataFrame, key: str) -> DataFrame:
        parent = parents.select(key, *[F.col(c).alias(f"up_{c}") for c in ("n", "good", "prior", "strength")])
        others = ((F.col("up_strength") * F.col("up_prior") + F.col("up_good") - F.col("good"))
                  / (F.col("up_strength") + F.col("up_n") - F.col("n")))
        return (members.join(parent, key).withColumn("prior", others).withColumn("strength", F.lit(prior_strength(members, key)))
                .drop("up_n", "up_good", "up_prior", "up_strength"))

    tops = tops.withColumn("prior", F.lit(overall)).withColumn("strength", F.lit(prior_strength(tops, "web")))
    domains = shrunk(domains, tops, "suffix").drop("suffix")
    hosts = shrunk(hosts, domains, "domain")
    weight = F.col("strength") + F.col("n")
    mean = (F.col("strength") * F.col("prior") + F.col("good")) / weight
    return hosts.select("host", "n", "good", mean.alias("mean"), F.sqrt(mean * (1 - mean) / (weight + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, least_good: float = 0.5, deviations: float = 1.645,
               suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url, good).

    The longest matching rule decides. Otherwise a page is blocked if even the
    upper bound of its host's posterior share of good pages (``deviations``
    above the mean) is under ``least_good``; so an unknown host is allowed.
    A null url, or one without ``://``, has an empty host and path.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "good")
    bad = (host_reputation(judged.select("host", "good"), suffixes)
           .where(F.col("mean") + deviations * F.col("deviation") < least_good).select("host", F.lit(True).alias("bad")))
    return (judged.join(bad, "host", "left").withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every page. A page is good if the label with its id calls it of good quality and not toxic."""
    labels = (read(spark, tables_dir, "labels").where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.min(F.expr("quality = 1 and toxic = 0")).alias("good")))
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages.join(labels, F.col("page_id") == F.col("labelled"), "left"))
