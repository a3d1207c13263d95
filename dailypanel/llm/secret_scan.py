"""Secret scan: credential patterns, told apart by how many owners a value occurs with.

A value copied between owners is an example from some manual; one that stays
with its owner looks live. The ownership count also decides about opaque
tokens, which no pattern alone can call secret: they are reported only if
they belong to few owners. Everything is a Spark expression, join or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read, stored

ASSIGNMENT = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kinds in the order in which spans with the same start are listed, and what their matches must look like.
KINDS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "opaque": "[A-Za-z0-9_-]{28,}",
}
BASE = ("assign", "access", "hex")
#: Runs of letters alone are words; an opaque token mixes digits with letters of both cases.
MIXED = "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"


#: Matches placed together, so that a text with very many of them takes little more than linear time.
TOGETHER = 300
SPAN = "struct<start: long, order: int, kind: string, end: long, value: string>"


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind, leftmost and non-overlapping, each with the text between it and the one before."""
    between, found = F.split(text, KINDS[kind], -1), F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0))
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found"))
    return F.when(text.rlike(KINDS[kind]), pairs).otherwise(F.array().cast("array<struct<between: string, found: string>>"))


def _placed(sizes: Column) -> Column:
    """Where each of the consecutive ``sizes`` begins, and where the last one ends."""
    zero = F.array(F.lit(0).cast("long"))
    return F.aggregate(sizes, zero, lambda ends, size: F.concat(ends, F.array(F.element_at(ends, -1) + size)))


def _spans(matches: str, kind: str) -> Column:
    """The column ``matches`` of one kind as (start, order, kind, end, value).

    Positions count code points. They are added up within groups of ``TOGETHER`` matches, and over the groups.
    """
    order, pairs = list(KINDS).index(kind), F.col(matches)
    value = (lambda match: F.regexp_extract(match, KINDS[kind], 1)) if kind == "assign" else (lambda match: match)
    size = lambda pair: (F.length(pair["between"]) + F.length(pair["found"])).cast("long")
    groups = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(TOGETHER)), lambda at: F.slice(pairs, at, F.lit(TOGETHER)))
    total = lambda group: F.aggregate(group, F.lit(0).cast("long"), lambda done, pair: done + size(pair))

    def placed(group: Column, begin: Column) -> Column:
        ends = F.slice(_placed(F.transform(group, size)), F.lit(2), F.size(group))
        return F.zip_with(group, ends, lambda pair, end: F.struct(
            (begin + end - F.length(pair["found"])).alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
            (begin + end).alias("end"), value(pair["found"]).alias("value")).cast(SPAN))

    begins = F.slice(_placed(F.transform(groups, total)), F.lit(1), F.size(groups))
    spans = F.flatten(F.zip_with(groups, begins, placed))
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.length(s["value"]) >= 6)
    if kind == "opaque":
        spans = F.filter(spans, lambda s: s["value"].rlike(MIXED))
    return F.when(F.size(pairs) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, owner: str = "source", repository: str = "lang", most_owners: int = 2) -> DataFrame:
    """Secrets in every row of ``documents`` (doc_id, text and the two columns named).

    Returns ``doc_id``, ``base`` (spans that match a credential pattern),
    ``added`` (opaque tokens found with at most ``most_owners`` owners),
    ``n_live`` and ``n_copied`` (values of either that stay with so few owners,
    and values that more owners share). A span is (start, order, kind, end, value).
    A repository is a value of ``repository`` within one owner; missing names
    count as one owner. A null text is empty. Rows equal in doc_id and text get the same result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        *[_matches(text, kind).alias(kind) for kind in KINDS])
    rows = stored(rows.select("doc_id", "text_hash", "owner", "repository", F.concat(*[_spans(kind, kind) for kind in BASE]).alias("base"),
                              _spans("opaque", "opaque").alias("opaque")), "secrets")
    values = (rows.where("size(base) + size(opaque) > 0")
              .select("doc_id", "text_hash", "owner", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
              .withColumn("value_hash", F.sha2("span.value", 256)))
    owners = (values.select("value_hash", "owner", "repository").distinct()
              .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    live = F.col("owners") <= most_owners
    found = (values.join(owners, "value_hash").groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.when(live & (F.col("span.kind") == "opaque"), F.col("span")))).alias("added"),
                  F.count_distinct(F.when(live, F.col("value_hash"))).alias("n_live"),
                  F.count_distinct(F.when(~live, F.col("value_hash"))).alias("n_copied"),
                  F.max("repositories").alias("most_repositories"))
             .withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"}))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
            .select("doc_id", "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added"),
                    *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_live", "n_copied", "most_repositories")]))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, all spans, and ownership counts."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in BASE], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"), "n_live", "n_copied", "most_repositories")
