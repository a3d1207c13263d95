"""Connected components of a table of links, by alternating star operations (Kiveris et al. 2014).

Every round joins each node to the smallest node it knows, first through its
larger neighbours, then through its smaller ones. Links are only ever grouped by minimum
and joined, so a hub with very many links needs no large group, and a chain
of n nodes takes about log n rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Join the larger neighbours of each node to the smallest of its neighbours and itself."""
    ends = links.union(links.select("low", "high")).toDF("node", "other")
    least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return ends.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    inner = links.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return inner.union(least.select("high", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node, root being the smallest node that links lead to, in either direction.

    Nodes are compared as they are sorted, so text goes by its bytes. Links with
    a null end or to oneself are ignored; without links there are no rows.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = stored(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
