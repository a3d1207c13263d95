"""Lloyd's k-means over a table of points, each step one aggregation.

The driver holds the k means and nothing else. Points are compared with the
means by column expressions, so equal points always share a cluster.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest(x: Column, means: list[list[float]]) -> Column:
    """Distance to the nearest mean and its number, as a struct; ties to the smaller number."""
    known = F.from_json(F.lit(json.dumps(means)), "array<array<double>>")
    squares = lambda mean: F.reduce(F.zip_with(x, mean, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda total, part: total + part)
    return F.array_min(F.transform(known, lambda mean, i: F.struct(F.sqrt(squares(mean)).alias("distance"), i.alias("cluster"))))


def drawn(points: DataFrame, means: list[list[float]], seed: int) -> list[float] | None:
    """A point drawn with a chance in proportion to its squared distance from its nearest mean (k-means++).

    The draw follows from the points' values, so it is repeatable. None if every point is one of the means.
    """
    near = nearest(F.col("x"), means)["distance"]
    chance = (F.pmod(F.xxhash64("x", F.lit(seed)), F.lit(2 ** 52)) + 0.5) / 2.0 ** 52
    best = points.where(near > 0).agg(F.max(F.struct((near * near / -F.log(chance)).alias("weight"), "x")).alias("p")).first().p
    return list(best.x) if best else None


def lloyd(points: DataFrame, means: list[list[float]], seed: int, max_steps: int) -> tuple[float, list[list[float]]]:
    """The squared distances left over, and the means, once no point changes its cluster.

    A cluster that runs empty starts again from a drawn point.
    """
    before, left = means[:1], 0.0
    mean = F.array(*[F.avg(F.get("x", F.lit(i))) for i in range(len(means[0]))]).alias("mean")
    for _ in range(max_steps):
        placed = points.select("x", nearest(F.col("x"), means).alias("at"), nearest(F.col("x"), before)["cluster"].alias("old"))
        groups = placed.groupBy("at.cluster").agg(F.count_if(F.col("at.cluster") != F.col("old")).alias("moved"),
                                                  F.sum(F.pow("at.distance", F.lit(2))).alias("left"), mean).collect()
        before, left, moved = means, sum(g.left for g in groups), sum(g.moved for g in groups)
        found = {g.cluster: g["mean"] for g in groups}
        means = [list(found.get(i, m)) for i, m in enumerate(means)]
        for i in set(range(len(means))) - found.keys():
            means[i], moved = drawn(points, [m for j, m in enumerate(means) if j != i], seed) or means[i], 1
        if not moved:
            break
    return left, means


def k_means(points: DataFrame, k: int, starts: int = 1, max_steps: int = 1000) -> list[list[float]]:
    """Means of k clusters of the column ``x`` (arrays of equal length), each the mean of the points nearest to it.

    The best of several starts is returned. Fewer distinct points than k give as many means; no points give none.
    """
    first = points.agg(F.min_by("x", F.xxhash64("x"))).first()[0]
    if first is None:
        return []
    results = []
    for seed in range(starts):
        means = [list(first)]
        while len(means) < k and (point := drawn(points, means, seed)):
            means.append(point)
        results.append(lloyd(points, means, seed, max_steps))
    return min(results)[1]
