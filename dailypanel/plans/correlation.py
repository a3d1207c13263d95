"""Pearson correlation of the regional fact table's numeric columns.

Pairwise-complete statistics in one pass, without multiplying rows:

1. Rows are told apart by their presence pattern, a bitmask of which features
   are present. Within one pattern no feature is missing, so one product of
   the centred rows with themselves gives the co-moments of all pairs. Each task merges its
   batches and sends, for each pattern (a handful), the number of rows, means, co-moments, minima and
   maxima (an exact test for zero variance).
2. For each pair, the patterns holding both features are merged with the
   parallel-axis identity C = sum(C_g + n_g (mx_g - mx)(my_g - my)), and the
   correlation is C_xy / sqrt(C_xx C_yy). It is null with fewer than two
   rows or when either side is constant there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.plans.regional import over_fact, regional_daily

FEATURES = [
    "confirmed", "recovered", "deaths", "confirmed_prev", "recovered_prev", "deaths_prev",
    "new_cases", "new_deaths", "new_recovered", "recovery_rate", "death_rate", "lat", "lon",
]
TARGET = "new_cases"


def _clean(c: str):
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _pairs(features: Sequence[str], target: str | None = None) -> list[tuple[int, int]]:
    """Unordered pairs of positions, each feature with itself included; with ``target``, only its own pairs."""
    pairs = [(i, i) for i in range(len(features))] + list(combinations(range(len(features)), 2))
    return [(i, j) for i, j in pairs if target is None or target in (features[i], features[j])]


#: Moments of the rows in which both features of a pair are present and the same others are missing.
MOMENTS = ("pair int, n double, mi double, mj double, cij double, cii double, cjj double, "
           "loi double, hii double, loj double, hij double")


def merged_moments(a: tuple, b: tuple) -> tuple:
    """Moments of two sets of rows taken together."""
    n, shift = a[0] + b[0], b[1] - a[1]
    return (n, a[1] + shift * (b[0] / n), a[2] + b[2] + np.outer(shift, shift) * (a[0] * b[0] / n),
            np.minimum(a[3], b[3]), np.maximum(a[4], b[4]))


def _moments(pairs: Sequence[tuple[int, int]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple] = {}
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            masks = (~np.isnan(x)).astype(np.int64) @ (1 << np.arange(x.shape[1]))
            for mask in np.unique(masks).tolist():
                rows = np.nan_to_num(x[masks == mask], posinf=np.inf, neginf=-np.inf)
                mean = rows.mean(axis=0)
                own = (len(rows), mean, (rows - mean).T @ (rows - mean), rows.min(axis=0), rows.max(axis=0))
                known[mask] = merged_moments(known[mask], own) if mask in known else own
        out = [(k, n, mean[i], mean[j], c[i, j], c[i, i], c[j, j], low[i], high[i], low[j], high[j])
               for mask, (n, mean, c, low, high) in known.items() for k, (i, j) in enumerate(pairs) if mask >> i & mask >> j & 1]
        if out:
            numbers = np.array(out, float).T
            yield pa.RecordBatch.from_arrays([pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:])],
                                             names=[part.split()[0] for part in MOMENTS.split(", ")])
    return run


def pair_moments(df: DataFrame, features: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Number of rows, means, co-moments, minima and maxima of each pair, per task and presence pattern."""
    return df.select(*[_clean(c).alias(f"v{i}") for i, c in enumerate(features)]).mapInArrow(_moments(pairs), MOMENTS)


def correlation_pairs(df: DataFrame, features: Sequence[str], target: str | None = None) -> DataFrame:
    """One row per ordered pair (feature_a, feature_b) with their Pearson correlation.

    With ``target``, only the pairs that hold this feature are computed.
    """
    pairs = _pairs(features, target)
    per_pattern = pair_moments(df, features, pairs)
    w = Window.partitionBy("pair")
    total = F.sum("n").over(w)
    centred = per_pattern.select(
        "*", (F.sum(F.col("n") * F.col("mi")).over(w) / total).alias("pool_i"),
        (F.sum(F.col("n") * F.col("mj")).over(w) / total).alias("pool_j"))
    dev_i, dev_j = F.col("mi") - F.col("pool_i"), F.col("mj") - F.col("pool_j")
    totals = centred.groupBy("pair").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("cij") + F.col("n") * dev_i * dev_j).alias("sxy"),
        F.sum(F.col("cii") + F.col("n") * dev_i * dev_i).alias("sxx"),
        F.sum(F.col("cjj") + F.col("n") * dev_j * dev_j).alias("syy"),
        F.min("loi").alias("loi"), F.max("hii").alias("hii"), F.min("loj").alias("loj"), F.max("hij").alias("hij"))
    den = F.sqrt(F.col("sxx") * F.col("syy"))
    usable = (F.col("n") >= 2) & (F.col("loi") < F.col("hii")) & (F.col("loj") < F.col("hij")) & (den > 0)
    stats = totals.select("pair", F.when(usable, F.least(F.greatest(F.try_divide(F.col("sxy"), den), F.lit(-1.0)),
                                                         F.lit(1.0))).alias("correlation"))
    unordered = [(features[i], features[j]) for i, j in pairs]
    names = F.array(*[F.struct(F.lit(k).alias("pair"), F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"))
                      for k, (a, b) in enumerate(unordered)]
                    + [F.struct(F.lit(k).alias("pair"), F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"))
                       for k, (a, b) in enumerate(unordered) if a != b])
    ordered = df.sparkSession.range(1).select(F.inline(names))
    return ordered.join(stats, "pair", "left").select("feature_a", "feature_b", "correlation")


def correlation_square(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """The pairs as a square matrix: one row per feature, one column per feature."""
    return (pairs.groupBy(F.col("feature_a").alias("feature"))
            .pivot("feature_b", list(features)).agg(F.first("correlation")))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square matrix of Pearson correlations between the fact table's numeric columns."""
    return correlation_square(correlation_pairs(regional_daily(spark, data_dir), FEATURES), FEATURES)


def correlation_pairs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation matrix as one row per ordered pair of features."""
    return correlation_pairs(regional_daily(spark, data_dir), FEATURES)


def rank_against(pairs: DataFrame, target: str) -> DataFrame:
    """Features ranked by absolute correlation with the target, strongest first, the target included."""
    out = pairs.filter(F.col("feature_b") == F.lit(target)).select(
        F.col("feature_a").alias("feature"), "correlation", F.abs("correlation").alias("abs_correlation"))
    w = Window.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features ranked by absolute correlation with daily new cases."""
    return rank_against(correlation_pairs(regional_daily(spark, data_dir), FEATURES, TARGET), TARGET)


def _pair_sql(a: str, b: str) -> str:
    x = f"CASE WHEN isnan({a}::DOUBLE) THEN NULL ELSE {a}::DOUBLE END"
    y = f"CASE WHEN isnan({b}::DOUBLE) THEN NULL ELSE {b}::DOUBLE END"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN regr_count({x}, {y}) >= 2 "
            f"AND regr_sxx({x}, {y}) * regr_syy({x}, {y}) > 0 THEN regr_sxy({x}, {y}) / "
            f"sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})) END AS correlation FROM fact")


CORRELATION_PAIRS_LONG_SQL = over_fact(" UNION ALL ".join(_pair_sql(a, b) for a in FEATURES for b in FEATURES))

CORRELATION_MATRIX_SQL = over_fact(
    "SELECT feature_a AS feature, "
    + ", ".join(f"max(correlation) FILTER (WHERE feature_b = '{b}') AS {b}" for b in FEATURES)
    + " FROM (" + " UNION ALL ".join(_pair_sql(a, b) for a in FEATURES for b in FEATURES) + ") GROUP BY feature_a")

RANK_CORRELATES_SQL = over_fact(
    "SELECT feature, correlation, abs(correlation) AS abs_correlation, "
    "row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INTEGER AS rank FROM ("
    + " UNION ALL ".join(
        _pair_sql(a, TARGET).replace(f"'{a}' AS feature_a", f"'{a}' AS feature") for a in FEATURES)
    + ")")
