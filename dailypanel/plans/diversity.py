"""Whether outbreaks differ between areas: the Kruskal-Wallis test on daily growth, within each restriction phase."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypanel.operators.ranks import value_ranks
from dailypanel.plans.profiles import comparable_growth, labelled_days
from dailypanel.session import stored


def chi_square_tail(x: float, freedom: int) -> float:
    """Chance that a chi-square variable with ``freedom`` degrees of freedom exceeds x, by its finite sum.

    Each term follows from the one before; logarithms keep them from vanishing.
    """
    half = x / 2
    if half <= 0:
        return 1.0
    odd = freedom % 2
    total = math.erfc(math.sqrt(half)) if odd else 0.0
    term = -half + (math.log(half) / 2 - math.lgamma(1.5) if odd else 0.0)
    for i in range(1, freedom // 2 + 1):
        total += math.exp(term)
        term += math.log(half / (i + odd / 2))
    return min(total, 1.0)


@F.pandas_udf(T.DoubleType())
def _tail(x: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([None if math.isnan(h) else chi_square_tail(h, int(df)) for h, df in zip(x.astype(float), freedom)], dtype=float)


def rank_test(rows: DataFrame, by: str, group: str, value: str) -> DataFrame:
    """The Kruskal-Wallis test for each ``by``: are the values distributed alike in all groups?

    Returns the numbers of groups (``areas``) and rows (``reports``), ``h`` and ``p_value``. Equal values share their mean rank. Both
    results are null with one group or if all values are equal. Ranks are exact, and no task needs all values.
    """
    rows = stored(rows.where(F.col(value).isNotNull()).groupBy(by, group, value).agg(F.count("*").alias("times")), "values")
    ranks = stored(value_ranks(rows, [by], value, F.col("times")), "ranks")
    ranked = rows.join(ranks.select(by, value, (F.col("below") + (F.col("n") + 1) / 2).alias("rank")), [by, value])
    groups = ranked.groupBy(by, group).agg(F.sum("times").alias("size"), F.sum(F.col("rank") * F.col("times")).alias("ranks"))
    tests = groups.groupBy(by).agg(F.count("*").alias("areas"), F.sum("size").alias("reports"), F.sum(F.pow("ranks", F.lit(2)) / F.col("size")).alias("squares"))
    t, n = F.col("n").cast("double"), F.col("reports").cast("double")
    ties = ranks.groupBy(by).agg(F.sum(t * t * t - t).alias("ties"), F.count("*").alias("different"))
    h = (12 / (n * (n + 1)) * F.col("squares") - 3 * (n + 1)) / (1 - F.col("ties") / (n * n * n - n))
    tested = tests.join(ties, by).withColumn("h", F.when((F.col("areas") > 1) & (F.col("different") > 1), h))
    return tested.select(by, "areas", "reports", "h", _tail("h", F.col("areas") - 1).alias("p_value"))


def growth_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restriction phase, whether daily growth is distributed alike in all areas."""
    return rank_test(comparable_growth(labelled_days(spark, data_dir)), "phase", "area", "case_growth")
