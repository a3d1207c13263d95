"""Robust locally weighted linear regression (LOWESS), per series.

Cleveland (1979), "Robust Locally Weighted Regression and Smoothing
Scatterplots", JASA 74:829-836: tricube neighbourhood weights over the k
nearest points, a weighted straight line at each point, then robustness
passes that down-weight large residuals with the bisquare of r / (6 median|r|).

The series are fitted in parallel, each as one row of arrays: an entity's days,
whose number is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _local_lines(x: np.ndarray, y: np.ndarray, base: np.ndarray, robust: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Weighted least-squares line at each x_i with weights base[i, :] * robust; where the weights vanish, keep previous.

    The sums come from one matrix product. Where the points that count lie too close together for that, they are
    taken again around their own mean.
    """
    u = x - x.mean()
    sw, su, sy, suu, suy = (base @ np.column_stack([robust, robust * u, robust * y, robust * u * u, robust * u * y])).T
    safe = np.where(sw > 0, sw, 1.0)
    um, ym = su / safe, sy / safe
    sxx, sxy = suu - um * su, suy - um * sy
    close = np.flatnonzero(sxx <= 1e-4 * suu)
    if len(close):
        w = base[close] * robust
        du = u - um[close, None]
        sxx[close] = (w * du * du).sum(axis=1)
        sxy[close] = (w * du * (y - ym[close, None])).sum(axis=1)
    scale = np.maximum(np.abs(um + x.mean()), 1.0)
    flat = sxx <= 1e-12 * scale * scale * np.maximum(sw, 1e-300)
    slope = np.where(flat, 0.0, sxy / np.where(flat, 1.0, sxx))
    return np.where(sw > 0, ym + slope * (u - um), previous)


def lowess(x: np.ndarray, y: np.ndarray, frac: float = 2.0 / 3.0, iterations: int = 3) -> np.ndarray:
    """LOWESS fitted values at the given x (distinct values), span ``frac``, ``iterations`` robustness passes."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n < 3:
        return y.copy()
    k = int(np.floor(frac * n))
    dist = np.abs(x[:, None] - x[None, :])
    h = np.partition(dist, k - 1, axis=1)[:, k - 1]
    u = dist / np.where(h > 0, h, 1.0)[:, None]
    near = np.where(dist < h[:, None], 1.0 - u * u * u, 0.0)
    base = near * near * near
    fit = _local_lines(x, y, base, np.ones(n), y)
    for _ in range(iterations):
        resid = y - fit
        s = np.median(np.abs(resid))
        if s == 0:
            break
        r = resid / (6.0 * s)
        robust = np.where(np.abs(r) < 1.0, (1.0 - r ** 2) ** 2, 0.0)
        fit = _local_lines(x, y, base, robust, fit)
    return fit


def lowess_by_group(df: DataFrame, key: str, x: str, y: str, name: str = "trend",
                    frac: float = 2.0 / 3.0, iterations: int = 3) -> DataFrame:
    """Append the LOWESS fit of y on x within each key's rows as column ``name``."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fitted(xs: pd.Series, ys: pd.Series) -> pd.Series:
        fits = []
        for a, b in zip(xs, ys):
            order = np.argsort(a, kind="stable")
            fit = np.empty(len(a))
            fit[order] = lowess(a[order], b[order], frac, iterations)
            fits.append(fit)
        return pd.Series(fits, dtype=object)

    rows = F.collect_list(F.struct(*[c for c in df.columns if c != key])).alias("rows")
    groups = spread(df, key).groupBy(key).agg(rows)
    numbers = [F.col("rows")[c].cast("array<double>") for c in (x, y)]
    found = groups.select(key, F.explode(F.arrays_zip("rows", fitted(*numbers).alias("fit"))).alias("row"))
    return found.select(*[F.col(c) if c == key else F.col("row.rows")[c].alias(c) for c in df.columns], F.col("row.fit").alias(name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into more partitions than the session's shuffles have, before compute-heavy work on groups.

    The rows feeding such work are few but costly to process; adaptive execution coalesces them into a few tasks by
    byte size. It leaves an explicit count alone, but a repartition into the usual count after a shuffle by the same
    keys is dropped as superfluous; hence twice that count. The grouping that follows reuses this partitioning.
    """
    spark = df.sparkSession
    n = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
