"""Maximum-likelihood fits and densities of eleven distribution families, of many keys at once.

Parameters are (shape1, shape2, loc, scale), as is usual for these families. With a free
end of its support, the likelihood of most of them has no maximum; the support therefore ends
a fixed margin beyond the observed extremes (their distance divided by the number of values). The
other parameters then follow from means, or from one equation in one unknown, solved by bisection.
Spark groups the values and takes the means; equations and sums of densities are worked out on arrays that hold many keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypanel.operators.smoothing import spread

FAMILIES = ["weibull_min", "norm", "weibull_max", "beta", "invgauss", "uniform", "gamma", "expon", "lognorm",
            "pearson3", "triang"]
HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)
#: Numbers in one array while densities are summed.
BLOCK = 50_000


def log_gamma(x, m=F):
    """Stirling's series at x + 8, taken back to x by the recurrence. With ``m=np``, of an array instead of a column; so for all here."""
    y, product = x + 8, x
    for k in range(1, 8):
        product = product * (x + k)
    r = 1 / (y * y)
    return (y - 0.5) * m.log(y) - y + HALF_LOG_2PI + (1 / 12 - r * (1 / 360 - r / 1260)) / y - m.log(product)


def digamma(x, m=F):
    """The derivative of ``log_gamma``, from its own series at x + 8."""
    y = x + 8
    r = 1 / (y * y)
    series = m.log(y) - 1 / (2 * y) - r * (1 / 12 - r * (1 / 120 - r / 252))
    for k in range(8):
        series = series - 1 / (x + k)
    return series


def root(rising: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The positive numbers, between e^-7 and e^7, at which ``size`` rising functions cross zero.

    Chandrupatla's method on the logarithms: inverse quadratic steps where they are safe, else halving.
    """
    x1, x2 = np.full(size, 7.0), np.full(size, -7.0)
    f1, f2 = rising(np.exp(x1)), rising(np.exp(x2))
    found = np.where(f1 < 0, x1, np.where(f2 < 0, np.nan, x2))
    step = np.full(size, 0.5)
    with np.errstate(all="ignore"):
        for _ in range(100):
            if not np.isnan(found).any():
                break
            x = np.where(np.isnan(found), x1 + step * (x2 - x1), found)
            f = rising(np.exp(x))
            same = (f < 0) == (f1 < 0)
            x3, f3 = np.where(same, x1, x2), np.where(same, f1, f2)
            x2, f2 = np.where(same, x2, x1), np.where(same, f2, f1)
            x1, f1 = x, f
            least = 1e-12 / np.abs(x2 - x1)
            found = np.where(np.isnan(found) & ((least > 0.5) | (f1 == 0)), np.where(np.abs(f1) < np.abs(f2), x1, x2), found)
            xi, phi = (x1 - x2) / (x3 - x2), (f1 - f2) / (f3 - f2)
            quadratic = f1 / (f2 - f1) * f3 / (f2 - f3) + (x3 - x1) / (x2 - x1) * f1 / (f3 - f1) * f2 / (f3 - f2)
            step = np.clip(np.where((phi * phi < xi) & ((1 - phi) ** 2 < 1 - xi), quadratic, 0.5), least, 1 - least)
    return np.exp(np.where(np.isnan(found), x1, found))


def mean_of(values: str, f: Callable[[Column], Column]) -> Column:
    """Mean of f over the different values of a row, each counted as often as its ``times`` say; these add up to ``total``."""
    return F.aggregate(F.zip_with(values, "times", lambda x, t: f(x) * t), F.lit(0.0), lambda total, x: total + x) / F.col("total")


def _joined(lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of all lists in one array, where each list starts in it, and how long it is."""
    sizes = lists.map(len).to_numpy()
    return np.concatenate(lists.to_numpy()), np.cumsum(sizes) - sizes, sizes


def _blocks(rows: int, width: int) -> Iterator[slice]:
    """Slices of so many rows that their numbers stay in the processor's cache."""
    size = max(1, BLOCK // max(width, 1))
    return (slice(at, at + size) for at in range(0, rows, size))


@F.pandas_udf(T.DoubleType())
def _gamma_shape(mean: pd.Series, mean_log: pd.Series) -> pd.Series:
    gap = (np.log(mean) - mean_log).to_numpy()
    return pd.Series(root(lambda k: gap - np.log(k) + digamma(k, np), len(gap)))


def _gamma_likelihood(shape: Column, mean: Column, mean_log: Column) -> Column:
    """Mean log-likelihood of a gamma distribution with the observed mean."""
    return (shape - 1) * mean_log - shape - shape * F.log(mean / shape) - log_gamma(shape)


@F.pandas_udf(T.DoubleType())
def _weibull_shape(values: pd.Series, times: pd.Series, top: pd.Series) -> pd.Series:
    """From the logarithms of the values, each divided by the largest distance."""
    found = [np.empty(0)]
    for rows in _blocks(len(values), 200):
        flat, starts, sizes = _joined(values.iloc[rows])
        logs, count = np.log(flat / np.repeat(top.to_numpy()[rows], sizes)), _joined(times.iloc[rows])[0]
        mean = np.add.reduceat(count * logs, starts) / np.add.reduceat(count, starts)

        def rising(k):
            powers = count * np.exp(np.repeat(k, sizes) * logs)
            return np.add.reduceat(powers * logs, starts) / np.add.reduceat(powers, starts) - 1 / k - mean
        found.append(root(rising, len(sizes)))
    return pd.Series(np.concatenate(found))


@F.pandas_udf(T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())]))
def _beta_shapes(log_low: pd.Series, log_high: pd.Series) -> pd.DataFrame:
    low, high = log_low.to_numpy(), log_high.to_numpy()

    def second(a):
        return root(lambda b: digamma(b, np) - digamma(a + b, np) - high, len(a))
    a = root(lambda a: digamma(a, np) - digamma(a + second(a), np) - low, len(low))
    return pd.DataFrame({"a": a, "b": second(a)})


@F.pandas_udf(T.DoubleType())
def _triangle_mode(values: pd.Series, times: pd.Series, width: pd.Series) -> pd.Series:
    """The likeliest mode, which is one of the values; of equally likely ones the largest."""
    modes = []
    for v, t, w in zip(values, times, width):
        order = np.argsort(v)
        v, t = v[order], t[order]
        m = v[:, None]
        likelihood = np.log(np.where(v < m, v / m, (w - v) / (w - m))) @ t
        modes.append(m[len(m) - 1 - likelihood[::-1].argmax(), 0])
    return pd.Series(modes, dtype=float)


def _log_weibull(v, a, m):
    return m.log(a) + (a - 1) * m.log(v) - m.exp(a * m.log(v))


def _log_pearson3(z, a, m):
    k = 4 / (a * a)
    return m.log(2 / m.abs(a)) + (k - 1) * m.log(k + 2 * z / a) - (k + 2 * z / a) - log_gamma(k, m)


def _log_invgauss(z, a, m):
    off = (z - a) / a
    return -HALF_LOG_2PI - 1.5 * m.log(z) - off * off / (2 * z)


def _log_lognorm(z, a, m):
    off = m.log(z) / a
    return -m.log(a * z) - HALF_LOG_2PI - off * off / 2


#: Per family, the parts of its support and the log density there, of z = (x - loc) / scale and the two shapes.
LOG_DENSITIES = {
    "norm": [(lambda z, a: z == z, lambda z, a, b, m: -z * z / 2 - HALF_LOG_2PI)],
    "expon": [(lambda z, a: z >= 0, lambda z, a, b, m: -z)],
    "uniform": [(lambda z, a: (z >= 0) & (z <= 1), lambda z, a, b, m: z * 0)],
    "weibull_min": [(lambda z, a: z > 0, lambda z, a, b, m: _log_weibull(z, a, m))],
    "weibull_max": [(lambda z, a: z < 0, lambda z, a, b, m: _log_weibull(-z, a, m))],
    "gamma": [(lambda z, a: z > 0, lambda z, a, b, m: (a - 1) * m.log(z) - z - log_gamma(a, m))],
    "lognorm": [(lambda z, a: z > 0, lambda z, a, b, m: _log_lognorm(z, a, m))],
    "beta": [(lambda z, a: (z > 0) & (z < 1), lambda z, a, b, m: (a - 1) * m.log(z) + (b - 1) * m.log(1 - z)
              + log_gamma(a + b, m) - log_gamma(a, m) - log_gamma(b, m))],
    "invgauss": [(lambda z, a: z > 0, lambda z, a, b, m: _log_invgauss(z, a, m))],
    "pearson3": [(lambda z, a: 4 / (a * a) + 2 * z / a > 0, lambda z, a, b, m: _log_pearson3(z, a, m))],
    "triang": [(lambda z, a: (z > 0) & (z < a), lambda z, a, b, m: m.log(2 * z / a)),
               (lambda z, a: (z >= a) & (z < 1), lambda z, a, b, m: m.log(2 * (1 - z) / (1 - a)))],
}


def log_density(x: Column, shape1: str = "shape1", shape2: str = "shape2", loc: str = "loc", scale: str = "scale") -> Column:
    """Log density at x of the row's ``family``; null outside its support."""
    a, b, size = F.col(shape1), F.col(shape2), F.col(scale)
    z = (x - F.col(loc)) / size
    cases = [F.when((F.col("family") == family) & inside(z, a), density(z, a, b, F))
             for family, parts in LOG_DENSITIES.items() for inside, density in parts]
    return F.coalesce(*cases) - F.log(size)


def _log_densities(family: str, x: np.ndarray, a: np.ndarray, b: np.ndarray, loc: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """``log_density`` of one family at many places; not a number outside its support."""
    z, out = (x - loc) / scale, np.nan
    with np.errstate(all="ignore"):
        for inside, density in LOG_DENSITIES[family]:
            out = np.where(inside(z, a), density(z, a, b, np), out)
        return out - np.log(scale)


def _log_likelihoods(families: Sequence[str], values: Column, times: Column, parameters: Column) -> Column:
    """One log-likelihood for each family, from all families' parameters in one array; a key's values are passed on once."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def likelihoods(values: pd.Series, times: pd.Series, parameters: pd.Series) -> pd.Series:
        found = []
        for rows in _blocks(len(values), 200):
            flat, starts, sizes = _joined(values.iloc[rows])
            count = _joined(times.iloc[rows])[0]
            fits = np.stack(parameters.iloc[rows].to_numpy()).reshape(len(sizes), len(families), 4)
            found.extend(np.column_stack([
                np.add.reduceat(count * _log_densities(f, flat, *[np.repeat(p, sizes) for p in fits[:, i].T]), starts)
                for i, f in enumerate(families)]))
        return pd.Series(found, dtype=object)
    return likelihoods(values, times, parameters)


def mass_between(low: Column, high: Column, points: int = 200) -> Column:
    """Probability of the row's distribution between two values, by the midpoint rule with points denser at both ends."""
    return masses_between(F.array(low), F.array(high), points)[0]


def masses_between(lows: Column, highs: Column, points: int = 200) -> Column:
    """``mass_between`` for each pair of values in two arrays."""
    p = (np.arange(points) + 0.5) / points
    at, weight = p * p * (3 - 2 * p), 6 * p * (1 - p) / points

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def masses(lows: pd.Series, highs: pd.Series, family: pd.Series, shape1: pd.Series, shape2: pd.Series, loc: pd.Series,
               scale: pd.Series) -> pd.Series:
        low, starts, sizes = _joined(lows)
        width = _joined(highs)[0] - low
        parameters = [np.repeat(c.to_numpy(dtype=float), sizes)[:, None] for c in (shape1, shape2, loc, scale)]
        mass, families = np.zeros(len(low)), np.repeat(family.to_numpy(), sizes)
        for name in LOG_DENSITIES:
            wide = np.flatnonzero((families == name) & (width > 0) & (parameters[3][:, 0] > 0))
            for block in _blocks(len(wide), points):
                rows = wide[block]
                x = low[rows, None] + width[rows, None] * at
                density = np.exp(_log_densities(name, x, *[c[rows] for c in parameters]))
                mass[rows] = width[rows] * (np.where(np.isnan(density), 0.0, density) @ weight)
        return pd.Series(np.split(mass, starts[1:]))
    return masses(lows, highs, "family", "shape1", "shape2", "loc", "scale")


def fit_families(values: DataFrame, key: str, value: str, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Per key, the given families fitted to its values: family, n, shape1, shape2, loc, scale, log_likelihood.

    Equal values are counted first. One key's different values are held together, so they must be few (an area's
    days). Nulls don't count; where all values are equal, the parameters are null.
    """
    x = F.col("x")
    # In place of values that are all equal, so that every key takes the same way; what is found for them is dropped.
    stand_in = {"v": F.array(F.lit(0.0), F.lit(1.0)), "times": F.array(F.lit(1.0), F.lit(1.0)), "total": F.lit(2.0), "lo": F.lit(0.0), "hi": F.lit(1.0)}
    counts = values.select(key, F.col(value).cast("double").alias("x")).groupBy(key, "x").agg(F.count("x").cast("double").alias("t"))
    groups = (spread(counts, key).groupBy(key).agg(F.collect_list(x).alias("v"), F.collect_list(F.when(x.isNotNull(), F.col("t"))).alias("times"),
                                      F.sum("t").alias("total"), F.min(x).alias("lo"), F.max(x).alias("hi"))
              .withColumns({"n": F.col("total").cast("long"), "fitted": F.coalesce(F.col("hi") > F.col("lo"), F.lit(False))})
              .withColumns({c: F.when(F.col("fitted"), F.col(c)).otherwise(other) for c, other in stand_in.items()})
              .withColumn("margin", (F.col("hi") - F.col("lo")) / F.col("total"))
              .withColumns({"low": F.col("lo") - F.col("margin"), "high": F.col("hi") + F.col("margin"),
                            "mean": mean_of("v", lambda v: v)})
              .withColumns({"up": F.transform("v", lambda v: v - F.col("low")), "down": F.transform("v", lambda v: F.col("high") - v)})
              .withColumns({"log_up": mean_of("up", F.log), "log_down": mean_of("down", F.log),
                            "sd": F.sqrt(mean_of("v", lambda v: (v - F.col("mean")) * (v - F.col("mean")))),
                            "mean_up": F.col("mean") - F.col("low"), "mean_down": F.col("high") - F.col("mean"),
                            "width": F.col("high") - F.col("low"), "top": F.col("hi") - F.col("low")}))
    c = {name: F.col(name) for name in groups.columns}
    shapes = groups.withColumns({
        "gamma_up": _gamma_shape("mean_up", "log_up"), "gamma_down": _gamma_shape("mean_down", "log_down"),
        "weibull_up": _weibull_shape("up", "times", "top"), "weibull_down": _weibull_shape("down", "times", "top"),
        "beta": _beta_shapes(c["log_up"] - F.log("width"), c["log_down"] - F.log("width")),
        "spread_log": F.sqrt(mean_of("up", lambda v: F.pow(F.log(v) - F.col("log_up"), F.lit(2)))),
        "lambda": 1 / (mean_of("up", lambda v: 1 / v) - 1 / c["mean_up"]),
        "mode": _triangle_mode("up", "times", "width"),
    })
    rising = (_gamma_likelihood(F.col("gamma_up"), c["mean_up"], c["log_up"])
              >= _gamma_likelihood(F.col("gamma_down"), c["mean_down"], c["log_down"]))
    tail = F.when(rising, F.col("gamma_up")).otherwise(F.col("gamma_down"))

    def weibull_scale(side, shape):
        return F.col("top") * F.pow(mean_of(side, lambda v: F.pow(v / F.col("top"), F.col(shape))), 1 / F.col(shape))

    none = F.lit(None).cast("double")
    found = {
        "norm": (none, none, c["mean"], c["sd"]),
        "expon": (none, none, c["lo"], c["mean"] - c["lo"]),
        "uniform": (none, none, c["lo"], c["hi"] - c["lo"]),
        "lognorm": (F.col("spread_log"), none, c["low"], F.exp("log_up")),
        "invgauss": (c["mean_up"] / F.col("lambda"), none, c["low"], F.col("lambda")),
        "gamma": (F.col("gamma_up"), none, c["low"], c["mean_up"] / F.col("gamma_up")),
        "pearson3": (F.when(rising, 2 / F.sqrt(tail)).otherwise(-2 / F.sqrt(tail)), none, c["mean"],
                     F.when(rising, c["mean_up"]).otherwise(c["mean_down"]) / F.sqrt(tail)),
        "weibull_min": (F.col("weibull_up"), none, c["low"], weibull_scale("up", "weibull_up")),
        "weibull_max": (F.col("weibull_down"), none, c["high"], weibull_scale("down", "weibull_down")),
        "beta": (F.col("beta.a"), F.col("beta.b"), c["low"], c["width"]),
        "triang": (F.col("mode") / c["width"], none, c["low"], c["width"]),
    }
    names = ("shape1", "shape2", "loc", "scale")
    fits = shapes.withColumn("fits", F.array(*[
        F.struct(F.lit(f).alias("family"), *[p.alias(name) for p, name in zip(found[f], names)]) for f in families]))
    parameters = F.array(*[F.coalesce(F.col("fits")[i][name], F.lit(math.nan)) for i in range(len(families)) for name in names])
    fits = fits.select(key, "n", "fitted", F.inline(F.arrays_zip("fits", _log_likelihoods(families, F.col("v"), F.col("times"), parameters).alias("likelihood"))))
    return fits.select(key, "fits.family", "n", *[F.when(F.col("fitted"), F.col("fits")[name]).alias(name) for name in names],
                       F.when(F.col("fitted") & ~F.isnan("likelihood"), F.col("likelihood")).alias("log_likelihood"))
