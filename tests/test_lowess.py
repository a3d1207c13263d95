"""LOWESS against a direct loop-by-loop implementation of the same definition, and on a straight line."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dailypanel.operators.smoothing import lowess, spread
from dailypanel.plans.trends import lowess_trend
from tests.conftest import rows_of


def brute_lowess(xs, ys, iterations=3):
    n = len(xs)
    if n < 3:
        return list(map(float, ys))
    k = (2 * n) // 3
    base = []
    for i in range(n):
        d = sorted(abs(xs[j] - xs[i]) for j in range(n))
        h = d[k - 1]
        base.append([(1 - (abs(xs[j] - xs[i]) / h) ** 3) ** 3 if abs(xs[j] - xs[i]) < h else 0.0
                     for j in range(n)])

    def fit(weights, previous):
        out = []
        for i in range(n):
            w = weights[i]
            sw = sum(w)
            if sw <= 0:
                out.append(previous[i])
                continue
            xm = sum(wj * xj for wj, xj in zip(w, xs)) / sw
            ym = sum(wj * yj for wj, yj in zip(w, ys)) / sw
            sxx = sum(wj * (xj - xm) ** 2 for wj, xj in zip(w, xs))
            sxy = sum(wj * (xj - xm) * (yj - ym) for wj, xj, yj in zip(w, xs, ys))
            slope = sxy / sxx if sxx > 1e-12 * max(abs(xm), 1.0) ** 2 * sw else 0.0
            out.append(ym + slope * (xs[i] - xm))
        return out

    cur = fit(base, list(map(float, ys)))
    for _ in range(iterations):
        res = [y - f for y, f in zip(ys, cur)]
        s = sorted(abs(r) for r in res)
        med = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
        if med == 0:
            break
        rob = [(1 - (r / (6 * med)) ** 2) ** 2 if abs(r) < 6 * med else 0.0 for r in res]
        cur = fit([[b * r for b, r in zip(row, rob)] for row in base], cur)
    return cur


def test_matches_brute_force_on_noisy_series():
    rnd = random.Random(5)
    for n in (1, 2, 3, 4, 7, 25, 60):
        xs = sorted(rnd.sample(range(200), n))
        ys = [rnd.randint(-20, 200) + (500 if rnd.random() < 0.1 else 0) for _ in xs]
        got = lowess(xs, ys)
        want = brute_lowess(xs, ys)
        assert all(math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-7) for g, w in zip(got, want)), n


def test_reproduces_a_straight_line():
    xs = list(range(0, 40, 3))
    ys = [2.5 * x - 7 for x in xs]
    assert all(abs(g - y) < 1e-9 for g, y in zip(lowess(xs, ys), ys))


def test_lowess_trend_query_matches_brute_force(spark, data_dir):
    from collections import defaultdict
    rows = rows_of(lowess_trend(spark, data_dir))
    series = defaultdict(list)
    for area, day, x, y, trend in rows:
        series[area].append((x, y, trend))
    assert len(rows) == len({(r[0], r[1]) for r in rows})
    for area in sorted(series)[:40]:
        pts = sorted(series[area])
        want = brute_lowess([p[0] for p in pts], [p[1] for p in pts])
        assert all(math.isclose(p[2], w, rel_tol=1e-9, abs_tol=1e-6) for p, w in zip(pts, want)), area


def test_groups_stay_spread_after_a_window_by_the_same_key(spark):
    rows = spark.range(1000).select((F.col("id") % 50).cast("string").alias("area"), "id")
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("area").orderBy("id")))
    assert spread(numbered, "area").rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
