"""Distribution fits: known parameters come back, no nearby parameters are likelier, densities are whole."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from dailypanel.operators import distributions as dist
from dailypanel.plans import fits
from dailypanel.plans.summaries import decile_bins
from tests.conftest import assert_rows_equal, rows_of


def _values(spark, groups):
    rows = [(k, float(v)) for k, xs in groups.items() for v in xs]
    return spark.createDataFrame(rows, "area string, new_cases double")


def _samples():
    rng = np.random.default_rng(3)
    return {"gamma": 1 + rng.gamma(3.0, 2.0, 300), "norm": rng.normal(10, 3, 300), "left": 50 - rng.gamma(2.0, 4.0, 300),
            "counts": np.floor(rng.exponential(20, 150)), "one": [5.0], "flat": [2.0] * 20}


def test_special_functions(spark):
    xs = [1e-3, 0.3, 1.0, 2.5, 40.0, 900.0]
    rows = spark.createDataFrame([(x,) for x in xs], "x double").select("x", dist.log_gamma(F.col("x")), dist.digamma(F.col("x"))).collect()
    for x, lg, dg in rows:
        h = 1e-4 * x
        assert math.isclose(lg, math.lgamma(x), rel_tol=1e-8, abs_tol=1e-8)
        assert math.isclose(dg, (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h), rel_tol=1e-5, abs_tol=1e-5)


def test_fits_are_the_likeliest(spark):
    samples = _samples()
    found = dist.fit_families(_values(spark, samples), "area", "new_cases").cache()
    out = {(r.area, r.family): r for r in found.collect()}
    assert len(out) == 6 * 11
    assert abs(out["gamma", "gamma"].shape1 - 3.0) < 0.6 and abs(out["gamma", "gamma"].scale - 2.0) < 0.5
    assert abs(out["norm", "norm"].loc - np.mean(samples["norm"])) < 1e-9
    assert out["left", "pearson3"].shape1 < 0 < out["gamma", "pearson3"].shape1
    assert out["flat", "gamma"].log_likelihood is None and out["one", "norm"].n == 1
    # the free parameters of each family, moved a little up and down, with the support left where it is
    moved = found.where("scale is not null").join(
        _values(spark, samples).groupBy("area").agg(F.collect_list("new_cases").alias("v")), "area")
    for column in ("shape1", "shape2", "scale"):
        for factor in (0.97, 1.03):
            fixed = ["uniform", "pearson3"] + (["beta", "triang"] if column == "scale" else [])
            rows = (moved.where(~F.col("family").isin(fixed)).withColumn(column, F.col(column) * factor)
                    .select("area", "family", "log_likelihood",
                            F.aggregate("v", F.lit(0.0), lambda t, v: t + dist.log_density(v)).alias("other")).collect())
            assert rows and all(r.other is None or r.other <= r.log_likelihood + 1e-6 for r in rows), (column, factor)


def test_one_family_is_fitted_without_the_others(spark):
    values = _values(spark, _samples())
    alone = dist.fit_families(values, "area", "new_cases", ["pearson3"])
    assert "beta_a" not in alone._jdf.queryExecution().optimizedPlan().toString()
    want = dist.fit_families(values, "area", "new_cases").where("family = 'pearson3'")
    assert_rows_equal(rows_of(alone), rows_of(want))


def test_densities_sum_to_one(spark):
    found = dist.fit_families(_values(spark, _samples()), "area", "new_cases").where("scale is not null")
    low, high = F.col("loc") - 60 * F.col("scale"), F.col("loc") + 60 * F.col("scale")
    for r in found.where("area in ('gamma', 'norm', 'left')").select(
            "area", "family", (dist.mass_between(low, F.col("loc"), 2000) + dist.mass_between(F.col("loc"), high, 2000)).alias("mass")).collect():
        assert abs(r.mass - 1) < 0.01, r


def test_rank_fits_orders_by_score(spark):
    rng = np.random.default_rng(4)
    values = _values(spark, {"a": rng.normal(0, 1, 300), "b": rng.exponential(2.0, 300), "flat": [1.0, 1.0]})
    rows = rows_of(fits.score_fits(dist.fit_families(values, "area", "new_cases"), values, "area", "new_cases").orderBy("area", "rank"))
    for area in ("a", "b"):
        mine = [r for r in rows if r[0] == area]
        assert [r[3] for r in mine] == list(range(1, 12))
        scores = [r[2] for r in mine]
        assert scores == sorted(scores) and scores[0] >= 0
    assert {"norm", "beta"} & {r[1] for r in rows if r[0] == "a" and r[3] <= 4}
    assert {"expon", "gamma", "weibull_min"} & {r[1] for r in rows if r[0] == "b" and r[3] <= 4}
    assert all(r[2] is None for r in rows if r[0] == "flat")


def test_queries_cover_every_area(spark, data_dir):
    from dailypanel.plans.regional import regional_daily
    fact = regional_daily(spark, data_dir).select("area", "report_date").collect()
    ranked = rows_of(fits.rank_fits(spark, data_dir))
    assert len(ranked) == 11 * len({r.area for r in fact})
    density = fits.pearson3_density(spark, data_dir).collect()
    assert len(density) == len(fact) and all(r.density is None or r.density >= 0 for r in density)


def test_decile_bins_group_the_values_once(spark):
    values = _values(spark, {"a": [1, 1, 2, 5, 9], "flat": [2.0] * 4})
    bins = decile_bins(values, "area", "new_cases")
    assert "Join" not in bins._jdf.queryExecution().optimizedPlan().toString()
    counts = {area: [r["count"] for r in bins.where(F.col("area") == area).orderBy("bin").collect()] for area in ("a", "flat")}
    assert counts == {"a": [0, 0, 2, 0, 0, 1, 0, 1, 0, 1], "flat": [0] * 9 + [4]}


def test_roots_are_found_in_few_steps():
    calls = []

    def rising(x):
        calls.append(len(x))
        return np.log(x) - np.log([0.5, 2.0, 700.0, 1e-9, 1e9])
    assert np.allclose(dist.root(rising, 5), [0.5, 2.0, 700.0, math.exp(-7), math.exp(7)], rtol=1e-10)
    assert len(calls) < 20


def test_values_are_grouped_once_and_passed_on_once(spark):
    values = _values(spark, {"a": [1, 1, 1, 2, 5, 5, 9], "flat": [2.0] * 4}).unionByName(
        spark.createDataFrame([("a", None), ("none", None)], "area string, new_cases double"))
    found = dist.fit_families(values, "area", "new_cases")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(x") == 1
    out = {(r.area, r.family): r for r in found.collect()}
    assert len(out) == 33 and [out[a, "norm"].n for a in ("a", "flat", "none")] == [7, 4, 0]
    assert math.isclose(out["a", "norm"].loc, 24 / 7) and math.isclose(out["a", "norm"].scale, np.std([1, 1, 1, 2, 5, 5, 9]))
    assert all(out[a, f].scale is None and out[a, f].log_likelihood is None for a in ("flat", "none") for f in dist.FAMILIES)
