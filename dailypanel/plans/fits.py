"""Distribution fits of each area's daily new cases, their ranking, and the fitted Pearson III density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.operators.distributions import fit_families, log_density, masses_between
from dailypanel.operators.enrich import enrich
from dailypanel.operators.smoothing import spread
from dailypanel.plans.regional import regional_daily
from dailypanel.plans.summaries import decile_bins


def fit_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, maximum-likelihood fits of eleven families to daily new cases."""
    return fit_families(regional_daily(spark, data_dir), "area", "new_cases")


def score_fits(fits: DataFrame, values: DataFrame, key: str, value: str) -> DataFrame:
    """Rank each key's fits by how far the expected counts run from the observed ones over its decile bins.

    The score sums (expected - observed)^2 / observed over the bins, both counts cumulative. Fits without
    parameters have no score and come last; ties go by family.
    """
    bins = decile_bins(values, key, value).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("bin", "lower", "upper", "count"))).alias("bins"))
    start = F.struct(F.lit(0.0).alias("expected"), F.lit(0.0).alias("observed"), F.lit(0.0).alias("score"))

    def add(total, b):
        expected = total["expected"] + b["mass"] * F.col("n")
        observed = total["observed"] + b["count"]
        off = F.when(observed > 0, F.pow(expected - observed, F.lit(2)) / observed).otherwise(0.0)
        return F.struct(expected.alias("expected"), observed.alias("observed"), (total["score"] + off).alias("score"))

    scored = (spread(enrich(fits, bins, key), key, "family").withColumn("masses", masses_between(F.col("bins.lower"), F.col("bins.upper")))
              .withColumn("counted", F.zip_with("masses", "bins", lambda mass, b: F.struct(mass.alias("mass"), b["count"].alias("count"))))
              .withColumn("score", F.when(F.col("scale") > 0, F.aggregate("counted", start, add, lambda total: total["score"]))))
    best_first = Window.partitionBy(key).orderBy(F.col("score").asc_nulls_last(), "family")
    return scored.select(key, "family", "score", F.row_number().over(best_first).alias("rank"))


def rank_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the eleven fitted families ranked by the bin statistic, best first."""
    values = regional_daily(spark, data_dir).select("area", "new_cases")
    return score_fits(fit_families(values, "area", "new_cases"), values, "area", "new_cases")


def densities(points: DataFrame, fits: DataFrame, key: str, value: str) -> DataFrame:
    """Each point with the density of its key's fitted distribution there; null where nothing could be fitted."""
    fits = fits.select(key, "family", "shape1", "shape2", "loc", "scale")
    density = F.when(F.col("scale") > 0, F.coalesce(F.exp(log_density(F.col(value).cast("double"))), F.lit(0.0)))
    return enrich(points, fits, key).select(*points.columns, density.alias("density"))


def pearson3_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted Pearson III density of each area's daily new cases, evaluated at every observed value."""
    points = regional_daily(spark, data_dir).select("area", "report_date", "new_cases")
    return densities(points, fit_families(points, "area", "new_cases", ["pearson3"]), "area", "new_cases")
