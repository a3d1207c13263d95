"""Per-area trends: smoothed daily new cases, and the growth curve that describes an outbreak best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.operators import panel
from dailypanel.operators.growth import fit_series
from dailypanel.operators.smoothing import lowess_by_group, spread
from dailypanel.plans.regional import regional_daily


def lowess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, a robust LOWESS trend of daily new cases against days since the first report."""
    fact = panel.days_since_first(regional_daily(spark, data_dir), "area", "report_date")
    points = fact.select("area", "report_date", "days_since_first", "new_cases")
    return lowess_by_group(points, "area", "days_since_first", "new_cases")


def _fit_areas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for areas in batches:
        fits = fit_series([(np.asarray(x, float), np.asarray(y, float)) for x, y in zip(areas["x"], areas["y"])])
        rows = [(area, *fit) for area, found in zip(areas["area"], fits) for fit in found]
        yield pd.DataFrame(rows, columns=["area", "curve", "a", "b", "c", "rmse"])


def growth_fits(points: DataFrame) -> DataFrame:
    """Linear, exponential and logistic growth fitted to each area's points (area, x, y), best curve first.

    ``linear`` is 10 + a*x, ``exponential`` 10 + a^x and ``logistic`` a / (1 + e^(-b(x - c))). One row per
    area and curve, ranked by the root mean squared error; ties go by name. Points without x or y are left out.
    """
    series = spread(points.where("x is not null and y is not null"), "area").groupBy("area").agg(
        F.collect_list(F.col("x").cast("double")).alias("x"), F.collect_list(F.col("y").cast("double")).alias("y"))
    fits = series.mapInPandas(_fit_areas, "area string, curve string, a double, b double, c double, rmse double")
    best_first = Window.partitionBy("area").orderBy("rmse", "curve")
    return fits.withColumn("rank", F.row_number().over(best_first))


def outbreak_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which growth curve describes each area's confirmed counts best, and at what rate."""
    fact = panel.days_since_first(regional_daily(spark, data_dir), "area", "report_date")
    return growth_fits(fact.select("area", F.col("days_since_first").alias("x"), F.col("confirmed").alias("y")))
