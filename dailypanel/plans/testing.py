"""National and per-area test counts: loads with parsed dates, one report per day, and positivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.functions import parse_date, ratio
from dailypanel.sources.tables import read_table

NATIONAL_DATE_FORMAT = "dd-MM-yy"
# Area test dates: ISO first, then the day-first form some reports use.
AREA_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def national_tests(tests: DataFrame) -> DataFrame:
    """National test counts with dates parsed (two-digit years are 2000-2099); all rows kept."""
    return tests.select(parse_date("test_date", NATIONAL_DATE_FORMAT).alias("test_date"),
                        "samples", "positives", "positive_pct")


def test_counts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """National test counts with parsed dates, every row kept."""
    return national_tests(read_table(spark, data_dir, "national_tests"))


def best_per_day(df: DataFrame, keys: list[str], rank: list[str]) -> DataFrame:
    """One row per key: the row with the highest ``rank`` values in order, nulls lowest."""
    best = F.max(F.struct(*[F.col(c) for c in rank]))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rank])


def test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """National samples, positives and percent positive per date, one report per date."""
    tests = national_tests(read_table(spark, data_dir, "national_tests")).filter(F.col("test_date").isNotNull())
    best = best_per_day(tests, ["test_date"], ["samples", "positives"])
    return best.withColumn("positive_pct", F.lit(100.0) * ratio("positives", "samples"))


def area_tests(tests: DataFrame) -> DataFrame:
    """Per-area test counts with dates parsed from either format; all rows kept, labels untouched."""
    return tests.select("area_label", parse_date("test_date", *AREA_DATE_FORMATS).alias("test_date"),
                        "total_samples", "negatives", "positives")


def area_tests_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area test counts with parsed dates, every row kept."""
    return area_tests(read_table(spark, data_dir, "area_tests"))


def area_test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and test date: the best report's samples, positives and percent positive."""
    tests = area_tests(read_table(spark, data_dir, "area_tests")).filter(F.col("test_date").isNotNull())
    best = best_per_day(tests, ["area_label", "test_date"], ["total_samples", "positives"])
    return best.withColumn("positive_pct", F.lit(100.0) * ratio("positives", "total_samples"))


def missing_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area test reports that lack a negative count, as stored."""
    return read_table(spark, data_dir, "area_tests").filter(F.col("negatives").isNull())


_NATIONAL = "SELECT try_strptime(test_date, '%d-%m-%y')::DATE AS test_date, samples, positives, positive_pct FROM national_tests"
_AREA = ("SELECT area_label, coalesce(try_strptime(test_date, '%Y-%m-%d'), try_strptime(test_date, '%d/%m/%Y'))::DATE "
         "AS test_date, total_samples, negatives, positives FROM area_tests")

TEST_COUNTS_LOAD_SQL = _NATIONAL

TEST_POSITIVITY_SQL = f"""
SELECT test_date, samples, positives,
       CASE WHEN samples = 0 THEN NULL ELSE 100.0 * positives::DOUBLE / samples::DOUBLE END AS positive_pct
FROM (SELECT *, row_number() OVER (PARTITION BY test_date ORDER BY samples DESC, positives DESC) AS rn
      FROM ({_NATIONAL}) WHERE test_date IS NOT NULL) WHERE rn = 1"""

AREA_TESTS_LOAD_SQL = _AREA

AREA_TEST_POSITIVITY_SQL = f"""
SELECT area_label, test_date, total_samples, positives,
       CASE WHEN total_samples = 0 THEN NULL ELSE 100.0 * positives::DOUBLE / total_samples::DOUBLE END AS positive_pct
FROM (SELECT *, row_number() OVER (PARTITION BY area_label, test_date
                                   ORDER BY total_samples DESC NULLS LAST, positives DESC NULLS LAST) AS rn
      FROM ({_AREA}) WHERE test_date IS NOT NULL) WHERE rn = 1"""

MISSING_NEGATIVES_SQL = "SELECT * FROM area_tests WHERE negatives IS NULL"
