"""Quality views of the raw snapshot archive: repeated reports, totals, gaps and late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.operators.dedup import best_report as reduce_reports
from dailypanel.plans.regional import DAILY_PREFIX, MEASURES, NATIONAL_LABEL, best_value_sql, snapshot_rows
from dailypanel.sources.tables import read_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_reports")


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per archived line: a file delivered twice repeats (source_file, line_no) with equal values.

    Lines without a number cannot be told from copies, so all of them stay.
    """
    numbered = rows.where("line_no is not null").dropDuplicates(["source_file", "line_no"])
    return numbered.unionByName(rows.where("line_no is null"))


def best_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per area and day from daily and backfill files, holes filled from other rows."""
    rows = snapshot_rows(_reports(spark, data_dir), DAILY_PREFIX)
    return reduce_reports(rows, ["area", "report_date"], list(MEASURES))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct area name printed in the archive, all layouts."""
    return _reports(spark, data_dir).select("area").distinct()


def reconcile_totals(rows: DataFrame, total_label: str = NATIONAL_LABEL) -> DataFrame:
    """Per file and day: the printed national total, the sum of the other rows, and the difference."""
    is_total = F.col("area") == F.lit(total_label)
    out = distinct_lines(rows).groupBy("source_file", "report_date").agg(
        F.max(F.when(is_total, F.col("confirmed"))).alias("national"),
        F.coalesce(F.sum(F.when(~is_total, F.col("confirmed"))), F.lit(0)).alias("area_sum"),
    )
    return out.withColumn("difference", F.col("national") - F.col("area_sum"))


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed national total against the sum of area rows, per daily file and day."""
    return reconcile_totals(snapshot_rows(_reports(spark, data_dir), DAILY_PREFIX))


def missing_days(pairs: DataFrame, key: str, date: str, name: str = "missing_date") -> DataFrame:
    """Calendar days strictly between an entity's first and last report on which it did not report.

    Each present day looks ahead to the entity's next present day and the
    days between are generated; no calendar table or anti-join is needed.
    """
    w = Window.partitionBy(key).orderBy(date)
    nxt = F.lead(date).over(w)
    gaps = pairs.select(key, F.col(date), nxt.alias("__next")).filter(F.datediff("__next", date) > 1)
    days = F.sequence(F.date_add(date, 1), F.date_sub("__next", 1))
    return gaps.select(key, F.explode(days).alias(name))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an area that had started reporting did not report, before its last report."""
    rows = snapshot_rows(_reports(spark, data_dir), DAILY_PREFIX)
    rows = rows.filter(F.col("area") != F.lit(NATIONAL_LABEL))
    pairs = rows.select("area", "report_date").distinct()
    return missing_days(pairs, "area", "report_date")


def late_files(rows: DataFrame, days: int = 1) -> DataFrame:
    """Files that landed more than ``days`` calendar days after the last date they report on."""
    out = rows.groupBy("source_file").agg(F.max("report_date").alias("last_report_date"),
                                          F.max("loaded_at").alias("landed_at"))
    out = out.withColumn("days_late", F.datediff(F.to_date("landed_at"), F.col("last_report_date")).cast("int"))
    return out.filter(F.col("days_late") > days)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files, all layouts, that landed more than a day after their last report date."""
    return late_files(_reports(spark, data_dir))


def distinct_areas_estimate(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct area names per day: fixed memory per group, mergeable."""
    return rows.groupBy("report_date").agg(F.approx_count_distinct("area", rsd).alias("areas_estimate"))


def approx_distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct area names per report date in the raw archive."""
    return distinct_areas_estimate(_reports(spark, data_dir))


def repeated_reports(rows: DataFrame) -> DataFrame:
    """Per area and day with more than one line: how many, and the spread of confirmed."""
    out = distinct_lines(rows).groupBy("area", "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("confirmed").alias("min_confirmed"),
        F.max("confirmed").alias("max_confirmed"),
        F.count_if(F.col("confirmed").isNull()).alias("null_confirmed"),
    )
    return out.filter(F.col("reports") > 1)


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days of the daily and backfill files with several lines, and how their counts disagree."""
    return repeated_reports(snapshot_rows(_reports(spark, data_dir), DAILY_PREFIX))


_DAILY = "(SELECT * FROM area_reports WHERE starts_with(source_file, 'reports/'))"
_LINES = f"(SELECT DISTINCT ON (source_file, line_no) * FROM {_DAILY})"

BEST_REPORT_SQL = f"""
WITH src AS {_DAILY},
keys AS (SELECT DISTINCT area, report_date FROM src),
pc AS ({best_value_sql('src', 'confirmed', MEASURES, 'area, report_date')}),
pr AS ({best_value_sql('src', 'recovered', MEASURES, 'area, report_date')}),
pd AS ({best_value_sql('src', 'deaths', MEASURES, 'area, report_date')})
SELECT k.area, k.report_date, pc.confirmed, pr.recovered, pd.deaths
FROM keys k LEFT JOIN pc USING (area, report_date) LEFT JOIN pr USING (area, report_date)
LEFT JOIN pd USING (area, report_date)"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT area FROM area_reports"

TOTAL_RECONCILIATION_SQL = f"""
SELECT source_file, report_date, national, area_sum, national - area_sum AS difference
FROM (SELECT source_file, report_date,
             max(confirmed) FILTER (WHERE area = 'India') AS national,
             coalesce(sum(confirmed) FILTER (WHERE area <> 'India'), 0)::BIGINT AS area_sum
      FROM {_LINES} GROUP BY source_file, report_date)"""

REPORTING_GAPS_SQL = f"""
WITH pairs AS (SELECT DISTINCT area, report_date FROM {_DAILY} WHERE area <> 'India'),
span AS (SELECT area, min(report_date) AS lo, max(report_date) AS hi FROM pairs GROUP BY area),
days AS (SELECT area, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT days.area, days.d AS missing_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.area = days.area AND p.report_date = days.d)"""

LATE_ARRIVALS_SQL = """
SELECT source_file, last_report_date, landed_at, days_late FROM (
  SELECT source_file, max(report_date) AS last_report_date, max(loaded_at) AS landed_at,
         (max(loaded_at)::DATE - max(report_date))::INTEGER AS days_late
  FROM area_reports GROUP BY source_file) WHERE days_late > 1"""

DUPLICATE_REPORTS_SQL = f"""
SELECT area, report_date, count(*) AS reports, min(confirmed) AS min_confirmed, max(confirmed) AS max_confirmed,
       count(*) FILTER (WHERE confirmed IS NULL) AS null_confirmed
FROM {_LINES} GROUP BY area, report_date HAVING count(*) > 1"""

# Exact distinct counts; the estimate must lie within 5% of each.
DISTINCT_AREAS_EXACT_SQL = "SELECT report_date, count(DISTINCT area) AS areas FROM area_reports GROUP BY report_date"
