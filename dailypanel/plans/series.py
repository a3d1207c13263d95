"""Per-area series views of the regional fact table: previous reports, growth,
positions, running sums, first dates, ranking frames and quick looks.

The fact table has one row per area and day, so every window here partitions
by area (or by date) over reduced rows, never over raw reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.functions import finite_or_zero
from dailypanel.operators import panel
from dailypanel.operators.aggregates import sum_by
from dailypanel.plans.regional import over_fact, regional_daily

# Ranking frames start after this date (exclusive).
FRAMES_AFTER = dt.date(2020, 3, 1)
# Repeatable sample: size and seed.
SAMPLE_N, SAMPLE_SEED = 20, 7


def previous_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with the values of the area's previous row, however many days earlier (0 for the first)."""
    fact = regional_daily(spark, data_dir)
    out = panel.previous_report(fact, "area", "report_date", ["confirmed", "recovered", "deaths"])
    return out.select("area", "report_date", "confirmed", "prev_row_confirmed", "prev_row_recovered",
                      "prev_row_deaths")


def growth_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """confirmed and deaths divided by the area's previous report; 0 without one or when it is 0."""
    fact = regional_daily(spark, data_dir)
    out = panel.growth_ratio(fact, "area", "report_date", "confirmed", "case_growth")
    out = panel.growth_ratio(out, "area", "report_date", "deaths", "death_growth")
    return out.select("area", "report_date", "case_growth", "death_growth")


def absolute_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """|change| of confirmed and deaths against the area's previous report."""
    fact = regional_daily(spark, data_dir)
    out = panel.absolute_change(fact, "area", "report_date", "confirmed", "case_change")
    out = panel.absolute_change(out, "area", "report_date", "deaths", "death_change")
    return out.select("area", "report_date", "case_change", "death_change")


def days_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each area's first report, with that first date."""
    fact = regional_daily(spark, data_dir)
    out = panel.days_since_first(fact, "area", "report_date", first_name="first_date")
    return out.select("area", "report_date", "first_date", "days_since_first")


def first_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest report date per area."""
    return regional_daily(spark, data_dir).groupBy("area").agg(F.min("report_date").alias("first_date"))


def series_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's reports numbered in date order from zero."""
    out = panel.series_position(regional_daily(spark, data_dir), "area", "report_date")
    return out.select("area", "report_date", "position")


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of daily new cases per area in date order."""
    out = panel.running_total(regional_daily(spark, data_dir), "area", "report_date", "new_cases",
                              "running_new_cases")
    return out.select("area", "report_date", "running_new_cases")


def scrub_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rates with null, NaN and infinities replaced by 0."""
    fact = regional_daily(spark, data_dir)
    return fact.select("area", "report_date", finite_or_zero("recovery_rate").alias("recovery_rate"),
                       finite_or_zero("death_rate").alias("death_rate"))


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days whose confirmed count fell below the previous day's."""
    fact = regional_daily(spark, data_dir).filter(F.col("new_cases") < 0)
    return fact.select("area", "report_date", "confirmed", "confirmed_prev",
                       (F.col("confirmed_prev") - F.col("confirmed")).alias("drop"))


def draw_key(seed: int, *parts) -> F.Column:
    """Lower-case hex MD5 of 'seed|part|part...', dates rendered as yyyy-MM-dd."""
    text = F.concat_ws("|", F.lit(str(seed)), *parts)
    return F.md5(F.encode(text, "UTF-8"))


def repeatable_sample(df: DataFrame, n: int, seed: int, *parts) -> DataFrame:
    """The n rows with the smallest draw keys: the same rows whatever the input order.

    ``orderBy(...).limit(n)`` plans as a distributed top-n: each task keeps its
    n best rows and only those meet on one task.
    """
    return df.withColumn("__draw", draw_key(seed, *parts)).orderBy("__draw").limit(n).drop("__draw")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the fact table drawn by a seeded hash of their key."""
    fact = regional_daily(spark, data_dir)
    out = repeatable_sample(fact, SAMPLE_N, SAMPLE_SEED, F.col("area"),
                            F.date_format("report_date", "yyyy-MM-dd"))
    return out.select("area", "report_date", "confirmed", "recovered", "deaths", "new_cases")


def head_tail(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first and last n rows in the given order, labelled 'head' and 'tail'."""
    head = df.orderBy(*[F.col(c).asc() for c in order]).limit(n).withColumn("part", F.lit("head"))
    tail = df.orderBy(*[F.col(c).desc() for c in order]).limit(n).withColumn("part", F.lit("tail"))
    return head.unionByName(tail)


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five fact rows by date, then area."""
    fact = regional_daily(spark, data_dir).select("area", "report_date", "confirmed")
    return head_tail(fact, ["report_date", "area"]).select("part", "area", "report_date", "confirmed")


def ranked_frames(spark: SparkSession, data_dir: str, after: dt.date = FRAMES_AFTER) -> DataFrame:
    """Per date after ``after``: areas ranked by confirmed ascending, with days since their first report."""
    fact = panel.days_since_first(regional_daily(spark, data_dir), "area", "report_date")
    fact = fact.filter(F.col("report_date") > F.lit(after))
    w = Window.partitionBy("report_date").orderBy(F.col("confirmed").asc(), F.col("area").asc())
    return fact.select("report_date", "area", "confirmed", "days_since_first",
                       F.row_number().over(w).cast("int").alias("rank_in_date"))


def entity_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of counts by date, area and days since the area's first report."""
    fact = panel.days_since_first(regional_daily(spark, data_dir), "area", "report_date")
    return sum_by(fact, ["report_date", "area", "days_since_first"], ["confirmed", "recovered", "deaths"])


PREVIOUS_REPORT_VALUES_SQL = over_fact("""
SELECT area, report_date, confirmed,
       coalesce(lag(confirmed) OVER w, 0) AS prev_row_confirmed,
       coalesce(lag(recovered) OVER w, 0) AS prev_row_recovered,
       coalesce(lag(deaths) OVER w, 0) AS prev_row_deaths
FROM fact WINDOW w AS (PARTITION BY area ORDER BY report_date)""")

GROWTH_FACTOR_SQL = over_fact("""
SELECT area, report_date,
       CASE WHEN coalesce(lag(confirmed) OVER w, 0) = 0 THEN 0.0
            ELSE confirmed::DOUBLE / lag(confirmed) OVER w END AS case_growth,
       CASE WHEN coalesce(lag(deaths) OVER w, 0) = 0 THEN 0.0
            ELSE deaths::DOUBLE / lag(deaths) OVER w END AS death_growth
FROM fact WINDOW w AS (PARTITION BY area ORDER BY report_date)""")

ABSOLUTE_CHANGE_SQL = over_fact("""
SELECT area, report_date,
       abs(confirmed - coalesce(lag(confirmed) OVER w, 0)) AS case_change,
       abs(deaths - coalesce(lag(deaths) OVER w, 0)) AS death_change
FROM fact WINDOW w AS (PARTITION BY area ORDER BY report_date)""")

DAYS_SINCE_FIRST_SQL = over_fact("""
SELECT area, report_date, min(report_date) OVER (PARTITION BY area) AS first_date,
       (report_date - min(report_date) OVER (PARTITION BY area))::INTEGER AS days_since_first
FROM fact""")

FIRST_REPORT_DATE_SQL = over_fact("SELECT area, min(report_date) AS first_date FROM fact GROUP BY area")

SERIES_POSITION_SQL = over_fact("""
SELECT area, report_date, (row_number() OVER (PARTITION BY area ORDER BY report_date) - 1)::INTEGER AS position
FROM fact""")

RUNNING_TOTAL_SQL = over_fact("""
SELECT area, report_date,
       sum(new_cases) OVER (PARTITION BY area ORDER BY report_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_new_cases
FROM fact""")

SCRUB_NON_FINITE_SQL = over_fact("""
SELECT area, report_date,
       CASE WHEN recovery_rate IS NULL OR isnan(recovery_rate) OR isinf(recovery_rate) THEN 0.0
            ELSE recovery_rate END AS recovery_rate,
       CASE WHEN death_rate IS NULL OR isnan(death_rate) OR isinf(death_rate) THEN 0.0
            ELSE death_rate END AS death_rate
FROM fact""")

DOWNWARD_REVISIONS_SQL = over_fact("""
SELECT area, report_date, confirmed, confirmed_prev, confirmed_prev - confirmed AS drop
FROM fact WHERE new_cases < 0""")

SAMPLE_ROWS_SQL = over_fact(f"""
SELECT area, report_date, confirmed, recovered, deaths, new_cases FROM fact
ORDER BY md5('{SAMPLE_SEED}' || '|' || area || '|' || strftime(report_date, '%Y-%m-%d')) LIMIT {SAMPLE_N}""")

HEAD_TAIL_ROWS_SQL = over_fact("""
(SELECT 'head' AS part, area, report_date, confirmed FROM fact ORDER BY report_date, area LIMIT 5)
UNION ALL
(SELECT 'tail' AS part, area, report_date, confirmed FROM fact ORDER BY report_date DESC, area DESC LIMIT 5)""")

RANKED_FRAMES_SQL = over_fact(f"""
SELECT report_date, area, confirmed, days_since_first,
       row_number() OVER (PARTITION BY report_date ORDER BY confirmed, area)::INTEGER AS rank_in_date
FROM (SELECT *, (report_date - min(report_date) OVER (PARTITION BY area))::INTEGER AS days_since_first FROM fact)
WHERE report_date > DATE '{FRAMES_AFTER.isoformat()}'""")

ENTITY_DAY_TOTALS_SQL = over_fact("""
SELECT report_date, area, days_since_first, coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
       coalesce(sum(recovered), 0)::BIGINT AS recovered, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM (SELECT *, (report_date - min(report_date) OVER (PARTITION BY area))::INTEGER AS days_since_first FROM fact)
GROUP BY report_date, area, days_since_first""")
