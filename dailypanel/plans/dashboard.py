"""Dashboard figures, series and tables over the regional fact table.

Each function is one aggregation over the fact table, so Spark combines
partial sums per task before a small shuffle by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.plans.feeds import GLOBAL_DAILY_SQL, global_daily
from dailypanel.plans.line_list import LINE_LIST_CLEAN_SQL, NOT_AVAILABLE, line_list_clean
from dailypanel.plans.regional import REGIONAL_DAILY_SQL, over_fact, regional_daily
from dailypanel.plans.testing import AREA_TEST_POSITIVITY_SQL, area_test_positivity

# Cut-off of the "before now" panels, fixed so reruns agree.
AS_OF = dt.date(2020, 7, 15)
# Drill-down parameters: an inclusive date range and a case-insensitive search text.
DRILL_FROM, DRILL_TO, DRILL_TEXT = dt.date(2020, 4, 1), dt.date(2020, 4, 30), "and"
# Places shown side by side unless the caller picks others.
COMPARED_AREAS, COMPARED_COUNTRIES = ("Kestrel Bay", "Vostrava"), ("United States", "South Korea", "Arvenia")
# How many areas the side-by-side comparison shows.
COMPARE_TOP = 5


def count_areas(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("area").alias("areas"))


def affected_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many areas appear in the regional fact table."""
    return count_areas(regional_daily(spark, data_dir))


def confirmed_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("report_date").agg(F.sum("confirmed").alias("confirmed"))


def confirmed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total confirmed count over all areas per report date."""
    return confirmed_totals(regional_daily(spark, data_dir))


def new_share(fact: DataFrame) -> DataFrame:
    new, total = F.sum("new_cases"), F.sum("confirmed")
    share = F.when(new.isNull(), F.lit(0.0)).otherwise(
        F.when(total != 0, F.try_divide(new.cast("double"), total.cast("double"))))
    return fact.groupBy("report_date").agg(share.alias("percent_new"))


def percent_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each date's confirmed total that is new that day, as a fraction."""
    return new_share(regional_daily(spark, data_dir))


def positive_new_cases(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("report_date").agg(F.sum("new_cases").alias("new_case"))
            .filter(F.col("new_case") > 0))


def new_cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total new cases per report date, on dates where it is positive."""
    return positive_new_cases(regional_daily(spark, data_dir))


def change_table(fact: DataFrame, new_col: str, total_col: str, new_name: str, total_name: str) -> DataFrame:
    """Per date: the sum of a daily change, the same day's total, and their ratio to 2 places.

    Only dates with a positive change, smallest change first. The ratio is
    rounded half away from zero and is null when the total is 0.
    """
    out = fact.groupBy("report_date").agg(F.sum(new_col).alias(new_name), F.sum(total_col).alias(total_name))
    ratio = F.when(F.col(total_name) != 0,
                   F.round(F.try_divide(F.col(new_name).cast("double"), F.col(total_name).cast("double")), 2))
    return (out.filter(F.col(new_name) > 0).withColumn("change", ratio)
            .orderBy(F.col(new_name).asc(), F.col("report_date").asc()))


def case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: new cases, that day's confirmed total and their ratio, where new cases are positive."""
    return change_table(regional_daily(spark, data_dir), "new_cases", "confirmed", "new_case", "old_case")


def recovery_change(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """As case_change for recoveries, on dates before ``as_of``."""
    fact = regional_daily(spark, data_dir, last=as_of - dt.timedelta(days=1))
    return change_table(fact, "new_recovered", "recovered", "new_recovered", "old_recovered")


def area_day_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("report_date", "area").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("recovered").alias("recovered"),
        F.sum("deaths").alias("deaths"))


def entity_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, recovered and deaths per date and area."""
    return area_day_sums(regional_daily(spark, data_dir))


def drill(fact: DataFrame, date_from: dt.date, date_to: dt.date, text: str) -> DataFrame:
    """Fact rows in an inclusive date range whose area contains ``text``, case ignored."""
    return (fact.filter(F.col("report_date").between(F.lit(date_from), F.lit(date_to)))
            .filter(F.lower(F.col("area")).contains(text.lower()))
            .select("area", "report_date", "confirmed", "new_cases"))


def drill_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of April 2020 whose area name contains 'and', case ignored."""
    return drill(regional_daily(spark, data_dir, DRILL_FROM, DRILL_TO), DRILL_FROM, DRILL_TO, DRILL_TEXT)


def top_areas(fact: DataFrame, k: int) -> list[str]:
    """The k areas with the highest confirmed count on their latest report (ties by name)."""
    latest = fact.groupBy("area").agg(F.max_by("confirmed", "report_date").alias("latest"))
    return [r.area for r in latest.orderBy(F.col("latest").desc(), F.col("area").asc()).limit(k).collect()]


def side_by_side(fact: DataFrame, areas: list[str], value: str = "confirmed") -> DataFrame:
    """One row per date, one column per chosen area holding its ``value`` (null where it did not report)."""
    return (fact.filter(F.col("area").isin(areas)).groupBy("report_date")
            .pivot("area", areas).agg(F.first(value)).orderBy("report_date"))


def compare_entities(spark: SparkSession, data_dir: str, k: int = COMPARE_TOP) -> DataFrame:
    """Confirmed counts of the largest areas side by side over time.

    The k chosen names are the only thing brought to the driver; they become
    the pivot's columns.
    """
    fact = regional_daily(spark, data_dir)
    return side_by_side(fact, top_areas(fact, k))


def column_name(place: str) -> str:
    return place.lower().replace(" ", "_")


def compare_places(spark: SparkSession, data_dir: str, areas: Sequence[str] = COMPARED_AREAS,
                   countries: Sequence[str] = COMPARED_COUNTRIES) -> DataFrame:
    """Confirmed counts of the picked areas and countries, one row per date and one column per place.

    A date has a row if any picked place reported on it. Names match exactly; a place
    without rows keeps its column. The names are the caller's, so nothing is read before the query runs.
    """
    picked = [("area", p) for p in areas] + [("country", p) for p in countries]
    names = [column_name(place) for _, place in picked]
    if len(set(names)) < len(names):
        raise ValueError(f"places that need the same column name: {sorted({n for n in names if names.count(n) > 1})}")
    regional = regional_daily(spark, data_dir).where(F.col("area").isin(list(areas))).select(
        F.lit("area").alias("kind"), F.col("area").alias("place"), F.col("report_date").alias("date"), "confirmed")
    world = global_daily(spark, data_dir).where(F.col("country").isin(list(countries))).select(
        F.lit("country").alias("kind"), F.col("country").alias("place"), "date", "confirmed")
    return regional.union(world).groupBy("date").agg(*[
        F.max(F.when((F.col("kind") == kind) & (F.col("place") == place), F.col("confirmed"))).alias(name)
        for (kind, place), name in zip(picked, names)])


def area_day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official counts, listed patients and tests of every area and day that any of these sources has.

    Each source has its own columns, null where it lacks the area and day. The sources are stacked and grouped
    once, so no join is needed.
    """
    official = regional_daily(spark, data_dir).select("area", "report_date", "confirmed", "new_cases")
    listed = (line_list_clean(spark, data_dir)
              .where((F.col("patientnumber") != NOT_AVAILABLE) & (F.col("detectedstate") != NOT_AVAILABLE) & F.col("dateannounced").isNotNull())
              .groupBy(F.col("detectedstate").alias("area"), F.col("dateannounced").alias("report_date"))
              .agg(F.count_distinct("patientnumber").alias("patients")))
    tests = area_test_positivity(spark, data_dir).select(
        F.col("area_label").alias("area"), F.col("test_date").alias("report_date"), F.col("total_samples").alias("samples"), "positives")
    stacked = official.unionByName(listed, allowMissingColumns=True).unionByName(tests, allowMissingColumns=True)
    return stacked.groupBy("area", "report_date").agg(*[F.max(c).alias(c) for c in ("confirmed", "new_cases", "patients", "samples", "positives")])


AFFECTED_ENTITIES_SQL = over_fact("SELECT count(DISTINCT area) AS areas FROM fact")

CONFIRMED_BY_DATE_SQL = over_fact(
    "SELECT report_date, sum(confirmed)::BIGINT AS confirmed FROM fact GROUP BY report_date")

PERCENT_NEW_SQL = over_fact("""
SELECT report_date,
       CASE WHEN sum(new_cases) IS NULL THEN 0.0
            WHEN sum(confirmed) = 0 THEN NULL
            ELSE sum(new_cases)::DOUBLE / sum(confirmed)::DOUBLE END AS percent_new
FROM fact GROUP BY report_date""")

NEW_CASES_BY_DATE_SQL = over_fact(
    "SELECT report_date, sum(new_cases)::BIGINT AS new_case FROM fact GROUP BY report_date "
    "HAVING sum(new_cases) > 0")

CASE_CHANGE_SQL = over_fact("""
SELECT report_date, new_case, old_case,
       CASE WHEN old_case = 0 THEN NULL ELSE round(new_case::DOUBLE / old_case::DOUBLE, 2) END AS change
FROM (SELECT report_date, sum(new_cases)::BIGINT AS new_case, sum(confirmed)::BIGINT AS old_case
      FROM fact GROUP BY report_date)
WHERE new_case > 0 ORDER BY new_case, report_date""")

RECOVERY_CHANGE_SQL = over_fact(f"""
SELECT report_date, new_recovered, old_recovered,
       CASE WHEN old_recovered = 0 THEN NULL
            ELSE round(new_recovered::DOUBLE / old_recovered::DOUBLE, 2) END AS change
FROM (SELECT report_date, sum(new_recovered)::BIGINT AS new_recovered, sum(recovered)::BIGINT AS old_recovered
      FROM fact WHERE report_date < DATE '{AS_OF.isoformat()}' GROUP BY report_date)
WHERE new_recovered > 0 ORDER BY new_recovered, report_date""")

ENTITY_DAILY_SUMMARY_SQL = over_fact("""
SELECT report_date, area, sum(confirmed)::BIGINT AS confirmed, sum(recovered)::BIGINT AS recovered,
       sum(deaths)::BIGINT AS deaths
FROM fact GROUP BY report_date, area""")

DRILL_FILTER_SQL = over_fact(f"""
SELECT area, report_date, confirmed, new_cases FROM fact
WHERE report_date BETWEEN DATE '{DRILL_FROM.isoformat()}' AND DATE '{DRILL_TO.isoformat()}'
  AND contains(lower(area), '{DRILL_TEXT}')""")


COMPARE_PLACES_SQL = f"""
WITH a AS ({REGIONAL_DAILY_SQL}), c AS ({GLOBAL_DAILY_SQL}),
rows AS (SELECT area AS place, report_date AS date, confirmed FROM a WHERE area IN ('Kestrel Bay', 'Vostrava')
         UNION ALL SELECT country, date, confirmed FROM c WHERE country IN ('United States', 'South Korea', 'Arvenia'))
SELECT date, any_value(confirmed) FILTER (place = 'Kestrel Bay') AS kestrel_bay,
       any_value(confirmed) FILTER (place = 'Vostrava') AS vostrava,
       any_value(confirmed) FILTER (place = 'United States') AS united_states,
       any_value(confirmed) FILTER (place = 'South Korea') AS south_korea, any_value(confirmed) FILTER (place = 'Arvenia') AS arvenia
FROM rows GROUP BY date"""

AREA_DAY_OVERVIEW_SQL = f"""
WITH f AS ({REGIONAL_DAILY_SQL}),
p AS (SELECT detectedstate AS area, dateannounced AS report_date, count(DISTINCT patientnumber) AS patients FROM ({LINE_LIST_CLEAN_SQL})
      WHERE patientnumber <> 'Not Available' AND detectedstate <> 'Not Available' AND dateannounced IS NOT NULL GROUP BY ALL),
t AS ({AREA_TEST_POSITIVITY_SQL}),
keys AS (SELECT area, report_date FROM f UNION SELECT area, report_date FROM p UNION SELECT area_label, test_date FROM t)
SELECT k.area, k.report_date, f.confirmed, f.new_cases, p.patients, t.total_samples AS samples, t.positives
FROM keys k LEFT JOIN f ON f.area = k.area AND f.report_date = k.report_date
LEFT JOIN p ON p.area = k.area AND p.report_date = k.report_date
LEFT JOIN t ON t.area_label = k.area AND t.test_date = k.report_date"""
