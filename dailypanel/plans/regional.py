"""The regional fact table: archived daily area snapshots to one row per area and day.

Plan: scan (filter on the file prefix pushed into Parquet) -> rename old area
names -> drop the national total row -> reduce repeated reports to one per
area and day (partial aggregation before the shuffle, so a hot area is
combined map-side; of a large archive, the rows are dealt by area and day
first, into as many tasks as they need, so a hot area is spread by its days) ->
fill holes with 0 -> previous-day values by ``lag`` over each area's days (one
shuffle of the reduced rows by area) -> daily changes and outcome rates ->
attach positions by area.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypanel.functions import geo_point, ratio, replace_substrings
from dailypanel.operators.dedup import best_report
from dailypanel.operators.enrich import enrich
from dailypanel.operators.panel import previous_day
from dailypanel.sources.tables import read_table

# Old area names, replaced as substrings before anything is keyed on the name.
AREA_RENAMES = {"Orissa": "Odisha", "Wostrava": "Vostrava"}
# Label of the national total row in daily snapshot files.
NATIONAL_LABEL = "India"
MEASURES = ("confirmed", "recovered", "deaths")
DAILY_PREFIX = "reports/"
# Snapshot rows that one task reduces and keeps in memory, on average.
ROWS_PER_TASK = 1_000_000

FACT_COLUMNS = [
    "area", "report_date", "confirmed", "recovered", "deaths", "lat", "lon",
    "confirmed_prev", "recovered_prev", "deaths_prev", "new_cases", "new_deaths", "new_recovered",
    "recovery_rate", "death_rate", "location",
]


# Declared field types of the stored regional fact table.
FACT_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("report_date", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in MEASURES],
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    *[T.StructField(f"{c}_prev", T.LongType()) for c in MEASURES],
    *[T.StructField(c, T.LongType()) for c in ("new_cases", "new_deaths", "new_recovered")],
    T.StructField("recovery_rate", T.DoubleType()),
    T.StructField("death_rate", T.DoubleType()),
    T.StructField("location", T.StructType([T.StructField("lat", T.DoubleType()),
                                            T.StructField("lon", T.DoubleType())])),
])


def snapshot_rows(reports: DataFrame, prefix: str) -> DataFrame:
    """Rows of one snapshot layout, chosen by the archive path prefix."""
    return reports.filter(F.col("source_file").startswith(prefix))


def daily_panel(rows: DataFrame, renames: Mapping[str, str] = AREA_RENAMES,
                total_label: str | None = NATIONAL_LABEL, tasks: int | None = None) -> DataFrame:
    """Snapshot rows to one report per (area, report_date), holes filled with 0.

    With ``tasks``, the rows are dealt by area and day to so many tasks, as one area can have a large part of them all.
    The reduced rows, at most one for each day of an area, are then dealt by area, and what follows per area needs no other shuffle.
    """
    rows = rows.select(
        replace_substrings("area", renames).alias("area"), "report_date", *MEASURES)
    if total_label is not None:
        rows = rows.filter(F.col("area") != F.lit(total_label))
    if tasks is not None:
        rows = rows.repartition(tasks, "area", "report_date")
    best = best_report(rows, ["area", "report_date"], list(MEASURES)).fillna(0, subset=list(MEASURES))
    return best if tasks is None else best.repartition(tasks, "area")


def add_daily_changes(panel: DataFrame) -> DataFrame:
    """Previous-day values (exactly one calendar day earlier, else 0) and daily changes."""
    out = previous_day(panel, "area", "report_date", list(MEASURES))
    return out.withColumns({
        "new_cases": F.col("confirmed") - F.col("confirmed_prev"),
        "new_deaths": F.col("deaths") - F.col("deaths_prev"),
        "new_recovered": F.col("recovered") - F.col("recovered_prev"),
    })


def add_position(fact: DataFrame, positions: DataFrame) -> DataFrame:
    """Attach lat, lon and the nested location by exact area name."""
    out = enrich(fact, positions.select("area", "lat", "lon"), "area")
    return out.withColumn("location", geo_point("lat", "lon"))


def fact_from_snapshots(rows: DataFrame, positions: DataFrame,
                        renames: Mapping[str, str] = AREA_RENAMES,
                        total_label: str = NATIONAL_LABEL, tasks: int | None = None) -> DataFrame:
    """The regional fact table from snapshot rows (area, report_date and the three counts)."""
    panel = daily_panel(rows, renames, total_label, tasks)
    fact = add_daily_changes(panel).withColumns({
        "recovery_rate": ratio("recovered", "confirmed"),
        "death_rate": ratio("deaths", "confirmed"),
    })
    return add_position(fact, positions).select(*FACT_COLUMNS)


def regional_fact(reports: DataFrame, positions: DataFrame,
                  renames: Mapping[str, str] = AREA_RENAMES,
                  total_label: str = NATIONAL_LABEL, tasks: int | None = None) -> DataFrame:
    """The regional fact table from the raw snapshot archive (daily and backfill files)."""
    return fact_from_snapshots(snapshot_rows(reports, DAILY_PREFIX), positions, renames, total_label, tasks)


def tasks_for(reports: DataFrame) -> int | None:
    """How many tasks the rows need, if more than run at once; else None, as Spark's own shuffles then do.

    Those have a fixed number of partitions, which would grow with the archive. Counting reads no counts or names.
    """
    tasks = -(-reports.count() // ROWS_PER_TASK)
    return tasks if tasks > reports.sparkSession.sparkContext.defaultParallelism else None


def reports_between(reports: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Raw rows that the facts of the given days need: those of the days, and of the one before for its counts.

    The dates are constants, so the filter reaches the Parquet scan.
    """
    if first is not None:
        reports = reports.where(F.col("report_date") >= F.lit(first - dt.timedelta(days=1)))
    return reports if last is None else reports.where(F.col("report_date") <= F.lit(last))


def regional_daily(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The regional fact table over the stored snapshot archive in ``data_dir``, from ``first`` to ``last`` if given."""
    reports = reports_between(read_table(spark, data_dir, "area_reports"), first, last)
    fact = regional_fact(reports, read_table(spark, data_dir, "area_positions"), tasks=tasks_for(reports))
    return fact if first is None else fact.where(F.col("report_date") >= F.lit(first))


def best_value_sql(source: str, measure: str, rank: tuple[str, ...], keys: str) -> str:
    """DuckDB statement: per key, the measure of the best-ranked row among those where it is present."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rank)
    return (f"SELECT {keys}, {measure} FROM (SELECT {keys}, {measure}, row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY {order}) AS rn FROM {source} WHERE {measure} IS NOT NULL) "
            f"WHERE rn = 1")


def over_fact(select_sql: str) -> str:
    """A statement over the regional fact table, which it sees as ``fact``.

    The statement may start with its own WITH list, which is appended to ours.
    """
    body = select_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH fact AS MATERIALIZED ({REGIONAL_DAILY_SQL}), {body[5:]}"
    return f"WITH fact AS MATERIALIZED ({REGIONAL_DAILY_SQL}) {body}"


# DuckDB reference for the regional fact table: each measure picked by a
# ranked window per key, previous day by a self-join on date - 1.
REGIONAL_DAILY_SQL = f"""
WITH src AS (
  SELECT replace(replace(area, 'Orissa', 'Odisha'), 'Wostrava', 'Vostrava') AS area,
         report_date, confirmed, recovered, deaths
  FROM area_reports WHERE starts_with(source_file, 'reports/')
), kept AS (SELECT * FROM src WHERE area <> 'India'),
keys AS (SELECT DISTINCT area, report_date FROM kept),
pc AS ({best_value_sql('kept', 'confirmed', MEASURES, 'area, report_date')}),
pr AS ({best_value_sql('kept', 'recovered', MEASURES, 'area, report_date')}),
pd AS ({best_value_sql('kept', 'deaths', MEASURES, 'area, report_date')}),
best AS (
  SELECT k.area, k.report_date, coalesce(pc.confirmed, 0) AS confirmed,
         coalesce(pr.recovered, 0) AS recovered, coalesce(pd.deaths, 0) AS deaths
  FROM keys k LEFT JOIN pc USING (area, report_date) LEFT JOIN pr USING (area, report_date)
  LEFT JOIN pd USING (area, report_date)
)
SELECT b.area, b.report_date, b.confirmed, b.recovered, b.deaths, p.lat, p.lon,
       coalesce(y.confirmed, 0) AS confirmed_prev, coalesce(y.recovered, 0) AS recovered_prev,
       coalesce(y.deaths, 0) AS deaths_prev,
       b.confirmed - coalesce(y.confirmed, 0) AS new_cases,
       b.deaths - coalesce(y.deaths, 0) AS new_deaths,
       b.recovered - coalesce(y.recovered, 0) AS new_recovered,
       CASE WHEN b.confirmed = 0 THEN NULL ELSE b.recovered::DOUBLE / b.confirmed END AS recovery_rate,
       CASE WHEN b.confirmed = 0 THEN NULL ELSE b.deaths::DOUBLE / b.confirmed END AS death_rate,
       CASE WHEN p.lat IS NULL THEN NULL ELSE struct_pack(lat := p.lat, lon := p.lon) END AS location
FROM best b
LEFT JOIN best y ON y.area = b.area AND y.report_date = b.report_date - 1
LEFT JOIN area_positions p ON p.area = b.area
"""
