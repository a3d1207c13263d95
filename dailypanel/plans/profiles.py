"""Area profiles (tourism, census, land area, density, health facilities), donor filling,
restriction phases and the per-area, per-day feature table for correlation analysis.

Dimension tables have one row per area. They are joined by cleaned labels with
plain equi-joins; Spark decides from their measured size whether to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.functions import first_number, parse_date
from dailypanel.operators import panel
from dailypanel.operators.aggregates import drop_last_rows
from dailypanel.operators.enrich import attach_single_row, enrich
from dailypanel.plans.regional import REGIONAL_DAILY_SQL, over_fact, regional_daily
from dailypanel.sources.tables import read_table

FACILITY_COLUMNS = ["primary_centers", "public_facilities", "public_beds"]
# The area whose facility figures fill the holes of the others.
DONOR_AREA = "Kestrel Bay"
# National phase cut-offs: open before the first, national restrictions after the second.
OPEN_BEFORE, NATIONAL_AFTER = dt.date(2020, 3, 6), dt.date(2020, 3, 23)
CALENDAR_DATE_FORMAT = "dd/MM/yy"
PROFILE_COLUMNS = ["row_index", "area", "domestic_visits", "foreign_visits", "population", "rural_population",
                   "urban_population", "gender_ratio", "land_km2", "density", *FACILITY_COLUMNS]


def clean_label(c: str) -> Column:
    """'&' written as 'and', spaces trimmed at both ends; case and inner spaces kept."""
    return F.trim(F.replace(F.col(c), F.lit("&"), F.lit("and")))


def plain_number(c: str) -> Column:
    """Text that is a plain decimal number once surrounding white space is removed, else null."""
    t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def facility_rows(facilities: DataFrame) -> DataFrame:
    """Facility figures per cleaned label, without the sheet's last two lines (a total and a note)."""
    kept = drop_last_rows(facilities, "line_no", 2)
    return kept.select(clean_label("area_label").alias("__label"),
                       *[plain_number(c).alias(c) for c in FACILITY_COLUMNS])


def area_profile(tourism: DataFrame, census: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per tourism row with census figures, land area, density and facilities attached."""
    t = tourism.select("row_index", clean_label("area_label").alias("area"), "domestic_visits", "foreign_visits")
    c = census.select(clean_label("area_label").alias("__label"), "population", "rural_population",
                      "urban_population", "gender_ratio", first_number("land_area").alias("land_km2"))
    out = enrich(t, c, "area", "__label")
    out = enrich(out, facility_rows(facilities), "area", "__label")
    density = F.when(F.col("land_km2") != 0,
                     F.bround(F.try_divide(F.col("population").cast("double"), F.col("land_km2")), 1))
    return out.withColumn("density", density).select(*PROFILE_COLUMNS)


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_profile(read_table(spark, data_dir, "area_tourism"), read_table(spark, data_dir, "area_census"),
                        read_table(spark, data_dir, "area_facilities"))


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per tourism area: census figures, land area, density and facilities."""
    return _profile(spark, data_dir)


def fill_from(profile: DataFrame, donor_area: str, columns: list[str]) -> DataFrame:
    """Fill each column's nulls, in every row, from the donor area's row (one row, broadcast)."""
    donor = (profile.filter(F.col("area") == F.lit(donor_area)).orderBy("row_index").limit(1)
             .select(*[F.col(c).alias(f"__donor_{c}") for c in columns]))
    out = attach_single_row(profile, donor)
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__donor_{c}")) for c in columns}).drop(
        *[f"__donor_{c}" for c in columns])


def fill_from_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility figures of every profile with holes filled from the donor area's row."""
    out = fill_from(_profile(spark, data_dir), DONOR_AREA, FACILITY_COLUMNS)
    return out.select("row_index", "area", *FACILITY_COLUMNS)


def calendar_events(calendar: DataFrame) -> DataFrame:
    """One restriction label per exact (area_label, date): the smallest trimmed label of that day."""
    events = calendar.select("area_label", parse_date("event_date", CALENDAR_DATE_FORMAT).alias("event_date"),
                             F.trim("restriction").alias("restriction")).filter(F.col("event_date").isNotNull())
    return events.groupBy("area_label", "event_date").agg(F.min("restriction").alias("restriction"))


def label_phases(fact: DataFrame, calendar: DataFrame, open_before: dt.date = OPEN_BEFORE,
                 national_after: dt.date = NATIONAL_AFTER) -> DataFrame:
    """Phase of each area-day: 'Open', 'National', or that day's local restriction, else 'Local'.

    Events match on their exact date only; they do not carry forward. An area's few events are joined as one map, by
    area alone: a panel dealt by area then needs no other shuffle.
    """
    events = calendar_events(calendar).groupBy("area_label").agg(
        F.map_from_entries(F.collect_list(F.struct("event_date", "restriction"))).alias("events"))
    out = fact.join(events, fact["area"] == events["area_label"], "left")
    out = out.withColumn("restriction", F.try_element_at("events", F.col("report_date"))).drop("area_label", "events")
    phase = (F.when(F.col("report_date") < F.lit(open_before), F.lit("Open"))
             .when(F.col("report_date") > F.lit(national_after), F.lit("National"))
             .otherwise(F.coalesce(F.col("restriction"), F.lit("Local"))))
    return out.withColumn("phase", phase).drop("restriction")


def phase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restriction phase of each area-day."""
    out = label_phases(regional_daily(spark, data_dir), read_table(spark, data_dir, "restriction_calendar"))
    return out.select("area", "report_date", "phase")


def comparable_growth(labelled: DataFrame) -> DataFrame:
    """Area-days with ``case_growth``: confirmed over the area's previous report; null without one above 0."""
    previous = F.lag("confirmed").over(Window.partitionBy("area").orderBy("report_date"))
    return labelled.withColumn("case_growth", F.when(previous > 0, F.col("confirmed").cast("double") / previous))


def phase_growth(labelled: DataFrame) -> DataFrame:
    """Per area and phase: its days, its first and last one, new cases and mean growth."""
    return comparable_growth(labelled).groupBy("area", "phase").agg(
        F.count("*").alias("days"), F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.sum("new_cases").alias("new_cases"), F.avg("case_growth").alias("mean_growth"))


def labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional fact table with each row's restriction phase."""
    return label_phases(regional_daily(spark, data_dir), read_table(spark, data_dir, "restriction_calendar"))


def lockdown_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast cases grew in each area while it was open, under local restrictions and under national ones."""
    return phase_growth(labelled_days(spark, data_dir))


def one_hot(df: DataFrame, column: str, prefix: str, values: list[str]) -> DataFrame:
    """A 0/1 column ``prefix_value`` for each listed category value, none dropped."""
    return df.withColumns({f"{prefix}_{v}": F.when(F.col(column) == F.lit(v), 1).otherwise(0) for v in values})


def phase_values(calendar: DataFrame) -> list[str]:
    """Every phase a row can get: the national labels, the default, and the calendar's restriction labels.

    Read from the calendar (a small dimension), so building the indicator
    columns needs no pass over the panel.
    """
    labels = {r[0] for r in calendar_events(calendar).select("restriction").distinct().collect()} - {None}
    return sorted(labels | {"Open", "National", "Local"})


def build_features(fact: DataFrame, calendar: DataFrame, profile: DataFrame) -> DataFrame:
    """Panel rows with phase, donor-filled profile, growth measures and phase indicators."""
    out = label_phases(fact, calendar)
    filled = fill_from(profile, DONOR_AREA, FACILITY_COLUMNS)
    rest = [c for c in filled.columns if c not in ("area", "row_index")]
    first = F.min_by(F.struct(*rest), F.col("row_index")).alias("__p")
    filled = filled.groupBy("area").agg(first).select("area", "__p.*")
    out = enrich(out, filled, "area")
    out = panel.days_since_first(out, "area", "report_date", name="day_of_case")
    out = panel.growth_ratio(out, "area", "report_date", "confirmed", "rate_change_case")
    out = panel.growth_ratio(out, "area", "report_date", "deaths", "rate_change_fatal")
    out = panel.absolute_change(out, "area", "report_date", "confirmed", "daily_case")
    keep = ["area", "report_date", "confirmed", "deaths", "phase", "domestic_visits", "foreign_visits",
            "population", "rural_population", "urban_population", "gender_ratio", "land_km2", "density",
            *FACILITY_COLUMNS, "day_of_case", "rate_change_case", "rate_change_fatal", "daily_case"]
    return one_hot(out.select(*keep), "phase", "phase", phase_values(calendar))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area, per-day feature table feeding the correlation analysis."""
    return build_features(regional_daily(spark, data_dir), read_table(spark, data_dir, "restriction_calendar"),
                          _profile(spark, data_dir))


_CLEAN = "trim(replace(area_label, '&', 'and'))"


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST({t} AS DOUBLE) END"


ENTITY_PROFILE_SQL = f"""
WITH t AS (SELECT row_index, {_CLEAN} AS area, domestic_visits, foreign_visits FROM area_tourism),
c AS (SELECT {_CLEAN} AS label, population, rural_population, urban_population, gender_ratio,
             TRY_CAST(NULLIF(regexp_extract(replace(land_area, ',', ''), '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE)
             AS land_km2 FROM area_census),
f AS (SELECT {_CLEAN} AS label, {_num('primary_centers')} AS primary_centers,
             {_num('public_facilities')} AS public_facilities, {_num('public_beds')} AS public_beds
      FROM area_facilities WHERE line_no < (SELECT min(line_no) FROM
            (SELECT line_no FROM area_facilities ORDER BY line_no DESC LIMIT 2)))
SELECT t.row_index, t.area, t.domestic_visits, t.foreign_visits, c.population, c.rural_population,
       c.urban_population, c.gender_ratio, c.land_km2,
       CASE WHEN c.land_km2 = 0 THEN NULL ELSE round_even(c.population / c.land_km2, 1) END AS density,
       f.primary_centers, f.public_facilities, f.public_beds
FROM t LEFT JOIN c ON c.label = t.area LEFT JOIN f ON f.label = t.area"""

FILL_FROM_DONOR_SQL = f"""
WITH p AS ({ENTITY_PROFILE_SQL}),
d AS (SELECT * FROM p WHERE area = '{DONOR_AREA}' ORDER BY row_index LIMIT 1)
SELECT p.row_index, p.area, coalesce(p.primary_centers, (SELECT primary_centers FROM d)) AS primary_centers,
       coalesce(p.public_facilities, (SELECT public_facilities FROM d)) AS public_facilities,
       coalesce(p.public_beds, (SELECT public_beds FROM d)) AS public_beds
FROM p"""

PHASE_LABELS_SQL = over_fact(f"""
SELECT f.area, f.report_date,
       CASE WHEN f.report_date < DATE '{OPEN_BEFORE.isoformat()}' THEN 'Open'
            WHEN f.report_date > DATE '{NATIONAL_AFTER.isoformat()}' THEN 'National'
            ELSE coalesce(e.restriction, 'Local') END AS phase
FROM fact f LEFT JOIN (
  SELECT area_label, try_strptime(event_date, '%d/%m/%y')::DATE AS d, min(trim(restriction)) AS restriction
  FROM restriction_calendar WHERE try_strptime(event_date, '%d/%m/%y') IS NOT NULL GROUP BY 1, 2
) e ON e.area_label = f.area AND e.d = f.report_date""")


LOCKDOWN_IMPACT_SQL = f"""
WITH p AS ({PHASE_LABELS_SQL}), f AS ({REGIONAL_DAILY_SQL}),
g AS (SELECT area, report_date, new_cases, confirmed, lag(confirmed) OVER (PARTITION BY area ORDER BY report_date) AS previous FROM f)
SELECT area, phase, count(*) AS days, min(report_date) AS first_date, max(report_date) AS last_date, sum(new_cases)::BIGINT AS new_cases,
       avg(CASE WHEN previous > 0 THEN confirmed / previous END) AS mean_growth
FROM g JOIN p USING (area, report_date) GROUP BY area, phase"""


# The feature table without its phase indicators, whose columns are named by the calendar.
FEATURES_SQL = f"""
WITH fact AS MATERIALIZED ({REGIONAL_DAILY_SQL}), phases AS ({PHASE_LABELS_SQL}), filled AS ({FILL_FROM_DONOR_SQL}),
profile AS (SELECT p.* REPLACE (d.primary_centers AS primary_centers, d.public_facilities AS public_facilities, d.public_beds AS public_beds)
            FROM ({ENTITY_PROFILE_SQL}) p JOIN filled d ON d.row_index = p.row_index
            QUALIFY row_number() OVER (PARTITION BY p.area ORDER BY p.row_index) = 1),
growth AS (SELECT area, report_date, confirmed, deaths, report_date - min(report_date) OVER (PARTITION BY area) AS day_of_case,
                  lag(confirmed) OVER days AS c, lag(deaths) OVER days AS d FROM fact WINDOW days AS (PARTITION BY area ORDER BY report_date))
SELECT g.area, g.report_date, g.confirmed, g.deaths, s.phase, p.domestic_visits, p.foreign_visits, p.population, p.rural_population,
       p.urban_population, p.gender_ratio, p.land_km2, p.density, p.primary_centers, p.public_facilities, p.public_beds, g.day_of_case,
       CASE WHEN c <> 0 THEN g.confirmed / c ELSE 0.0 END AS rate_change_case,
       CASE WHEN d <> 0 THEN g.deaths / d ELSE 0.0 END AS rate_change_fatal, abs(g.confirmed - coalesce(c, 0)) AS daily_case
FROM growth g JOIN phases s ON s.area = g.area AND s.report_date = g.report_date LEFT JOIN profile p ON p.area = g.area"""
