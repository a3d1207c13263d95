"""Patient line lists: the JSON feed and the crowd-sourced sheet, each cleaned by its own rules,
and the dashboard tables built on the cleaned records.

Every record is cleaned on its own (no shuffle), so the cleaners are a single
narrow stage that scales with the number of payloads or sheet files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.functions import age_years, blank_to_null, parse_date, recode
from dailypanel.operators.aggregates import column_profile as profile_columns
from dailypanel.operators.aggregates import value_counts as count_values
from dailypanel.operators.columns import columns_of_type
from dailypanel.sources.payloads import CASE_RECORD_FIELDS, case_records
from dailypanel.sources.tables import read_table

FEED_DATE_FORMAT = "dd/MM/yyyy"
# Gender codes written out in full.
GENDER_NAMES = {"M": "Male", "F": "Female"}
# Default texts of the feed rules (the notes default is spelt as the published tables spell it).
NOT_AVAILABLE, NOTES_DEFAULT, NATIONALITY_DEFAULT, SHORT_DEFAULT = "Not Available", "no notest", "India", "NotAvl"
# Sheet columns that carry sources rather than patient facts.
SHEET_DROPPED = ["estimated_onset_date", "source_1", "source_2", "source_3", "backup_notes"]
SHEET_COLUMNS = ["id", "government_id", "diagnosed_date", "age", "gender", "detected_city", "detected_district",
                 "detected_state", "current_status", "notes", "contracted", "nationality", "status_change_date"]

# Conditions of the patient drill-down.
DRILL_DATES = (dt.date(2020, 4, 1), dt.date(2020, 6, 30))
DRILL_CHOSEN, DRILL_TEXT = {"currentstatus": ["Hospitalized", "Recovered"], "gender": ["Female"]}, "kestrel"


def filled_count(columns: Sequence[str]) -> Column:
    """How many of the columns are not null in a row."""
    return sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in columns), F.lit(0))


def keep_dense(df: DataFrame, columns: Sequence[str], more_than: int) -> DataFrame:
    """Rows with more than ``more_than`` non-null values among ``columns``."""
    return df.filter(filled_count(columns) > more_than)


def gender_names(c: str, default: str) -> Column:
    return F.coalesce(recode(c, GENDER_NAMES), F.lit(default))


def clean_feed_records(records: DataFrame) -> DataFrame:
    """The feed's rules, in order: blanks to null, density filter, fills and recodes, then parsing."""
    out = records.select(*[blank_to_null(c).alias(c) for c in CASE_RECORD_FIELDS])
    out = keep_dense(out, CASE_RECORD_FIELDS, 5)
    out = out.withColumns({
        "nationality": F.coalesce("nationality", F.lit(NATIONALITY_DEFAULT)),
        "notes": F.coalesce("notes", F.lit(NOTES_DEFAULT)),
        "gender": gender_names("gender", NOT_AVAILABLE),
        "statuschangedate": F.coalesce("statuschangedate", "dateannounced"),
        "agebracket": age_years("agebracket"),
    })
    out = out.withColumns({
        "dateannounced": parse_date("dateannounced", FEED_DATE_FORMAT),
        "statuschangedate": parse_date("statuschangedate", FEED_DATE_FORMAT),
    })
    return out.fillna(NOT_AVAILABLE, subset=columns_of_type(out, "string")).select(*CASE_RECORD_FIELDS)


def line_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patient records from every stored feed payload."""
    return clean_feed_records(case_records(read_table(spark, data_dir, "case_payloads")))


def narrowed(records: DataFrame, dates: tuple[dt.date, dt.date] | None = None, chosen: Mapping[str, Sequence[str]] | None = None,
             text: str = "") -> DataFrame:
    """Records that meet every given condition, unchanged.

    ``dates`` is an inclusive range of ``dateannounced``, which a null date is never in. ``chosen`` maps fields to the values wanted,
    of which any will do. ``text`` must be in any text column, case ignored.
    """
    if dates:
        records = records.where(F.col("dateannounced").between(*map(F.lit, dates)))
    for name, values in (chosen or {}).items():
        records = records.where(F.col(name).isin(list(values)))
    if text:
        records = records.where(reduce(Column.__or__, [F.lower(c).contains(text.lower()) for c in columns_of_type(records, "string")]))
    return records


def patient_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women announced from April to June 2020 as hospitalized or recovered, in records that mention 'kestrel'."""
    return narrowed(line_list_clean(spark, data_dir), DRILL_DATES, DRILL_CHOSEN, DRILL_TEXT)


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """The sheet's first rule set: sources dropped, dense rows kept, defaults filled, dates parsed."""
    out = keep_dense(sheet.drop(*SHEET_DROPPED), SHEET_COLUMNS, 5)
    out = out.withColumns({
        "nationality": F.coalesce("nationality", F.lit(NATIONALITY_DEFAULT)),
        "notes": F.coalesce("notes", F.lit(NOTES_DEFAULT)),
        "gender": gender_names("gender", NOT_AVAILABLE),
        "age": F.coalesce("age", F.lit("-1")),
        "status_change_date": F.coalesce("status_change_date", "diagnosed_date"),
        **{c: F.coalesce(c, F.lit(NOT_AVAILABLE))
           for c in ["government_id", "detected_city", "detected_district", "contracted"]},
    })
    out = out.withColumns({
        "diagnosed_date": parse_date("diagnosed_date", FEED_DATE_FORMAT),
        "status_change_date": parse_date("status_change_date", FEED_DATE_FORMAT),
    })
    return out.select(*SHEET_COLUMNS)


def line_list_csv_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crowd-sourced sheet cleaned by its first rule set."""
    return clean_sheet(read_table(spark, data_dir, "case_sheet"))


def clean_sheet_alt(sheet: DataFrame) -> DataFrame:
    """The sheet's second rule set: looser density, short defaults, nationality recode, integer ages."""
    out = keep_dense(sheet.drop(*SHEET_DROPPED), SHEET_COLUMNS, 4)
    out = out.withColumns({
        "nationality": F.coalesce(recode("nationality", {"Indian": "India"}), F.lit(NATIONALITY_DEFAULT)),
        "notes": F.coalesce("notes", F.lit(SHORT_DEFAULT)),
        "gender": F.coalesce("gender", F.lit(SHORT_DEFAULT)),
        "age": age_years("age"),
        "status_change_date": F.coalesce("status_change_date", "diagnosed_date"),
        **{c: F.coalesce(c, F.lit(SHORT_DEFAULT)) for c in ["government_id", "detected_city", "detected_district"]},
    })
    out = out.withColumns({
        "diagnosed_date": parse_date("diagnosed_date", FEED_DATE_FORMAT),
        "status_change_date": parse_date("status_change_date", FEED_DATE_FORMAT),
    })
    return out.select(*SHEET_COLUMNS)


def line_list_alt_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crowd-sourced sheet cleaned by its second rule set."""
    return clean_sheet_alt(read_table(spark, data_dir, "case_sheet"))


def age_band(c: str) -> Column:
    """Ten-year band of an age: '0-9' ... '80-89', '90+', and 'unknown' for -1."""
    age = F.col(c)
    low = (F.floor(age / 10) * 10).cast("int")
    return (F.when(age == -1, F.lit("unknown")).when(age >= 90, F.lit("90+"))
            .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))))


def patients_by_band(records: DataFrame) -> DataFrame:
    return records.groupBy(age_band("agebracket").alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("patients"))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients by ten-year age band and gender."""
    return patients_by_band(line_list_clean(spark, data_dir))


def patients_by_category(records: DataFrame) -> DataFrame:
    """Counts per (state, category) and per (state, district, category) in one grouping-sets pass."""
    grouped = records.groupingSets(
        [["detectedstate", "typeoftransmission"], ["detectedstate", "detecteddistrict", "typeoftransmission"]],
        "detectedstate", "detecteddistrict", "typeoftransmission",
    ).agg(F.count(F.lit(1)).alias("patients"), F.grouping("detecteddistrict").alias("__g"))
    return grouped.select(
        F.when(F.col("__g") == 1, F.lit("state")).otherwise(F.lit("district")).alias("level"),
        F.col("detectedstate").alias("state"), F.col("detecteddistrict").alias("district"),
        F.col("typeoftransmission").alias("category"), "patients")


def category_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients by transmission category at state and at district level."""
    return patients_by_category(line_list_clean(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each patient status in the sheet, most frequent first."""
    return count_values(read_table(spark, data_dir, "case_sheet"), "current_status", "value", "patients")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every sheet column, with the row count."""
    return profile_columns(read_table(spark, data_dir, "case_sheet"))


_FEED_JSON_TYPE = "{\"raw_data\": [{" + ", ".join(f'"{f}": "VARCHAR"' for f in CASE_RECORD_FIELDS) + "}]}"
_BLANKED = ", ".join(f"CASE WHEN regexp_matches({f}, '^\\s*$') THEN NULL ELSE {f} END AS {f}"
                     for f in CASE_RECORD_FIELDS)
_FILLED = " + ".join(f"({f} IS NOT NULL)::INT" for f in CASE_RECORD_FIELDS)
_FEED_OUT = []
for _f in CASE_RECORD_FIELDS:
    if _f == "nationality":
        _FEED_OUT.append("coalesce(nationality, 'India') AS nationality")
    elif _f == "notes":
        _FEED_OUT.append("coalesce(notes, 'no notest') AS notes")
    elif _f == "gender":
        _FEED_OUT.append("CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' "
                         "ELSE coalesce(gender, 'Not Available') END AS gender")
    elif _f == "agebracket":
        _FEED_OUT.append(
            "coalesce(CASE WHEN regexp_matches(agebracket, '^[0-9]+$') THEN TRY_CAST(agebracket AS INTEGER) "
            "WHEN regexp_matches(agebracket, '^[0-9]+-[0-9]+$') THEN ceil((TRY_CAST(split_part(agebracket, '-', 1) "
            "AS INTEGER) + TRY_CAST(split_part(agebracket, '-', 2) AS INTEGER)) / 2)::INTEGER END, -1) AS agebracket")
    elif _f == "dateannounced":
        _FEED_OUT.append("try_strptime(dateannounced, '%d/%m/%Y')::DATE AS dateannounced")
    elif _f == "statuschangedate":
        _FEED_OUT.append("try_strptime(coalesce(statuschangedate, dateannounced), '%d/%m/%Y')::DATE "
                         "AS statuschangedate")
    else:
        _FEED_OUT.append(f"coalesce({_f}, 'Not Available') AS {_f}")

LINE_LIST_CLEAN_SQL = f"""
WITH rec AS (SELECT unnest(from_json(body, '{_FEED_JSON_TYPE}').raw_data, recursive := true) FROM case_payloads),
blank AS (SELECT {_BLANKED} FROM rec)
SELECT {', '.join(_FEED_OUT)} FROM blank WHERE {_FILLED} > 5"""

_SHEET_FILLED = " + ".join(f"({c} IS NOT NULL)::INT" for c in SHEET_COLUMNS)

LINE_LIST_CSV_CLEAN_SQL = f"""
SELECT id, coalesce(government_id, 'Not Available') AS government_id,
       try_strptime(diagnosed_date, '%d/%m/%Y')::DATE AS diagnosed_date, coalesce(age, '-1') AS age,
       CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female'
            ELSE coalesce(gender, 'Not Available') END AS gender,
       coalesce(detected_city, 'Not Available') AS detected_city,
       coalesce(detected_district, 'Not Available') AS detected_district, detected_state, current_status,
       coalesce(notes, 'no notest') AS notes, coalesce(contracted, 'Not Available') AS contracted,
       coalesce(nationality, 'India') AS nationality,
       try_strptime(coalesce(status_change_date, diagnosed_date), '%d/%m/%Y')::DATE AS status_change_date
FROM case_sheet WHERE {_SHEET_FILLED} > 5"""

LINE_LIST_ALT_CLEAN_SQL = f"""
SELECT id, coalesce(government_id, 'NotAvl') AS government_id,
       try_strptime(diagnosed_date, '%d/%m/%Y')::DATE AS diagnosed_date,
       coalesce(CASE WHEN regexp_matches(age, '^[0-9]+$') THEN TRY_CAST(age AS INTEGER)
                     WHEN regexp_matches(age, '^[0-9]+-[0-9]+$') THEN ceil((TRY_CAST(split_part(age, '-', 1) AS INTEGER)
                          + TRY_CAST(split_part(age, '-', 2) AS INTEGER)) / 2)::INTEGER END, -1) AS age,
       coalesce(gender, 'NotAvl') AS gender, coalesce(detected_city, 'NotAvl') AS detected_city,
       coalesce(detected_district, 'NotAvl') AS detected_district, detected_state, current_status,
       coalesce(notes, 'NotAvl') AS notes, contracted,
       CASE WHEN nationality = 'Indian' THEN 'India' ELSE coalesce(nationality, 'India') END AS nationality,
       try_strptime(coalesce(status_change_date, diagnosed_date), '%d/%m/%Y')::DATE AS status_change_date
FROM case_sheet WHERE {_SHEET_FILLED} > 4"""

DEMOGRAPHIC_BREAKDOWN_SQL = f"""
SELECT CASE WHEN agebracket = -1 THEN 'unknown' WHEN agebracket >= 90 THEN '90+'
            ELSE (agebracket // 10 * 10)::VARCHAR || '-' || (agebracket // 10 * 10 + 9)::VARCHAR END AS age_band,
       gender, count(*) AS patients
FROM ({LINE_LIST_CLEAN_SQL}) GROUP BY ALL"""

CATEGORY_BY_AREA_SQL = f"""
WITH c AS ({LINE_LIST_CLEAN_SQL})
SELECT 'state' AS level, detectedstate AS state, NULL::VARCHAR AS district, typeoftransmission AS category,
       count(*) AS patients FROM c GROUP BY detectedstate, typeoftransmission
UNION ALL
SELECT 'district', detectedstate, detecteddistrict, typeoftransmission, count(*)
FROM c GROUP BY detectedstate, detecteddistrict, typeoftransmission"""

VALUE_COUNTS_SQL = """
SELECT current_status AS value, count(*) AS patients FROM case_sheet WHERE current_status IS NOT NULL
GROUP BY current_status ORDER BY patients DESC, value"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'bigint' if c == 'id' else 'string'}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM case_sheet"
    for c in ["id", "government_id", "diagnosed_date", "age", "gender", "detected_city", "detected_district",
              "detected_state", "current_status", "notes", "contracted", "nationality", "status_change_date",
              "estimated_onset_date", "source_1", "source_2", "source_3", "backup_notes"])


PATIENT_DRILL_SQL = f"""
SELECT * FROM ({LINE_LIST_CLEAN_SQL})
WHERE dateannounced BETWEEN DATE '2020-04-01' AND DATE '2020-06-30' AND currentstatus IN ('Hospitalized', 'Recovered')
  AND gender = 'Female' AND contains(lower(concat_ws(chr(10), patientnumber, statepatientnumber, estimatedonsetdate, gender, detectedcity,
      detecteddistrict, detectedstate, currentstatus, notes, contractedfromwhichpatientsuspected, nationality, typeoftransmission,
      source1, backupnotes)), 'kestrel')"""
