"""Explicit schemas for the stored input tables, and a reader that applies them.

Every table is read by its declared schema rather than by inference, so a
changed file fails loudly instead of shifting columns, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AREA_REPORTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("serial", T.IntegerType()),
    T.StructField("area", T.StringType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("confirmed_domestic", T.LongType()),
    T.StructField("confirmed_foreign", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

AREA_POSITIONS = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

AREA_CENSUS = T.StructType([
    T.StructField("area_label", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("rural_population", T.LongType()),
    T.StructField("urban_population", T.LongType()),
    T.StructField("gender_ratio", T.IntegerType()),
    T.StructField("land_area", T.StringType()),
])

AREA_TOURISM = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("area_label", T.StringType()),
    T.StructField("domestic_visits", T.DoubleType()),
    T.StructField("foreign_visits", T.DoubleType()),
])

AREA_FACILITIES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("area_label", T.StringType()),
    T.StructField("primary_centers", T.StringType()),
    T.StructField("public_facilities", T.StringType()),
    T.StructField("public_beds", T.StringType()),
])

RESTRICTION_CALENDAR = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("area_label", T.StringType()),
    T.StructField("restriction", T.StringType()),
])

NATIONAL_TESTS = T.StructType([
    T.StructField("test_date", T.StringType()),
    T.StructField("samples", T.LongType()),
    T.StructField("positives", T.LongType()),
    T.StructField("positive_pct", T.DoubleType()),
])

AREA_TESTS = T.StructType([
    T.StructField("area_label", T.StringType()),
    T.StructField("test_date", T.StringType()),
    T.StructField("total_samples", T.LongType()),
    T.StructField("negatives", T.LongType()),
    T.StructField("positives", T.LongType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

CASE_SHEET_TEXT_COLUMNS = [
    "government_id", "diagnosed_date", "age", "gender", "detected_city", "detected_district",
    "detected_state", "current_status", "notes", "contracted", "nationality", "status_change_date",
    "estimated_onset_date", "source_1", "source_2", "source_3", "backup_notes",
]

CASE_SHEET = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in CASE_SHEET_TEXT_COLUMNS]
)

BULLETIN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "area_reports": AREA_REPORTS,
    "area_positions": AREA_POSITIONS,
    "area_census": AREA_CENSUS,
    "area_tourism": AREA_TOURISM,
    "area_facilities": AREA_FACILITIES,
    "restriction_calendar": RESTRICTION_CALENDAR,
    "national_tests": NATIONAL_TESTS,
    "area_tests": AREA_TESTS,
    "country_payloads": PAYLOADS,
    "case_payloads": PAYLOADS,
    "case_sheet": CASE_SHEET,
    "bulletin_pages": BULLETIN_PAGES,
    "archive_files": ARCHIVE_FILES,
    "portal_pages": BULLETIN_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` by its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
