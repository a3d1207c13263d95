"""Load jobs: each computes a table and writes it the way its consumers read it.

* full refresh: the target is replaced as a whole on every run;
* dated snapshots: one partition per report date, a rerun replaces only the
  dates it produces;
* JSON documents: one document per row, nested structs as nested objects.

Every job returns the number of rows it wrote, counted on the write itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.plans import feeds, line_list, regional, testing
from dailypanel.session import new_work_dir
from dailypanel.sinks.tables import export_documents, replace_partitions, replace_table
from dailypanel.sources.tables import read_table


def run_regional_daily(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Replace the regional fact table and its JSON document export."""
    fact = regional.regional_daily(spark, data_dir)
    written = replace_table(fact, f"{out_root}/regional_fact", schema=regional.FACT_SCHEMA)
    stored = spark.read.parquet(f"{out_root}/regional_fact")
    documents = export_documents(stored, f"{out_root}/regional_documents")
    return {"regional_fact": written, "regional_documents": documents}


def run_archive(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Parse the stored snapshot files once, set unusable records aside, and replace the regional fact table."""
    files, positions = (read_table(spark, data_dir, name) for name in ("archive_files", "area_positions"))
    parsed = replace_table(feeds.archive_records(files), f"{out_root}/archive_records")
    records = spark.read.parquet(f"{out_root}/archive_records")
    aside = replace_table(records.where("not usable").select("path", "record_no", "fields"), f"{out_root}/archive_set_aside")
    fact = replace_table(feeds.archive_fact(records, positions), f"{out_root}/regional_fact", schema=regional.FACT_SCHEMA)
    return {"archive_records": parsed, "archive_set_aside": aside, "regional_fact": fact}


def run_legacy_regional_daily(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Replace the legacy fact table built from split-count snapshots."""
    return {"legacy_fact": replace_table(feeds.legacy_regional_daily(spark, data_dir), f"{out_root}/legacy_fact")}


def run_global_daily(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Replace the country-by-day table."""
    return {"global_daily": replace_table(feeds.global_daily(spark, data_dir), f"{out_root}/global_daily")}


def run_line_list(spark: SparkSession, data_dir: str, out_root: str, run_date: dt.date | None = None
                  ) -> dict[str, int]:
    """Archive the cleaned patient records as the run date's snapshot, then replace the patient table."""
    run_date = run_date or dt.date.today()
    records = line_list.line_list_clean(spark, data_dir)
    snapshot = replace_partitions(records.withColumn("run_date", F.lit(run_date)),
                                  f"{out_root}/patient_snapshots", ["run_date"])
    archived = spark.read.schema(records.schema.add("run_date", "date")).parquet(f"{out_root}/patient_snapshots")
    table = replace_table(archived.where(F.col("run_date") == F.lit(run_date)).drop("run_date"), f"{out_root}/patients")
    return {"patient_snapshots": snapshot, "patients": table}


def run_test_counts(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Replace the national and per-area test tables."""
    return {
        "national_tests": replace_table(testing.test_counts_load(spark, data_dir), f"{out_root}/national_tests"),
        "area_tests": replace_table(testing.area_tests_load(spark, data_dir), f"{out_root}/area_tests"),
    }


def run_page_snapshots(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Write one snapshot per report date from the stored pages (a rerun replaces only its dates),
    then replace the page-built regional fact table from the stored snapshots."""
    snaps = feeds.report_from_page(spark, data_dir)
    written = replace_partitions(snaps, f"{out_root}/page_snapshots", ["report_date"])
    stored = spark.read.parquet(f"{out_root}/page_snapshots")
    positions = spark.read.parquet(f"{data_dir.rstrip('/')}/area_positions.parquet")
    fact = regional.fact_from_snapshots(stored.select("area", "report_date", *regional.MEASURES), positions)
    return {"page_snapshots": written, "page_fact": replace_table(fact, f"{out_root}/page_fact")}


def run_portal_snapshots(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Write one dated snapshot per portal page and day, then replace the older fact table from them."""
    snaps = feeds.portal_snapshots(read_table(spark, data_dir, "portal_pages"), feeds.PORTAL_ALIASES)
    written = replace_partitions(snaps, f"{out_root}/portal_snapshots", ["report_date"])
    stored = spark.read.parquet(f"{out_root}/portal_snapshots").select("area", "report_date", *regional.MEASURES)
    fact = feeds.split_count_fact(stored, read_table(spark, data_dir, "area_positions"))
    return {"portal_snapshots": written, "portal_fact": replace_table(fact, f"{out_root}/portal_fact")}


def run_scheduled_refresh(spark: SparkSession, data_dir: str, out_root: str, run_date: dt.date | None = None) -> dict[str, int]:
    """The whole refresh: archive the pages' snapshots, then replace the regional, country, patient and test tables.

    The regional table takes the stored snapshot rows and those from pages as one set. A second run changes nothing.
    """
    pages = replace_partitions(feeds.report_from_page(spark, data_dir), f"{out_root}/page_snapshots", ["report_date"])
    columns = ["area", "report_date", *regional.MEASURES]
    archived = spark.read.parquet(f"{out_root}/page_snapshots").select(*columns)
    rows = regional.snapshot_rows(read_table(spark, data_dir, "area_reports"), regional.DAILY_PREFIX).select(*columns)
    fact = regional.fact_from_snapshots(rows.union(archived), read_table(spark, data_dir, "area_positions"))
    return {"page_snapshots": pages, "regional": replace_table(fact, f"{out_root}/regional", schema=regional.FACT_SCHEMA),
            "country": replace_table(feeds.global_daily(spark, data_dir), f"{out_root}/country"),
            **run_line_list(spark, data_dir, out_root, run_date),
            "national_tests": replace_table(testing.test_counts_load(spark, data_dir), f"{out_root}/national_tests")}


#: Tables of the scheduled refresh: name, folder, date column, and whether new cases are summed.
REFRESHED = [("regional", "regional", "report_date", True), ("country", "country", "date", True),
             ("patient", "patients", "dateannounced", False), ("national_tests", "national_tests", "test_date", False)]


def refreshed_tables(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows, first and last date, and new cases of each table that the refresh wrote."""
    parts = []
    for name, folder, date, counted in REFRESHED:
        new = F.sum("new_cases") if counted else F.lit(None).cast("long")
        parts.append(spark.read.parquet(f"{out_root}/{folder}").agg(
            F.count("*").alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"), new.alias("new_cases"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, parts)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh into a new folder under the shared scratch root and describe the tables written."""
    out_root = new_work_dir(spark, "refresh")
    run_scheduled_refresh(spark, data_dir, out_root)
    return refreshed_tables(spark, out_root)


SCHEDULED_REFRESH_SQL = f"""
WITH regional AS ({regional.REGIONAL_DAILY_SQL.replace(
    "FROM area_reports WHERE starts_with(source_file, 'reports/')",
    f"FROM (SELECT area, report_date, confirmed, recovered, deaths FROM area_reports WHERE starts_with(source_file, 'reports/') "
    f"UNION ALL SELECT area, report_date, confirmed, recovered, deaths FROM ({feeds.REPORT_FROM_PAGE_SQL}))")}),
country AS ({feeds.GLOBAL_DAILY_SQL}), patient AS ({line_list.LINE_LIST_CLEAN_SQL}), tests AS ({testing.TEST_COUNTS_LOAD_SQL})
SELECT 'regional' AS table_name, count(*) AS rows, min(report_date) AS first_date, max(report_date) AS last_date,
       sum(new_cases)::BIGINT AS new_cases FROM regional
UNION ALL SELECT 'country', count(*), min(date), max(date), sum(new_cases)::BIGINT FROM country
UNION ALL SELECT 'patient', count(*), min(dateannounced), max(dateannounced), NULL FROM patient
UNION ALL SELECT 'national_tests', count(*), min(test_date), max(test_date), NULL FROM tests"""
