"""A folder of unrelated CSV sheets, each published in several issues, as one table per sheet."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.sinks.tables import replace_table
from dailypanel.sources.csv_files import csv_headers, csv_records
from dailypanel.sources.tables import read_table

SHEETS_PREFIX = "sheets/"


def sheet_name():
    """The file's name without folders and '.csv'."""
    return F.regexp_extract("path", r"([^/]*?)(\.csv)?$", 1).alias("sheet")


def sheet_value(column: str):
    """The record's value under a column name; null if it is empty or the record or its file lacks it."""
    at = F.array_position("header", column).cast("int")
    return F.nullif(F.when(at > 0, F.get("fields", at - 1)), F.lit(""))


def sheet_fields(records: DataFrame) -> DataFrame:
    """(sheet, column_name, value) for every field; an empty one is null, and of columns with one name in a file the first counts."""
    named = records.select("sheet", "header", "fields", F.posexplode("header").alias("at", "column_name"))
    value = F.nullif(F.get("fields", F.col("at")), F.lit(""))
    return named.where(F.array_position("header", F.col("column_name")) == F.col("at") + 1).select("sheet", "column_name", value.alias("value"))


def sheet_profile(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Per sheet and column of any issue: the sheet's records, and the column's non-null and distinct values."""
    columns = headers.select("sheet", F.explode("header").alias("column_name")).distinct()
    rows = records.groupBy("sheet").agg(F.count("*").alias("rows"))
    filled = sheet_fields(records).groupBy("sheet", "column_name").agg(F.count("value").alias("filled"), F.count_distinct("value").alias("different"))
    return (columns.join(rows, "sheet", "left").join(filled, ["sheet", "column_name"], "left")
            .fillna(0, subset=["rows", "filled", "different"]).select("sheet", "column_name", "rows", "filled", "different"))


def stored_sheets(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sheet, header) of every sheet among the stored files, and (sheet, header, fields) of its records."""
    files = files.where(F.col("path").startswith(SHEETS_PREFIX))
    return csv_headers(files).select(sheet_name(), "header"), csv_records(files).select(sheet_name(), "header", "fields")


def sheet_bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each column of every stored sheet is, over all its issues."""
    return sheet_profile(*stored_sheets(read_table(spark, data_dir, "archive_files")))


def run_sheet_bundle(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, int]:
    """Write one table per sheet, all its issues stacked by column name, and the profile of all columns.

    Only the names of sheets and columns come to the driver. Table names are
    written as in a URL. A column whose name differs from an earlier one's only in case gets a number, as Spark reads both as one.
    """
    headers, records = stored_sheets(read_table(spark, data_dir, "archive_files"))
    replace_table(records, f"{out_root}/sheet_records")
    parsed = spark.read.parquet(f"{out_root}/sheet_records")
    written = {"sheet_profile": replace_table(sheet_profile(headers, parsed), f"{out_root}/sheet_profile")}
    columns: dict[str, list[str]] = {}
    for row in spark.read.parquet(f"{out_root}/sheet_profile").select("sheet", "column_name").sort("sheet", "column_name").collect():
        columns.setdefault(row.sheet, []).append(row.column_name)
    for sheet, names in columns.items():
        folded = [name.lower() for name in names]
        labels = [f"{name}_{folded[:i].count(name.lower()) + 1}" if name.lower() in folded[:i] else name for i, name in enumerate(names)]
        table = parsed.where(F.col("sheet") == sheet).select(*[sheet_value(n).alias(label) for n, label in zip(names, labels)])
        written[sheet] = replace_table(table, f"{out_root}/sheets/{quote(sheet, safe='')}")
    return written
