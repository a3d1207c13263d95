"""CSV sheets, page grids and date ranges; all files and pages here are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import time

from dailypanel.plans import dashboard, regional, sheets
from dailypanel.sources.csv_files import BLOCK, csv_records
from tests.conftest import assert_rows_equal, rows_of

FILES = "file_id long, path string, landed_at timestamp_ntz, content string"


def stored_files(spark, tmp_path, contents):
    rows = [(i, path, dt.datetime(2020, 4, 1), text) for i, (path, text) in enumerate(contents.items())]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/archive_files.parquet")
    return str(tmp_path)


def test_records_of_odd_text(spark):
    text = ('﻿A,B\r\n"x, ""q"" \n y",2\r\n\r\nlone\rCR,1\n,,,,\n" ",\n"",z\n"never closed,3\nk,4\n'
            + "".join(f"{i},\n" for i in range(2 * BLOCK)) + "last,9")
    files = spark.createDataFrame([("p", text), ("none", None), ("empty", ""), ("header", "A,B\n")], "path string, content string")
    got = [r.fields for r in csv_records(files).orderBy("path", "record_no").collect()]
    assert got[:7] == [['x, "q" \n y', "2"], ["lone\rCR", "1"], [""] * 5, [" ", ""], ["", "z"], ['"never closed,3'], ["k", "4"]]
    assert got[7:] == [[str(i), ""] for i in range(2 * BLOCK)] + [["last", "9"]]


def test_long_file_is_parsed_by_several_tasks(spark):
    text = "A\n" + "1\n" * (20 * BLOCK)
    parts = csv_records(spark.createDataFrame([("p", text)], "path string, content string")).selectExpr("spark_partition_id() as part", "record_no")
    assert parts._jdf.queryExecution().executedPlan().toString().count("REPARTITION") == 1
    assert parts.count() == 20 * BLOCK


def test_time_grows_with_a_quoted_text_not_with_its_square(spark):
    text = "A,B\n" + '"x, y","z"\n' * 15000
    began = time.monotonic()
    assert csv_records(spark.createDataFrame([("p", text)], "path string, content string")).where("fields[0] = 'x, y'").count() == 15000
    assert time.monotonic() - began < 60


def plain_profile(contents):
    """{(sheet, column): (rows, filled, different)} with Python's own reader."""
    values, rows = {}, {}
    for path, text in contents:
        if path.startswith("sheets/"):
            name = path.rsplit("/", 1)[-1].removesuffix(".csv")
            header, *records = [r for r in csv.reader(io.StringIO((text or "").removeprefix("﻿"), newline="")) if r] or [[]]
            rows[name] = rows.get(name, 0) + len(records)
            for i, column in enumerate(header):
                values.setdefault((name, column), []).extend(r[i] for r in records if i < len(r) and r[i] != "")
    return sorted((s, c, rows[s], len(v), len(set(v))) for (s, c), v in values.items())


def test_stored_sheets_match_a_plain_reader(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        files = spark.read.parquet(f"{folder}/archive_files.parquet").select("path", "content").collect()
        assert sorted(rows_of(sheets.sheet_bundle_load(spark, folder))) == plain_profile(files)


def test_one_table_per_sheet(spark, tmp_path):
    contents = {"sheets/f/1/beds.csv": "Area,Beds\nEsk,5\nEsk,\n", "sheets/f/2/beds.csv": 'beds,Area\r\n7,"A, B"\r\n8\r\n',
                "sheets/f/1/a b.csv": 'Note\n"two\nlines"\n', "sheets/f/1/bare.csv": "X,Y\n", "archive/f/other.csv": "Area\nno\n"}
    folder = stored_files(spark, tmp_path / "in", contents)
    assert sorted(rows_of(sheets.sheet_bundle_load(spark, folder))) == plain_profile(contents.items())
    assert sheets.run_sheet_bundle(spark, folder, f"{tmp_path}/out") == {"sheet_profile": 6, "beds": 4, "a b": 1, "bare": 0}
    beds = spark.read.parquet(f"{tmp_path}/out/sheets/beds")
    assert beds.columns == ["Area", "Beds", "beds_2"]
    assert sorted(rows_of(beds), key=str) == sorted([("Esk", "5", None), ("Esk", None, None), ("A, B", None, "7"), (None, None, "8")], key=str)
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/sheets/a%20b")) == [("two\nlines",)]


def test_date_range_reaches_the_scan_and_keeps_the_first_day(spark, data_dir):
    first, last = dt.date(2020, 4, 1), dt.date(2020, 4, 30)
    some = regional.regional_daily(spark, data_dir, first, last)
    whole = regional.regional_daily(spark, data_dir).where(f"report_date between date'{first}' and date'{last}'")
    assert_rows_equal(rows_of(some), rows_of(whole))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for query in (regional.regional_daily(spark, data_dir, first, last), dashboard.drill_filter(spark, data_dir)):
        plan = query._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(report_date,2020-03-31)" in plan and "LessThanOrEqual(report_date,2020-04-30)" in plan
