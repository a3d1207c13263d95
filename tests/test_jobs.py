"""Load jobs write what their queries compute, reruns change nothing, and snapshot folders read back."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from dailypanel.plans import archive, jobs, line_list, regional
from dailypanel.sources.snapshots import read_snapshot_archive
from dailypanel.sources.tables import AREA_POSITIONS
from tests.conftest import assert_rows_equal, rows_of


def _same(spark, path, df):
    stored = spark.read.parquet(path).select(*df.columns)
    assert_rows_equal(rows_of(stored), rows_of(df))


def test_regional_job_writes_table_and_documents(spark, data_dir):
    out = tempfile.mkdtemp(prefix="job-")
    counts = jobs.run_regional_daily(spark, data_dir, out)
    fact = regional.regional_daily(spark, data_dir)
    assert counts["regional_fact"] == fact.count() == counts["regional_documents"]
    _same(spark, f"{out}/regional_fact", fact)
    docs = [json.loads(line) for line in spark.read.text(f"{out}/regional_documents").limit(200).toLocalIterator()
            for line in [line.value]]
    with_point = [d for d in docs if d["location"] is not None]
    assert with_point and set(with_point[0]["location"]) == {"lat", "lon"}
    again = jobs.run_regional_daily(spark, data_dir, out)
    assert again == counts
    _same(spark, f"{out}/regional_fact", fact)


def test_line_list_snapshot_is_named_for_run_date(spark, data_dir):
    out = tempfile.mkdtemp(prefix="job-")
    day1, day2 = dt.date(2020, 8, 1), dt.date(2020, 8, 2)
    c1 = jobs.run_line_list(spark, data_dir, out, day1)
    jobs.run_line_list(spark, data_dir, out, day2)
    c3 = jobs.run_line_list(spark, data_dir, out, day1)
    assert c1 == c3
    snaps = spark.read.parquet(f"{out}/patient_snapshots")
    per_day = {r.run_date: r["count"] for r in snaps.groupBy("run_date").count().collect()}
    n = line_list.line_list_clean(spark, data_dir).count()
    assert per_day == {day1: n, day2: n}
    _same(spark, f"{out}/patients", line_list.line_list_clean(spark, data_dir))


def _write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(text)


def test_snapshot_archive_reads_all_layouts(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    _write(f"{root}/reports/fd/2020-03-02.csv",
           "State/UT,Confirmed,Recovered,Deaths,report_date\r\nA,5,,0,2020-03-02\r\nIndia,9,1,0,2020-03-02\r\n\r\n",
           bom=True)
    # The backfill file names five fields and holds six: a leading unnamed integer.
    _write(f"{root}/reports/fd/backfill.csv",
           "State/UT,Confirmed,Recovered,Deaths,report_date\n1,A,2,0,0,2020-03-01\n1,A,4,1,1,2020-03-02\n"
           "2,B,0,0,0,2020-03-02\n")
    _write(f"{root}/split/fd/2020-03-02.csv",
           "State/UT,Confirmed_IN,Confirmed_FN,Recovered,Death,report_date\nA,3,1,0,0,2020-03-02\n")
    rows = read_snapshot_archive(spark, root)
    got = sorted(rows_of(rows.select("source_file", "serial", "area", "confirmed", "confirmed_domestic",
                                     "recovered", F.col("report_date").cast("string"))), key=str)
    assert got == sorted([
        ("reports/fd/2020-03-02.csv", None, "A", 5, None, None, "2020-03-02"),
        ("reports/fd/2020-03-02.csv", None, "India", 9, None, 1, "2020-03-02"),
        ("reports/fd/backfill.csv", 1, "A", 2, None, 0, "2020-03-01"),
        ("reports/fd/backfill.csv", 1, "A", 4, None, 1, "2020-03-02"),
        ("reports/fd/backfill.csv", 2, "B", 0, None, 0, "2020-03-02"),
        ("split/fd/2020-03-02.csv", None, "A", None, 3, 0, "2020-03-02"),
    ], key=str)
    assert rows.filter(F.col("loaded_at").isNull()).count() == 0
    fact = regional.regional_fact(rows, spark.createDataFrame([], AREA_POSITIONS)).orderBy("area", "report_date")
    assert [(r.area, str(r.report_date), r.confirmed, r.recovered, r.new_cases) for r in fact.collect()] == [
        ("A", "2020-03-01", 2, 0, 2), ("A", "2020-03-02", 5, 1, 3), ("B", "2020-03-02", 0, 0, 0)]


def test_archive_without_old_layout_keeps_every_file_and_line(spark):
    """A made-up archive: any file name, no split folder, lines that repeat."""
    root = tempfile.mkdtemp(prefix="archive-")
    head = "State/UT,Confirmed,Recovered,Deaths,report_date\n"
    _write(f"{root}/reports/fd/feb_march.csv", head + "0,A,2,0,0,2020-02-01\n0,A,3.0,0,0,2020-02-01\n0,India,7,0,0,2020-02-01\n")
    rows = read_snapshot_archive(spark, root)
    assert sorted((r.area, r.confirmed) for r in rows.collect()) == [("A", 2), ("A", 3), ("India", 7)]
    total = archive.reconcile_totals(rows).collect()
    assert [(r.national, r.area_sum, r.difference) for r in total] == [(7, 5, 2)]
