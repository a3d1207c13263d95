"""The load of stored snapshot files; all files and counts here are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from dailypanel.plans import jobs
from dailypanel.plans.regional import REGIONAL_DAILY_SQL

FILES = {
    "archive/a/feb_march.csv": "﻿Area,Confirmed,Recovered,Deaths,report_date\r\n0,\"Esk, North\",5,1,0,2020-03-01\r\n\r\n1,Orissa,7.0,x,0,2020-03-01\r\n",
    "archive/a/2020-03-02.csv": "Area,Confirmed,Recovered,Deaths,report_date\n\"Esk, North\",9,2,1,2020-03-02\nIndia,99,0,0,2020-03-02\n"
                                "Short,1\n,3,0,0,2020-03-02\nLate,3,0,0,02/03/2020",
    "archive/b/old.csv": "Area,Confirmed_Domestic,Confirmed_Foreign,Recovered,Deaths,report_date\nVostrava,4,2.0,1,0,2020-03-01\nPart,4,,1,0,2020-03-01\n",
    "archive/b/empty.csv": "",
    "sheets/other.csv": "Area,Confirmed,Recovered,Deaths,report_date\nElsewhere,1,1,1,2020-03-01\n",
}


def test_every_layout_loads_and_bad_records_are_set_aside(spark, tmp_path):
    files = spark.createDataFrame([(i, p, dt.datetime(2020, 4, 1), c) for i, (p, c) in enumerate(FILES.items())],
                                  "file_id long, path string, landed_at timestamp_ntz, content string")
    files.write.parquet(f"{tmp_path}/in/archive_files.parquet")
    spark.createDataFrame([("Vostrava", 1.0, 2.0)], "area string, lat double, lon double").write.parquet(f"{tmp_path}/in/area_positions.parquet")
    assert jobs.run_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out") == {"archive_records": 9, "archive_set_aside": 3, "regional_fact": 5}
    fact = {(r.area, r.report_date.day): (r.confirmed, r.recovered, r.new_cases) for r in spark.read.parquet(f"{tmp_path}/out/regional_fact").collect()}
    assert fact == {("Esk, North", 1): (5, 1, 5), ("Esk, North", 2): (9, 2, 4), ("Odisha", 1): (7, 0, 7),
                    ("Vostrava", 1): (6, 1, 6), ("Part", 1): (0, 1, 0)}
    aside = spark.read.parquet(f"{tmp_path}/out/archive_set_aside").collect()
    assert {(r.path, tuple(r.fields)[0]) for r in aside} == {("archive/a/2020-03-02.csv", name) for name in ("Short", "", "Late")}


def plain_rows(path):
    """The usable records of the stored files, read one by one."""
    number = lambda text: int(float(text)) if re.fullmatch(r"-?\d+(\.0*)?", text) else None
    for file in pq.read_table(path).to_pylist():
        header, *rows = [r for r in csv.reader(io.StringIO(file["content"].lstrip("﻿"), newline="")) if r]
        for row in rows if file["path"].startswith("archive/") else ():
            record = dict(zip(header, row[len(row) - len(header):] if len(row) - len(header) in (0, 1) else ()))
            if record.get("Area") and re.fullmatch(r"\d{4}-\d\d-\d\d", record["report_date"]):
                parts = [number(record[c]) for c in header if c.startswith("Confirmed")]
                yield ("reports/", record["Area"], None if None in parts else sum(parts), number(record["Recovered"]),
                       number(record["Deaths"]), dt.date.fromisoformat(record["report_date"]))
