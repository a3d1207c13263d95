"""Streaming refreshes end where the batch jobs end, whatever the arrival order, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from dailypanel.plans.line_list import clean_feed_records
from dailypanel.plans.regional import regional_fact
from dailypanel.sources.payloads import case_records
from dailypanel.sources.tables import AREA_POSITIONS, AREA_REPORTS, PAYLOADS
from dailypanel.streaming import refresh
from tests.conftest import assert_rows_equal, rows_of


def _reports(spark, rows):
    full = [(f, i + 1, None, a, c, None, None, r, d, dt.date.fromisoformat(day), dt.datetime(2020, 4, 1))
            for i, (f, a, day, c, r, d) in enumerate(rows)]
    return spark.createDataFrame(full, AREA_REPORTS)


def _drain(q):
    q.awaitTermination(300)
    assert q.exception() is None


def test_regional_refresh_equals_batch_after_late_repeated_and_restarted_delivery(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, store, out, ckpt = (f"{work}/{n}" for n in ("landing", "store", "out", "ckpt"))
    positions = spark.createDataFrame([("A", 1.0, 2.0)], AREA_POSITIONS)
    files = {
        "d3": [("reports/f/2020-03-03.csv", "A", "2020-03-03", 7, 1, 0), ("reports/f/2020-03-03.csv", "B", "2020-03-03", 2, 0, 0)],
        "d1": [("reports/f/2020-03-01.csv", "A", "2020-03-01", 2, 0, 0), ("reports/f/2020-03-01.csv", "India", "2020-03-01", 9, 0, 0)],
        "d2": [("reports/f/2020-03-02.csv", "A", "2020-03-02", 5, None, 0), ("reports/f/2020-03-02.csv", "A", "2020-03-02", 4, 1, 1)],
        "split": [("split/f/2020-03-02.csv", "A", "2020-03-02", 50, 0, 0)],
    }
    # Day 3 lands first, day 1 late, day 2 later still, and day 1 is delivered twice.
    order = [["d3"], ["d1", "split"], ["d2"], ["d1"]]
    for wave, names in enumerate(order):
        rows = [r for n in names for r in files[n]]
        _reports(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        _drain(refresh.start_regional_refresh(spark, landing, positions, store, out, ckpt, max_files_per_trigger=1))
    got = refresh.read_regional_output(spark, out)
    want = regional_fact(_reports(spark, [r for rs in files.values() for r in rs]), positions)
    assert_rows_equal(rows_of(got), rows_of(want.select(*got.columns)))
    a3 = got.filter((F.col("area") == "A") & (F.col("report_date") == dt.date(2020, 3, 3))).first()
    assert (a3.confirmed_prev, a3.new_cases) == (5, 2)


def _payload_rows(spark, payloads):
    rows = [(i, dt.datetime(2020, 4, 1) + dt.timedelta(days=i), json.dumps(b)) for i, b in payloads]
    return spark.createDataFrame(rows, PAYLOADS)


def test_country_store_grows_by_changes_only(spark):
    """Made-up payloads: a repeat, an older and lower count, a revision, and a country with an empty name."""
    work = tempfile.mkdtemp(prefix="stream-")
    store, out = f"{work}/store", f"{work}/out"
    day = lambda n: [{"date": "2020-3-1", "confirmed": n, "deaths": 0, "recovered": 0}]
    sizes = []
    for body in ({"A": day(5), "": day(2)}, {"A": day(5), "": day(2)}, {"A": day(4)}, {"A": day(6)}):
        refresh.refresh_global_batch(_payload_rows(spark, [(1, body)]), store, out)
        sizes.append(spark.read.parquet(store).count())
    assert sizes == [2, 2, 2, 3]
    assert {(r.country, r.confirmed) for r in refresh.read_global_output(spark, out).collect()} == {("A", 6), ("", 2)}


def test_line_list_stream_appends_every_record(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (f"{work}/{n}" for n in ("landing", "out", "ckpt"))
    payloads = spark.read.schema(PAYLOADS).parquet(f"{data_dir}/case_payloads.parquet")
    ids = sorted(r.payload_id for r in payloads.select("payload_id").collect())
    for part in (ids[:2], ids[2:]):
        payloads.filter(F.col("payload_id").isin(part)).write.mode("append").parquet(landing)
        _drain(refresh.start_line_list_stream(spark, landing, out, ckpt))
    got = spark.read.parquet(out)
    want = clean_feed_records(case_records(payloads))
    assert_rows_equal(rows_of(got.select(*want.columns)), rows_of(want))
