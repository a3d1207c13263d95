"""The regional fact table against its SQL statement, and its edge cases on small rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from dailypanel.plans import regional
from dailypanel.plans.profiles import comparable_growth, labelled_days, phase_labels
from dailypanel.plans.regional import REGIONAL_DAILY_SQL, regional_daily, regional_fact
from dailypanel.plans.series import entity_day_totals
from dailypanel.sources.tables import AREA_POSITIONS, AREA_REPORTS, read_table
from tests.conftest import assert_matches_sql, assert_rows_equal, rows_of


def _reports(spark, rows):
    full = []
    for i, (file, area, day, c, r, d) in enumerate(rows):
        full.append((file, i + 1, None, area, c, None, None, r, d, dt.date.fromisoformat(day),
                     dt.datetime(2020, 3, 10)))
    return spark.createDataFrame(full, AREA_REPORTS)


def test_regional_daily_matches_sql(spark, data_dir, duck):
    assert_matches_sql(regional_daily(spark, data_dir), duck, REGIONAL_DAILY_SQL)


def test_small_panel(spark):
    f = "reports/x/2020-03-02.csv"
    reports = _reports(spark, [
        (f, "A", "2020-03-01", 2, 0, 0),
        (f, "A", "2020-03-02", 5, None, 0),   # best row has a hole
        (f, "A", "2020-03-02", 4, 1, 1),      # duplicate that fills it
        (f, "A", "2020-03-04", 9, 2, 1),      # follows a gap
        (f, "A", "2020-03-05", 8, 3, 1),      # downward revision
        (f, "B", "2020-03-02", 0, 0, 0),      # zero divisor
        (f, "India", "2020-03-02", 5, 1, 0),  # national total, removed
        ("split/x/2020-03-02.csv", "C", "2020-03-02", 1, 1, 1),  # other layout, ignored
        (f, "Wostrava", "2020-03-01", 1, None, None),
        (f, "Vostrava", "2020-03-01", None, 4, 2),
    ])
    positions = spark.createDataFrame([("A", 1.0, 2.0)], AREA_POSITIONS)
    out = regional_fact(reports, positions).orderBy("area", "report_date")
    got = [(r.area, str(r.report_date), r.confirmed, r.recovered, r.deaths, r.confirmed_prev, r.new_cases,
            r.recovery_rate, r.location) for r in out.collect()]
    assert got[0] == ("A", "2020-03-01", 2, 0, 0, 0, 2, 0.0, (1.0, 2.0))
    assert got[1][:7] == ("A", "2020-03-02", 5, 1, 0, 2, 3)
    assert abs(got[1][7] - 0.2) < 1e-12
    assert got[2][:7] == ("A", "2020-03-04", 9, 2, 1, 0, 9)
    assert got[3][:7] == ("A", "2020-03-05", 8, 3, 1, 9, -1)
    assert got[4] == ("B", "2020-03-02", 0, 0, 0, 0, 0, None, None)
    assert got[5][:5] == ("Vostrava", "2020-03-01", 1, 4, 2)
    assert len(got) == 6


def test_plan_has_no_python_and_scan_is_pruned(spark, data_dir):
    plan = regional_daily(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "StartsWith(source_file,reports/)" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_input_order_does_not_matter(spark, data_dir):
    from dailypanel.sources.tables import read_table
    reports = read_table(spark, data_dir, "area_reports")
    positions = read_table(spark, data_dir, "area_positions")
    a = rows_of(regional_fact(reports, positions).orderBy("area", "report_date"))
    shuffled = reports.orderBy(F.rand(3)).repartition(5)
    b = rows_of(regional_fact(shuffled, positions).orderBy("area", "report_date"))
    assert a == b


def test_raw_rows_are_reduced_before_their_only_shuffle(spark, data_dir):
    plan = regional_daily(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    below_first_raw_exchange = plan.split("Exchange hashpartitioning(area")[-1]
    assert "partial_max_by" in below_first_raw_exchange
    assert "FileScan" in below_first_raw_exchange


def test_drop_last_rows(spark):
    from dailypanel.operators.aggregates import drop_last_rows
    df = spark.createDataFrame([(i, f"r{i}") for i in [5, 1, 9, 3, 7]], "pos long, v string")
    assert sorted(r.pos for r in drop_last_rows(df, "pos", 2).collect()) == [1, 3, 5]
    assert drop_last_rows(df.limit(0), "pos", 2).count() == 0
    assert drop_last_rows(df, "pos", 9).count() == 0


@pytest.mark.parametrize("query", [
    lambda spark, data_dir: comparable_growth(labelled_days(spark, data_dir)).select("area", "report_date", "phase", "case_growth"),
    phase_labels, entity_day_totals], ids=["growth", "phases", "day_totals"])
def test_large_archives_are_dealt_to_more_tasks(spark, data_dir, monkeypatch, query):
    want = rows_of(query(spark, data_dir))
    monkeypatch.setattr(regional, "ROWS_PER_TASK", 2_000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = query(spark, data_dir)
        tasks = regional.tasks_for(read_table(spark, data_dir, "area_reports"))
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan
        # the panel stays where it was dealt: no shuffle into the session's own, fixed number of partitions
        assert not re.search(r"hashpartitioning\((area|report_date)#[^)]*, 8\)", plan)
        assert_rows_equal(rows_of(dealt), want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_an_area_with_most_reports_is_reduced_in_many_tasks(spark):
    area = F.when(F.col("id") % 10 == 0, F.concat(F.lit("A"), F.col("id") % 7)).otherwise("Hot")
    rows = spark.range(6_000).select(
        area.alias("area"), F.date_add(F.lit(dt.date(2020, 3, 1)), (F.col("id") % 97).cast("int")).alias("report_date"),
        (F.col("id") % 31).alias("confirmed"), F.when(F.col("id") % 3 > 0, F.col("id") % 11).alias("recovered"), (F.col("id") % 5).alias("deaths"))
    dealt = regional.daily_panel(rows, tasks=16)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    deals = [re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    # from the last step to the first: raw reports by area and day, then at most one row for each day by area
    assert deals == ["area", "area, report_date"]
    order = ["area", "report_date"]
    assert_rows_equal(rows_of(dealt.orderBy(*order)), rows_of(regional.daily_panel(rows).orderBy(*order)))
