"""Properties of the panel operators over generated small panels."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dailypanel.operators.dedup import best_report
from dailypanel.operators.panel import previous_day, previous_report
from dailypanel.plans.regional import add_daily_changes
from tests.conftest import rows_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
START = dt.date(2020, 3, 1)

counts = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
reports = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 6), counts, counts, counts),
                   min_size=1, max_size=40)


def _panel(spark, rows):
    data = [(a, START + dt.timedelta(days=d), c, r, x) for a, d, c, r, x in rows]
    return spark.createDataFrame(data, "area string, report_date date, confirmed long, recovered long, deaths long")


@SETTINGS
@given(rows=reports, seed=st.integers(0, 1000))
def test_best_report_is_idempotent_and_ignores_order(spark, rows, seed):
    df = _panel(spark, rows)
    keys, measures = ["area", "report_date"], ["confirmed", "recovered", "deaths"]
    once = best_report(df, keys, measures)
    twice = best_report(once, keys, measures)
    shuffled = best_report(df.orderBy(F.rand(seed)).repartition(3), keys, measures)
    a, b, c = (sorted(rows_of(x.select(*keys, *measures)), key=str) for x in (once, twice, shuffled))
    assert a == b == c


gapless = st.dictionaries(st.sampled_from(["A", "B", "C"]),
                          st.tuples(st.integers(0, 5), st.lists(st.integers(0, 100), min_size=1, max_size=8)),
                          min_size=1)


@SETTINGS
@given(series=gapless)
def test_without_gaps_previous_day_equals_previous_report_and_changes_sum_to_last(spark, series):
    rows = [(a, start + i, c, 0, 0) for a, (start, cs) in series.items() for i, c in enumerate(cs)]
    panel = _panel(spark, rows)
    by_day = previous_day(panel, "area", "report_date", ["confirmed"])
    by_row = previous_report(panel, "area", "report_date", ["confirmed"])
    joined = by_day.join(by_row, ["area", "report_date"])
    assert all(r.confirmed_prev == r.prev_row_confirmed for r in joined.collect())
    changes = add_daily_changes(panel).groupBy("area").agg(F.sum("new_cases").alias("s"))
    last = {a: cs[-1] for a, (_, cs) in series.items()}
    assert {r.area: r.s for r in changes.collect()} == last


def test_best_report_keeps_only_the_columns_that_decide(spark):
    df = spark.createDataFrame([("a", 1, 2, 3)], "area string, confirmed long, recovered long, deaths long")
    best = best_report(df, ["area"], ["confirmed", "recovered", "deaths"]).select("area", "confirmed")
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert "max(confirmed" in plan and "recovered" not in plan.split("Aggregate", 1)[1].split("\n")[0]
