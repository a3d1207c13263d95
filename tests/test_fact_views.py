"""Queries over the regional fact table, each against its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from dailypanel.plans import dashboard, series, summaries
from tests.conftest import assert_matches_sql

CASES = [
    (dashboard.affected_entities, dashboard.AFFECTED_ENTITIES_SQL, False),
    (dashboard.confirmed_by_date, dashboard.CONFIRMED_BY_DATE_SQL, False),
    (dashboard.percent_new, dashboard.PERCENT_NEW_SQL, False),
    (dashboard.new_cases_by_date, dashboard.NEW_CASES_BY_DATE_SQL, False),
    (dashboard.case_change, dashboard.CASE_CHANGE_SQL, True),
    (dashboard.recovery_change, dashboard.RECOVERY_CHANGE_SQL, True),
    (dashboard.entity_daily_summary, dashboard.ENTITY_DAILY_SUMMARY_SQL, False),
    (dashboard.drill_filter, dashboard.DRILL_FILTER_SQL, False),
    (series.previous_report_values, series.PREVIOUS_REPORT_VALUES_SQL, False),
    (series.growth_factor, series.GROWTH_FACTOR_SQL, False),
    (series.absolute_change, series.ABSOLUTE_CHANGE_SQL, False),
    (series.days_since_first, series.DAYS_SINCE_FIRST_SQL, False),
    (series.first_report_date, series.FIRST_REPORT_DATE_SQL, False),
    (series.series_position, series.SERIES_POSITION_SQL, False),
    (series.running_total, series.RUNNING_TOTAL_SQL, False),
    (series.scrub_non_finite, series.SCRUB_NON_FINITE_SQL, False),
    (series.downward_revisions, series.DOWNWARD_REVISIONS_SQL, False),
    (series.sample_rows, series.SAMPLE_ROWS_SQL, False),
    (series.head_tail_rows, series.HEAD_TAIL_ROWS_SQL, False),
    (series.ranked_frames, series.RANKED_FRAMES_SQL, False),
    (series.entity_day_totals, series.ENTITY_DAY_TOTALS_SQL, False),
    (summaries.daily_totals, summaries.DAILY_TOTALS_SQL, False),
    (summaries.monthly_totals, summaries.MONTHLY_TOTALS_SQL, False),
    (summaries.mean_growth, summaries.MEAN_GROWTH_SQL, False),
    (summaries.describe_measures, summaries.DESCRIBE_MEASURES_SQL, False),
    (summaries.histogram_bins, summaries.HISTOGRAM_BINS_SQL, False),
    (summaries.growth_curves, summaries.GROWTH_CURVES_SQL, False),
    (summaries.percentile_bins, summaries.PERCENTILE_BINS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, query, sql, ordered):
    assert_matches_sql(query(spark, data_dir), duck, sql, ordered=ordered, tol=1e-9)


def test_compare_entities_against_long_form(spark, data_dir, duck):
    from dailypanel.plans.regional import over_fact
    got = dashboard.compare_entities(spark, data_dir)
    areas = got.columns[1:]
    top = duck.execute(over_fact(
        "SELECT area FROM (SELECT area, arg_max(confirmed, report_date) AS latest FROM fact GROUP BY area) "
        "ORDER BY latest DESC, area LIMIT 5")).fetchall()
    assert areas == [a for (a,) in top]
    long = {(d, a): c for d, a, c in duck.execute(over_fact(
        "SELECT report_date, area, confirmed FROM fact")).fetchall() if a in areas}
    dates = sorted({d for d, _ in long})
    rows = got.collect()
    assert [r.report_date for r in rows] == dates
    for r in rows:
        for a in areas:
            assert r[a] == long.get((r.report_date, a))
