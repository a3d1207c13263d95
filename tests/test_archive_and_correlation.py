"""Archive quality views and correlations against DuckDB statements."""

from __future__ import annotations

import pytest

from dailypanel.plans import archive, correlation
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (archive.best_report, archive.BEST_REPORT_SQL),
    (archive.distinct_values, archive.DISTINCT_VALUES_SQL),
    (archive.total_reconciliation, archive.TOTAL_RECONCILIATION_SQL),
    (archive.reporting_gaps, archive.REPORTING_GAPS_SQL),
    (archive.late_arrivals, archive.LATE_ARRIVALS_SQL),
    (archive.duplicate_reports, archive.DUPLICATE_REPORTS_SQL),
    (correlation.correlation_matrix, correlation.CORRELATION_MATRIX_SQL),
    (correlation.correlation_pairs_long, correlation.CORRELATION_PAIRS_LONG_SQL),
    (correlation.rank_correlates, correlation.RANK_CORRELATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql, tol=1e-9)


def test_best_report_is_idempotent(spark, data_dir):
    from dailypanel.operators.dedup import best_report
    once = archive.best_report(spark, data_dir)
    twice = best_report(once, ["area", "report_date"], ["confirmed", "recovered", "deaths"])
    assert sorted(rows_of(once)) == sorted(rows_of(twice.select(*once.columns)))


def test_distinct_area_estimate_within_five_percent(spark, data_dir, duck):
    got = {r[0]: r[1] for r in rows_of(archive.approx_distinct_areas(spark, data_dir))}
    want = {r[0]: r[1] for r in duck.execute(archive.DISTINCT_AREAS_EXACT_SQL).fetchall()}
    assert got.keys() == want.keys()
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.05 * exact, (day, got[day], exact)


def test_correlation_is_symmetric(spark, data_dir):
    pairs = {(a, b): r for a, b, r in rows_of(correlation.correlation_pairs_long(spark, data_dir))}
    assert len(pairs) == 169
    for (a, b), r in pairs.items():
        assert (r is None and pairs[(b, a)] is None) or abs(r - pairs[(b, a)]) < 1e-12


def test_approx_quartiles_are_values_within_one_percent_rank(spark, data_dir, duck):
    import math

    from dailypanel.plans import summaries
    from dailypanel.plans.regional import over_fact
    got = {r[0]: r[1:] for r in rows_of(summaries.approx_quartiles(spark, data_dir))}
    series = {a: sorted(v) for a, v in duck.execute(over_fact(
        "SELECT area, list(new_cases) FROM fact GROUP BY area")).fetchall()}
    assert got.keys() == series.keys()
    for area, values in series.items():
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for p, q in zip((0.25, 0.5, 0.75), got[area]):
            exact = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (area, p, q)


def test_target_limits_the_pairs(spark):
    """Large values, a constant column and nulls; the target's pairs equal those of the full computation."""
    df = spark.createDataFrame([(1e9 + i, float(i * i % 7), 5.0, None if i % 3 else float(i)) for i in range(30)],
                               "a double, b double, c double, d double")
    every = {(x, y): r for x, y, r in rows_of(correlation.correlation_pairs(df, ["a", "b", "c", "d"]))}
    some = {(x, y): r for x, y, r in rows_of(correlation.correlation_pairs(df, ["a", "b", "c", "d"], "b"))}
    assert len(every) == 16
    assert some == {pair: r for pair, r in every.items() if "b" in pair}
    assert some["b", "c"] is None and some["b", "b"] == 1.0
