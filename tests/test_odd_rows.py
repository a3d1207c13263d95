"""Every query with a DuckDB statement, run over the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests import test_archive_and_correlation, test_fact_views, test_line_list
from tests.conftest import assert_matches_sql, duck_for

CASES = (
    [(q, s, o) for q, s, o in test_fact_views.CASES]
    + [(q, s, False) for q, s in test_archive_and_correlation.CASES]
    + [(q, s, o) for q, s, o in test_line_list.CASES]
)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, odd_duck, query, sql, ordered):
    assert_matches_sql(query(spark, odd_dir), odd_duck, sql, ordered=ordered)


def test_regional_daily_odd_rows(spark, odd_dir, odd_duck):
    from dailypanel.plans.regional import REGIONAL_DAILY_SQL, regional_daily
    assert_matches_sql(regional_daily(spark, odd_dir), odd_duck, REGIONAL_DAILY_SQL)
