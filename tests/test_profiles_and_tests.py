"""Test-count tables, area profiles, donor filling and restriction phases against DuckDB."""

from __future__ import annotations

import pytest

from dailypanel.plans import profiles, testing
from tests.conftest import assert_matches_sql

CASES = [
    (testing.test_counts_load, testing.TEST_COUNTS_LOAD_SQL),
    (testing.test_positivity, testing.TEST_POSITIVITY_SQL),
    (testing.area_tests_load, testing.AREA_TESTS_LOAD_SQL),
    (testing.area_test_positivity, testing.AREA_TEST_POSITIVITY_SQL),
    (testing.missing_negatives, testing.MISSING_NEGATIVES_SQL),
    (profiles.entity_profile, profiles.ENTITY_PROFILE_SQL),
    (profiles.fill_from_donor, profiles.FILL_FROM_DONOR_SQL),
    (profiles.phase_labels, profiles.PHASE_LABELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    from tests.conftest import duck_for
    con = duck_for(odd_dir)
    assert_matches_sql(query(spark, odd_dir), con, sql)


def test_features_match_sql(spark, data_dir, duck):
    features = profiles.feature_table(spark, data_dir)
    indicators = [c for c in features.columns if c.startswith("phase_")]
    assert {"phase_Open", "phase_Local", "phase_National"} <= set(indicators)
    assert_matches_sql(features.drop(*indicators), duck, profiles.FEATURES_SQL)
    for row in features.select("phase", *indicators).distinct().collect():
        assert {c for c in indicators if row[c]} == {f"phase_{row.phase}"}
