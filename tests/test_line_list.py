"""Patient line-list cleaners and their dashboard tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dailypanel.plans import line_list
from dailypanel.sources.payloads import CASE_RECORD, CASE_RECORD_FIELDS
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (line_list.line_list_clean, line_list.LINE_LIST_CLEAN_SQL, False),
    (line_list.line_list_csv_clean, line_list.LINE_LIST_CSV_CLEAN_SQL, False),
    (line_list.line_list_alt_clean, line_list.LINE_LIST_ALT_CLEAN_SQL, False),
    (line_list.demographic_breakdown, line_list.DEMOGRAPHIC_BREAKDOWN_SQL, False),
    (line_list.category_by_area, line_list.CATEGORY_BY_AREA_SQL, False),
    (line_list.value_counts, line_list.VALUE_COUNTS_SQL, True),
    (line_list.column_profile, line_list.COLUMN_PROFILE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, query, sql, ordered):
    assert_matches_sql(query(spark, data_dir), duck, sql, ordered=ordered)


def test_feed_rules_on_small_records(spark):
    def rec(**kw):
        base = {f: "" for f in CASE_RECORD_FIELDS}
        base.update(kw)
        return tuple(base[f] for f in CASE_RECORD_FIELDS)

    # Made-up patient records for the test.
    rows = [
        rec(patientnumber="1", dateannounced="01/06/2020", agebracket="28-35", gender="M", detectedstate="S",
            currentstatus="Recovered", source1="u"),
        rec(patientnumber="2", dateannounced="31/02/2020", agebracket="7 Months", gender=" ", detectedstate="S",
            currentstatus="X", nationality="Arvenian"),
        rec(patientnumber="3", dateannounced="02/06/2020", agebracket=" ", detectedstate="S"),  # too sparse
        rec(patientnumber="4", dateannounced="03/06/2020", agebracket="41", gender="F", detectedstate="S",
            currentstatus="Hospitalized", statuschangedate="09/06/2020"),
    ]
    out = line_list.clean_feed_records(spark.createDataFrame(rows, CASE_RECORD)).orderBy("patientnumber")
    got = rows_of(out.select("patientnumber", "agebracket", "gender", "nationality", "notes",
                             F.col("dateannounced").cast("string"), F.col("statuschangedate").cast("string"),
                             "detectedcity"))
    assert got == [
        ("1", 32, "Male", "India", "no notest", "2020-06-01", "2020-06-01", "Not Available"),
        ("2", -1, "Not Available", "Arvenian", "no notest", None, None, "Not Available"),
        ("4", 41, "Female", "India", "no notest", "2020-06-03", "2020-06-09", "Not Available"),
    ]
