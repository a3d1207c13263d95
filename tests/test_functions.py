"""Column functions on small rows, odd values included."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dailypanel.functions import (
    age_years, blank_to_null, decode_entities, finite_or_zero, first_number, joined_digit_runs, parse_date, ratio, recode,
    strip_marks, to_long,
)
from dailypanel.session import scratch_root


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col).collect()]


def test_text_functions(spark):
    assert _one(spark, blank_to_null("v"), ["", " ", "\t", "a ", None]) == [None, None, None, "a ", None]
    assert _one(spark, strip_marks("v"), ["12*", "#3", "a*#b"]) == ["12", "3", "ab"]
    assert _one(spark, recode("v", {"M": "Male", "F": "Female"}), ["M", "F", "X", None]) == ["Male", "Female", "X", None]


def test_numbers(spark):
    assert _one(spark, to_long("v"), [" 12 ", "1,234", "NA", "-3", "4.0", None]) == [12, None, None, -3, None, None]
    assert _one(spark, first_number("v"), ["1,23,456 km2 (47,666 sq mi)", "490 km2", "none", None]) == [
        123456.0, 490.0, None, None]
    assert _one(spark, joined_digit_runs("v"), ["9,876 km2 (3,813 sq mi)", "490 km2", "x"]) == [9876.0, 4902.0, None]
    assert _one(spark, age_years("v"), ["28-35", "41", "7 Months", " ", None, "1-2"]) == [32, 41, -1, -1, -1, 2]


def test_dates_and_ratios(spark):
    got = _one(spark, parse_date("v", "yyyy-MM-dd", "dd/MM/yyyy").cast("string"),
               ["2020-04-01", "01/04/2020", "31/02/2020", "x", None])
    assert got == ["2020-04-01", "2020-04-01", None, None, None]
    df = spark.createDataFrame([(1, 4), (0, 0), (3, 0), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.25, None, None, None]
    assert [r[0] for r in df.select(ratio("a", "b", F.lit(0.0))).collect()] == [0.25, 0.0, 0.0, 0.0]
    vals = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert _one(spark, finite_or_zero("v"), vals, "double") == [1.5, 0.0, 0.0, 0.0, 0.0]


def test_html_entities(spark):
    values = ["a&#60;b&#x3E;c", "&#X263a;&#9731;&#9731;", "&#0;&#xD800;&#1114112;", "&amp;#60;", "&#;&#x;", None]
    assert _one(spark, decode_entities("v"), values) == [
        "a<b>c", "\u263a\u2603\u2603", "\ufffd\ufffd\ufffd", "&#60;", "&#;&#x;", None]
    assert _one(spark, decode_entities("v"), ["&#128512;", "&#x1F600; x"]) == ["\U0001F600", "\U0001F600 x"]
    assert _one(spark, decode_entities("v"), ["&eacute;&ndash;", "a&#38;lt;b", "&#00000000065;&#x0000000041;", "&nosuch; & &"]) == [
        "\u00e9\u2013", "a&lt;b", "AA", "&nosuch; & &"]


def test_large_age_range_is_unknown_or_right(spark):
    assert _one(spark, age_years("v"), ["2000000000-2000000000", "9999999999-9999999999", "28-35"]) == [2000000000, -1, 32]


def test_scratch_folder_must_be_named():
    """A made-up session without a checkpoint folder."""
    bare = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(bare)
