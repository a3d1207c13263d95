"""Column expressions built from Spark's own functions, so they stay in whole-stage codegen."""

from dailypanel.functions.columns import (
    age_years,
    blank_to_null,
    decode_entities,
    finite_or_zero,
    first_number,
    geo_point,
    joined_digit_runs,
    parse_date,
    ratio,
    recode,
    replace_substrings,
    strip_marks,
    to_long,
)

__all__ = [
    "age_years", "blank_to_null", "decode_entities", "finite_or_zero", "first_number", "geo_point", "joined_digit_runs", "parse_date",
    "ratio", "recode", "replace_substrings", "strip_marks", "to_long",
]
