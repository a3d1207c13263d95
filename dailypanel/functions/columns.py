"""Scalar column functions: dates, text clean-up, numbers, ratios and points.

All of them compose built-in Spark expressions. None evaluates Python per row.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnOrName, *formats: str) -> Column:
    """The first format that parses the text wins; text no format parses gives null.

    Parsing is strict: an impossible date such as 31/02 is null, not rolled over.
    """
    c = _col(c)
    parsed = [F.try_to_date(c, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def replace_substrings(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace each old substring with its new text, in the mapping's order."""
    c = _col(c)
    for old, new in mapping.items():
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def decode_entities(c: ColumnOrName) -> Column:
    """HTML character references ('&eacute;', '&#60;', '&#x3C;') replaced by their characters, in one pass.

    So '&amp;lt;' becomes '&lt;' and stays so. A number that is no valid code point (zero, a
    surrogate, above U+10FFFF) becomes U+FFFD; an unknown name stays as it is.
    """
    pattern = r"&(#[xX][0-9a-fA-F]+|#[0-9]+|[A-Za-z][A-Za-z0-9]*);"
    names = F.from_json(F.lit(json.dumps({name[:-1]: char for name, char in html5.items() if name.endswith(";")})), "map<string,string>")

    def decoded(ref: Column) -> Column:
        number = F.regexp_replace(ref, "^#[xX]?0*", "")
        code = F.when(ref.rlike("^#[xX]"), F.when(F.length(number) <= 8, F.conv(number, 16, 10))).otherwise(number).try_cast("bigint")
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.lit("\ufffd"))
        return F.when(ref.startswith("#"), char).otherwise(F.coalesce(F.try_element_at(names, ref), F.concat(F.lit("&"), ref, F.lit(";"))))

    text = _col(c)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), decoded)
    between = F.split(text, pattern, -1)
    joined = F.array_join(F.zip_with(between, found, lambda plain, char: F.concat(plain, F.coalesce(char, F.lit("")))), "")
    return F.when(text.contains("&"), joined).otherwise(text)


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map whole values exactly; values outside the mapping pass through."""
    c = _col(c)
    if not mapping:
        return c
    expr = F
    for i, (old, new) in enumerate(mapping.items()):
        expr = (F.when(c == F.lit(old), F.lit(new)) if i == 0
                else expr.when(c == F.lit(old), F.lit(new)))
    return expr.otherwise(c)


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty or all-white-space text becomes null."""
    c = _col(c)
    return F.when(~c.rlike(r"^\s*$"), c)


def strip_marks(c: ColumnOrName, marks: str = "*#") -> Column:
    """Remove footnote marks from text."""
    return F.translate(_col(c), marks, "")


def to_long(c: ColumnOrName) -> Column:
    """Text holding an optionally signed integer, possibly padded with white space, as BIGINT; else null."""
    c = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def first_number(c: ColumnOrName) -> Column:
    """The first decimal number in the text once ',' separators are removed, as DOUBLE; else null."""
    cleaned = F.replace(_col(c), F.lit(","), F.lit(""))
    digits = F.regexp_extract(cleaned, r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def joined_digit_runs(c: ColumnOrName, runs: int = 2) -> Column:
    """The first ``runs`` digit runs of the text joined into one number, as DOUBLE; else null.

    The older rule for land areas written with one thousands separator:
    '9,876 km2' gives 9876 (but '490 km2' gives 4902, which is why
    ``first_number`` is the default).
    """
    found = F.regexp_extract_all(_col(c), F.lit(r"([0-9]+)"), 1)
    joined = F.array_join(F.slice(found, 1, runs), "")
    return F.when(F.size(found) > 0, joined.try_cast("double"))


def age_years(c: ColumnOrName, unknown: int = -1) -> Column:
    """An integer age as is; a range 'a-b' of integers as its midpoint rounded up; else ``unknown``.

    So '28-35' gives 32. Missing values, other text ('7 Months')
    and numbers too large for an INT give ``unknown``.
    """
    c = _col(c)
    low = F.regexp_extract(c, r"^([0-9]+)-([0-9]+)$", 1).try_cast("bigint")
    high = F.regexp_extract(c, r"^([0-9]+)-([0-9]+)$", 2).try_cast("bigint")
    value = (
        F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))
        .when(c.rlike(r"^[0-9]+-[0-9]+$"), F.ceil(F.try_add(low, high) / F.lit(2)).try_cast("int"))
    )
    return F.coalesce(value, F.lit(unknown))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, on_zero: Column | None = None) -> Column:
    """numerator / denominator as DOUBLE; a zero or null divisor gives ``on_zero`` (null by default)."""
    n, d = _col(numerator), _col(denominator)
    value = F.try_divide(n.cast("double"), d.cast("double"))
    value = F.when(d != 0, value)
    return value if on_zero is None else F.coalesce(value, on_zero)


def finite_or_zero(c: ColumnOrName) -> Column:
    """Null, NaN and infinities become 0.0; finite values pass through."""
    c = _col(c)
    bad = c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def geo_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """A nested (lat, lon) point, null when either coordinate is missing."""
    lat, lon = _col(lat), _col(lon)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))
