"""Area tables extracted from stored HTML status pages with Spark's regular-expression functions.

A page is handled by one task, so the work spreads across pages. The
extraction takes the page's last table in document order (the one whose start
tag comes last, so with nested tables it is the innermost of the last nest).
A cell spanning several columns is repeated once per column, as a table reader
lays it out; row spans are not interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypanel.functions import decode_entities, strip_marks, to_long

# The last <table ...> start tag with a closing tag after it, up to that closing tag. Anchored at the
# start so that a page without a closed table costs one linear scan, not one per start position.
LAST_TABLE = r"(?is)^.*(<table\b.*?</table>)"
ROW = r"(?is)<tr\b.*?</tr>"
CELL = r"(?is)<t[dh]\b[^>]*>.*?</t[dh]>"
CELL_PARTS = r"(?is)^<t[dh]\b([^>]*)>(.*)</t[dh]>$"
COLSPAN = r"(?i)\bcolspan\s*=\s*[\"']?\s*([0-9]{1,4})"
MAX_COLSPAN = 1000


def cell_text(c: Column) -> Column:
    """Inner tags removed, entities decoded, '*' and '#' removed, white space trimmed.

    A no-break space, named or numeric, counts as a plain space.
    """
    text = F.regexp_replace(c, r"<[^>]*>", "")
    text = F.translate(decode_entities(text), "\u00a0", " ")
    return F.regexp_replace(strip_marks(text), r"^\s+|\s+$", "")


def spanned_cell(cell: Column) -> Column:
    """A whole ``<td>``/``<th>`` element as its cleaned text, repeated once per spanned column (1 to 1000)."""
    span = F.regexp_extract(F.regexp_extract(cell, CELL_PARTS, 1), COLSPAN, 1).try_cast("int")
    span = F.least(F.greatest(F.coalesce(span, F.lit(1)), F.lit(1)), F.lit(MAX_COLSPAN))
    return F.array_repeat(cell_text(F.regexp_extract(cell, CELL_PARTS, 2)), span)


def last_table(html: str) -> Column:
    """The page's last table; empty text if it has none."""
    return F.regexp_extract(html, LAST_TABLE, 1)


def table_rows(tables: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data row of each ``table``: after the header, before the final footnote row.

    ``row_no`` counts the data rows from 1; ``cells`` holds the cleaned cell texts.
    """
    rows = tables.select(*keep, F.regexp_extract_all("table", F.lit(ROW), 0).alias("__rows"))
    rows = rows.select(*keep, F.size("__rows").alias("__n"), F.posexplode("__rows").alias("__pos", "__tr"))
    rows = rows.filter((F.col("__pos") >= 1) & (F.col("__pos") <= F.col("__n") - 2))
    cells = F.flatten(F.transform(F.regexp_extract_all(F.col("__tr"), F.lit(CELL), 0), spanned_cell))
    return rows.select(*keep, F.col("__pos").cast("int").alias("row_no"), cells.alias("cells"))


def area_counts(cells: Column, total_marker: str = "Total", total_label: str = "India") -> list[Column]:
    """area, confirmed, recovered, deaths from a row's cells (serial number first).

    Three counts are confirmed, recovered, deaths; four are domestic and foreign
    confirmed (summed), recovered, deaths. A cell that is not an integer is null.
    """
    n = F.size(cells)

    def cell(i: int) -> Column:
        return F.try_element_at(cells, F.lit(i + 1))

    area = cell(1)
    area = F.when(area.contains(total_marker), F.lit(total_label)).otherwise(area)
    three, four = n == 5, n == 6
    confirmed = (F.when(three, to_long(cell(2))).when(four, to_long(cell(2)) + to_long(cell(3))))
    recovered = F.when(three, to_long(cell(3))).when(four, to_long(cell(4)))
    deaths = F.when(three, to_long(cell(4))).when(four, to_long(cell(5)))
    return [area.alias("area"), confirmed.alias("confirmed"), recovered.alias("recovered"), deaths.alias("deaths")]
