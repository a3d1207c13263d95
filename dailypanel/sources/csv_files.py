"""Stored CSV files (one row per file, ``content`` being its text) as one table of records.

A text cut at its quote characters is outside quotes in every other part.
Line ends and commas there separate records and fields; they are marked with a character that no text holds, and
the text is cut at the marks. Records then leave in blocks, so several tasks share the fields of a long file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks a separator. U+FFFF is reserved for such use and never part of a text.
MARK = "\uffff"
#: Records of one file that a task takes at once.
BLOCK = 2000


def marked_separators(parts: Column) -> Column:
    """A text, given as its parts between quotes, with ``MARK`` before every comma and line end (LF or CRLF) outside quotes.

    A quote that never closes spoils the rest of its line only; its commas separate nothing, so fields are missing there.
    """
    open_line, last = "^[^\n]*", F.size(parts) - 1

    def plain(part: Column) -> Column:
        lines = F.replace(F.replace(part, F.lit("\r\n"), F.lit("\n")), F.lit("\n"), F.lit(MARK + "\n"))
        return F.replace(lines, F.lit(","), F.lit(MARK + ","))

    def marked(part: Column, number: Column) -> Column:
        after_open = F.concat(F.regexp_substr(part, F.lit(open_line)), plain(F.regexp_replace(part, open_line, "")))
        return F.when(number % 2 == 0, plain(part)).when(number == last, after_open).otherwise(part)

    return F.array_join(F.transform(parts, marked), '"')


def unquoted(field: Column) -> Column:
    """A field without the quotes around it, doubled ones inside it written once."""
    inner = F.replace(F.regexp_extract(field, '(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike('(?s)^".*"$'), inner).otherwise(field)


def split_fields(record: Column) -> Column:
    return F.transform(F.split(record, MARK + ",", -1), unquoted)


def file_lines(files: DataFrame) -> DataFrame:
    """(path, lines) with the header and the records of each file that has a header, fields still marked.

    A text is cut once: conditions on the lines stay behind the generator instead of repeating its work, and the
    parts are an element of the inner array, so that marking one part does not cut the text again.
    """
    parts = F.split(F.regexp_replace("content", "^\ufeff", ""), '"', -1)
    lines = F.transform(F.array(parts), lambda cut: F.filter(F.split(marked_separators(cut), MARK + "\n", -1), lambda line: line != ""))
    return files.select("path", F.explode(lines).alias("lines")).where(F.size("lines") > 0)


def csv_headers(files: DataFrame) -> DataFrame:
    """(path, header) for every file with a header."""
    return file_lines(files).select("path", split_fields(F.get("lines", F.lit(0))).alias("header"))


def csv_records(files: DataFrame) -> DataFrame:
    """(path, record_no, header, fields) for every record below the header of each file.

    Quoted fields may hold commas, line ends and doubled quotes. A byte-order mark and
    blank lines are no data; a null or empty file has no records. A quote that never closes leaves its line with too few fields.
    """
    read = file_lines(files).where(F.size("lines") > 1)
    starts = F.sequence(F.lit(2), F.size("lines"), F.lit(BLOCK))
    blocks = read.select("path", F.get("lines", F.lit(0)).alias("first"), F.explode(
        F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("lines", at, F.lit(BLOCK)).alias("lines")))).alias("block"))
    spread = blocks.select("path", "first", "block.*").repartition("path", "at")
    return spread.select("path", split_fields(F.col("first")).alias("header"), "at", F.posexplode("lines")).select(
        "path", (F.col("at") + F.col("pos") - 1).cast("long").alias("record_no"), "header", split_fields(F.col("col")).alias("fields"))


def field(name: str) -> Column:
    """The record's value under the header ``name``; null where the file has no such column.

    A record with one field more than the header starts with an unnamed index, which is skipped.
    """
    extra = F.size("fields") - F.size("header")
    at = F.array_position("header", name).cast("int")
    return F.when(at > 0, F.get("fields", at - 1 + extra))


def whole_number(text: Column) -> Column:
    """A count written like ``432`` or ``432.0``; null for anything else."""
    value = text.try_cast("decimal(38,10)")
    return F.when(value % 1 == 0, value.try_cast("bigint"))
