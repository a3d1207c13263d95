"""Choosing columns by their type."""

from __future__ import annotations

from pyspark.sql import DataFrame


def columns_of_type(df: DataFrame, *type_names: str, exclude: bool = False) -> list[str]:
    """Names of the columns whose SQL type name (e.g. 'string', 'bigint') is, or with ``exclude`` is not, listed."""
    wanted = set(type_names)
    return [f.name for f in df.schema.fields if (f.dataType.simpleString() in wanted) != exclude]


def select_by_type(df: DataFrame, *type_names: str, exclude: bool = False) -> DataFrame:
    """Only the text columns, say, or with ``exclude`` every other column."""
    return df.select(*columns_of_type(df, *type_names, exclude=exclude))
