"""Window operators over a panel: one series per entity, ordered by date.

A panel has at most one row per (entity, date), so each window partition
holds one entity's days; its size is bounded by the calendar, not by the
volume of raw reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _series(key: str | Sequence[str], date: str):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(F.col(date).asc())


def previous_day(df: DataFrame, key: str | Sequence[str], date: str, measures: Sequence[str],
                 suffix: str = "_prev", default: int = 0) -> DataFrame:
    """Attach each measure's value from exactly one calendar day earlier, else ``default``.

    Written as ``lag`` over the series with a check that the previous row is
    the day before, so no self-join is needed.
    """
    w = _series(key, date)
    adjacent = F.datediff(F.col(date), F.lag(date).over(w)) == 1
    return df.withColumns({
        m + suffix: F.when(adjacent, F.lag(m).over(w)).otherwise(F.lit(default)) for m in measures
    })


def has_previous_day(key: str | Sequence[str], date: str) -> Column:
    """True where the entity also reported on the calendar day before."""
    w = _series(key, date)
    return F.coalesce(F.datediff(F.col(date), F.lag(date).over(w)) == 1, F.lit(False))


def previous_report(df: DataFrame, key: str | Sequence[str], date: str, measures: Sequence[str],
                    prefix: str = "prev_row_", default: int = 0) -> DataFrame:
    """Attach the values of the entity's previous row, however old; ``default`` for its first row."""
    w = _series(key, date)
    return df.withColumns({prefix + m: F.lag(m, 1, default).over(w) for m in measures})


def growth_ratio(df: DataFrame, key: str | Sequence[str], date: str, measure: str, name: str) -> DataFrame:
    """measure / previous row's measure; 0 for the first row or a zero previous value."""
    w = _series(key, date)
    prev = F.lag(measure).over(w)
    value = F.when(prev != 0, F.try_divide(F.col(measure).cast("double"), prev.cast("double")))
    return df.withColumn(name, F.coalesce(value, F.lit(0.0)))


def absolute_change(df: DataFrame, key: str | Sequence[str], date: str, measure: str, name: str) -> DataFrame:
    """|measure - previous row's measure|, the previous value being 0 for the first row."""
    w = _series(key, date)
    return df.withColumn(name, F.abs(F.col(measure) - F.lag(measure, 1, 0).over(w)))


def series_position(df: DataFrame, key: str | Sequence[str], date: str, name: str = "position") -> DataFrame:
    """Position of each row in its entity's date order, from 0."""
    return df.withColumn(name, (F.row_number().over(_series(key, date)) - 1).cast("int"))


def running_total(df: DataFrame, key: str | Sequence[str], date: str, measure: str, name: str) -> DataFrame:
    """Sum of ``measure`` over the entity's rows up to and including this date."""
    w = _series(key, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(measure).over(w))


def days_since_first(df: DataFrame, key: str | Sequence[str], date: str,
                     name: str = "days_since_first", first_name: str | None = None) -> DataFrame:
    """Days from the entity's earliest date to each row's date (0 on the first)."""
    keys = [key] if isinstance(key, str) else list(key)
    first = F.min(date).over(Window.partitionBy(*keys))
    out = df.withColumn(first_name or "__first", first)
    out = out.withColumn(name, F.datediff(F.col(date), F.col(first_name or "__first")).cast("int"))
    return out if first_name else out.drop("__first")
