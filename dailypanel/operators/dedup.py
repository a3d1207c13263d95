"""Reducing repeated reports to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_report(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                rank_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key; each measure comes from the best row where it is present.

    Rows are ranked by ``rank_by`` (default: ``measures``) in descending order,
    a null ranking last at each position. For every measure separately, the
    value is taken from the highest-ranked row among those where that measure
    is not null, so a hole in the best row is filled from the next best one.
    A measure null in every row stays null.

    This is a single aggregation with map-side partial aggregation, so a key
    repeated many times (a hot area) is combined before the shuffle instead
    of being sorted into one task. A ranked measure is part of its own rank, so
    only the columns ranked up to it are kept and shuffled. The result is
    idempotent: applied to its own output it changes nothing.
    """
    rank_by = list(rank_by or measures)

    def pick(m: str) -> Column:
        present = F.col(m).isNotNull()
        if m not in rank_by:
            return F.max_by(F.col(m), F.when(present, F.struct(*rank_by)))
        if m == rank_by[0]:
            return F.max(m)
        return F.max_by(F.col(m), F.when(present, F.struct(*rank_by[:rank_by.index(m) + 1])))

    return df.groupBy(*keys).agg(*[pick(m).alias(m) for m in measures])


def deciding_reports(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The rows from which ``best_report`` takes its values: at most one per key and measure.

    They can stand in for all rows seen so far: with later rows added, ``best_report``
    gives the same result. A key without any values keeps one row of nulls.
    """
    row = F.struct(*[F.col(m) for m in measures])
    best = F.array(*[F.max(F.when(F.col(m).isNotNull(), row)) for m in measures])
    return df.groupBy(*keys).agg(F.array_distinct(F.array_compact(best)).alias("rows")).select(*keys, F.inline_outer("rows"))
