"""Joins of a panel with dimension tables.

Dimensions (positions, census, tourism, facilities) grow with the number of
areas, so no broadcast is forced on them: Spark broadcasts a side only when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and AQE
switches a sort-merge join to a broadcast at run time only when the measured
shuffle output is small enough. Beyond those limits the join stays a
shuffle join. One-row frames are attached as scalar subqueries, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str | Sequence[str],
           dim_key: str | Sequence[str] | None = None, how: str = "left") -> DataFrame:
    """Attach dimension columns by equal keys; unmatched fact rows keep nulls.

    Keys compare with SQL equality, so a null key matches nothing. When the key
    names differ, the dimension's key columns are dropped from the result.
    """
    fact_keys = [fact_key] if isinstance(fact_key, str) else list(fact_key)
    dim_keys = fact_keys if dim_key is None else ([dim_key] if isinstance(dim_key, str) else list(dim_key))
    if fact_keys == dim_keys:
        return fact.join(dim, on=fact_keys, how=how)
    renamed = dim
    tmp = [f"__dim_key_{i}" for i in range(len(dim_keys))]
    for src, dst in zip(dim_keys, tmp):
        renamed = renamed.withColumnRenamed(src, dst)
    cond = [fact[f] == renamed[t] for f, t in zip(fact_keys, tmp)]
    return fact.join(renamed, on=cond, how=how).drop(*tmp)


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a frame holding at most one row (an aggregate, a chosen row) to every row.

    The row is computed once as a scalar subquery and its values are used as
    constants in the projection, so no join is planned; with no row the
    columns are null.
    """
    packed = one_row.limit(1).select(F.struct(*[F.col(c) for c in one_row.columns]).alias("__row")).scalar()
    return df.withColumns({c: packed[c] for c in one_row.columns})
