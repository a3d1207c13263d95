"""Exact ranks and quantiles without a task that sees all values.

Equal values are counted first. The counts are then sorted across range
partitions; each partition adds up its own, and the totals of those before it come from a table with a few rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypanel.session import stored


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, times: Column | None = None) -> DataFrame:
    """Per key and distinct non-null value: ``n``, its number of rows, and ``below``, the number of rows with smaller values.

    With ``times``, a row of ``df`` stands for so many.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg((F.count("*") if times is None else F.sum(times)).alias("n"))
    placed = stored(counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()), "ranks")
    totals = placed.groupBy(*keys, "part").agg(F.sum("n").alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0))).join(offsets, [*keys, "part"])
            .select(*keys, value, "n", (F.col("offset") + F.col("inside")).alias("below")))


def quantile(value: str, size: str, p: float) -> Column:
    """Aggregate over ``value_ranks`` rows of one key: the quantile by linear interpolation at p(size - 1), from 0."""
    at = F.lit(p) * (F.col(size) - 1)

    def holding(position: Column) -> Column:
        return F.max(F.when((F.col("below") <= position) & (position < F.col("below") + F.col("n")), F.col(value).cast("double")))

    low, high = holding(F.floor(at)), holding(F.ceil(at))
    return low + (high - low) * F.max(at - F.floor(at))
