"""Grouped sums, summary statistics, histograms and column profiles.

Each is one aggregation with partial (map-side) aggregation, so hot groups
are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.operators.enrich import attach_single_row
from dailypanel.operators.ranks import quantile, value_ranks
from dailypanel.session import stored


def sum_by(df: DataFrame, keys: Sequence[str | object], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key; a sum over no non-null values is 0, not null."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    The columns are stacked and equal values counted, so every statistic comes
    from a value's count and rank. Quartiles are exact (linear interpolation at
    p(n-1)) and no task holds all values of a column. A column without values has count 0 and nulls.
    """
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])))
    ranked = stored(value_ranks(stacked, ["column_name"], "v"), "ranked")
    v, n = F.col("v").cast("double"), F.col("n")
    sizes = ranked.groupBy("column_name").agg(F.sum("n").alias("count"), (F.sum(v * n) / F.sum("n")).alias("mean"))
    spread = F.sum(n * (v - F.col("mean")) * (v - F.col("mean")))
    stats = ranked.join(sizes, "column_name").groupBy("column_name", "count", "mean").agg(
        F.when(F.col("count") >= 2, F.sqrt(F.try_divide(spread, F.col("count") - 1))).alias("std"), F.min(v).alias("min"),
        quantile("v", "count", 0.25).alias("q25"), quantile("v", "count", 0.5).alias("q50"), quantile("v", "count", 0.75).alias("q75"),
        F.max(v).alias("max"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").fillna(0, subset=["count"])


def equal_width_histogram(spark: SparkSession, df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's minimum and maximum.

    Bin k covers [m + (k-1)w, m + kw); the last bin also holds the maximum;
    when all values are equal every value is in bin 1. Empty bins are kept
    with count 0. The bin of a value is found by comparing it with the edges,
    so a value on an edge always lands in the bin that edge opens.
    """
    x = F.col(column).cast("double")
    stats = df.agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
    stats = stats.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))
    values = attach_single_row(df.select(x.alias("__v")).filter(F.col("__v").isNotNull()), stats)
    edges = [F.col("__lo") + F.lit(k) * F.col("__w") for k in range(1, bins)]
    above = [F.when(F.col("__v") >= e, 1).otherwise(0) for e in edges]
    bin_no = F.when(F.col("__w") == 0, F.lit(1)).otherwise(1 + sum(above[1:], above[0]))
    counts = values.groupBy(bin_no.cast("int").alias("bin")).count()
    frame = attach_single_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), stats)
    frame = frame.select(
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
    )
    return (frame.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def value_counts(df: DataFrame, column: str, value_name: str = "value", count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(value_name))
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(value_name).asc()))


def column_profile(df: DataFrame) -> DataFrame:
    """Type name and non-null count of every column, with the row count, one row per column."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"), F.col("__rows").alias("rows"))
        for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(rows))


def drop_last_rows(df: DataFrame, position: str, n: int) -> DataFrame:
    """Rows other than the n with the highest ``position`` (trailing totals and notes of a sheet).

    The cut-off is found by a distributed top-n (each task keeps its n highest
    positions) and used as a constant.
    """
    cutoff = df.select(position).orderBy(F.col(position).desc()).limit(n).agg(F.min(position).alias("__cut"))
    return attach_single_row(df, cutoff).filter(
        F.col("__cut").isNull() | (F.col(position) < F.col("__cut"))).drop("__cut")
