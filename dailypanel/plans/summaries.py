"""National totals, growth summaries, distributions and reference curves over the regional fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.operators.aggregates import describe, equal_width_histogram, sum_by
from dailypanel.operators.enrich import attach_single_row
from dailypanel.plans.regional import over_fact, regional_daily

COUNT_COLUMNS = ["confirmed", "recovered", "deaths", "new_cases", "new_deaths", "new_recovered"]
DECILES = [i / 10 for i in range(11)]


def national_totals(fact: DataFrame) -> DataFrame:
    """Sum of confirmed, recovered, deaths and new cases over all areas per date (0 over no values)."""
    return sum_by(fact, ["report_date"], ["confirmed", "recovered", "deaths", "new_cases"])


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the counts over all areas per report date."""
    return national_totals(regional_daily(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of every count column by calendar month number, cumulative columns summed as they are."""
    fact = regional_daily(spark, data_dir)
    return sum_by(fact, [F.month("report_date").alias("month")], COUNT_COLUMNS)


def in_date_order():
    """An unpartitioned window over dates. Used only on per-date totals, whose size is the calendar."""
    return Window.orderBy("report_date")


def growth_means(totals: DataFrame) -> DataFrame:
    """Mean daily new cases and mean growth factor of total confirmed over the previous date."""
    prev = F.lag("confirmed").over(in_date_order())
    factor = F.coalesce(F.when(prev != 0, F.try_divide(F.col("confirmed").cast("double"), prev.cast("double"))),
                        F.lit(0.0))
    return (totals.select("new_cases", factor.alias("factor"))
            .agg(F.avg(F.col("new_cases").cast("double")).alias("mean_daily_cases"),
                 F.avg("factor").alias("mean_growth_factor")))


def mean_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean national daily new cases and mean day-over-day growth factor of the national total."""
    return growth_means(national_totals(regional_daily(spark, data_dir)))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each count column."""
    return describe(regional_daily(spark, data_dir), COUNT_COLUMNS)


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases of all area-days in ten equal-width bins."""
    return equal_width_histogram(spark, regional_daily(spark, data_dir), "new_cases", 10)


def reference_curves(totals: DataFrame) -> DataFrame:
    """Fixed growth curves beside the national total; x is the date's position from 0."""
    mean_new = totals.agg(F.avg(F.col("new_cases").cast("double")).alias("__a"))
    x = (F.row_number().over(in_date_order()) - 1).cast("int")
    out = attach_single_row(totals.select("report_date", "confirmed", x.alias("x")), mean_new)
    xd = F.col("x").cast("double")
    return out.select(
        "report_date", "x", "confirmed",
        (F.lit(10.0) + F.lit(1000.0) * xd).alias("linear"),
        (F.lit(10.0) + F.pow(F.lit(1.18), xd)).alias("exponential"),
        (F.lit(30000.0) / (F.lit(1.0) + F.exp(F.lit(-0.5) * (xd - F.lit(20.0))))).alias("logistic"),
        (F.lit(10.0) + F.col("__a") * xd).alias("mean_line"),
    )


def growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, exponential, logistic and mean-rate reference curves beside the national confirmed total."""
    return reference_curves(national_totals(regional_daily(spark, data_dir)))


def quartiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-area quartiles of new cases; each is one of the area's values."""
    q = F.percentile_approx("new_cases", [0.25, 0.5, 0.75], accuracy)
    return (fact.groupBy("area").agg(q.alias("q"))
            .select("area", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of daily new cases per area."""
    return quartiles_approx(regional_daily(spark, data_dir))


def decile_bins(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, counts of values between the key's interpolated deciles e0..e10.

    A value falls in the largest bin k with e(k-1) <= v, so bin 10 holds the
    maximum and a bin between equal edges can be empty. Each key's values are
    grouped once; a bin's count is the number of values from its lower edge on,
    less those from the next bin's on, so empty bins appear with 0.
    """
    x = F.col(value).cast("double")
    groups = df.groupBy(key).agg(F.percentile(x, F.array(*[F.lit(p) for p in DECILES])).alias("e"), F.collect_list(x).alias("v"))
    reached = F.transform(F.slice("e", 1, 10), lambda edge: F.size(F.filter("v", lambda v: v >= edge)))
    bins = groups.select(key, "e", reached.alias("reached")).select(key, "e", "reached", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("bin"))
    at, following = F.get("reached", F.col("bin") - 1), F.get("reached", F.col("bin"))
    return bins.select(key, "bin", F.get("e", F.col("bin") - 1).alias("lower"), F.get("e", F.col("bin")).alias("upper"),
                       F.coalesce(at - F.coalesce(following, F.lit(0)), F.lit(0)).cast("bigint").alias("count"))


def percentile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, counts of daily new cases between its deciles."""
    return decile_bins(regional_daily(spark, data_dir), "area", "new_cases")


DAILY_TOTALS_SQL = over_fact("""
SELECT report_date, coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(recovered), 0)::BIGINT AS recovered,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, coalesce(sum(new_cases), 0)::BIGINT AS new_cases
FROM fact GROUP BY report_date""")

MONTHLY_TOTALS_SQL = over_fact("""
SELECT month(report_date)::INTEGER AS month,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(recovered), 0)::BIGINT AS recovered,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, coalesce(sum(new_cases), 0)::BIGINT AS new_cases,
       coalesce(sum(new_deaths), 0)::BIGINT AS new_deaths, coalesce(sum(new_recovered), 0)::BIGINT AS new_recovered
FROM fact GROUP BY 1""")

_TOTALS = "SELECT report_date, sum(confirmed) AS confirmed, sum(new_cases) AS new_cases FROM fact GROUP BY report_date"

MEAN_GROWTH_SQL = over_fact(f"""
SELECT avg(new_cases::DOUBLE) AS mean_daily_cases,
       avg(CASE WHEN coalesce(prev, 0) = 0 THEN 0.0 ELSE confirmed::DOUBLE / prev END) AS mean_growth_factor
FROM (SELECT *, lag(confirmed) OVER (ORDER BY report_date) AS prev FROM ({_TOTALS}))""")

DESCRIBE_MEASURES_SQL = over_fact(" UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) < 2 THEN NULL ELSE stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM fact""" for c in COUNT_COLUMNS))

HISTOGRAM_BINS_SQL = over_fact("""
SELECT b.bin, s.m + (b.bin - 1) * s.w AS lower, s.m + b.bin * s.w AS upper, count(v.x)::BIGINT AS count
FROM (SELECT min(new_cases)::DOUBLE AS m, max(new_cases)::DOUBLE AS mx,
             (max(new_cases)::DOUBLE - min(new_cases)::DOUBLE) / 10 AS w FROM fact) s
CROSS JOIN (SELECT range::INTEGER AS bin FROM range(1, 11)) b
LEFT JOIN (SELECT new_cases::DOUBLE AS x FROM fact WHERE new_cases IS NOT NULL) v
  ON (CASE WHEN s.w = 0 THEN 1
           ELSE 1 + (SELECT count(*) FROM range(1, 10) r WHERE v.x >= s.m + r.range * s.w) END) = b.bin
GROUP BY b.bin, s.m, s.w""")

GROWTH_CURVES_SQL = over_fact(f"""
SELECT report_date, x, confirmed::BIGINT AS confirmed, 10 + 1000 * x::DOUBLE AS linear,
       10 + pow(1.18, x::DOUBLE) AS exponential, 30000 / (1 + exp(-0.5 * (x::DOUBLE - 20))) AS logistic,
       10 + a * x::DOUBLE AS mean_line
FROM (SELECT *, (row_number() OVER (ORDER BY report_date) - 1)::INTEGER AS x,
             avg(new_cases::DOUBLE) OVER () AS a FROM ({_TOTALS}))""")

PERCENTILE_BINS_SQL = over_fact("""
WITH e AS (
  SELECT area, quantile_cont(new_cases::DOUBLE, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
  FROM fact GROUP BY area
), v AS (
  SELECT f.area, (SELECT count(*) FROM range(1, 11) r WHERE e.q[r.range] <= f.new_cases) AS bin
  FROM fact f JOIN e USING (area)
), c AS (SELECT area, bin, count(*) AS n FROM v GROUP BY area, bin)
SELECT e.area, b.bin::INTEGER AS bin, e.q[b.bin] AS lower, e.q[b.bin + 1] AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM e CROSS JOIN (SELECT range AS bin FROM range(1, 11)) b
LEFT JOIN c ON c.area = e.area AND c.bin = b.bin""")
