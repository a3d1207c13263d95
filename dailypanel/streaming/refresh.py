"""Incremental refreshes driven by Structured Streaming file sources.

Each stream reads newly landed Parquet files by an explicit schema. Its
progress (which files are done) lives in the checkpoint folder, so a restart
neither loses nor repeats a file. The stateful work happens in
``foreachBatch``:

* regional: raw rows are appended to a store partitioned by report date; then
  only the dates the batch touches and the day after each are recomputed
  from days d-1..d+1 of the store and replaced in the output (dynamic
  partition overwrite). A late file for day d therefore changes days d and
  d+1 only.
* global: of a batch's records, the store gets only those that change a value of
  their country and day, and nothing in it is ever replaced. Countries are dealt into a fixed
  number of buckets; the output of the buckets that a batch touches is rebuilt from the store.
* line list: records are cleaned one by one and appended; nothing earlier
  changes.

The batch functions are idempotent: replaying a batch after a failure appends at most
copies of raw rows, which the max-based reduction ignores, and rewrites the
same partitions with the same values. The stores only grow, so a job that dies while
it moves files loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailypanel.operators.dedup import deciding_reports
from dailypanel.plans.feeds import GLOBAL_COLUMNS, GLOBAL_MEASURES, country_days, recode_countries
from dailypanel.plans.line_list import clean_feed_records
from dailypanel.plans.regional import DAILY_PREFIX, FACT_COLUMNS, fact_from_snapshots, snapshot_rows
from dailypanel.sinks.tables import append_rows, replace_partitions
from dailypanel.sources.payloads import COUNTRY_RECORD, case_records, country_records
from dailypanel.sources.tables import AREA_REPORTS, PAYLOADS

RAW_COLUMNS = ["area", "report_date", "confirmed", "recovered", "deaths"]
RAW_STORE = T.StructType([f for f in AREA_REPORTS.fields if f.name in RAW_COLUMNS])
#: Parts of the country table that are replaced as a whole.
COUNTRY_BUCKETS = 64
COUNTRY_STORE = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    *[f for f in COUNTRY_RECORD.fields if f.name != "date"],
])


def _stream(spark: SparkSession, landing_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def _writer(df: DataFrame, checkpoint_dir: str, available_now: bool):
    """A stream writer with its progress in ``checkpoint_dir``; ``available_now`` drains what has landed."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def refresh_regional_batch(batch: DataFrame, positions: DataFrame, store_dir: str, output_dir: str) -> None:
    """Store a batch of raw snapshot rows and rewrite the fact rows of the days it touches.

    The batch's distinct report dates (a few calendar days, not rows) are
    brought to the driver so that the store is read with a static partition
    filter: only days d-1..d+1 are scanned, however large the store grows.
    """
    spark = batch.sparkSession
    raw = snapshot_rows(batch, DAILY_PREFIX).select(*RAW_COLUMNS).persist()
    try:
        days = sorted({r.report_date for r in raw.select("report_date").distinct().collect()} - {None})
        if not days:
            return
        append_rows(raw, store_dir, ["report_date"])
        one = dt.timedelta(days=1)
        touched = sorted(set(days) | {d + one for d in days})
        needed = sorted(set(touched) | {d - one for d in touched})
        store = spark.read.schema(RAW_STORE).parquet(store_dir)
        rows = store.filter(F.col("report_date").isin(needed))
        fact = fact_from_snapshots(rows, positions).filter(F.col("report_date").isin(touched))
        replace_partitions(fact.select(*FACT_COLUMNS), output_dir, ["report_date"])
    finally:
        raw.unpersist()


def start_regional_refresh(spark: SparkSession, landing_dir: str, positions: DataFrame, store_dir: str,
                           output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the regional fact table at ``output_dir`` current as snapshot row files land."""
    stream = _stream(spark, landing_dir, AREA_REPORTS, max_files_per_trigger)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        refresh_regional_batch(batch, positions, store_dir, output_dir)

    return _writer(stream, checkpoint_dir, available_now).foreachBatch(batch_fn).start()


def read_regional_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The refreshed fact table, columns in their usual order."""
    return spark.read.parquet(output_dir).select(*FACT_COLUMNS)


def refresh_global_batch(batch: DataFrame, store_dir: str, output_dir: str) -> None:
    """Add the records of a batch that change a value to the store, and rebuild the output of the buckets it touches.

    Bucket numbers are all that comes to the driver. A repeated payload adds nothing to the store.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("country"), F.lit(COUNTRY_BUCKETS)).cast("int").alias("bucket")
    records = recode_countries(country_records(batch)).select(bucket, "*").persist()
    try:
        touched = sorted(r.bucket for r in records.select("bucket").distinct().collect())
        if not touched:
            return
        append_rows(records.limit(0), store_dir, ["bucket"])
        keys = ["bucket", "country", "date"]

        def known() -> DataFrame:
            store = spark.read.schema(COUNTRY_STORE).parquet(store_dir)
            return store.where(F.col("bucket").isin(touched)).select(*keys, *GLOBAL_MEASURES)

        deciding = deciding_reports(known().union(records.select(*keys, *GLOBAL_MEASURES)), keys, GLOBAL_MEASURES)
        append_rows(deciding.subtract(known()), store_dir, ["bucket"])
        replace_partitions(country_days(known()).select(bucket, "*"), output_dir, ["bucket"])
    finally:
        records.unpersist()


def start_global_refresh(spark: SparkSession, landing_dir: str, store_dir: str, output_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the country-by-day table at ``output_dir`` current as payload files land."""
    stream = _stream(spark, landing_dir, PAYLOADS, max_files_per_trigger)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        refresh_global_batch(batch, store_dir, output_dir)

    return _writer(stream, checkpoint_dir, available_now).foreachBatch(batch_fn).start()


def read_global_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The refreshed country-by-day table, columns in their usual order."""
    return spark.read.parquet(output_dir).select(*GLOBAL_COLUMNS)


def start_line_list_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append cleaned patient records to ``output_dir`` as payload files land (exactly once, file sink)."""
    stream = _stream(spark, landing_dir, PAYLOADS, max_files_per_trigger)
    cleaned = clean_feed_records(case_records(stream))
    return _writer(cleaned, checkpoint_dir, available_now).format("parquet").outputMode("append").start(output_dir)
