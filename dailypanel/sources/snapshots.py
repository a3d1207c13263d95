"""Archived snapshot CSV files read as one table in the shape of the stored ``area_reports`` rows.

The archive is a folder tree with ``reports/<feed>/<any name>.csv`` (area and
three counts, or the same after a leading unnamed integer) and
``split/<feed>/<any name>.csv`` (old layout with confirmed split in two). Either
folder may be absent. All files are read in one scan as text fields; the folder and the
number of fields (empty ones count) tell the layouts apart, and headers are skipped, not trusted. The path of each file and its
modification time give ``source_file`` and ``loaded_at``. CSV lines carry no
line number, so ``line_no`` is null for rows read this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailypanel.sources.tables import AREA_REPORTS

FIELDS = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(6)])


def read_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived snapshot file under ``root`` as rows shaped like ``area_reports``."""
    lines = (spark.read.schema(FIELDS).option("header", "true").option("recursiveFileLookup", "true")
             .option("nullValue", "\uffff")
             .option("pathGlobFilter", "*.csv").csv(root)
             .select("*", F.regexp_extract("_metadata.file_path", r"((reports|split)/[^/]+/[^/]+)$", 1).alias("source_file"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"))
             .where("source_file <> ''"))
    split = F.col("source_file").startswith("split/")
    indexed = ~split & F.col("f5").isNotNull()

    def field(daily: int) -> Column:
        return F.when(indexed | split, F.col(f"f{daily + 1}")).otherwise(F.col(f"f{daily}"))

    def count(c: Column) -> Column:
        return c.try_cast("double").try_cast("bigint")

    values = {
        "line_no": F.lit(None),
        "serial": F.when(indexed, F.col("f0").try_cast("int")),
        "area": F.nullif(F.when(indexed, F.col("f1")).otherwise(F.col("f0")), F.lit("")),
        "confirmed": F.when(~split, count(field(1))),
        "confirmed_domestic": F.when(split, count(F.col("f1"))),
        "confirmed_foreign": F.when(split, count(F.col("f2"))),
        "recovered": count(field(2)),
        "deaths": count(field(3)),
        "report_date": F.try_to_date(field(4), "yyyy-MM-dd"),
    }
    return lines.withColumns(values).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AREA_REPORTS.fields])
