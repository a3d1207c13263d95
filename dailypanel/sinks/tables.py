"""Table writers. Each reports the rows it wrote, counted on the write itself.

The count comes from ``DataFrame.observe``, so the data is scanned once: the
metric is collected by the same job that writes the files.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns in declared order and types; a value that does not fit fails the job (ANSI cast)."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  schema: T.StructType | None = None) -> int:
    """Replace the whole table at ``path`` (a full refresh) and return the rows written.

    With ``schema``, rows are first cast to the declared field types.
    """
    if schema is not None:
        df = cast_to_schema(df, schema)
    out, obs = _observed(df)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Replace only the partitions (for example report dates) present in ``df``; keep the others."""
    out, obs = _observed(df)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partition_by).parquet(path))
    return int(obs.get["rows"])


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append rows to the table at ``path`` and return how many were written."""
    out, obs = _observed(df)
    writer = out.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def export_documents(df: DataFrame, path: str) -> int:
    """Write one JSON document per row (nested structs become nested objects), replacing the export."""
    out, obs = _observed(df)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])
