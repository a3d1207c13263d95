"""Stored JSON payloads flattened to rows, each parsed by an explicit schema.

One payload is parsed by one task, so the work spreads across payloads; a
single payload's size bounds the memory of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one patient record in the line-list feed, in feed order.
CASE_RECORD_FIELDS = [
    "patientnumber", "statepatientnumber", "dateannounced", "estimatedonsetdate", "agebracket", "gender",
    "detectedcity", "detecteddistrict", "detectedstate", "currentstatus", "notes",
    "contractedfromwhichpatientsuspected", "nationality", "typeoftransmission", "statuschangedate", "source1",
    "backupnotes",
]

CASE_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in CASE_RECORD_FIELDS])
CASE_BODY = T.StructType([T.StructField("raw_data", T.ArrayType(CASE_RECORD))])

COUNTRY_RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
])
COUNTRY_BODY = T.MapType(T.StringType(), T.ArrayType(COUNTRY_RECORD))


def case_records(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every element of every payload's ``raw_data`` array as one row, repeats included."""
    parsed = payloads.select(*keep, F.from_json("body", CASE_BODY).alias("__b"))
    return parsed.select(*keep, F.inline(F.col("__b.raw_data")))


def country_records(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record of every country array as one row, tagged with its country key."""
    parsed = payloads.select(*keep, F.from_json("body", COUNTRY_BODY).alias("__b"))
    series = parsed.select(*keep, F.explode("__b").alias("country", "__series"))
    return series.select(*keep, "country", F.inline("__series"))
