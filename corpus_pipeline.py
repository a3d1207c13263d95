"""Corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), with ``docs`` holding what the
stage before it kept, and returns documents again; the last one returns packed
pieces. Every stage's result is written as Parquet and read back, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read, stored
from dailypanel.llm.decontamination import find_leaks
from dailypanel.llm.line_dedup import without_repeated_lines
from dailypanel.llm.ngram_join import similar_documents
from dailypanel.llm.packing import pack_documents
from dailypanel.llm.quality_rules import fit_rules, judge_documents


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned rules reject."""
    rules = fit_rules(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return judge_documents(docs, rules).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; documents of which no word is left go."""
    kept = without_repeated_lines(docs).where(r"n_removed = 0 or text rlike '[^ \\x09-\\x0D]'")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    others = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaked = find_leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 1024, with similar documents side by side."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
