"""Clusters: patients linked by suspected infections, and areas with similar outbreaks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.operators.components import connected_components
from dailypanel.operators.kmeans import k_means, nearest
from dailypanel.plans.line_list import NOT_AVAILABLE, line_list_clean
from dailypanel.plans.profiles import feature_table
from dailypanel.session import stored

#: A patient named in free text, like 'P12'.
NAMED_PATIENT = "P([0-9]+)"
AREA_CLUSTERS = 4


def linked_patients(records: DataFrame) -> DataFrame:
    """Each patient of the cleaned records with its outbreak cluster, named by the smallest patient number in it.

    Patients are linked by the numbers in ``contractedfromwhichpatientsuspected``, in
    either direction. Repeated records are one patient with the links of all of them. Patients without links are clusters of their own.
    """
    known = stored(records.where(F.col("patientnumber") != NOT_AVAILABLE)
                   .select("patientnumber", F.col("contractedfromwhichpatientsuspected").alias("suspected")).distinct(), "patients")
    patients = known.select("patientnumber").distinct()
    named = known.select("patientnumber", F.explode(F.regexp_extract_all("suspected", F.lit(NAMED_PATIENT), 1)).alias("source"))
    links = named.join(patients.select(F.col("patientnumber").alias("source")), "source", "left_semi")
    roots = connected_components(links, "patientnumber", "source")
    labelled = patients.join(roots.withColumnRenamed("node", "patientnumber"), "patientnumber", "left").select(
        "patientnumber", F.coalesce("root", "patientnumber").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("patientnumber", "cluster_id", "cluster_size")


def infection_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbreak clusters of the patients in the stored feed payloads."""
    return linked_patients(line_list_clean(spark, data_dir))


def scaled_features(rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """(key, x): the features with nulls filled by their mean, scaled to mean 0 and standard deviation 1.

    Features with fewer than two different values are left out.
    """
    values = {c: F.col(c).cast("double") for c in features}
    stats = rows.agg(F.count("*").alias("rows"), *[F.struct(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("variance"), (F.min(v) < F.max(v)).alias("varies")).alias(c)
        for c, v in values.items()]).first()
    scaled = [(F.coalesce(v, F.lit(stats[c]["mean"])) - stats[c]["mean"]) / (stats[c]["variance"] * stats[c]["n"] / (stats["rows"] - 1)) ** 0.5
              for c, v in values.items() if stats[c]["varies"]]
    return rows.select(key, F.array(*scaled).cast("array<double>").alias("x"))


def grouped_areas(features: DataFrame, k: int = AREA_CLUSTERS) -> DataFrame:
    """k-means clusters of the areas by all numeric columns of their latest feature row.

    Returns ``area``, ``cluster`` (from 1), ``size`` (areas in it) and ``distance`` to the
    cluster's mean. Fewer distinct rows than k give as many clusters; an empty table gives no rows.
    """
    columns = [f.name for f in features.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    latest = stored(features.groupBy("area").agg(F.max_by(F.struct(*columns), "report_date").alias("row")).select("area", "row.*"), "latest")
    points = stored(scaled_features(latest, "area", columns), "points")
    means = k_means(points, k) or [[]]
    placed = points.select("area", nearest(F.col("x"), means).alias("at")).select(
        "area", (F.col("at.cluster") + 1).alias("cluster"), "at.distance")
    sizes = placed.groupBy("cluster").agg(F.count("*").alias("size"))
    return placed.join(sizes, "cluster").select("area", "cluster", "size", "distance")


def area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clusters of areas with similar outbreaks, profiles and restrictions."""
    return grouped_areas(feature_table(spark, data_dir))
