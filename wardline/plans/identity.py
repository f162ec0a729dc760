"""Entity resolution: find patients who registered more than once under different ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    translate,
    when,
)

from wardline.operators.graph import connected_components
from wardline.operators.joins import skew_join
from wardline.operators.sizes import materialize_with_stats
from wardline.storage import materialize


def build_patient_match_edges(patients: DataFrame) -> DataFrame:
    """Build edges between patient ids whose records match on name and on either city or age.

    Each id is linked only to the minimum id in each matching block, so the edge count is linear
    rather than quadratic, even for a placeholder name shared by millions of records.
    """
    normalized = materialize(
        patients.select(
            col("patient_id").alias("source"),
            _normalize_text("name"),
            _normalize_text("city"),
            "age",
        )
    )
    city_key = when(col("city") != "", concat(lit("city:"), "city"))
    age_key = concat(lit("age:"), col("age").cast("string"))
    named_patients = normalized.filter(col("name") != "")
    blocks = named_patients.select(
        "source", "name", explode(array(city_key, age_key)).alias("trait")
    ).dropna()
    multi_id_blocks = (
        blocks.groupBy("name", "trait")
        .agg(F.min("source").alias("target"), F.max("source").alias("highest"))
        .filter(col("target") < col("highest"))
    )
    return skew_join(
        blocks, materialize_with_stats(multi_id_blocks), ["name", "trait"]
    ).select("source", "target")


def find_duplicate_clusters(patients: DataFrame) -> DataFrame:
    """Return each patient id with the minimum id and size of its connected component."""
    components = connected_components(build_patient_match_edges(patients)).toDF(
        "patient_id", "component"
    )
    clusters = components.groupBy("component").agg(
        F.min("patient_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    patient_ids = patients.select("patient_id").dropna().distinct()
    return patient_ids.join(
        skew_join(components, clusters, "component"), "patient_id", "left"
    ).select(
        "patient_id",
        coalesce("cluster_id", "patient_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _normalize_text(col_name: str) -> Column:
    """Lowercase ASCII letters and remove spaces."""
    return translate(col_name, ascii_uppercase + " ", ascii_lowercase).alias(col_name)
