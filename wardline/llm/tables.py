"""Read the tables in a corpus folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate matching null ids and the 20% holdout set, whose labels must not be used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding the holdout set."""
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
