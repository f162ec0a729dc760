"""Assign row numbers within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from wardline.operators.sizes import get_shuffle_partitions

# Buckets are hash-partitioned. This many per partition is enough to distribute a hot key evenly.
BUCKETS_PER_PARTITION = 8


def add_row_numbers(
    df: DataFrame, key_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each ``key_col``, which must be non-null.

    Each key's rows are hashed into buckets by ``id_cols``, and each bucket is offset by the row count
    of the preceding buckets. A window therefore covers only one bucket, or one count per bucket, and
    task retries produce the same numbers. The input is read twice, so it should be materialized.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    bucketed = df.withColumn("_bucket", pmod(xxhash64(*id_cols), lit(num_buckets)))
    running_count = F.sum("count").over(Window.partitionBy(key_col).orderBy("_bucket"))
    offsets = (
        bucketed.groupBy(key_col, "_bucket")
        .count()
        .select(key_col, "_bucket", (running_count - col("count")).alias("_first"))
    )
    row_index = (
        row_number().over(Window.partitionBy(key_col, "_bucket").orderBy(*id_cols)) - 1
    )
    return (
        bucketed.join(offsets, [key_col, "_bucket"])
        .withColumn(output_col, col("_first") + row_index)
        .drop("_bucket", "_first")
    )
