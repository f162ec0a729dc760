"""Per-group top-N selection and sampling that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    spark_partition_id,
)

from wardline.functions.draws import SeededRandom
from wardline.operators.statistics import WEIGHT_COLUMN, weighted_count


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Up to its window group limit threshold, Spark applies the limit within each input partition
    before the shuffle. For larger limits, the same pruning is done explicitly.
    """

    def take_top_rows(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_rows(
            df.withColumn("_part", spark_partition_id()), group_col, "_part"
        ).drop("_part")
    return take_top_rows(df, group_col)


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int, count_col: str
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement. Smaller groups are returned in full.

    ``count_col`` names an extra column with the group's total row count. A row with a ``weight``
    counts as that many copies.

    Each row gets an exponential arrival time from a hash of its content, and the earliest are selected,
    so the sample is independent of input order. Exact duplicates would share a hash and be selected
    or rejected together. Instead they are counted, and the first few arrival times of ``c`` copies are
    built from interarrival times: the one before copy ``i`` has rate ``c - i + 1`` (Renyi, 1953).
    """
    data_cols = df.drop(WEIGHT_COLUMN).columns
    interarrival_time = -log(
        SeededRandom(seed, [*data_cols, "_copy"]).uniform("sample")
    ) / (col("_copies") - col("_copy") + 1)
    sort_cols = ["_time", *data_cols]

    distinct_df = df.groupBy(data_cols).agg(
        weighted_count(df).alias("_copies"), lit(1).alias("_copy")
    )
    candidates = top_per_group(
        distinct_df.withColumn("_time", interarrival_time),
        group_col,
        sort_cols,
        sample_size,
        "_rank",
    )
    max_copies = least("_copies", sample_size - col("_rank") + 1).cast("int")
    exploded_df = candidates.withColumn("_copy", explode(sequence(lit(1), max_copies)))
    arrivals_df = exploded_df.withColumn(
        "_time",
        F.sum(interarrival_time).over(
            Window.partitionBy(group_col, "_rank").orderBy("_copy")
        ),
    )
    sample_df = top_per_group(
        arrivals_df, group_col, sort_cols, sample_size, "_rank"
    ).select(data_cols)
    group_sizes = distinct_df.groupBy(col(group_col).alias("_group")).agg(
        F.sum("_copies").alias(count_col)
    )
    return sample_df.join(group_sizes, equal_null(group_col, "_group")).drop("_group")
