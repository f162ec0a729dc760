"""DataFrame size estimates used to choose a join strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.storage import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is derived from file sizes, so no job is triggered."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose size is likely overestimated, so join planning uses its actual size.

    Adaptive query execution would also find the actual size, but only after shuffling the join's other side.
    """
    return df if is_broadcastable(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
