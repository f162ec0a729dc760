"""Enforce k-anonymity by progressively suppressing quasi-identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardline.operators.frames import union_by_name
from wardline.operators.joins import skew_join
from wardline.storage import materialize


def enforce_k_anonymity(
    df: DataFrame, quasi_identifiers: Sequence[str], min_group_size: int
) -> DataFrame:
    """Null out trailing quasi-identifiers until each row is in a group of at least ``min_group_size`` rows.

    Adds ``hidden_traits``, the number of suppressed columns, and ``group_size``. Each level groups
    the remaining rows by one fewer quasi-identifier. Rows whose group is still too small after full
    suppression are dropped. Nulls compare equal. The levels operate on a shrinking table of counts,
    so the input is only aggregated once and joined once. It should be materialized beforehand.
    """
    combination_counts = df.groupBy(*quasi_identifiers).agg(
        count("*").alias("_rows"), lit(True).alias("_all")
    )
    pending_df = materialize(combination_counts)
    released_dfs = []
    for suppressed_count in range(len(quasi_identifiers) + 1):
        group_cols = [
            "_all",
            *quasi_identifiers[: len(quasi_identifiers) - suppressed_count],
        ]
        if suppressed_count:
            group_sizes = pending_df.groupBy(group_cols).agg(
                F.sum("_rows").alias("group_size")
            )
            sized_df = materialize(
                skew_join(pending_df, group_sizes, group_cols, nulls_equal=True)
            )
        else:
            sized_df = pending_df.withColumn("group_size", col("_rows"))
        is_anonymous = col("group_size") >= min_group_size
        released_dfs.append(
            sized_df.filter(is_anonymous).select(
                *quasi_identifiers,
                lit(suppressed_count).alias("hidden_traits"),
                "group_size",
            )
        )
        pending_df = sized_df.filter(~is_anonymous).drop("group_size")
    retained_count = len(quasi_identifiers) - col("hidden_traits")
    masked_cols = {
        name: when(index < retained_count, col(name))
        for index, name in enumerate(quasi_identifiers)
    }
    return skew_join(
        df, union_by_name(released_dfs), quasi_identifiers, nulls_equal=True
    ).withColumns(masked_cols)
