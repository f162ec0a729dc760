"""Equi-joins that keep partitions balanced when join keys are skewed.

If the right side fits within the session's broadcast threshold, Spark broadcasts it. Otherwise
both sides are shuffled with the hot keys salted. When a small batch is joined to a much larger
table, the table is filtered to the batch's keys before the shuffle.

``sample_from`` is the table sampled to detect the left side's hot keys, normally the table that
the left side was derived from. See ``wardline.operators.skew``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, isnotnull, lit

from wardline.operators.sizes import estimate_size_bytes, is_broadcastable
from wardline.operators.skew import SALT_COLUMN, find_hot_keys

JoinKeys = str | Sequence[str]

# Size ratio above which it is worth pre-filtering the right side to the left side's keys.
SIZE_RATIO_THRESHOLD = 10


def normalize_keys(keys: JoinKeys) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a left side that may have hot keys to a right side with few rows per key.

    Join keys must have the same names and types on both sides. The result has the left columns
    followed by the right side's non-key columns.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join cannot replicate its right side")
    keys = normalize_keys(on)
    if mismatched_keys := [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]:
        raise TypeError(
            f"The sides of the join differ in the type of {', '.join(mismatched_keys)}"
        )
    if is_broadcastable(right):
        return _equi_join(left, right, keys, how, nulls_equal)
    left_keys = left.select(keys)
    if (
        how != "inner"
        and is_broadcastable(left_keys)
        and estimate_size_bytes(right)
        > SIZE_RATIO_THRESHOLD * estimate_size_bytes(left_keys)
    ):
        right = _equi_join(right, left_keys, keys, "semi", nulls_equal)
    if hot_keys := find_hot_keys(left, keys, sample_from):
        return _equi_join(
            hot_keys.scatter(left),
            hot_keys.replicate(right),
            [*keys, SALT_COLUMN],
            how,
            nulls_equal,
        ).drop(SALT_COLUMN)
    return _equi_join(left, right, keys, how, nulls_equal)


def skew_semi_join(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return child rows whose key is in the parent. Nulls never match; duplicate parent keys add no rows."""
    return skew_join(
        child, _select_parent_keys(parent, on), on, "semi", sample_from=sample_from
    )


def skew_anti_join(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the child rows that ``skew_semi_join`` excludes, including those with a null key."""
    return skew_join(
        child, _select_parent_keys(parent, on), on, "anti", sample_from=sample_from
    )


def flag_matched_rows(
    child: DataFrame,
    parent: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's key exists in the parent."""
    parent_keys = (
        parent.select(normalize_keys(on)).distinct().withColumn(flag_col, lit(True))
    )
    return skew_join(
        child, parent_keys, on, "left", sample_from=sample_from
    ).withColumn(flag_col, isnotnull(flag_col))


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    *,
    sample_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner or left join where either side may have hot keys.

    For keys that are hot on the right, left rows are replicated once per salt. A left join drops
    unmatched replicas, but keeps one if the key has no match under any salt.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join cannot replicate its left side")
    left_source, right_source = sample_from or (left, right)
    right_hot_keys = find_hot_keys(right, [on], right_source.filter(isnotnull(on)))
    if not right_hot_keys:
        return skew_join(left, right, on, how, sample_from=left_source)
    replicated_left = right_hot_keys.replicate(left, "_repeat")
    salted_right = right_hot_keys.scatter(right, "_repeat").withColumn(
        "_partner", lit(True)
    )
    joined_df = skew_join(
        replicated_left, salted_right, [on, "_repeat"], how, sample_from=left_source
    )
    if how == "left":
        present_hot_keys = (
            right.filter(right_hot_keys.match()).agg(collect_set(on)).scalar()
        )
        is_unmatched_placeholder = (col("_repeat") == 0) & ~array_contains(
            present_hot_keys, col(on)
        )
        joined_df = joined_df.filter(
            isnotnull("_partner") | ~right_hot_keys.match() | is_unmatched_placeholder
        )
    return joined_df.drop("_repeat", "_partner")


def lookup_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str,
    attributes: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join dimension attributes. Unmatched keys get nulls; duplicate keys yield one row per match."""
    lookup_df = dimension.select(on, *attributes)
    return fan_out_join(
        fact,
        lookup_df,
        on,
        "left",
        sample_from=(fact if sample_from is None else sample_from, lookup_df),
    )


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_equal: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [
        (col(left_key), col(right_key)) for left_key, right_key in right_aliases.items()
    ]
    conditions = [
        left_key.eqNullSafe(right_key) if nulls_equal else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _select_parent_keys(parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Select the parent's join keys, deduplicating them only if they will be shuffled rather than broadcast."""
    parent_keys = parent.select(normalize_keys(on))
    return parent_keys if is_broadcastable(parent_keys) else parent_keys.distinct()
