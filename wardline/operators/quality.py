"""Data quality operators that report invalid rows without removing them."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, isnull, lit, when

from wardline.operators.joins import (
    JoinKeys,
    skew_join,
    skew_anti_join,
    skew_semi_join,
    normalize_keys,
)
from wardline.operators.sizes import is_broadcastable, materialize_with_stats
from wardline.operators.skew import expand_copies
from wardline.storage import materialize

CENT = Decimal("0.01")


def has_missing_required(required_cols: Sequence[str]) -> Column:
    """Return true where any required column is null. Empty strings and text like 'None' count as present."""
    return reduce(or_, map(isnull, required_cols), lit(False))


def missing_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with null required columns, listing those columns in ``missing_columns`` in schema order."""
    missing_names = [
        when(isnull(name), name) for name in df.columns if name in required_cols
    ]
    return df.filter(has_missing_required(required_cols)).withColumn(
        "missing_columns", concat_ws(",", *missing_names)
    )


def count_duplicate_keys(df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return each duplicate key with its row count in ``key_rows``. Null keys compare equal."""
    return (
        df.groupBy(normalize_keys(keys))
        .agg(F.count("*").alias("key_rows"))
        .filter(col("key_rows") > 1)
    )


def find_duplicate_key_rows(df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return every row with a duplicate key, along with the key's total and distinct row counts.

    ``key_versions`` is 1 for exact duplicates and higher when rows conflict. Only rows with duplicate
    keys are compared on all columns, and exact duplicates stay collapsed until the final step.
    """
    duplicates_df = _join_duplicate_counts(df, keys, "inner")
    versions_df = materialize(
        duplicates_df.groupBy(duplicates_df.columns).agg(F.count("*").alias("_copies"))
    )
    version_counts = versions_df.groupBy(normalize_keys(keys)).agg(
        F.count("*").alias("key_versions")
    )
    return expand_copies(
        skew_join(versions_df, version_counts, keys, nulls_equal=True), "_copies"
    )


def rejected_rows(
    df: DataFrame, required_cols: Sequence[str], keys: JoinKeys
) -> DataFrame:
    """Return the distinct rows that have a missing required value or a duplicate key."""
    flagged_df = _join_duplicate_counts(df, keys, "left")
    return (
        flagged_df.filter(has_missing_required(required_cols) | isnotnull("key_rows"))
        .drop("key_rows")
        .distinct()
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return the distinct non-null child keys missing from the parent, shuffling only the key column."""
    return (
        child.select(on)
        .filter(isnotnull(on))
        .distinct()
        .join(parent.select(on).distinct(), on, "anti")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return child rows, including duplicates, whose non-null foreign key is missing from the parent.

    For a large parent, the orphan keys are computed first. As long as they are few enough to
    broadcast, no full rows are shuffled.
    """
    non_null_child = child.filter(isnotnull(on))
    parent_keys = parent.select(on)
    if is_broadcastable(parent_keys):
        return skew_anti_join(non_null_child, parent_keys, on)
    return skew_semi_join(
        non_null_child, materialize_with_stats(find_orphan_keys(child, parent, on)), on
    )


def expect_unique(df: DataFrame, keys: JoinKeys, check_name: str) -> DataFrame:
    """Check key uniqueness. Each duplicate key counts as one violation."""
    return _build_check_result(check_name, count_duplicate_keys(df, keys))


def expect_references(
    child: DataFrame, parent: DataFrame, on: JoinKeys, check_name: str
) -> DataFrame:
    """Check referential integrity. Each child row with an unmatched or null key is a violation."""
    return _build_check_result(check_name, skew_anti_join(child, parent, on))


def expect_balance(
    df: DataFrame,
    left: Column,
    right: Column,
    check_name: str,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Check that two amounts differ by less than the tolerance. A null amount is a violation."""
    return _build_check_result(
        check_name,
        df.filter(~coalesce(F.abs(left - right) < lit(tolerance), lit(False))),
    )


def _join_duplicate_counts(df: DataFrame, keys: JoinKeys, how: str) -> DataFrame:
    return skew_join(
        df,
        materialize_with_stats(count_duplicate_keys(df, keys)),
        keys,
        how,
        nulls_equal=True,
    )


def _build_check_result(check_name: str, violations: DataFrame) -> DataFrame:
    count = F.count("*")
    return violations.agg(
        lit(check_name).alias("check_name"),
        count.alias("violations"),
        (count == 0).alias("passed"),
    )
