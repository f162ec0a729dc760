"""Inject known defects into a table to exercise validation checks in a test run.

``condition`` selects the affected rows. Use ``wardline.functions.draws`` for a reproducible selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add, when, zeroifnull


def inject_nulls(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Set the column to null in rows matching the condition."""
    return df.withColumn(column, when(condition, None).otherwise(col(column)))


def inject_duplicates(df: DataFrame, condition: Column) -> DataFrame:
    """Append an exact duplicate of each row matching the condition."""
    return df.unionByName(df.filter(condition))


def inject_orphans(
    df: DataFrame, foreign_key: str, condition: Column, unknown_id: int | Column
) -> DataFrame:
    """Set the foreign key to a nonexistent parent ID in rows matching the condition."""
    return df.withColumn(
        foreign_key, when(condition, unknown_id).otherwise(col(foreign_key))
    )


def find_unused_key(parent: DataFrame, key: str) -> Column:
    """Return an integer key absent from the parent: the highest unused ``key + 1``, or 0 if there is none."""
    existing_keys = parent.select(key).dropna().distinct()
    unused_keys = existing_keys.select(try_add(key, lit(1)).alias(key)).join(
        existing_keys, key, "anti"
    )
    return unused_keys.agg(zeroifnull(F.max(key))).scalar()
