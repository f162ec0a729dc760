"""Expressions for bucketing and normalizing values into fixed categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lower, trim, when

from wardline.functions.records import look_up

# Inclusive upper bound and label of each age group.
AGE_GROUPS = ((17, "0-17"), (35, "18-35"), (55, "36-55"), (75, "56-75"))
OLDEST_AGE_GROUP = "76+"
MAX_PLAUSIBLE_AGE = 120


def bucketize_sql(
    column: str, buckets: Sequence[tuple[int, str]], default_label: str
) -> str:
    """Build a CASE expression that labels an integer with its first matching bucket, or ``default_label``.

    Upper bounds are inclusive. Standard SQL lets DataFrames, catalog views and database views share one definition.
    """
    when_clauses = " ".join(
        f"WHEN {column} <= {upper_bound:d} THEN {_quote_literal(label)}"
        for upper_bound, label in buckets
    )
    return f"CASE {when_clauses} ELSE {_quote_literal(default_label)} END"


def bucketize(
    column: str, buckets: Sequence[tuple[int, str]], default_label: str
) -> Column:
    """Label an integer with its first matching bucket; nulls and values above every bound get ``default_label``."""
    return expr(bucketize_sql(f"`{column}`", buckets, default_label))


def age_group(column: str = "age") -> Column:
    """Return the reporting age group. Cleaning fills missing ages with 0, so they fall in the youngest group."""
    return bucketize(column, AGE_GROUPS, OLDEST_AGE_GROUP)


def plausible_age(column: str = "age") -> Column:
    """Return the age if it is between 0 and ``MAX_PLAUSIBLE_AGE``, otherwise null."""
    return when(col(column).between(0, MAX_PLAUSIBLE_AGE), col(column))


def normalize_category(text: Column | str, categories: Sequence[str]) -> Column:
    """Return the category matching the text, ignoring case and surrounding spaces, or null if none matches."""
    return look_up(
        lower(trim(text)), {category.lower(): category for category in categories}
    )


def _quote_literal(label: str) -> str:
    if "'" in label or "\\" in label:
        raise ValueError(f"SQL dialects disagree on how to write the label {label!r}")
    return f"'{label}'"
