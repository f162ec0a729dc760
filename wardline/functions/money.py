"""Monetary expressions. Amounts use decimal types, so sums never depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, format_number, lit

from wardline.schema import AMOUNT_COLUMNS, MONEY_TOTAL


def cast_to_total_type(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return cast_to_total_type(F.sum(amount))


def amount_sums() -> list[Column]:
    """Return a sum for each of the three billing amount columns, aliased to the column's name."""
    return [money_sum(name).alias(name) for name in AMOUNT_COLUMNS.fieldNames()]


def format_dollars(amount: Column | str) -> Column:
    """Format the amount as whole dollars with half-even rounding and thousands separators, e.g. ``$2,100``."""
    return concat(lit("$"), format_number(bround(amount), 0))
