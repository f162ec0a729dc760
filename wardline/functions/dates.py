"""Date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, trunc


def month_bucket(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def length_of_stay(
    start: Column | str = "admission_date", end: Column | str = "discharge_date"
) -> Column:
    """Return calendar days from start to end: 0 on the same day, negative if reversed, null if either date is null."""
    return datediff(end, start)
