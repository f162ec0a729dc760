"""Operators for time-ordered rows: next-event lookups, interval merging and date gap filling.

They avoid sorting all rows of a key in one task. The date operators first aggregate to one row
per key and day, which bounds each window by the number of days. The others split a long sequence
into chunks and reconcile the results at the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    some,
    unix_date,
    when,
    zeroifnull,
)

from wardline.operators.frames import union_by_name, sum_by
from wardline.operators.joins import skew_join


def find_next_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    event_date_col: str,
    within_days: int,
) -> DataFrame:
    """For each key and date in ``df``, summarize the key's events strictly after that date.

    ``next_event_date`` is the earliest such event, with no upper bound, and ``events_within`` counts
    those at most ``within_days`` later. An equi-join with the result acts as a forward as-of join
    without generating row-event pairs.
    """
    tagged_dates = [
        df.select(key, col(date_col).alias("_day"), lit(False).alias("_is_event")),
        events.select(
            key, col(event_date_col).alias("_day"), lit(True).alias("_is_event")
        ),
    ]
    # Sort latest first: Spark updates a growing window frame incrementally but recomputes a shrinking one per row.
    desc_window = Window.partitionBy(key).orderBy("_days_back")
    event_day = when(col("_events") > 0, col("_day"))
    return (
        union_by_name(tagged_dates)
        .dropna()
        .groupBy(key, "_day")
        .agg(
            count_if("_is_event").alias("_events"),
            some(~col("_is_event")).alias("_asked"),
        )
        .withColumn("_days_back", -unix_date("_day"))
        .select(
            key,
            col("_day").alias(date_col),
            "_asked",
            F.min(event_day)
            .over(desc_window.rangeBetween(Window.unboundedPreceding, -1))
            .alias("next_event_date"),
            zeroifnull(
                F.sum("_events").over(desc_window.rangeBetween(-within_days, -1))
            ).alias("events_within"),
        )
        .filter("_asked")
        .drop("_asked")
    )


def merge_intervals(df: DataFrame, key: str, start_col: str, end_col: str) -> DataFrame:
    """Merge each key's date intervals that overlap by at least one day, directly or transitively.

    Returns the key, the merged ``start_col`` and ``end_col``, and the source ``interval_count``.
    """
    window = Window.partitionBy(key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(key, start_col)
        .agg(F.max(end_col).alias(end_col), count("*").alias("_rows"))
        .withColumn("_opens", coalesce(col(start_col) > previous_max_end, lit(True)))
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.sum("_rows").alias("interval_count"),
        )
        .drop("_run")
    )


def fill_calendar(
    counts: DataFrame, group_col: str, date_col: str, spanning: DataFrame
) -> DataFrame:
    """Return one row per group and day over the date range of ``spanning``, filling missing days with 0."""
    dates = spanning.agg(sequence(F.min(date_col), F.max(date_col))).scalar()
    date_spine = (
        counts.select(group_col)
        .distinct()
        .select(group_col, explode(dates).alias(date_col), lit(1).alias("_listed"))
    )
    return (
        sum_by([group_col, date_col], counts, date_spine)
        .filter(col("_listed") > 0)
        .drop("_listed")
    )


def add_previous_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    value: Column,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each key, and ``is_last``, which flags the key's last row.

    Without ``chunk``, each key is sorted in one task, which suits keys known to have few rows. Each
    ``chunk`` value must cover a contiguous run of rows, such as the date for time-ordered rows. Chunks
    are then sorted independently, and only their first and last rows go through the per-key window.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": lag(value).over(window),
            "is_last": lead(lit(1)).over(window).isNull(),
        }

    key_window_cols = build_window_columns(Window.partitionBy(key).orderBy(*order_by))
    if chunk is None:
        return df.withColumns(key_window_cols)
    chunk_window = Window.partitionBy(key, "_chunk").orderBy(*order_by)
    is_first = lag(lit(1)).over(chunk_window).isNull()
    chunked_df = df.withColumn("_chunk", chunk).withColumns(
        {**build_window_columns(chunk_window), "_is_first": is_first}
    )
    is_boundary = col("_is_first") | col("is_last")
    previous_value = when(col("_is_first"), key_window_cols["previous"]).otherwise(
        col("previous")
    )
    boundary_df = chunked_df.filter(is_boundary).withColumns(
        {**key_window_cols, "previous": previous_value}
    )
    return (
        chunked_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_chunk", "_is_first")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], chunk: Column, row_number_col: str
) -> DataFrame:
    """Assign global row numbers in the given order, starting at 1.

    ``chunk`` must be non-decreasing in that order and have low cardinality, such as one value per day.
    Chunks are numbered in parallel; only the cumulative sum of their sizes runs in a single partition.
    """
    chunked_df = df.withColumn("_chunk", chunk)
    chunk_offset = F.sum("_rows").over(Window.orderBy("_chunk")) - col("_rows")
    offsets_df = (
        chunked_df.groupBy("_chunk")
        .agg(count("*").alias("_rows"))
        .select("_chunk", chunk_offset.alias("_offset"))
    )
    chunk_row_number = row_number().over(
        Window.partitionBy("_chunk").orderBy(*order_by)
    )
    numbered_df = skew_join(
        chunked_df.withColumn(row_number_col, chunk_row_number),
        offsets_df,
        "_chunk",
        nulls_equal=True,
    )
    return numbered_df.withColumn(
        row_number_col, col("_offset") + col(row_number_col)
    ).drop("_chunk", "_offset")
