"""Chart statistics: frequencies, shares, box plots, linear regression and quantiles.

Rows with a null group are excluded because charts do not display unknown categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

# Rank of quantile p among n ascending values, keyed by Hyndman and Fan (1996) quantile type.
QUANTILE_RANKS = {
    5: lambda n, p: n * p + 0.5,
    7: lambda n, p: (n - 1) * p + 1,
}
WHISKER_IQR_MULTIPLIER = 1.5
# Optional frequency weight column: how many rows each row represents. All statistics here honour it.
WEIGHT_COLUMN = "weight"


def row_weight(df: DataFrame) -> Column:
    """Return the weight column, or a constant 1 if the DataFrame is unweighted."""
    return (col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else lit(1)).alias(
        WEIGHT_COLUMN
    )


def weighted_count(df: DataFrame) -> Column:
    """Return an aggregate that sums the weights, or counts rows if the DataFrame is unweighted."""
    return (
        zeroifnull(F.sum(WEIGHT_COLUMN)) if WEIGHT_COLUMN in df.columns else count("*")
    )


def count_by_category(df: DataFrame, category_col: str, count_col: str) -> DataFrame:
    """Return the weighted row count per non-null category."""
    return (
        df.filter(isnotnull(category_col))
        .groupBy(category_col)
        .agg(weighted_count(df).alias(count_col))
    )


def with_share(df: DataFrame, amount_col: str) -> DataFrame:
    """Add each row's ``share`` of the ``amount_col`` total."""
    return df.withColumn(
        "share", try_divide(amount_col, df.agg(F.sum(amount_col)).scalar())
    )


def compute_box_plot_stats(
    df: DataFrame, group_col: str, value_col: str, quantile_type: int = 5
) -> DataFrame:
    """Compute exact box plot statistics per group for a discrete value, such as a number of days.

    Rows are pre-aggregated into a histogram, so the sort size per group depends on its distinct
    values rather than its row count. Whiskers end at the most extreme values within 1.5 times
    the interquartile range (IQR) of the box.
    """
    group_window = Window.partitionBy(group_col)
    cumulative_window = group_window.orderBy(value_col)
    value = col(value_col)
    weight = col("_rows")
    last_rank = col("_last_rank")

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(last_rank >= rank, value)).over(group_window).cast("double")

    def quantile(p: float) -> Column:
        rank = least(
            greatest(QUANTILE_RANKS[quantile_type](col("n"), p), lit(1.0)), col("n")
        )
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (rank - floor(rank)) * (upper - lower)

    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    within_fences = value.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, value_col)
        .agg(weighted_count(df).alias("_rows"))
        .withColumns(
            {
                "n": F.sum(weight).over(group_window),
                "_last_rank": F.sum(weight).over(cumulative_window),
            }
        )
        .withColumns(
            {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}
        )
        .groupBy(group_col, "n", "q1", "median", "q3")
        .agg(
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.min(when(within_fences, value)).alias("lower_whisker"),
            F.max(when(within_fences, value)).alias("upper_whisker"),
            F.sum(when(within_fences, 0).otherwise(weight)).alias("outlier_count"),
        )
        .select(
            group_col,
            "n",
            "min",
            "q1",
            "median",
            "q3",
            "max",
            "lower_whisker",
            "upper_whisker",
            "outlier_count",
        )
    )


def fit_line(df: DataFrame, group_col: str, x_col: str, y_col: str) -> DataFrame:
    """Fit a least-squares line of ``y_col`` on ``x_col`` per group, with their Pearson correlation.

    Spark's numerically stable moment aggregates do not support weights, so moments are computed per
    distinct weight (there are few) and then pooled. Constant columns are detected from their exact
    min and max rather than from a floating-point variance.
    """
    axes = {"x": x_col, "y": y_col}
    axis_pairs = ("xx", "xy", "yy")
    strata = df.dropna(subset=[group_col, x_col, y_col]).groupBy(
        group_col, row_weight(df)
    )
    strata = strata.agg(
        weighted_count(df).alias("n"),
        *(avg(col(name).cast("double")).alias(axis) for axis, name in axes.items()),
        *(F.min(name).alias(f"min_{axis}") for axis, name in axes.items()),
        *(F.max(name).alias(f"max_{axis}") for axis, name in axes.items()),
        *(covar_pop(axes[a], axes[b]).alias(a + b) for a, b in axis_pairs),
    )
    group_window = Window.partitionBy(group_col)
    n = col("n")
    means = {
        f"mean_{axis}": F.sum(n * col(axis)).over(group_window)
        / F.sum(n).over(group_window)
        for axis in axes
    }
    deviations = {axis: col(axis) - col(f"mean_{axis}") for axis in axes}
    pooled = {
        a + b: F.sum(n * (col(a + b) + deviations[a] * deviations[b]))
        for a, b in axis_pairs
    }
    x_varies, y_varies = (F.min(f"min_{axis}") < F.max(f"max_{axis}") for axis in axes)
    slope = when(x_varies, when(y_varies, pooled["xy"] / pooled["xx"]).otherwise(0.0))
    return (
        strata.withColumns(means)
        .groupBy(group_col)
        .agg(
            F.sum(n).alias("n"),
            slope.alias("slope"),
            (F.max("mean_y") - slope * F.max("mean_x")).alias("intercept"),
            when(
                x_varies & y_varies, pooled["xy"] / sqrt(pooled["xx"] * pooled["yy"])
            ).alias("correlation"),
        )
    )


def approx_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Return an ``estimate`` per group and ``pct``, with a rank error of at most ``2 * n / accuracy``.

    Spark's sketch does not support weights, so the rows of each distinct weight are summarized by evenly
    spaced quantiles. Each represents an equal share of those rows, and the estimate is chosen among them.
    """
    quantiles = percentile_approx(value_col, _midpoints(accuracy), accuracy)
    strata = df.dropna(subset=[group_col, value_col]).groupBy(group_col, row_weight(df))
    summaries = strata.agg(weighted_count(df).alias("_rows"), quantiles.alias("_marks"))
    histogram = summaries.select(
        group_col, "_rows", explode("_marks").alias("_value")
    ).groupBy(group_col, "_value")
    group_window = Window.partitionBy(group_col)
    weight_sum = F.sum(F.sum("_rows"))
    cumulative_window = group_window.orderBy("_value")
    ranked = histogram.agg(
        weight_sum.over(group_window).alias("_all"),
        weight_sum.over(cumulative_window).alias("_up_to"),
    )
    candidates = ranked.withColumn("pct", explode(lit(list(percentiles)))).filter(
        "_up_to / _all >= pct / 100"
    )
    n = call_function("div", F.max("_all"), lit(accuracy))
    return candidates.groupBy(group_col, "pct").agg(
        n.alias("n"), F.min("_value").alias("estimate")
    )


def _midpoints(num_bins: int) -> Column:
    """Return the midpoints of equal bins over [0, 1] as one array literal, avoiding a JVM call per element."""
    return expr(
        f"array({', '.join(f'{(i + 0.5) / num_bins}D' for i in range(num_bins))})"
    )
