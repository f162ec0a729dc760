"""Tests for statistics, sketches and sampling against exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tests.comparison import assert_same_rows, values
from wardline.operators.sampling import sample_per_group, top_per_group
from wardline.operators.statistics import (
    WEIGHT_COLUMN,
    approx_percentiles,
    compute_box_plot_stats,
    fit_line,
)
from wardline.queries import billing


@pytest.mark.parametrize(("quantile_type", "method"), [(5, "hazen"), (7, "linear")])
def test_box_plot_stats_match_numpy_with_and_without_weights(
    spark, quantile_type, method
):
    rng = random.Random(1)
    groups = {
        size: rng.choices([-40, 90, *range(12)], k=size)
        for size in (1, 2, 3, 4, 5, 10, 101)
    }
    expected = []
    for group, days in groups.items():
        q1, median, q3 = map(float, np.quantile(days, [0.25, 0.5, 0.75], method=method))
        inliers = [
            value
            for value in days
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        summary = (min(days), q1, median, q3, max(days))
        expected.append(
            (
                group,
                len(days),
                *summary,
                min(inliers),
                max(inliers),
                len(days) - len(inliers),
            )
        )
    rows = [(group, value) for group, days in groups.items() for value in days] + [
        (None, 1),
        (1, None),
    ]
    df = spark.createDataFrame(rows, "g int, days int")
    for input_df in (df, df.groupBy("g", "days").agg(count("*").alias(WEIGHT_COLUMN))):
        assert_same_rows(
            compute_box_plot_stats(input_df, "g", "days", quantile_type), expected
        )


def test_fit_line_handles_zero_variance(spark):
    points = {
        "rising": [(1, 3), (2, 5), (3, 7)],
        "flat": [(1, 4), (2, 4)],
        "upright": [(1, 1), (1, 2), (2, None)],
    }
    df = spark.createDataFrame(
        [(name, *xy) for name in points for xy in points[name]],
        "g string, x int, y int",
    )
    expected = [
        ("rising", 3, 2.0, 1.0, 1.0),
        ("flat", 2, 0.0, 4.0, None),
        ("upright", 2, None, None, None),
    ]
    assert_same_rows(fit_line(df, "g", "x", "y"), expected)


def test_weights_match_repeated_rows_in_regression_quantiles_and_sampling(spark):
    rng = random.Random(2)
    points = [
        ("g", rng.randrange(10**6), rng.randrange(500), rng.choice([1, 1, 2, 40]))
        for _ in range(3000)
    ]
    weighted_df = spark.createDataFrame(
        points, f"g string, x int, y int, {WEIGHT_COLUMN} long"
    )
    exploded_df = weighted_df.withColumn(
        "copy", explode(sequence(lit(1), WEIGHT_COLUMN))
    ).drop(WEIGHT_COLUMN, "copy")
    assert_same_rows(
        fit_line(weighted_df, "g", "x", "y"), fit_line(exploded_df, "g", "x", "y")
    )
    assert_same_rows(
        sample_per_group(weighted_df, "g", 50, 1, "n"),
        sample_per_group(exploded_df, "g", 50, 1, "n"),
    )
    sorted_x = values(exploded_df, "x")
    for _, pct, n, estimate in approx_percentiles(
        weighted_df, "g", "x", [1, 50, 99]
    ).collect():
        assert n == len(sorted_x)
        assert (
            bisect_left(sorted_x, estimate) / n - 0.003
            <= pct / 100
            <= bisect_right(sorted_x, estimate) / n + 0.003
        )


def ks_distance(sample: list, population: list) -> float:
    """Return the Kolmogorov-Smirnov distance between the empirical CDFs of the sample and the population."""
    sample, population = sorted(sample), sorted(population)
    return max(
        abs(
            bisect_left(sample, x) / len(sample)
            - bisect_left(population, x) / len(population)
        )
        for x in population
    )


def test_duplicates_are_sampled_independently_regardless_of_row_order(spark):
    value = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(9000).select(lit("g").alias("g"), value.alias("value"))
    sample = values(sample_per_group(df, "g", 600, 42, "n"), "value")
    assert 160 < sample.count(-1) < 240
    assert sample == values(
        sample_per_group(df.repartition(7, "value"), "g", 600, 42, "n"), "value"
    )
    assert sample != values(sample_per_group(df, "g", 600, 43, "n"), "value")


@pytest.mark.parametrize("size", [3, 1500])
def test_top_per_group_returns_first_n_rows_with_ranks(spark, size):
    top_df = top_per_group(
        spark.range(8000).withColumn("g", col("id") % 2), "g", ["id"], size, "rank"
    )
    assert_same_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(2 * size)])
