"""Compute robust Mahalanobis distances per group in Spark SQL, using the minimum covariance determinant (MCD).

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows whose covariance
has the smallest determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen,
1999): select the rows closest to the current estimate, then re-estimate from them.

Each step is one aggregation. Rows are summed into narrow distance bins, and each group selects whole
bins plus a fraction of the next, so even very large groups are never sorted or collected. The
estimates stay in a DataFrame, so the number of groups is not limited either.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from wardline.operators.joins import skew_join
from wardline.storage import materialize, materialize_with_aggregate

# The distance grows by about 3% from one bin to the next.
BINS_PER_LOG_UNIT = 16
# A search has converged once a step changes its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.02


def add_robust_distances(
    df: DataFrame, dimensions: int, support: float = 0.75, max_steps: int = 20
) -> DataFrame:
    """Add the ``distance`` of each row's ``vector`` from the MCD estimate of the ``fitted`` rows in its ``group``.

    Every covariance is regularized by adding the identity matrix, so vectors should be scaled such that
    differences below one unit are negligible. Constant features and tiny groups then need no special case.
    The distance is null for groups with no fitted rows. The input is read repeatedly and should be materialized.
    """
    estimates = fit_estimates(df.filter("fitted"), dimensions, support, max_steps)
    joined = skew_join(
        df, estimates.select("group", "center", "precision"), "group", "left"
    )
    return joined.withColumn("distance", sqrt(_squared_distance(dimensions))).drop(
        "center", "precision"
    )


def fit_estimates(
    df: DataFrame, dimensions: int, support: float, max_steps: int
) -> DataFrame:
    """Estimate the ``center``, covariance ``log_determinant`` and flattened ``precision`` matrix of each ``group``.

    Two searches run in parallel, initialized from the medians and the means; the one with the lower
    determinant is returned.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least one half and below 1")
    estimates = materialize(_starts(df, dimensions))
    for _ in range(max_steps):
        joined = skew_join(df, estimates, "group")
        delta = coalesce(F.abs(col("log_determinant") - col("previous")), lit(math.inf))
        estimates, max_delta = materialize_with_aggregate(
            _run_concentration_step(joined, dimensions, support), F.max(delta)
        )
        if (max_delta or 0) < CONVERGENCE_TOLERANCE:
            break
    best = F.min(struct("log_determinant", "center", "precision")).alias("best")
    return materialize(estimates.groupBy("group").agg(best).select("group", "best.*"))


def _starts(df: DataFrame, dimensions: int) -> DataFrame:
    """Build initial estimates with diagonal covariance: medians with IQR-based variances, and means with variances."""
    features = [col("vector")[i] for i in range(dimensions)]
    summary = df.groupBy("group").agg(
        array(
            *(percentile_approx(feature, [0.25, 0.5, 0.75]) for feature in features)
        ).alias("quartiles"),
        array(*map(avg, features)).alias("means"),
        array(*map(var_pop, features)).alias("variances"),
    )

    def build_estimate(search_id: int, center: Column, variances: Column) -> Column:
        precision = _build_matrix(
            dimensions, lambda i, j: when(i == j, 1 / (variances[i] + 1)).otherwise(0.0)
        )
        return struct(
            lit(search_id).alias("search"),
            center.alias("center"),
            precision.alias("precision"),
        )

    medians = transform("quartiles", lambda quartiles: quartiles[1])
    iqr_variances = transform(
        "quartiles", lambda q: ((q[2] - q[0]) / (2 * NormalDist().inv_cdf(0.75))) ** 2
    )
    estimates = array(
        build_estimate(0, medians, iqr_variances),
        build_estimate(1, col("means"), col("variances")),
    )
    return summary.select(
        "group", inline(estimates), lit(None).cast("double").alias("log_determinant")
    )


def _run_concentration_step(
    df: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Compute the next estimates from rows already joined to the current estimates."""
    pairs = list(combinations_with_replacement(range(dimensions), 2))
    vector = col("vector")
    terms = [
        *(vector[i] for i in range(dimensions)),
        *(vector[i] * vector[j] for i, j in pairs),
    ]
    distance_bin = floor(
        log1p(_squared_distance(dimensions)) * BINS_PER_LOG_UNIT
    ).alias("ring")
    bins = df.groupBy(
        "group", "search", col("log_determinant").alias("previous"), distance_bin
    ).agg(count("*").alias("rows"), array(*map(F.sum, terms)).alias("sums"))

    search_window = Window.partitionBy("group", "search")
    preceding_rows = F.sum("rows").over(search_window.orderBy("ring")) - col("rows")
    rows_needed = ceil(support * F.sum("rows").over(search_window)) - preceding_rows
    selected_bins = bins.withColumn(
        "share", least(lit(1.0), rows_needed / col("rows"))
    ).filter("share > 0")
    weight = col("share")
    means = (
        F.sum(weight * col("sums")[k]) / F.sum(weight * col("rows"))
        for k in range(len(terms))
    )
    moments = selected_bins.groupBy("group", "search", "previous").agg(
        array(*means).alias("moments")
    )

    moment = col("moments")
    cells = [
        (min(i, j), max(i, j)) for i in range(dimensions) for j in range(dimensions)
    ]
    product_indices = lit([dimensions + pairs.index(cell) for cell in cells])
    correction = _consistency_factor(dimensions, support)

    def covariance(i: Column, j: Column) -> Column:
        return correction * (
            moment[product_indices[i * dimensions + j]] - moment[i] * moment[j]
        ) + (i == j).cast("double")

    inverted = moments.withColumn(
        "inverted", _invert(_build_matrix(dimensions, covariance), dimensions)
    )
    return inverted.select(
        "group",
        "search",
        "previous",
        F.slice(moment, 1, dimensions).alias("center"),
        "inverted.*",
    )


def _squared_distance(dimensions: int) -> Column:
    centered = [col("vector")[i] - col("center")[i] for i in range(dimensions)]
    terms = (
        col("precision")[i * dimensions + j]
        * centered[i]
        * centered[j]
        * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return greatest(reduce(add, terms), lit(0.0))


def _build_matrix(
    dimensions: int, cell_func: Callable[[Column, Column], Column]
) -> Column:
    """Build a square matrix as a flat row-major array from a function of the row and column indices."""
    indices = sequence(lit(0), lit(dimensions - 1))
    return flatten(
        transform(indices, lambda i: transform(indices, lambda j: cell_func(i, j)))
    )


def _invert(matrix: Column, dimensions: int) -> Column:
    """Invert a matrix by in-place Gauss-Jordan elimination. A positive definite matrix needs no row swaps."""

    def eliminate(state: Column, k: Column) -> Column:
        def get_cell(i: Column, j: Column) -> Column:
            return state["precision"][i * dimensions + j]

        def update_cell(i: Column, j: Column) -> Column:
            scaled = when(j == k, 1.0).otherwise(get_cell(k, j)) / get_cell(k, k)
            return when(i == k, scaled).otherwise(
                when(j == k, 0.0).otherwise(get_cell(i, j)) - get_cell(i, k) * scaled
            )

        log_determinant = state["log_determinant"] + log(get_cell(k, k))
        return struct(
            _build_matrix(dimensions, update_cell).alias("precision"),
            log_determinant.alias("log_determinant"),
        )

    initial = struct(matrix.alias("precision"), lit(0.0).alias("log_determinant"))
    return aggregate(sequence(lit(0), lit(dimensions - 1)), initial, eliminate)


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the MCD consistency correction (Croux and Haesbroeck, 1999).

    This is the ratio of a normal distribution's covariance to that of its central ``support`` fraction.
    Chi-squared variables are approximated as cubes of normal variables (Wilson and Hilferty, 1931).
    """

    def cube_root_dist(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof))) * dof ** (1 / 3)

    return support / cube_root_dist(dimensions + 2).cdf(
        cube_root_dist(dimensions).inv_cdf(support)
    )
