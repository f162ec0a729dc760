"""Adjust event probabilities for a categorical feature, shrinking effects that have little support in the data.

The adjustments are kept in a DataFrame and joined back, so high-cardinality categories are supported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, zeroifnull

from wardline.operators.joins import skew_join
from wardline.storage import materialize_with_aggregate

# Number of standard errors subtracted from the estimated between-category variance.
SIGNIFICANCE_THRESHOLD = 2


def adjust_probabilities(df: DataFrame, category_col: str) -> DataFrame:
    """Adjust each row's ``chance`` towards its category's observed rate, ``events`` / ``trials``.

    Uses credibility weighting (Buehlmann and Straub, 1970). Per-category residuals are compared
    with the sampling variance. If that variance explains them, nothing is adjusted; otherwise
    categories with more trials get more weight. Null is treated as its own category, and
    categories without trials are not adjusted. The input is scanned twice.
    """
    probability = col("chance")
    trials = col("trials")
    category_stats = df.groupBy(category_col).agg(
        F.sum(trials).alias("trials"),
        F.sum(trials * probability).alias("expected"),
        F.sum(col("events") - trials * probability).alias("surplus"),
        F.sum(trials * probability * (1 - probability)).alias("noise"),
    )
    residual = col("surplus")
    variance = col("noise")
    sums = array(
        *(
            zeroifnull(F.sum(term))
            for term in (residual**2 - variance, variance, variance**2)
        )
    )
    category_stats, (excess_var, sum_var, sum_squared_var) = materialize_with_aggregate(
        category_stats.filter(variance > 0), sums
    )
    excess_var -= SIGNIFICANCE_THRESHOLD * math.sqrt(2 * sum_squared_var + sum_var)
    if excess_var <= 0:
        return df

    adjusted_events = col("expected") + residual * variance / (
        variance + sum_squared_var / excess_var
    )
    odds_ratio = _odds(adjusted_events / trials) / _odds(col("expected") / trials)
    joined_df = skew_join(
        df,
        category_stats.select(category_col, odds_ratio.alias("_factor")),
        category_col,
        "left",
        nulls_equal=True,
    )
    weight = probability * coalesce("_factor", lit(1.0))
    return joined_df.withColumn("chance", weight / (weight + (1 - probability))).drop(
        "_factor"
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
