"""A four-week forecast of each department's daily admissions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from wardline.storage import materialize

HORIZON_DAYS = 28
LEVEL_WEEKS = 8
LEVEL_DAYS = 7 * LEVEL_WEEKS
# A whole number of weeks, so that dates a year apart fall on the same weekday.
YEAR_DAYS = 364
# Admission count at which a department's weekly pattern and the hospital-wide prior have equal weight.
WEEKDAY_PRIOR_WEIGHT = 500.0
# Pseudocount of admissions added to both periods to smooth the yearly seasonal factor.
SEASONAL_PRIOR_WEIGHT = 50.0


def forecast_admissions(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Forecast admissions for the 28 days starting at ``start_date``, using the history before it.

    ``daily_counts`` has an ``admissions_count`` per ``department`` and ``calendar_date``. The baseline
    is the department's mean for each weekday over the last eight weeks. That is noisy, so it is
    shrunk towards a smooth model: the recent daily mean, times the weekday's weight over a year,
    times the hospital-wide seasonal factor for the same weeks a year earlier. Shrinkage is limited
    to the share of the difference explained by sampling variance (James and Stein, 1961), which
    protects the forecast when a bulk entry or a reorganization distorts the model.
    """
    start = lit(start_date).cast("date")
    history_df = materialize(
        _aggregate_department_history(
            daily_counts.withColumn("days_ago", datediff(start, "calendar_date"))
        )
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in history_df.drop("department", "span").columns
    ]
    hospital_totals = history_df.agg(
        zeroifnull(F.max("span")).alias("span"), *sum_exprs
    ).first()

    means = [col(f"recent_{day}") / LEVEL_WEEKS for day in range(7)]
    level = col("recent") / LEVEL_DAYS * _compute_seasonal_factor(hospital_totals)
    diffs = [
        level * weight - mean
        for weight, mean in zip(
            _compute_weekday_weights(hospital_totals), means, strict=True
        )
    ]
    # Each mean's variance and its squared difference from the model are both summed over the weekdays.
    variance = (
        col("recent_squares") / LEVEL_WEEKS - sum(mean**2 for mean in means)
    ) / (LEVEL_WEEKS - 1)
    shrinkage = zeroifnull(
        try_divide(variance, greatest(variance, sum(diff**2 for diff in diffs)))
    )
    weekly_df = history_df.withColumns(
        {"means": array(means), "gaps": array(diffs), "trust": shrinkage}
    )

    weekday = F.weekday("forecast_date")
    forecast = col("means")[weekday] + col("trust") * col("gaps")[weekday]
    horizon_df = weekly_df.withColumn(
        "forecast_date", explode(sequence(start, date_add(start, HORIZON_DAYS - 1)))
    )
    return horizon_df.select(
        "department", "forecast_date", forecast.alias("forecast_count")
    )


def backtest_admissions(daily_counts: DataFrame) -> DataFrame:
    """Hold out the latest 28 days and return their forecast and actual counts."""
    start_date = daily_counts.agg(
        date_sub(F.max("calendar_date"), HORIZON_DAYS - 1)
    ).first()[0]
    actual_df = daily_counts.withColumnRenamed("calendar_date", "forecast_date")
    join_keys = ["department", "forecast_date"]
    joined_df = forecast_admissions(daily_counts, start_date).join(
        actual_df, join_keys, "left"
    )
    return joined_df.select(
        *join_keys,
        zeroifnull("admissions_count").alias("actual_count"),
        "forecast_count",
    )


def _aggregate_department_history(daily_counts: DataFrame) -> DataFrame:
    """Return each department's history length in days and its admission totals for the model's lookback periods."""
    admissions = col("admissions_count")
    weekday = F.weekday("calendar_date")

    def sum_period(
        min_days_ago: int, max_days_ago: int, value: Column = admissions
    ) -> Column:
        return zeroifnull(
            F.sum(when(col("days_ago").between(min_days_ago, max_days_ago), value))
        )

    return daily_counts.groupBy("department").agg(
        F.max("days_ago").alias("span"),
        sum_period(1, LEVEL_DAYS).alias("recent"),
        sum_period(1, LEVEL_DAYS, admissions**2).alias("recent_squares"),
        sum_period(YEAR_DAYS + 1, YEAR_DAYS + LEVEL_DAYS).alias("recent_last_year"),
        sum_period(YEAR_DAYS - HORIZON_DAYS + 1, YEAR_DAYS).alias("ahead_last_year"),
        *(
            sum_period(1, LEVEL_DAYS, when(weekday == day, admissions)).alias(
                f"recent_{day}"
            )
            for day in range(7)
        ),
        *(
            sum_period(1, YEAR_DAYS, when(weekday == day, admissions)).alias(
                f"yearly_{day}"
            )
            for day in range(7)
        ),
    )


def _compute_weekday_weights(hospital_totals: Row) -> list[Column]:
    """Return seven weekday weights with mean 1. Small departments are shrunk towards the hospital-wide pattern."""
    weekday_cols = [f"yearly_{day}" for day in range(7)]
    smoothed_counts = {name: hospital_totals[name] + 1 for name in weekday_cols}
    prior = {
        name: WEEKDAY_PRIOR_WEIGHT * count / sum(smoothed_counts.values())
        for name, count in smoothed_counts.items()
    }
    return [
        7
        * (col(name) + prior[name])
        / (sum(map(col, weekday_cols)) + WEEKDAY_PRIOR_WEIGHT)
        for name in weekday_cols
    ]


def _compute_seasonal_factor(hospital_totals: Row) -> float:
    """Return last year's ratio of horizon to lookback admission rates. Days before the history use the recent mean."""

    def impute_total(admissions: int, max_days_ago: int, period_days: int) -> float:
        missing_days = min(max(max_days_ago - hospital_totals.span, 0), period_days)
        return admissions + missing_days * hospital_totals.recent / LEVEL_DAYS

    baseline = (
        impute_total(
            hospital_totals.recent_last_year, YEAR_DAYS + LEVEL_DAYS, LEVEL_DAYS
        )
        * HORIZON_DAYS
        / LEVEL_DAYS
    )
    return (
        impute_total(hospital_totals.ahead_last_year, YEAR_DAYS, HORIZON_DAYS)
        + SEASONAL_PRIOR_WEIGHT
    ) / (baseline + SEASONAL_PRIOR_WEIGHT)
