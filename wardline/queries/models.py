"""Queries that return model predictions and scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.models import forecast, patients, visits
from wardline.models.unusual_bills import score_bills
from wardline.plans.patient_flow import count_daily_admissions
from wardline.sources.parquet import Snapshot

# Train/test split: models train on data before this date and are evaluated on the rest.
CUTOFF = date(2025, 7, 1)


def no_show_model(spark: SparkSession, folder: str, cutoff: date = CUTOFF) -> DataFrame:
    """Return the predicted no-show probability and actual outcome for due appointments on or after the cutoff."""
    return visits.predict_no_shows(Snapshot(spark, folder), cutoff)


def stay_length_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted and actual length of stay for admissions on or after the cutoff."""
    return visits.predict_stay_lengths(Snapshot(spark, folder), cutoff)


def admissions_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a four-week-ahead admissions forecast against each department's latest 28 days of actuals."""
    return forecast.backtest_admissions(count_daily_admissions(Snapshot(spark, folder)))


def estimate_missing_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Impute an age and age group for each patient with a missing age."""
    return patients.estimate_missing_ages(Snapshot(spark, folder))


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment patients by age, visits, admissions and amount billed."""
    return patients.segment_patients(Snapshot(spark, folder))


def unusual_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill with an anomaly score for its amounts and a review flag."""
    return score_bills(Snapshot(spark, folder))
