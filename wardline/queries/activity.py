"""Reports on patients, doctors and departments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import activity, identity, patient_flow
from wardline.schema import PATIENTS
from wardline.sources.parquet import Snapshot


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize appointments, stays and bills in one row per patient."""
    return activity.build_patient_summary(Snapshot(spark, folder))


def doctor_monthly_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointments by status and distinct patients seen, per doctor and month."""
    return activity.compute_doctor_workload(Snapshot(spark, folder))


def department_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate appointments, admissions, mean length of stay and amount billed per department and month."""
    return activity.build_department_scorecard(Snapshot(spark, folder))


def no_show_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute no-show rates by age group, insurance type and visit type."""
    return activity.compute_no_show_rates(Snapshot(spark, folder))


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly patient retention for each registration-month cohort."""
    return activity.compute_cohort_retention(Snapshot(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient counts per department, by month and across all months."""
    return activity.estimate_distinct_patients(Snapshot(spark, folder))


def daily_admissions_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled daily admissions per department, with a seven-day moving average."""
    return patient_flow.compute_admissions_trend(Snapshot(spark, folder))


def daily_bed_census(spark: SparkSession, folder: str) -> DataFrame:
    """Compute end-of-day bed occupancy per department."""
    return patient_flow.compute_bed_census(Snapshot(spark, folder))


def readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finished stay with the patient's next admission, flagging readmissions within 30 days."""
    return patient_flow.find_readmissions(Snapshot(spark, folder))


def discharge_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return each finished stay with its first completed follow-up visit and the count within 30 days."""
    return patient_flow.find_discharge_follow_ups(Snapshot(spark, folder))


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping stays and same-day transfers into episodes and compute their duration."""
    return patient_flow.build_care_episodes(Snapshot(spark, folder))


def doctor_handover_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each doctor's PageRank centrality in the patient handover graph."""
    return patient_flow.compute_handover_rank(Snapshot(spark, folder))


def duplicate_patient_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patient ids that likely belong to the same person."""
    return identity.find_duplicate_clusters(Snapshot(spark, folder)[PATIENTS])
