"""Queries for the reporting views and the dashboard KPI cards and charts built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import dashboard, history, views
from wardline.schema import INGESTION_METADATA, RUN_AUDIT
from wardline.sources.parquet import Snapshot


def vw_patient_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with their age group and registration month, excluding names."""
    return views.PATIENT_OVERVIEW.derive(Snapshot(spark, folder))


def vw_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return appointments with their month and the doctor's department and specialization."""
    return views.APPOINTMENT_DETAILS.derive(Snapshot(spark, folder))


def vw_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return admissions with their length of stay and month, repeated for each matching bill."""
    return views.ADMISSION_DETAILS.derive(Snapshot(spark, folder))


def vw_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return inpatient bills with the patient, department and month of their admission."""
    return views.REPORTED_BILLS.derive(Snapshot(spark, folder))


def vw_daily_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute admission counts and average length of stay by day and department without persisting them."""
    return views.DAILY_ADMISSIONS.derive(Snapshot(spark, folder))


def vw_daily_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute appointment counts by day and status without persisting them."""
    return views.DAILY_APPOINTMENTS.derive(Snapshot(spark, folder))


def vw_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run in the audit log, or no rows if the log is empty."""
    return views.LAST_RUN.derive(Snapshot(spark, folder))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all recorded runs, most recent first."""
    return history.build_run_history(Snapshot(spark, folder)[RUN_AUDIT])


def ingestion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file load with the previous load of the same file."""
    return history.build_ingestion_history(Snapshot(spark, folder)[INGESTION_METADATA])


def dashboard_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPI totals and the latest run for the dashboard header."""
    raw = Snapshot(spark, folder)
    return dashboard.cards(lambda view: view.condense(raw))


def total_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient count KPI."""
    return dashboard.total_patients(vw_patient_overview(spark, folder))


def total_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the appointment count KPI."""
    return dashboard.total_appointments(
        views.APPOINTMENT_DETAILS.condense(Snapshot(spark, folder))
    )


def total_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the admissions KPI, defined as the row count of the admissions view."""
    return dashboard.total_admissions(
        views.ADMISSION_DETAILS.condense(Snapshot(spark, folder))
    )


def total_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total billed KPI."""
    return dashboard.total_billed(
        views.REPORTED_BILLS.condense(Snapshot(spark, folder))
    )


def patients_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients by age group."""
    return dashboard.patients_by_age_group(vw_patient_overview(spark, folder))


def patients_by_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of patients by insurance type."""
    return dashboard.patients_by_insurance(vw_patient_overview(spark, folder))


def registrations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count patient registrations by month."""
    return dashboard.registrations_by_month(vw_patient_overview(spark, folder))


def appointments_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointments by status."""
    return dashboard.appointments_by_status(
        views.APPOINTMENT_DETAILS.condense(Snapshot(spark, folder))
    )


def appointments_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointments by the doctor's department."""
    return dashboard.appointments_by_department(
        views.APPOINTMENT_DETAILS.condense(Snapshot(spark, folder))
    )


def admissions_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct admissions in the admissions view by department."""
    return dashboard.admissions_by_department(
        views.ADMISSION_DETAILS.condense(Snapshot(spark, folder))
    )


def stay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box plot statistics for length of stay by department."""
    return dashboard.stay_distribution(
        views.ADMISSION_DETAILS.condense(Snapshot(spark, folder))
    )


def billing_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Sum billed amounts by admitting department."""
    return dashboard.billing_by_department(
        views.REPORTED_BILLS.condense(Snapshot(spark, folder))
    )


def charges_vs_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Return scatter plot data of service charges against insurance amount, one point per reported bill."""
    return dashboard.charges_vs_insurance(vw_billing(spark, folder))
