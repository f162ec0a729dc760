"""Queries for the staging tables, the star schema and their individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.functions import dates
from wardline.functions.categories import age_group
from wardline.jobs.constraints import stage_with_constraints
from wardline.operators import joins
from wardline.plans import star, views
from wardline.schema import ADMISSIONS, APPOINTMENTS, BILLING, DOCTORS, PATIENTS
from wardline.sources.parquet import Snapshot
from wardline.sources.warehouse import Warehouse


def staging_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients deduplicated by patient ID, with null ages filled with 0."""
    return star.staged(Snapshot(spark, folder), PATIENTS)


def staging_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return appointments that reference an existing patient."""
    return star.staged(Snapshot(spark, folder), APPOINTMENTS)


def staging_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return admissions that reference an existing patient, with length of stay added."""
    return star.staged(Snapshot(spark, folder), ADMISSIONS)


def staging_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return bills that reference an existing patient, including outpatient bills."""
    return star.staged(Snapshot(spark, folder), BILLING)


def admissions_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the admissions fact table by left joining staged admissions to their bills."""
    return star.admissions_billing(Snapshot(spark, folder))


def daily_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Write admission counts and average length of stay by day and department, then read the reporting view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "analytics.agg_daily_admissions",
        star.daily_admissions(staging_admissions(spark, folder)),
    )
    views.DAILY_ADMISSIONS.create(warehouse)
    return views.DAILY_ADMISSIONS.read(warehouse).orderBy("admission_date")


def daily_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Write appointment counts by day and status, then read the reporting view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "analytics.agg_daily_appointments",
        star.daily_appointments(staging_appointments(spark, folder)),
    )
    views.DAILY_APPOINTMENTS.create(warehouse)
    return views.DAILY_APPOINTMENTS.read(warehouse).orderBy("appointment_date")


def constrained_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage tables with primary and foreign keys enforced, and report retained and rejected row counts."""
    return stage_with_constraints(Snapshot(spark, folder), Warehouse.scratch(spark))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate patients by patient ID without filling null ages."""
    return star.unique_patients(Snapshot(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw patient rows with null ages filled with 0."""
    return star.apply_staging_transforms(PATIENTS, Snapshot(spark, folder)[PATIENTS])


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Add the length of stay in days to each raw admission."""
    return star.apply_staging_transforms(
        ADMISSIONS, Snapshot(spark, folder)[ADMISSIONS]
    )


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an age group to each raw patient row. Null ages are not filled, so they fall into the last group."""
    return Snapshot(spark, folder)[PATIENTS].select(
        "patient_id", "age", age_group().alias("age_group")
    )


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the month of each raw appointment."""
    month = dates.month_bucket("appointment_date").alias("appointment_month")
    return Snapshot(spark, folder)[APPOINTMENTS].select(
        "appointment_id", "appointment_date", month
    )


def keep_referenced(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw bills that reference an existing admission."""
    snapshot = Snapshot(spark, folder)
    return joins.skew_semi_join(snapshot[BILLING], snapshot[ADMISSIONS], ADMISSIONS.key)


def lookup_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Left join doctor department and specialization onto raw appointments. Duplicate doctor IDs fan out."""
    snapshot = Snapshot(spark, folder)
    return joins.lookup_dimension(
        snapshot[APPOINTMENTS],
        snapshot[DOCTORS],
        DOCTORS.key,
        ["department", "specialization"],
    )
