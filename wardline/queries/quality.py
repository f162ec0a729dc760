"""Data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wardline.jobs.load import load_staging_from_raw
from wardline.jobs.validate import check_name, validate
from wardline.operators import quality
from wardline.operators.frames import add_label_columns, create_empty_df, union_by_name
from wardline.plans import checks
from wardline.schema import (
    APPOINTMENTS,
    BILLING,
    FOREIGN_KEYS,
    NIGHTLY_FOREIGN_KEYS,
    PATIENTS,
    ForeignKey,
)
from wardline.session import run_concurrently
from wardline.sources.csv_files import read_csv, write_rejects
from wardline.sources.parquet import Snapshot
from wardline.sources.warehouse import Warehouse
from wardline.storage import new_work_folder


def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine nightly checks, write their reject files, and return a summary."""
    summary_df = validate(Snapshot(spark, folder), new_work_folder(spark, "rejects"))
    return summary_df.select(
        "check_name",
        "row_count",
        "issue_count",
        isnotnull("reject_file").alias("file_written"),
    )


def post_load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three acceptance checks on the published staging tables, and on the raw tables for comparison."""
    raw = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_staging_from_raw(raw, warehouse, (PATIENTS, APPOINTMENTS, BILLING))
    layers = {"raw": raw, "staging": warehouse.layer("staging")}
    return union_by_name(
        add_label_columns(checks.run_acceptance_checks(tables), layer=layer)
        for layer, tables in layers.items()
    )


def missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw rows with missing required values and list the affected columns."""
    return checks.find_missing_values(Snapshot(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find appointments with duplicate IDs, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_key_rows(
        Snapshot(spark, folder)[APPOINTMENTS], APPOINTMENTS.key
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the patient reject file and return its rows."""
    rejected_df = checks.rejects(Snapshot(spark, folder), PATIENTS)
    return write_rejects(
        rejected_df, new_work_folder(spark, "rejects"), check_name(PATIENTS)
    ).rows


def reject_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the billing reject file, if any rows are rejected, and read it back."""
    rejected_df = checks.rejects(Snapshot(spark, folder), BILLING)
    reject_file = write_rejects(
        rejected_df, new_work_folder(spark, "rejects"), check_name(BILLING)
    )
    return (
        read_csv(spark, reject_file.path, BILLING.schema)
        if reject_file.path
        else create_empty_df(spark, BILLING.schema)
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orphan rows for all five foreign keys to reject files and return a combined report."""
    raw = Snapshot(spark, folder)
    rejects_folder = new_work_folder(spark, "rejects")

    def write_orphans(foreign_key: ForeignKey) -> DataFrame:
        return write_rejects(
            checks.orphans(raw, foreign_key), rejects_folder, check_name(foreign_key)
        ).rows

    return checks.list_orphans(run_concurrently(spark, write_orphans, FOREIGN_KEYS))


def table_check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and rejected rows per table without writing reject files."""
    return checks.summarize_table_checks(Snapshot(spark, folder))


def fk_check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows for each nightly foreign key check without writing reject files."""
    return checks.summarize_foreign_key_checks(
        Snapshot(spark, folder), NIGHTLY_FOREIGN_KEYS
    )


def expect_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check that raw patient IDs are unique."""
    return checks.unique_patient_ids(Snapshot(spark, folder))


def expect_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every raw appointment references an existing patient."""
    return checks.appointments_have_patients(Snapshot(spark, folder))


def expect_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every raw bill's total equals its service charges minus the insurance amount."""
    return checks.bills_balance(Snapshot(spark, folder))


def date_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find discharges dated before admission, and admissions or appointments dated before patient registration."""
    return checks.find_date_order_violations(Snapshot(spark, folder))


def unexpected_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find misspelled and unknown category values, with a row count for each."""
    return checks.find_unexpected_categories(Snapshot(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count and value range of every raw column."""
    return checks.profile_source_columns(Snapshot(spark, folder))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed foreign key values that account for a disproportionate share of rows."""
    return checks.find_frequent_keys(Snapshot(spark, folder))
