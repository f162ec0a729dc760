"""Queries that apply the snapshot's edits to tables persisted from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from wardline.jobs.corrections import (
    DAILY_AGGREGATE_KEYS,
    AppointmentFact,
    PatientDimension,
    split_into_ordered_batches,
)
from wardline.jobs.load import load_staging_from_raw
from wardline.jobs.orphans import OrphanQuarantine
from wardline.jobs.refresh import refresh
from wardline.operators.frames import add_label_columns, union_by_name, sum_by
from wardline.plans import history
from wardline.plans.edits import upsert_latest_edits
from wardline.plans.views import PATIENT_OVERVIEW, create_views
from wardline.schema import (
    APPOINTMENT_EDITS,
    APPOINTMENTS,
    PATIENT_ACTIVITY_TABLES,
    PATIENT_EDITS,
    PATIENTS,
)
from wardline.sources.landing import land_tables
from wardline.sources.parquet import Snapshot
from wardline.sources.warehouse import Warehouse
from wardline.storage import materialize, new_work_folder


def merge_patient_edits(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Initialize the patient dimension, upsert the edits in batches, and return the result."""
    snapshot = Snapshot(spark, folder)
    dimension = PatientDimension(spark, new_work_folder(spark, "patients"))
    dimension.initialize(snapshot[PATIENTS])
    for batch_df in split_into_ordered_batches(snapshot[PATIENT_EDITS], batches):
        dimension.apply(batch_df)
    return dimension.read()


def patient_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 patient history, with a validity interval for each version."""
    return history.build_patient_scd2(Snapshot(spark, folder))


def insurance_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each appointment with the patient's insurance as of that date and their current insurance."""
    return history.join_insurance_as_of_visit(Snapshot(spark, folder))


def incremental_daily_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the appointment fact table and return daily counts before and after merging the edits."""
    snapshot = Snapshot(spark, folder)
    fact = AppointmentFact(snapshot[PATIENTS], new_work_folder(spark, "appointments"))
    fact.initialize(snapshot[APPOINTMENTS])
    before_df = fact.read_daily().withColumnRenamed("appointment_count", "count_before")
    fact.apply(snapshot[APPOINTMENT_EDITS])
    after_df = fact.read_daily().withColumnRenamed("appointment_count", "count_after")
    return sum_by(DAILY_AGGREGATE_KEYS, before_df, after_df)


def recover_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orphan rows, stage those whose patient is added by an edit, and return each row's recovery status."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_staging_from_raw(snapshot, warehouse, (PATIENTS, *PATIENT_ACTIVITY_TABLES))
    quarantine = OrphanQuarantine(warehouse)
    quarantine.hold(snapshot)
    quarantine.release(snapshot[PATIENT_EDITS])
    status_columns = [
        "patient_id",
        isnotnull("recovered_at").alias("recovered"),
        "recovered_at",
    ]
    return union_by_name(
        add_label_columns(
            quarantine.ledger(table).select(
                col(table.key).alias("record_id"), *status_columns
            ),
            table_name=table.name,
        )
        for table in PATIENT_ACTIVITY_TABLES
    )


def refresh_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh before and after applying edits to the patient file, and compare counts by insurance type."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    landing = land_tables(
        spark, snapshot, new_work_folder(spark, "landing"), compressed=True
    )
    refresh(landing, warehouse, retry_delay=0)
    create_views(warehouse)
    before_df = materialize(_summarize_by_insurance_type(warehouse, "before"))

    patients_df = upsert_latest_edits(
        snapshot[PATIENTS], snapshot[PATIENT_EDITS], PATIENTS
    )
    land_tables(
        spark,
        {PATIENTS: patients_df},
        landing.folder,
        (PATIENTS,),
        replace=True,
        compressed=True,
    )
    refresh(landing, warehouse, retry_delay=0)
    comparison_df = sum_by(
        ["insurance_type"], before_df, _summarize_by_insurance_type(warehouse, "after")
    )
    metric_columns = [
        "patients_before",
        "patients_after",
        "appointments_before",
        "appointments_after",
    ]
    return comparison_df.select("insurance_type", *metric_columns)


def _summarize_by_insurance_type(warehouse: Warehouse, run: str) -> DataFrame:
    appointment_counts_df = (
        warehouse.read("analytics.fact_appointments").groupBy(PATIENTS.key).count()
    )
    return (
        PATIENT_OVERVIEW.read(warehouse)
        .join(appointment_counts_df, PATIENTS.key, "left")
        .groupBy("insurance_type")
        .agg(
            count("*").alias(f"patients_{run}"),
            F.sum("count").alias(f"appointments_{run}"),
        )
    )
