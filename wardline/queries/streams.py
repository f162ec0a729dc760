"""Queries that backfill each streaming job from the snapshot and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.ingest import describe_ingested
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENT_EDITS,
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    LANDING_LINES,
    PATIENTS,
)
from wardline.sources.parquet import Snapshot
from wardline.storage import new_work_folder
from wardline.streaming.admissions_fact import AdmissionsFactStream
from wardline.streaming.aggregates import DailyAdmissionsStream, DailyAppointmentsStream
from wardline.streaming.ingestion import AppointmentValidationStream, RawIngestStream
from wardline.streaming.job import backfill
from wardline.streaming.upserts import AppointmentEditStream, PatientStream


def stream_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream unparsed landing lines into the raw tables and return ingestion statistics per file."""
    job = RawIngestStream(spark, new_work_folder(spark, "stream"))
    backfill(job, Snapshot(spark, folder)[LANDING_LINES])
    tables = {table: sink.read() for table, sink in job.tables.items()}
    return describe_ingested(
        tables, job.quarantine.read(), job.log.read().select("file_name", "empty_lines")
    )


def stream_validate_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed appointments and return the invalid rows with their validation flags."""
    snapshot = Snapshot(spark, folder)
    job = AppointmentValidationStream(
        snapshot[PATIENTS], snapshot[DOCTORS], new_work_folder(spark, "stream")
    )
    backfill(job, snapshot[APPOINTMENTS])
    return job.rejects.read().select(
        "appointment_id", "patient_id", "doctor_id", *job.FLAGS
    )


def stream_patient_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed registrations into one cleaned row per patient, with its input row count."""
    job = PatientStream(spark, new_work_folder(spark, "stream"))
    backfill(job, Snapshot(spark, folder)[PATIENTS])
    return job.read()


def stream_daily_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed appointments by day and status, including late-arriving rows."""
    snapshot = Snapshot(spark, folder)
    job = DailyAppointmentsStream(snapshot[PATIENTS], new_work_folder(spark, "stream"))
    backfill(job, snapshot[APPOINTMENTS])
    return job.read()


def stream_daily_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute admission counts and average length of stay by day and department from a stream with late data."""
    snapshot = Snapshot(spark, folder)
    job = DailyAdmissionsStream(snapshot[PATIENTS], new_work_folder(spark, "stream"))
    backfill(job, snapshot[ADMISSIONS])
    return job.read()


def stream_admissions_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the admissions fact table from two streams. A bill may arrive before or after its admission."""
    snapshot = Snapshot(spark, folder)
    job = AdmissionsFactStream(snapshot[PATIENTS], new_work_folder(spark, "stream"))
    backfill(job, snapshot[ADMISSIONS], snapshot[BILLING])
    return job.read()


def stream_appointment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed edits, which may be late or duplicated, and return each edited appointment's latest state."""
    job = AppointmentEditStream(spark, new_work_folder(spark, "stream"))
    backfill(job, Snapshot(spark, folder)[APPOINTMENT_EDITS])
    return job.read()
