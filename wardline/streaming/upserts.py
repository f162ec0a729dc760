"""Streaming upserts that maintain one current row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardline.operators.cleaning import dedup_by_key, latest_by_key
from wardline.operators.joins import skew_anti_join
from wardline.plans.edits import EDIT_ORDER
from wardline.plans.star import apply_staging_transforms
from wardline.schema import APPOINTMENT_EDITS, APPOINTMENTS, BIGINT, PATIENTS, columns
from wardline.sources.batches import BatchTable, MergeTable
from wardline.streaming.job import StreamJob


class PatientStream(StreamJob):
    """Deduplicate registrations into one cleaned row per patient.

    Ages are stored as received and imputed on read, so deduplication keeps the same row
    as the nightly cleaning would.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        schema = columns(PATIENTS.schema, rows_seen=BIGINT)
        self._patients = MergeTable(
            spark, f"{folder}/patients", schema, PATIENTS.key, self._combine
        )

    def apply(self, df: DataFrame, batch_number: int) -> None:
        self._patients.merge(batch_number, df.withColumn("rows_seen", lit(1)))

    def read(self) -> DataFrame:
        """Return the patient dimension as of the last completed batch, with ``rows_seen`` for each id."""
        return apply_staging_transforms(PATIENTS, self._patients.read())

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return dedup_by_key(df, PATIENTS.key, rows_seen=F.sum("rows_seen"))


class AppointmentEditStream(StreamJob):
    """Maintain the current state of each edited appointment, handling late and duplicate edits.

    Every distinct edit is retained, so a duplicate is detected however late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        schema = columns(APPOINTMENT_EDITS.schema, edit_count=BIGINT)
        self._edits = BatchTable(
            spark, f"{folder}/edits", APPOINTMENT_EDITS.schema, "edit_id"
        )
        self._appointments = MergeTable(
            spark, f"{folder}/appointments", schema, APPOINTMENTS.key, self._combine
        )

    def apply(self, df: DataFrame, batch_number: int) -> None:
        prior_edits_df = self._edits.read_near(df, before=batch_number)
        self._edits.write(
            batch_number, skew_anti_join(df, prior_edits_df, "edit_id").distinct()
        )
        self._appointments.merge(
            batch_number, self._edits.read_last().withColumn("edit_count", lit(1))
        )

    def read(self) -> DataFrame:
        """Return the appointments as of the last completed batch, with their latest edit and ``edit_count``."""
        last_edit_columns = [
            col("edit_id").alias("last_edit_id"),
            col("edited_at").alias("last_edited_at"),
        ]
        return self._appointments.read().select(
            *APPOINTMENTS.columns, *last_edit_columns, "edit_count"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return latest_by_key(
            df, APPOINTMENTS.key, EDIT_ORDER, edit_count=F.sum("edit_count")
        )
