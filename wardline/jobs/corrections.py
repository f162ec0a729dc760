"""Apply corrections to stored tables incrementally instead of rebuilding them.

An edit is a full replacement row, including nulls, with an ``edit_id`` and an edit timestamp. The
latest edit per key wins, so late-arriving and duplicate edits are safe to apply.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, percentile_approx, when
from pyspark.sql.types import BooleanType

from wardline.operators.cleaning import dedup_by_key, latest_by_key
from wardline.operators.frames import sum_by
from wardline.operators.joins import skew_anti_join, flag_matched_rows, skew_semi_join
from wardline.plans import star
from wardline.plans.edits import EDIT_ORDER, get_latest_edits
from wardline.schema import (
    APPOINTMENTS,
    EDIT_METADATA_COLUMNS,
    PATIENTS,
    PROCESSED_DATASETS,
    columns,
)
from wardline.sources.batches import MergeTable
from wardline.storage import materialize

DAILY_AGGREGATE_KEYS = ("appointment_date", "status")


def split_into_ordered_batches(edits: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of edits into roughly equal batches in ascending ``edit_id`` order."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        edits.agg(percentile_approx("edit_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    above_boundary = [
        lit(True),
        *(col("edit_id") > boundary for boundary in boundaries or []),
        lit(False),
    ]
    return [
        edits.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_boundary)
    ]


class PatientDimension:
    """Patient dimension table, maintained by upserts."""

    SCHEMA = columns(PATIENTS.schema, EDIT_METADATA_COLUMNS, registered=BooleanType())

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergeTable(
            spark, folder, self.SCHEMA, PATIENTS.key, self._combine
        )

    def initialize(self, patients: DataFrame) -> None:
        """Run the initial load from the raw patients, deduplicated by id."""
        self._table.initialize(
            _add_null_edit_stamp(dedup_by_key(patients, PATIENTS.key)).withColumn(
                "registered", lit(True)
            )
        )

    def apply(self, edits: DataFrame) -> None:
        """Upsert a batch of edits. This operation is idempotent."""
        self._table.merge(
            self._table.next_batch(), edits.withColumn("registered", lit(False))
        )

    def read(self) -> DataFrame:
        """Return the cleaned patients with each row's ``last_edit_id`` and ``origin``."""
        origin = (
            when(~col("registered"), "inserted")
            .when(isnotnull("edit_id"), "updated")
            .otherwise("untouched")
        )
        cleaned_df = star.apply_staging_transforms(PATIENTS, self._table.read())
        return cleaned_df.select(
            *PATIENTS.columns,
            col("edit_id").alias("last_edit_id"),
            origin.alias("origin"),
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return latest_by_key(
            df, PATIENTS.key, EDIT_ORDER, registered=F.max("registered")
        )


class AppointmentFact:
    """Appointment fact table and its daily aggregate, maintained by upserts.

    An edit that references an unknown patient soft-deletes its appointment. The row is kept as a
    tombstone (``counted`` is false) so that an older, late-arriving edit cannot restore it.
    """

    SCHEMA = columns(APPOINTMENTS.schema, EDIT_METADATA_COLUMNS, counted=BooleanType())

    def __init__(self, patients: DataFrame, folder: str) -> None:
        spark = patients.sparkSession
        daily_schema = PROCESSED_DATASETS["daily_appointments"]
        self._patients = patients
        self._fact = MergeTable(
            spark, f"{folder}/fact", self.SCHEMA, APPOINTMENTS.key, self._resolve
        )
        self._daily = MergeTable(
            spark, f"{folder}/daily", daily_schema, DAILY_AGGREGATE_KEYS, self._add_up
        )

    def initialize(self, appointments: DataFrame) -> None:
        """Run the initial load of known patients' raw appointments and their daily counts."""
        matched_df = skew_semi_join(appointments, self._patients, PATIENTS.key)
        self._fact.initialize(
            _add_null_edit_stamp(matched_df).withColumn("counted", lit(True))
        )
        self._daily.initialize(star.daily_appointments(self.read()))

    def apply(self, edits: DataFrame) -> None:
        """Upsert a batch of edits and incrementally update the affected daily counts.

        The fact table is written last and determines the committed batch for both tables. A failure
        between the writes leaves the previous state intact; the next batch overwrites the uncommitted data.
        """
        batch_id = self._fact.next_batch()
        latest_edits = get_latest_edits(edits, APPOINTMENTS)
        incoming_df = materialize(
            flag_matched_rows(
                latest_edits, self._patients, PATIENTS.key, "counted", sample_from=edits
            )
        )
        before_df = materialize(
            skew_semi_join(self._fact.read(), incoming_df, APPOINTMENTS.key)
        )
        after_df = self._resolve(before_df.unionByName(incoming_df))

        def build_count_deltas(df: DataFrame, sign: int) -> DataFrame:
            return df.filter("counted").select(
                *DAILY_AGGREGATE_KEYS, lit(sign).alias("appointment_count")
            )

        self._daily.merge(
            batch_id,
            build_count_deltas(after_df, 1).unionByName(
                build_count_deltas(before_df, -1)
            ),
        )
        self._fact.merge(batch_id, incoming_df)

    def read(self) -> DataFrame:
        """Return the appointments of known patients with corrections applied."""
        return self._fact.read().filter("counted").select(APPOINTMENTS.columns)

    def read_daily(self) -> DataFrame:
        """Return appointment counts by day and status, omitting groups whose count dropped to zero."""
        return self._daily.read(before=self._fact.next_batch())

    @staticmethod
    def _resolve(df: DataFrame) -> DataFrame:
        """Keep only the latest edit for each edited id, and all rows for unedited ids."""
        edited_df = df.filter(isnotnull("edit_id"))
        unedited_df = skew_anti_join(
            df.filter(isnull("edit_id")), edited_df, APPOINTMENTS.key
        )
        return unedited_df.unionByName(get_latest_edits(edited_df, APPOINTMENTS))

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return sum_by(DAILY_AGGREGATE_KEYS, counts).filter(
            col("appointment_count") != 0
        )


def _add_null_edit_stamp(df: DataFrame) -> DataFrame:
    """Add null edit metadata to original rows so that they sort as older than any edit."""
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in EDIT_METADATA_COLUMNS}
    )
