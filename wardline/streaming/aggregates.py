"""Incrementally maintain the two daily aggregates. Rows count toward their event date, however late they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide
from pyspark.sql.types import StructType

from wardline.functions.dates import length_of_stay
from wardline.operators.frames import sum_by
from wardline.operators.joins import skew_semi_join
from wardline.plans import star
from wardline.schema import BIGINT, DATE, PATIENTS, PROCESSED_DATASETS, TEXT, columns
from wardline.sources.batches import MergeTable
from wardline.streaming.job import StreamJob


class DailyAppointmentsStream(StreamJob):
    """Count appointments of known patients by day and status."""

    def __init__(self, patients: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._patients = patients
        schema = PROCESSED_DATASETS["daily_appointments"]
        self._totals = _running_totals_table(
            patients.sparkSession,
            f"{folder}/daily",
            schema,
            ["appointment_date", "status"],
        )

    def apply(self, df: DataFrame, batch_number: int) -> None:
        self._totals.merge(
            batch_number,
            star.daily_appointments(skew_semi_join(df, self._patients, PATIENTS.key)),
        )

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed batch."""
        return self._totals.read()


class DailyAdmissionsStream(StreamJob):
    """Compute the admission count and average length of stay of known patients by day and department.

    Averages are not additive, so the table stores the sum and count of the stay lengths.
    """

    KEYS = ("admission_date", "department")
    SCHEMA = columns(
        admission_date=DATE,
        department=TEXT,
        admissions_count=BIGINT,
        stay_days=BIGINT,
        measured_stays=BIGINT,
    )

    def __init__(self, patients: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._patients = patients
        self._totals = _running_totals_table(
            patients.sparkSession, f"{folder}/daily", self.SCHEMA, self.KEYS
        )

    def apply(self, df: DataFrame, batch_number: int) -> None:
        matched_df = skew_semi_join(df, self._patients, PATIENTS.key)
        totals_df = matched_df.groupBy(*self.KEYS).agg(
            count("*").alias("admissions_count"),
            F.sum(length_of_stay()).alias("stay_days"),
            count(length_of_stay()).alias("measured_stays"),
        )
        self._totals.merge(batch_number, totals_df)

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed batch."""
        avg_stay = try_divide("stay_days", "measured_stays")
        return self._totals.read().select(
            *self.KEYS, "admissions_count", avg_stay.alias("avg_length_of_stay")
        )


def _running_totals_table(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> MergeTable:
    """Create a table that sums all non-key columns by key on merge."""
    return MergeTable(spark, path, schema, keys, lambda df: sum_by(keys, df))
