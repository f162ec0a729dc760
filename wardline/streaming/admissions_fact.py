"""Incrementally maintain the admissions fact table from the admissions and billing streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.frames import cached, union_by_name
from wardline.operators.joins import skew_anti_join, skew_semi_join
from wardline.plans import star
from wardline.schema import (
    ADMISSIONS,
    ADMISSIONS_BILLING_SCHEMA,
    BILLING,
    PATIENTS,
    STAGED_ADMISSIONS_SCHEMA,
    TEXT,
    columns,
)
from wardline.session import run_concurrently
from wardline.sources.batches import BatchTable, MergeTable
from wardline.streaming.job import StreamJob

# When a bill arrived relative to its admission. Only a late bill requires retracting an unbilled row.
IN_TIME, LATER = "in time", "later"


class AdmissionsFactStream(StreamJob):
    """Left join admissions to their bills. Either side may arrive first, with unbounded delay.

    Spark's stream-stream outer join requires a bounded delay and cannot retract the row of an
    unbilled admission. This job persists both sides instead. Each batch adds only its new join
    results, and reads only the stored files that cover its admission ids.
    """

    SCHEMA = columns(ADMISSIONS_BILLING_SCHEMA, bill_came=TEXT)

    def __init__(self, patients: DataFrame, folder: str) -> None:
        super().__init__(folder)
        spark = patients.sparkSession
        self._patients = patients
        self._stays = BatchTable(
            spark, f"{folder}/stays", STAGED_ADMISSIONS_SCHEMA, ADMISSIONS.key
        )
        self._bills = BatchTable(
            spark, f"{folder}/bills", BILLING.schema, ADMISSIONS.key
        )
        self._fact = MergeTable(
            spark, f"{folder}/fact", self.SCHEMA, ADMISSIONS.key, self._retract_unbilled
        )

    def start(
        self, admissions: DataFrame, bills: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Union both streams into one query so that they share batch numbers and a checkpoint."""
        tagged_streams = [
            admissions.withColumn("is_bill", lit(False)),
            bills.withColumn("is_bill", lit(True)),
        ]
        return super().start(union_by_name(tagged_streams, pad=True), every=every)

    def apply(self, df: DataFrame, batch_number: int) -> None:
        dfs_by_target = {
            self._stays: star.apply_staging_transforms(
                ADMISSIONS, df.filter(~col("is_bill"))
            ),
            self._bills: df.filter(col("is_bill") & isnotnull(ADMISSIONS.key)),
        }

        def write_batch(target: BatchTable) -> None:
            selected_df = dfs_by_target[target].select(target.schema.fieldNames())
            target.write(
                batch_number, skew_semi_join(selected_df, self._patients, PATIENTS.key)
            )

        run_concurrently(df.sparkSession, write_batch, dfs_by_target)
        new_admissions_df = self._stays.read_last()
        new_bills_df = self._bills.read_last()
        candidate_bills_df = self._bills.read_near(new_admissions_df).withColumn(
            "bill_came", lit(IN_TIME)
        )
        prior_admissions_df = self._stays.read_near(new_bills_df, before=batch_number)
        new_facts_df = star.join_bills(new_admissions_df, candidate_bills_df)
        late_billed_df = star.join_bills(
            prior_admissions_df,
            new_bills_df.withColumn("bill_came", lit(LATER)),
            "inner",
        )
        with cached(new_facts_df.unionByName(late_billed_df)) as updates_df:
            # Populate the cache so that the merge is planned with the actual, small size of the updates.
            updates_df.count()
            self._fact.merge(batch_number, updates_df)

    def read(self) -> DataFrame:
        """Return the fact table as of the last completed batch."""
        return self._fact.read().select(ADMISSIONS_BILLING_SCHEMA.fieldNames())

    @staticmethod
    def _retract_unbilled(df: DataFrame) -> DataFrame:
        late_billed_df = df.filter(col("bill_came") == LATER)
        unbilled_df = skew_anti_join(
            df.filter(isnull("bill_came")), late_billed_df, ADMISSIONS.key
        )
        return df.filter(isnotnull("bill_came")).unionByName(unbilled_df)
