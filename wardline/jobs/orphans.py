"""Quarantine rows that reference unknown patients, and stage them once the patient record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, least, lit

from wardline.operators.joins import skew_join, skew_anti_join
from wardline.operators.quality import orphan_rows
from wardline.plans.edits import get_latest_edits
from wardline.plans.star import apply_staging_transforms
from wardline.schema import (
    PATIENT_ACTIVITY_TABLES,
    PATIENTS,
    UTC_TIME,
    Table,
    Tables,
    columns,
)
from wardline.session import run_concurrently
from wardline.sources.batches import BatchTable
from wardline.sources.warehouse import Warehouse

RECOVERY_SCHEMA = columns(recovered_at=UTC_TIME)


class OrphanQuarantine:
    """Per-table ledgers of complete orphan rows. A row is quarantined while its ``recovered_at`` is null."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._versions = {
            table: BatchTable(
                warehouse.spark,
                warehouse.location(f"orphans.{table.name}"),
                columns(table.schema, RECOVERY_SCHEMA),
            )
            for table in PATIENT_ACTIVITY_TABLES
        }

    def hold(self, raw: Tables) -> None:
        """Overwrite the ledgers with the orphan rows from the raw tables that were just staged."""

        def quarantine_orphans(table: Table) -> None:
            orphans = orphan_rows(raw[table], raw[PATIENTS], PATIENTS.key)
            self._store(
                table, orphans.withColumn("recovered_at", lit(None).cast(UTC_TIME))
            )

        run_concurrently(
            self._warehouse.spark, quarantine_orphans, PATIENT_ACTIVITY_TABLES
        )

    def release(self, patient_edits: DataFrame) -> None:
        """Stage the patients inserted by the edits, then stage their quarantined rows.

        The ledger is written before the rows are staged, so if a run fails between the two
        writes, the next run completes it.
        """
        self._stage_new(PATIENTS, get_latest_edits(patient_edits, PATIENTS))
        arrival_times = patient_edits.groupBy(PATIENTS.key).agg(
            F.min("edited_at").alias("arrived_at")
        )

        def release_orphans(table: Table) -> None:
            joined_df = skew_join(
                self.ledger(table), arrival_times, PATIENTS.key, "left"
            )
            self._store(
                table,
                joined_df.withColumn(
                    "recovered_at", least("recovered_at", "arrived_at")
                ),
            )
            self._stage_new(table, self.ledger(table).filter(isnotnull("recovered_at")))

        run_concurrently(
            self._warehouse.spark, release_orphans, PATIENT_ACTIVITY_TABLES
        )

    def ledger(self, table: Table) -> DataFrame:
        """Return all orphan rows for the table, both quarantined and recovered."""
        return self._versions[table].read()

    def held(self, table: Table) -> DataFrame:
        """Return the rows that are still quarantined."""
        return self.ledger(table).filter(isnull("recovered_at")).select(table.columns)

    def _store(self, table: Table, ledger: DataFrame) -> None:
        batch_table = self._versions[table]
        batch_table.rewrite(batch_table.last_batch() + 1, ledger)

    def _stage_new(self, table: Table, df: DataFrame) -> None:
        """Append rows idempotently, skipping patients that already have rows in the staging table.

        A patient's orphans are released together and were never staged before, so the anti join on
        patient id is exact even when the input contains duplicate rows.
        """
        staging_table = f"staging.{table.name}"
        new_rows = skew_anti_join(df, self._warehouse.read(staging_table), PATIENTS.key)
        self._warehouse.append(staging_table, apply_staging_transforms(table, new_rows))
