"""Tests for the warehouse and its nightly refresh: persisted results, reruns, failures and restarts."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, udf

from tests.comparison import assert_same_rows, get_physical_plan, values
from tests.snapshots import write_small_files
from wardline.jobs.refresh import refresh
from wardline.jobs.transform import transform
from wardline.jobs.validate import validate
from wardline.plans import star
from wardline.plans.views import (
    APPOINTMENT_DETAILS,
    LAST_RUN,
    REPORTED_BILLS,
    create_views,
)
from wardline.schema import APPOINTMENTS, BILLING, DOCTORS, SOURCE_TABLES
from wardline.sources.csv_files import read_csv
from wardline.sources.parquet import Snapshot, write_by_month
from wardline.sources.warehouse import AUDIT_LOG, Warehouse
from wardline.storage import materialize

FACT = "analytics.fact_appointments"
SMALL_REPORT = [
    ("patients", 7, 5, 0, 5),
    ("doctors", 2, 1, 0, 2),
    ("appointments", 6, 1, 1, 4),
    ("admissions", 4, 0, 1, 3),
    ("billing", 6, 0, 1, 5),
]


class FlakyWarehouse(Warehouse):
    """A warehouse whose ``replace`` fails a given number of times for one table."""

    def __init__(self, warehouse: Warehouse, table: str, failures: int) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.prefix)
        self.table, self.failures = table, failures

    def replace(self, name, rows):
        if name == self.table and self.failures:
            self.failures -= 1
            raise OSError("disk full")
        return super().replace(name, rows)


def outcomes(warehouse: Warehouse) -> list[tuple]:
    return warehouse.read(AUDIT_LOG).orderBy("id").select("status", "message").collect()


def test_transform_does_not_shuffle_valid_rows_when_patients_table_is_large(
    spark, small, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    raw, plans = {}, {}
    for table in SOURCE_TABLES:
        id_columns = [
            (col("id") + 100).alias(name)
            for name in table.columns
            if name.endswith("_id")
        ]
        valid_df = spark.range(50_000).select(id_columns)
        raw[table] = materialize(
            small[table].unionByName(valid_df, allowMissingColumns=True)
        )

    def capture_plan_and_write(rows, path, date):
        plans[Path(path).name] = get_physical_plan(rows)
        return write_by_month(rows, path, date)

    monkeypatch.setattr(
        "wardline.jobs.transform.write_by_month", capture_plan_and_write
    )
    processed = transform(raw, str(tmp_path))
    assert not any(
        "hashpartitioning" in plans[name]
        for name in ("appointments", "admissions", "billing")
    )
    assert "BroadcastHashJoin LeftSemi" in plans["patients"]
    for table in SOURCE_TABLES:
        assert_same_rows(processed[table.name].rows, star.staged(raw, table))


@pytest.mark.parametrize(
    ("name", "table"), [("analytics.dim_doctors", DOCTORS), (FACT, APPOINTMENTS)]
)
def test_failed_write_preserves_existing_rows(spark, warehouse, small, name, table):
    warehouse.replace(name, small[table])
    failing_df = small[table].withColumn(
        table.key, expr(f"if({table.key} = 2, raise_error('disk full'), 1L)")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(name, failing_df)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_").create()
    for instance in (warehouse, reopened):
        assert_same_rows(instance.read(name), small[table])
    assert (
        warehouse.replace(name, warehouse.read(name).limit(1))
        == warehouse.read(name).count()
        == 1
    )


def test_month_filter_on_view_prunes_partitions(warehouse, small):
    create_views(warehouse)
    warehouse.replace(FACT, small[APPOINTMENTS])
    april_df = APPOINTMENT_DETAILS.read(warehouse).filter(
        "appointment_month = DATE'2024-04-01'"
    )
    assert values(april_df, "appointment_id") == [6]
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 2024-04-01", get_physical_plan(april_df)
    )
    assert warehouse.read(FACT).columns == APPOINTMENTS.columns


def test_validation_writes_reject_files_per_run_and_only_for_issues(
    spark, small, empty_folder, tmp_path
):
    reject_files = dict(
        validate(small, str(tmp_path)).select("check_name", "reject_file").collect()
    )
    assert {path.name for path in tmp_path.glob("*/*")} == reject_files.keys() - {
        "admissions_rejected",
        "billing_rejected",
    }
    orphans_df = read_csv(
        spark, reject_files["billing_orphan_patient_id"], BILLING.schema
    )
    assert_same_rows(orphans_df, small[BILLING].filter("bill_id = 4"))
    assert (
        values(validate(Snapshot(spark, empty_folder), str(tmp_path)), "reject_file")
        == [None] * 9
    )


def test_replace_refuses_to_overwrite_unrelated_files(spark, small, tmp_path):
    (tmp_path / "raw").mkdir()
    write_small_files(tmp_path / "raw" / "doctors")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), "occupied_").create().replace(
            "raw.doctors", small[DOCTORS]
        )


def test_warehouse_rejects_duplicate_or_invalid_prefix(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).create()
    with pytest.raises(ValueError, match="schema name"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_retried_task_writes_and_counts_rows_exactly_once(spark, warehouse):
    @udf("long")
    def fail_on_first_attempt(number):
        if number == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return number

    numbers_df = spark.range(2000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("n")
    )
    assert warehouse.replace("raw.numbers", numbers_df) == 2000
    assert values(warehouse.read("raw.numbers"), "n") == list(range(2000))
