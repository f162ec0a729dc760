"""Physical plan tests: large-table queries stay in the JVM, use equi-joins and avoid unnecessary reads."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparison import get_physical_plan
from wardline.operators.skew import SALT_COLUMN
from wardline.plans.synthetic import Generator
from wardline.plans.views import APPOINTMENT_DETAILS
from wardline.queries import activity, billing, files, quality, reporting, staging
from wardline.queries.catalog import get_all_queries

MODULES = {
    module.__name__ for module in (activity, billing, quality, reporting, staging)
}
REPORTS = [query for query in get_all_queries().values() if query.__module__ in MODULES]


def find_table_scans(plan: str, table: str) -> list[str]:
    """Return the plan's scan nodes for a table, asserting that there is at least one."""
    scans = [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]
    assert scans
    return scans


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_cartesian_joins_forced_broadcasts_and_python_udfs(
    spark, small_folder, shuffled, query
):
    assert not re.findall(
        "Cartesian|Broadcast|Python|Pandas|Arrow",
        get_physical_plan(query(spark, small_folder)),
    )


def test_view_filter_is_pushed_down_through_salted_joins(
    spark, data_folder, shuffled, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    plan = get_physical_plan(
        reporting.vw_appointments(spark, f"{data_folder}/sf0.01").where(
            "status = 'No-show'"
        )
    )
    assert SALT_COLUMN in plan
    assert all(
        "EqualTo(status,No-show)" in scan
        for scan in find_table_scans(plan, "appointments")
    )


def test_department_billing_scans_each_fact_once_and_prunes_columns(
    spark, sample_folder, either_strategy
):
    plan = get_physical_plan(reporting.billing_by_department(spark, sample_folder))
    [billing_scan], [admissions_scan] = find_table_scans(
        plan, "billing"
    ), find_table_scans(plan, "admissions")
    assert (
        "service_charges" not in billing_scan and "IsNotNull(bill_id)" in billing_scan
    )
    assert "_date" not in admissions_scan and "IsNotNull(department)" in admissions_scan
    assert all(
        "struct<patient_id:bigint>" in scan
        for scan in find_table_scans(plan, "patients")
    )


@pytest.mark.parametrize("query", [files.csv_infer_schema, files.landing_defects])
def test_landing_lines_are_scanned_once(spark, sample_folder, query):
    assert (
        len(
            find_table_scans(
                get_physical_plan(query(spark, sample_folder)), "landing_lines"
            )
        )
        == 1
    )


def test_top_billed_patients_applies_partial_window_limit_before_shuffle(
    spark, sample_folder
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(billing.top_billed_patients(spark, sample_folder)),
    )


def test_deduplication_uses_partial_aggregation_instead_of_window(spark, sample_folder):
    plan = get_physical_plan(staging.staging_patients(spark, sample_folder))
    assert "partial_min" in plan and "Window" not in plan


def test_appointments_view_spreads_skewed_doctor_key_across_partitions(
    spark, warehouse, shuffled, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.files.maxPartitionBytes", "32k")
    configure("spark.sql.files.maxRecordsPerFile", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    generator = Generator(spark, 20, date(2025, 12, 31))
    skewed_doctor_id = when(col("appointment_id") % 3 == 0, 1).otherwise(
        col("doctor_id")
    )
    warehouse.replace(
        "analytics.fact_appointments",
        generator.appointments().withColumn("doctor_id", skewed_doctor_id),
    )
    warehouse.replace("analytics.dim_doctors", generator.doctors())
    APPOINTMENT_DETAILS.create(warehouse)
    rows = (
        APPOINTMENT_DETAILS.read(warehouse)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 10
