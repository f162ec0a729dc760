"""Queries that read, validate and write files."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.dates import month_bucket
from wardline.jobs.extract import write_patient_extract
from wardline.jobs.generate import describe_generated, generate
from wardline.plans import condensed, delivery, star
from wardline.plans.billing import aggregate_bills
from wardline.plans.synthetic import ROWS_PER_UNIT, Generator
from wardline.schema import ADMISSIONS, APPOINTMENTS, BILLING, LANDING_LINES, PATIENTS
from wardline.sources.landing import land_lines
from wardline.sources.parquet import Snapshot, read_parquet, write_parquet
from wardline.storage import materialize_all, new_work_folder


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the patient CSV as typed rows, preserving strings, casting '42.0' to 42 and nulling invalid values."""
    landing = land_lines(
        Snapshot(spark, folder)[LANDING_LINES],
        new_work_folder(spark, "landing"),
        (PATIENTS,),
    )
    return landing.read()[PATIENTS]


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the billing file with 64-bit IDs and decimal amounts, counting invalid values per row."""
    return delivery.parse_typed_rows(
        Snapshot(spark, folder)[LANDING_LINES], BILLING, count_bad_as="bad_values"
    )


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each landing file column and compare it with the declared type."""
    return delivery.compare_types(Snapshot(spark, folder)[LANDING_LINES])


def landing_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Report malformed lines and fields in the landing files so they can be fixed upstream."""
    return delivery.find_defects(Snapshot(spark, folder)[LANDING_LINES])


def landing_to_department_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total billed per department directly from unparsed landing lines."""
    lines_df = Snapshot(spark, folder)[LANDING_LINES]
    raw = materialize_all(
        {
            table: delivery.parse_typed_rows(lines_df, table)
            for table in (PATIENTS, ADMISSIONS, BILLING)
        }
    )
    return aggregate_bills(condensed.reported_bills(raw), "department")


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw appointments from Parquet with their declared schema."""
    return Snapshot(spark, folder)[APPOINTMENTS]


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged appointments partitioned by month to enable partition pruning, and read them back."""
    staged_df = star.staged(Snapshot(spark, folder), APPOINTMENTS)
    path = new_work_folder(spark, "appointments")
    output_df = staged_df.withColumn(
        "appointment_month", month_bucket("appointment_date")
    )
    write_parquet(
        output_df.hint("rebalance", "appointment_month"),
        path,
        partition_by=["appointment_month"],
    )
    return read_parquet(spark, path, output_df.schema)


def deidentified_patient_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export admission counts and billed totals per patient for external analysts.

    Quasi-identifiers are suppressed until each group has at least five patients (k-anonymity).
    """
    return write_patient_extract(
        Snapshot(spark, folder), new_work_folder(spark, "extract")
    )


def generate_landing_files(
    spark: SparkSession, folder: str, as_of: date = date(2025, 12, 31), seed: int = 42
) -> DataFrame:
    """Generate synthetic landing files scaled to the snapshot's patient count, then read and profile them."""
    scale_factor = math.ceil(
        Snapshot(spark, folder)[PATIENTS].count() / ROWS_PER_UNIT[PATIENTS]
    )
    generator = Generator(spark, scale_factor, as_of, seed)
    landing = generate(generator, new_work_folder(spark, "landing"), replace=True)
    return describe_generated(generator, materialize_all(landing.read()))
