"""Condensed (pre-aggregated) forms of the three joined views, for metrics that need no row-level detail.

A full view repeats each row once per join match. Here the matching rows are aggregated before
the join, and ``weight`` holds the number of view rows that each row represents. A join key that is
duplicated on both sides then multiplies two counts instead of causing a many-to-many fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from wardline.functions.dates import month_bucket
from wardline.functions.money import amount_sums
from wardline.operators.joins import skew_join
from wardline.operators.statistics import WEIGHT_COLUMN
from wardline.plans import star
from wardline.schema import ADMISSIONS, APPOINTMENTS, BILLING, DOCTORS, PATIENTS, Tables


def appointment_details(raw: Tables) -> DataFrame:
    """Return the appointments view aggregated by doctor, ``status`` and ``department``."""
    visit_counts = (
        star.staged(raw, APPOINTMENTS)
        .groupBy(DOCTORS.key, "status")
        .agg(count("*").alias("visits"))
    )
    doctor_row_counts = (
        raw[DOCTORS]
        .groupBy(DOCTORS.key, "department")
        .agg(count("*").alias("listings"))
    )
    weight = col("visits") * coalesce("listings", lit(1))
    return visit_counts.join(doctor_row_counts, DOCTORS.key, "left").select(
        "status", "department", weight.alias(WEIGHT_COLUMN)
    )


def admission_details(raw: Tables) -> DataFrame:
    """Return the admissions view with one row per staged admission and its billing view total as ``total_bill``."""
    reported_total = F.sum(when(isnotnull(BILLING.key), col("total_bill"))).alias(
        "total_bill"
    )
    bill_totals = (
        star.staged(raw, BILLING)
        .groupBy(ADMISSIONS.key)
        .agg(count("*").alias(WEIGHT_COLUMN), reported_total)
    )
    admissions = skew_join(
        star.staged(raw, ADMISSIONS),
        bill_totals,
        ADMISSIONS.key,
        "left",
        sample_from=raw[ADMISSIONS],
    )
    return admissions.fillna({WEIGHT_COLUMN: 1})


def reported_bills(raw: Tables) -> DataFrame:
    """Return the billing view with amounts summed into one row per staged admission that has bills."""
    return with_reported_bills(star.staged(raw, ADMISSIONS), raw)


def get_bills_by_department(raw: Tables) -> DataFrame:
    """Return the billing view with one row per bill and admitting ``department``, for bill-level metrics."""
    admission_counts = (
        star.staged(raw, ADMISSIONS)
        .groupBy(ADMISSIONS.key, "department")
        .agg(count("*").alias(WEIGHT_COLUMN))
    )
    bills = star.staged(raw, BILLING).filter(isnotnull(BILLING.key)).drop(PATIENTS.key)
    return skew_join(bills, admission_counts, ADMISSIONS.key, sample_from=raw[BILLING])


def with_reported_bills(
    admissions: DataFrame, raw: Tables, how: str = "inner"
) -> DataFrame:
    """Join staged admissions to their reported bill counts and totals, and add ``billing_month``."""
    bills = star.staged(raw, BILLING).filter(isnotnull(BILLING.key))
    bill_totals = bills.groupBy(ADMISSIONS.key).agg(
        count("*").alias(WEIGHT_COLUMN), *amount_sums()
    )
    joined = skew_join(
        admissions, bill_totals, ADMISSIONS.key, how, sample_from=raw[ADMISSIONS]
    )
    return joined.withColumn("billing_month", month_bucket("admission_date"))
