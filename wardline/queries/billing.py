"""Billing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import billing, condensed
from wardline.sources.parquet import Snapshot


def admission_bill_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per admission with its bill totals."""
    return billing.compute_admission_totals(Snapshot(spark, folder))


def inconsistent_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged bills whose amounts do not balance or whose patient does not match the admission."""
    return billing.find_inconsistent_bills(Snapshot(spark, folder))


def billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the billing file total with the dashboard total, breaking down differences by cause."""
    return billing.reconcile_billing(Snapshot(spark, folder))


def billing_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate billed amounts by department, month and insurance type, with all subtotals."""
    return billing.cube(Snapshot(spark, folder))


def insurance_cover_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of insurance amount on service charges for each department."""
    return billing.fit_insurance_cover(
        condensed.get_bills_by_department(Snapshot(spark, folder))
    )


def top_billed_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten patients by billed total in each department."""
    return billing.get_top_billed_patients(
        condensed.reported_bills(Snapshot(spark, folder))
    )


def approx_bill_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the billed totals per department."""
    return billing.estimate_bill_percentiles(
        condensed.get_bills_by_department(Snapshot(spark, folder))
    )


def charges_scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 1,000 reported bills per department for plotting."""
    return billing.sample_bills_for_scatter(
        condensed.get_bills_by_department(Snapshot(spark, folder))
    )
