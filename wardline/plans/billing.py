"""Billing reports.

A *reported* bill is a row of the billing view: a staged bill with a non-null id, joined to a staged
admission. Its patient and department come from the admission. Reports on these bills also accept
the condensed (pre-aggregated) form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    when,
)

from wardline.functions.money import amount_sums, cast_to_total_type, money_sum
from wardline.operators.frames import create_literal_df
from wardline.operators.joins import skew_join, flag_matched_rows, skew_semi_join
from wardline.operators.sampling import sample_per_group, top_per_group
from wardline.operators.statistics import (
    approx_percentiles,
    fit_line,
    row_weight,
    weighted_count,
)
from wardline.plans import condensed, star
from wardline.schema import (
    ADMISSIONS,
    AMOUNT_COLUMNS,
    BILLING,
    PATIENTS,
    TEXT,
    Tables,
    columns,
)

CUBE_DIMENSIONS = ("department", "billing_month", "insurance_type")
BILL_PERCENTILES = (25, 50, 75, 95, 99)


def compute_admission_totals(raw: Tables) -> DataFrame:
    """Return each distinct staged admission with its bill count and summed amounts."""
    bill_totals = (
        star.staged(raw, BILLING)
        .groupBy(ADMISSIONS.key)
        .agg(count("*").alias("bill_count"), *amount_sums())
    )
    admissions = star.staged(raw, ADMISSIONS).distinct()
    joined = skew_join(
        admissions, bill_totals, ADMISSIONS.key, "left", sample_from=raw[ADMISSIONS]
    )
    return joined.fillna({"bill_count": 0}).withColumns(
        {name: cast_to_total_type(name) for name in AMOUNT_COLUMNS.fieldNames()}
    )


def aggregate_bills(reported_bills: DataFrame, *group_cols: str) -> DataFrame:
    """Count and sum reported bills per group, excluding rows with a null grouping key."""
    agg_exprs = [
        weighted_count(reported_bills).alias("bill_count"),
        money_sum("total_bill").alias("total_bill"),
    ]
    return reported_bills.dropna(subset=group_cols).groupBy(*group_cols).agg(*agg_exprs)


def get_top_billed_patients(reported_bills: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top patients by billed total in each department, breaking ties by lowest id."""
    totals = aggregate_bills(reported_bills, "department", "patient_id")
    ranked = top_per_group(
        totals, "department", [desc("total_bill"), "patient_id"], top_n, "bill_rank"
    )
    return ranked.select(
        "department", "bill_rank", "patient_id", "bill_count", "total_bill"
    )


def cube(raw: Tables) -> DataFrame:
    """Aggregate reported bills by department, month and insurance type, with all subtotals.

    ``rollup_level`` is a bitmask (4, 2, 1) of the rolled-up dimensions, distinguishing subtotals from
    null dimension values. Bills are pre-aggregated so only the finest grain is expanded eightfold.
    """
    bills = condensed.with_reported_bills(star.get_stays_with_insurance(raw), raw)
    base_totals = bills.groupBy(*CUBE_DIMENSIONS).agg(
        weighted_count(bills).alias("bill_count"), *amount_sums()
    )
    return (
        base_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("bill_count").alias("bill_count"),
            *amount_sums(),
        )
        .select("rollup_level", *base_totals.columns)
    )


def fit_insurance_cover(reported_bills: DataFrame) -> DataFrame:
    """Fit a linear regression of insurance amount on service charges per department."""
    return fit_line(reported_bills, "department", "service_charges", "insurance_amount")


def estimate_bill_percentiles(reported_bills: DataFrame) -> DataFrame:
    """Estimate quartiles and tail percentiles of billed totals per department."""
    estimates = approx_percentiles(
        reported_bills, "department", "total_bill", BILL_PERCENTILES
    )
    return estimates.withColumnRenamed("estimate", "bill_estimate")


def sample_bills_for_scatter(
    reported_bills: DataFrame, sample_size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return an unbiased, reproducible sample of each department's bills, small enough to plot."""
    point_cols = ["bill_id", "service_charges", "insurance_amount"]
    bills = reported_bills.filter(isnotnull("department")).select(
        "department", *point_cols, row_weight(reported_bills)
    )
    sampled = sample_per_group(
        bills, "department", sample_size, seed, "department_bills"
    )
    return sampled.select("department", "department_bills", *point_cols)


def find_inconsistent_bills(raw: Tables) -> DataFrame:
    """Return staged bills that do not balance or whose admission belongs to another patient.

    Nearly all bills are filtered out after the first join, so the other two only process the remainder.
    """
    bills, admissions = raw[BILLING], raw[ADMISSIONS]
    difference = col("service_charges") - col("insurance_amount") - col("total_bill")
    checked = bills.select(
        "bill_id",
        "patient_id",
        "admission_id",
        difference.alias("difference"),
        (~difference.eqNullSafe(0)).alias("unbalanced"),
    )
    candidates = flag_matched_rows(
        checked, admissions, ["admission_id", "patient_id"], "own_stay"
    ).filter(col("unbalanced") | (isnotnull("admission_id") & ~col("own_stay")))
    flagged = (
        flag_matched_rows(
            candidates, admissions, "admission_id", "known_stay", sample_from=bills
        )
        .withColumn("other_patient", col("known_stay") & ~col("own_stay"))
        .filter(col("unbalanced") | col("other_patient"))
        .drop("known_stay", "own_stay")
    )
    return skew_semi_join(flagged, raw[PATIENTS], PATIENTS.key, sample_from=bills)


def reconcile_billing(raw: Tables) -> DataFrame:
    """Reconcile the billing file total with the dashboard total.

    Each bill is labelled with its first matching exclusion reason, or 'reported'. The dashboard counts
    a reported bill once per matching staged admission row, so it can be counted more than once.
    """
    outcome_conditions = {
        "null_patient": isnull("patient_id"),
        "unknown_patient": ~col("known_patient"),
        "outpatient": isnull("admission_id"),
        "unknown_admission": isnull("staged_stays"),
        "dropped_admission": col("staged_stays") == 0,
        "null_bill_id": isnull("bill_id"),
        "reported": lit(True),
    }
    admissions = flag_matched_rows(
        raw[ADMISSIONS], raw[PATIENTS], PATIENTS.key, "known_patient"
    )
    bills = flag_matched_rows(
        raw[BILLING], raw[PATIENTS], PATIENTS.key, "known_patient"
    )
    staged_counts = admissions.groupBy(ADMISSIONS.key).agg(
        count_if("known_patient").alias("staged_stays")
    )
    classified = skew_join(
        bills, staged_counts, ADMISSIONS.key, "left", sample_from=raw[BILLING]
    ).withColumn(
        "outcome",
        coalesce(
            *(
                when(condition, outcome)
                for outcome, condition in outcome_conditions.items()
            )
        ),
    )
    all_outcomes = create_literal_df(
        bills.sparkSession,
        [(outcome,) for outcome in outcome_conditions],
        columns(outcome=TEXT),
    )
    dashboard_amount = when(
        col("outcome") == "reported", col("total_bill") * col("staged_stays")
    )
    return (
        classified.unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            count("known_patient").alias("bill_rows"),
            money_sum("total_bill").alias("file_total"),
            money_sum(dashboard_amount).alias("dashboard_total"),
        )
    )
