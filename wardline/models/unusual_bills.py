"""Detect billing anomalies by scoring how far each bill's amounts deviate from its peer group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    grouping_id,
    isnull,
    lit,
    log1p,
    log2,
    percentile_approx,
    signum,
    try_divide,
    when,
    zip_with,
)

from wardline.functions.categories import normalize_category
from wardline.operators.cleaning import dedup_by_key
from wardline.operators.joins import skew_join
from wardline.operators.quality import has_missing_required
from wardline.plans import star
from wardline.schema import (
    ADMISSIONS,
    AMOUNT_COLUMNS,
    BILLING,
    DEPARTMENTS,
    INSURANCE_TYPES,
    MONEY,
    PATIENTS,
    Tables,
)
from wardline.storage import materialize

BILL_DETAIL_COLUMNS = (
    "bill_id",
    "admission_id",
    "patient_id",
    "department",
    "length_of_stay_days",
    "insurance_type",
)
STAY_FEATURES = ("ward", "stay_class")
OUTPATIENT = "outpatient"

# Bill count at which a group's statistics and its parent group's have equal weight.
PEER_PRIOR_WEIGHT = 25
# Fraction of peers in each tail that may be outliers, and the corresponding standard normal z-score.
TAIL_PROBABILITY = 0.025
TAIL_Z_SCORE = 1.96
# Avoids flagging small deviations when peers have no variance, as with coverage for uninsured patients.
MIN_SPREAD = 0.05
REVIEW_THRESHOLD = 4.0


def score_bills(raw: Tables) -> DataFrame:
    """Assign each billing row an anomaly ``score`` (a robust z-score) and the ``reason`` for it.

    The score is the largest of three deviations: charges versus peers by department and length of
    stay, coverage ratio versus peers by insurance type, and the total versus charges minus
    insurance. Peer spread is based on the central 95% range, which is robust to rare errors but
    includes common exceptions such as denied claims. A bill with a missing amount is always
    flagged as ``needs_review``. Outpatient bills form their own peer group, as do bills whose
    admission, department or insurance is unknown.
    """
    charges, insured, total = (
        col(name).cast("double") for name in AMOUNT_COLUMNS.fieldNames()
    )
    metrics = {
        "log_charges": _signed_log(charges),
        "cover": try_divide(insured, charges),
    }
    bills = materialize(_add_peer_features(raw)).withColumns(metrics)

    median = col("log_charges_peers")[1]
    typical_charges = (signum(median) * expm1(F.abs(median))).try_cast(MONEY)
    stay_stats = _peers(bills, "log_charges", STAY_FEATURES).withColumn(
        "typical_charges", typical_charges
    )
    insurer_stats = _peers(bills, "cover", ["insurer"])
    joined_df = skew_join(bills, stay_stats, STAY_FEATURES, nulls_equal=True)
    joined_df = skew_join(
        joined_df, insurer_stats, "insurer", nulls_equal=True, sample_from=bills
    )

    deviations = {
        "charges": _robust_z_score("log_charges"),
        "insurance": _robust_z_score("cover"),
        "total": F.abs(_signed_log(total) - _signed_log(charges - insured))
        / MIN_SPREAD,
        "missing_amount": when(
            has_missing_required(AMOUNT_COLUMNS.fieldNames()), REVIEW_THRESHOLD
        ),
    }
    reason = coalesce(*(when(col(name) == col("score"), name) for name in deviations))
    return (
        joined_df.withColumns(deviations)
        .withColumn("score", greatest(*deviations))
        .select(
            *BILL_DETAIL_COLUMNS,
            *AMOUNT_COLUMNS.fieldNames(),
            "typical_charges",
            "score",
            reason.alias("reason"),
        )
        .withColumn("needs_review", col("score") >= REVIEW_THRESHOLD)
    )


def _add_peer_features(raw: Tables) -> DataFrame:
    """Return one row per bill with the features that define its peer groups."""
    stays = star.apply_staging_transforms(
        ADMISSIONS, dedup_by_key(raw[ADMISSIONS], ADMISSIONS.key)
    ).drop(PATIENTS.key)
    insurance = star.unique_patients(raw).select(PATIENTS.key, "insurance_type")
    bills_with_stays = skew_join(raw[BILLING], stays, ADMISSIONS.key, "left")
    return skew_join(
        bills_with_stays, insurance, PATIENTS.key, "left", sample_from=raw[BILLING]
    ).select(
        *BILL_DETAIL_COLUMNS,
        *AMOUNT_COLUMNS.fieldNames(),
        when(isnull(ADMISSIONS.key), OUTPATIENT)
        .otherwise(normalize_category("department", DEPARTMENTS))
        .alias("ward"),
        floor(2 * log2(col("length_of_stay_days") + 1)).alias("stay_class"),
        normalize_category("insurance_type", INSURANCE_TYPES).alias("insurer"),
    )


def _peers(bills: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute each peer group's lower, median and upper quantiles, shrunk towards its parent group's.

    The weight of a group's own quantiles grows with the square of its size, so a group of a few bills
    relies on its parent and one of a few hundred on its own data. Grouping values come from fixed
    lists and log-scale buckets, so the windows cover at most a few hundred groups.
    """
    rollup_df = bills.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("depth"),
        (
            count(value_col) ** 2 / (count(value_col) ** 2 + PEER_PRIOR_WEIGHT**2)
        ).alias("trust"),
        percentile_approx(
            value_col, [TAIL_PROBABILITY, 0.5, 1 - TAIL_PROBABILITY], 1000
        ).alias("figures"),
    )
    shrunk_quantiles = zip_with(
        "figures",
        "wider",
        lambda child, parent: parent + col("trust") * (child - parent),
    )
    for depth in range(len(group_cols)):
        parent_quantiles = F.max(when(col("depth") == depth, col("figures"))).over(
            Window.partitionBy(*group_cols[:depth])
        )
        quantiles = when(
            col("depth") == depth + 1, coalesce(shrunk_quantiles, "wider")
        ).otherwise(col("figures"))
        rollup_df = rollup_df.withColumn("wider", parent_quantiles).withColumn(
            "figures", quantiles
        )
    leaf_groups = rollup_df.filter(col("depth") == len(group_cols))
    return materialize(
        leaf_groups.select(*group_cols, col("figures").alias(f"{value_col}_peers"))
    )


def _robust_z_score(value_col: str) -> Column:
    """Return the absolute deviation from the peer median, scaled by the peer spread on that side of the median."""
    low, median, high = (col(f"{value_col}_peers")[index] for index in range(3))
    tail_distance = when(col(value_col) < median, median - low).otherwise(high - median)
    return F.abs(col(value_col) - median) / greatest(
        tail_distance / TAIL_Z_SCORE, lit(MIN_SPREAD)
    )


def _signed_log(amount: Column) -> Column:
    return signum(amount) * log1p(F.abs(amount))
