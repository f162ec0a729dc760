"""No-show and length-of-stay models. Both train on visits before a cutoff date and score those on or after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    try_divide,
    weekday,
    when,
)

from wardline.functions.categories import age_group, normalize_category, plausible_age
from wardline.functions.dates import length_of_stay
from wardline.models.effects import adjust_probabilities
from wardline.operators.joins import skew_join
from wardline.plans import star
from wardline.plans.activity import get_due_appointments
from wardline.schema import ADMISSIONS, INSURANCE_TYPES, PATIENTS, Tables
from wardline.storage import materialize, materialize_with_aggregate

VISIT_FEATURES = ("weekday", "age_group", "insurance_type")
# The median is noisier than the mean for small samples. At this many stays, the two have equal weight.
MEDIAN_PRIOR_WEIGHT = 10


def predict_no_shows(raw: Tables, cutoff: date) -> DataFrame:
    """Predict the no-show probability of each due appointment on or after the cutoff.

    The baseline is the no-show rate for the exact visit type, or the overall rate for an unseen type.
    It is then adjusted in turn for weekday, age group, insurance and patient history, each only to
    the extent that it was predictive of no-shows before the cutoff.
    """
    patients = star.unique_patients(raw).select(
        PATIENTS.key,
        when(isnotnull(plausible_age()), age_group()).alias("age_group"),
        normalize_category("insurance_type", INSURANCE_TYPES).alias("insurance_type"),
    )
    is_training = col("appointment_date") < cutoff
    appointments = (
        get_due_appointments(raw, patients)
        .filter(isnotnull("appointment_date"))
        .drop("doctor_id", "status")
    )
    outcomes = {
        "trials": is_training.cast("int"),
        "events": (is_training & col("no_show")).cast("int"),
    }
    no_show_rate = try_divide(F.sum("events"), F.sum("trials"))
    visits, overall_rate = materialize_with_aggregate(
        appointments.withColumns({"weekday": weekday("appointment_date"), **outcomes}),
        no_show_rate,
    )

    group_cols = ["visit_type", *VISIT_FEATURES]
    group_stats = materialize(
        visits.groupBy(group_cols).agg(*(F.sum(name).alias(name) for name in outcomes))
    )
    base_rate = coalesce(
        no_show_rate, lit(0.5 if overall_rate is None else overall_rate)
    ).alias("chance")
    group_stats = skew_join(
        group_stats,
        group_stats.groupBy("visit_type").agg(base_rate),
        "visit_type",
        nulls_equal=True,
    )
    for feature in VISIT_FEATURES:
        group_stats = adjust_probabilities(group_stats, feature)
    joined_df = skew_join(
        visits,
        materialize(group_stats.select(*group_cols, "chance")),
        group_cols,
        nulls_equal=True,
    )
    scored_df = (
        adjust_probabilities(joined_df, PATIENTS.key)
        .filter(~is_training)
        .withColumnRenamed("chance", "probability")
    )
    return scored_df.select(
        "appointment_id",
        "patient_id",
        "appointment_date",
        "visit_type",
        "no_show",
        "probability",
    )


def predict_stay_lengths(raw: Tables, cutoff: date) -> DataFrame:
    """Predict the length of stay for each admission on or after the cutoff, based on its exact department.

    Trains only on stays that ended before the cutoff. The median minimizes absolute error regardless
    of skew; a small department is shrunk towards its mean, and an unseen one gets the overall mean.
    Each window partition holds one department's distinct stay lengths, not its individual stays.
    """
    days = col("actual_days")
    stays = star.staged(raw, ADMISSIONS).withColumn(
        "actual_days", when(length_of_stay() >= 0, length_of_stay())
    )
    training_df = stays.filter(isnotnull(days) & (col("discharge_date") < cutoff))
    stay_count = F.sum("count")
    mean = F.sum(days * col("count")) / F.sum("count")
    histogram, overall_mean = materialize_with_aggregate(
        training_df.groupBy("department", days).count(), mean
    )

    department_window = Window.partitionBy("department")
    ranked_df = histogram.withColumn(
        "lead",
        2 * stay_count.over(department_window.orderBy(days))
        - stay_count.over(department_window),
    )
    median = (
        F.min(when(col("lead") >= 0, days)) + F.min(when(col("lead") > 0, days))
    ) / 2
    shrunk_median = (stay_count * median + MEDIAN_PRIOR_WEIGHT * mean) / (
        stay_count + MEDIAN_PRIOR_WEIGHT
    )
    department_estimates = ranked_df.groupBy("department").agg(
        shrunk_median.alias("predicted_days")
    )
    scoring_df = stays.filter(col("admission_date") >= cutoff).select(
        "admission_id", "patient_id", "department", days
    )
    predictions = skew_join(
        scoring_df,
        department_estimates,
        "department",
        "left",
        nulls_equal=True,
        sample_from=raw[ADMISSIONS],
    )
    return predictions.fillna({"predicted_days": overall_mean or 0.0})
