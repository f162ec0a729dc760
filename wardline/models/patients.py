"""Patient age imputation and segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from operator import mul

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    element_at,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    signum,
)

from wardline.functions.categories import (
    MAX_PLAUSIBLE_AGE,
    age_group,
    normalize_category,
    plausible_age,
)
from wardline.models.clustering import (
    fit_centres,
    find_nearest_centre,
    standardize_features,
)
from wardline.operators.joins import skew_join
from wardline.plans import star
from wardline.plans.activity import build_patient_summary
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    DEPARTMENTS,
    INSURANCE_TYPES,
    PATIENTS,
    Tables,
)
from wardline.storage import materialize, materialize_with_aggregate

# Default estimate when no patient has a known age.
FALLBACK_AGE = 40.0
# Regularization strength: coefficients are shrunk towards zero as if this many extra patients showed no effect.
PRIOR_PATIENTS = 20

UTILIZATION_FEATURES = (
    "appointment_count",
    "admission_count",
    "stay_days",
    "total_bill",
)
# A segment's profile lists a feature if its mean is at least this many standard deviations from the overall mean.
PROFILE_Z_SCORE_THRESHOLD = 0.5


def estimate_missing_ages(raw: Tables) -> DataFrame:
    """Estimate missing patient ages from insurance type and departments visited.

    Effects are multiplicative, so a visit to Pediatrics dominates the other features. Each department
    contributes two features: a visited indicator and the log-scaled visit count.
    """
    patients = star.unique_patients(raw).select(PATIENTS.key, "age", "insurance_type")
    profiles = materialize(
        patients.join(_pivot_visits_by_department(raw), PATIENTS.key, "left").fillna(
            0, DEPARTMENTS
        )
    )
    insurance = normalize_category("insurance_type", INSURANCE_TYPES)
    features = [
        insurance.eqNullSafe(insurance_type).cast("double")
        for insurance_type in INSURANCE_TYPES
    ]
    features += [
        transform(col(department))
        for department in DEPARTMENTS
        for transform in (signum, log1p)
    ]
    predicted_age = _fit_age_regression(
        profiles.filter(isnotnull(plausible_age())), features
    )
    estimates = profiles.filter(isnull("age")).select(
        PATIENTS.key,
        "insurance_type",
        sum(map(col, DEPARTMENTS)).alias("visit_count"),
        F.round(least(predicted_age, lit(MAX_PLAUSIBLE_AGE)))
        .cast("int")
        .alias("estimated_age"),
    )
    return estimates.withColumn("age_group", age_group("estimated_age"))


def segment_patients(raw: Tables, segments: int = 5, seed: int = 42) -> DataFrame:
    """Assign each patient a ``segment`` using k-means on age and hospital utilization.

    Segments are numbered from 1 by ascending utilization, and ``profile`` lists their distinguishing features.
    Utilization is log-scaled, and missing ages are treated as the mean.
    """
    ages = star.unique_patients(raw).select(PATIENTS.key, plausible_age().alias("age"))
    patients = materialize(
        build_patient_summary(raw)
        .join(ages, PATIENTS.key)
        .select(PATIENTS.key, "age", *UTILIZATION_FEATURES)
    )
    features = [
        col("age"),
        *(log1p(greatest(col(name), lit(0))) for name in UTILIZATION_FEATURES),
    ]
    z_scores = {
        f"score_{index}": score
        for index, score in enumerate(standardize_features(patients, features))
    }
    scaled_df = patients.withColumns(z_scores)
    sorted_centres = sorted(
        fit_centres(scaled_df.select(*z_scores), segments, seed),
        key=lambda centre: sum(centre[1:]),
    )
    profiles = lit([_describe_segment(centre) for centre in sorted_centres]).cast(
        "array<string>"
    )
    return scaled_df.withColumn(
        "segment", find_nearest_centre(list(z_scores), sorted_centres)
    ).select(
        PATIENTS.key,
        "segment",
        element_at(profiles, col("segment")).alias("profile"),
        "age",
        *UTILIZATION_FEATURES,
    )


def _fit_age_regression(training_df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a Poisson regression and return the predicted age. Patients with identical features form one weighted row."""
    grouped = training_df.groupBy(array(*features).alias("features"))
    weighted_df = grouped.agg(avg("age").alias("label"), count("*").alias("n"))
    weighted_df, (patient_count, min_age, max_age) = materialize_with_aggregate(
        weighted_df, array(F.sum("n"), F.min("label"), F.max("label"))
    )
    if min_age == max_age:
        return lit(min_age if patient_count else FALLBACK_AGE)
    penalty = PRIOR_PATIENTS / patient_count
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="n", regParam=penalty, tol=1e-3
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    return exp(
        model.intercept + sum(map(mul, features, model.coefficients.toArray().tolist()))
    )


def _describe_segment(centre: list[float]) -> str:
    """Return a readable segment description, such as 'high age, low total_bill'."""
    z_scores = zip(("age", *UTILIZATION_FEATURES), centre, strict=True)
    labels = [
        f"{'high' if score > 0 else 'low'} {name}"
        for name, score in z_scores
        if abs(score) >= PROFILE_Z_SCORE_THRESHOLD
    ]
    return ", ".join(labels) or "average"


def _pivot_visits_by_department(raw: Tables) -> DataFrame:
    """Count each patient's visits (appointments and admissions), with one column per department."""
    department = normalize_category("department", DEPARTMENTS).alias("department")
    doctors = star.doctor_departments(raw).select("doctor_id", department)
    appointments = skew_join(raw[APPOINTMENTS], doctors, "doctor_id").select(
        PATIENTS.key, "department"
    )
    visits = appointments.unionByName(raw[ADMISSIONS].select(PATIENTS.key, department))
    counts = [count_if(col("department") == name).alias(name) for name in DEPARTMENTS]
    return visits.groupBy(PATIENTS.key).agg(*counts)
