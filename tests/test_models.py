"""Tests for model accuracy on holdout data and robustness to edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tests.comparison import assert_same_rows, values
from tests.snapshots import write_snapshot
from wardline.functions.categories import plausible_age
from wardline.models.forecast import backtest_admissions, forecast_admissions
from wardline.models.patients import estimate_missing_ages, segment_patients
from wardline.models.unusual_bills import score_bills
from wardline.models.visits import predict_no_shows, predict_stay_lengths
from wardline.plans import star
from wardline.plans.patient_flow import count_daily_admissions
from wardline.queries import models
from wardline.queries.models import CUTOFF
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING,
    COMPLETED,
    DEPARTMENTS,
    INSURANCE_TYPES,
    NO_SHOW,
    PATIENTS,
    SOURCE_TABLES,
    Tables,
)
from wardline.sources.parquet import Snapshot


@pytest.fixture
def sample(spark, data_folder) -> Tables:
    snapshot = Snapshot(spark, f"{data_folder}/sf0.1")
    return {table: snapshot[table] for table in SOURCE_TABLES}


def group_mean_baseline_error(
    train_df, scored_df, group_col: str, label_col: str, power: int
) -> float:
    """Return the mean error of a baseline that predicts each group's mean label in the training data."""
    group_means = dict(train_df.groupBy(group_col).avg(label_col).collect())
    global_mean = train_df.agg(avg(label_col)).first()[0]
    return mean_error(
        [
            (row[label_col], group_means.get(row[group_col], global_mean))
            for row in scored_df.collect()
        ],
        power,
    )


def mean_error(pairs, power: int = 1) -> float:
    errors = [
        abs(actual - predicted) ** power
        for actual, predicted in pairs
        if actual is not None
    ]
    return sum(errors) / len(errors)


def no_show_error_ratio(raw_tables: Tables) -> float:
    """Return the ratio of the model's MSE to that of a baseline using the no-show rate per visit type."""
    scored_df = predict_no_shows(raw_tables, CUTOFF)
    labeled_df = star.staged(raw_tables, APPOINTMENTS).filter(
        col("status").isin(COMPLETED, NO_SHOW)
    )
    train_df = labeled_df.filter(col("appointment_date") < CUTOFF).withColumn(
        "no_show", (col("status") == NO_SHOW).cast("int")
    )
    predictions = scored_df.select("no_show", "probability").collect()
    return mean_error(predictions, 2) / group_mean_baseline_error(
        train_df, scored_df, "visit_type", "no_show", 2
    )


def stay_error_ratio(raw_tables: Tables) -> float:
    """Return the ratio of the model's MAE to that of a baseline using the mean length of stay per department."""
    scored_df = predict_stay_lengths(raw_tables, CUTOFF)
    stays_df = star.staged(raw_tables, ADMISSIONS).withColumnRenamed(
        "length_of_stay_days", "actual_days"
    )
    train_df = stays_df.filter(
        (col("discharge_date") < CUTOFF) & (col("actual_days") >= 0)
    )
    predictions = scored_df.select("actual_days", "predicted_days").collect()
    return mean_error(predictions) / group_mean_baseline_error(
        train_df, scored_df, "department", "actual_days", 1
    )


def forecast_error_ratio(counts_df) -> float:
    """Return the ratio of the model's MAE to that of each department's trailing eight-week weekday means."""
    actuals = {row[:2]: row[2] for row in counts_df.collect()}
    rows = backtest_admissions(counts_df).collect()
    lookback_days = [
        min(row.forecast_date for row in rows) - timedelta(days=lag)
        for lag in range(1, 57)
    ]

    def weekday_mean(department: str, day: date) -> float:
        return (
            sum(
                actuals.get((department, past_day), 0)
                for past_day in lookback_days
                if past_day.weekday() == day.weekday()
            )
            / 8
        )

    assert all(row.actual_count == actuals.get(row[:2], 0) for row in rows)
    baseline_error = mean_error(
        [(row.actual_count, weekday_mean(*row[:2])) for row in rows]
    )
    return mean_error([row[2:] for row in rows]) / baseline_error


def make_patients(rng: random.Random, count: int) -> list[tuple]:
    return [
        (id_, None, rng.randrange(96), None, None, None, rng.choice(INSURANCE_TYPES))
        for id_ in range(count)
    ]


def random_date_near_cutoff(rng: random.Random) -> date:
    return CUTOFF + timedelta(days=rng.randrange(-300, 180))


def test_no_show_model_beats_visit_type_baseline(sample):
    assert no_show_error_ratio(sample) < 1


@pytest.mark.parametrize("seed", range(4))
def test_no_show_model_does_not_overfit_when_only_visit_type_is_predictive(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    no_show_rates = {"New": 0.3, "new": 0.05, "Follow-up": 0.15, None: 0.5}
    visits = []
    for visit_type in rng.choices(list(no_show_rates), k=5000):
        patient_id = rng.randrange(1000)
        day = random_date_near_cutoff(rng)
        visits.append(
            (
                0,
                patient_id,
                1,
                day,
                NO_SHOW if rng.random() < no_show_rates[visit_type] else COMPLETED,
                visit_type,
            )
        )
    folder = write_snapshot(
        tmp_path, {PATIENTS: make_patients(rng, 1000), APPOINTMENTS: visits}
    )
    assert no_show_error_ratio(Snapshot(spark, folder)) <= 1.005


def test_stay_length_model_beats_department_mean_baseline(sample):
    assert stay_error_ratio(sample) < 1


# Each value is (number of stays, number of departments, length-of-stay sampler for a given department).
STAY_DISTRIBUTIONS = {
    "uniform": (8000, 8, lambda rng, _: rng.randint(0, 20)),
    "many same-day": (
        8000,
        8,
        lambda rng, _: 0 if rng.random() < 0.2 else rng.randint(1, 20),
    ),
    "many departments": (
        60_000,
        800,
        lambda rng, department_id: department_id % 40 + rng.randint(0, 6),
    ),
    "tiny departments": (
        12_000,
        2000,
        lambda rng, department_id: department_id % 40 + rng.randint(0, 20),
    ),
}


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize("shape", STAY_DISTRIBUTIONS)
def test_stay_length_model_is_comparable_to_baseline_across_distributions(
    spark, tmp_path, shape, seed
):
    rng, (num_stays, num_departments, sample_length) = (
        random.Random(seed),
        STAY_DISTRIBUTIONS[shape],
    )
    stays = []
    for department_id in rng.choices(range(num_departments), k=num_stays):
        start = random_date_near_cutoff(rng)
        department = ("Ward ", "ward ")[department_id % 2] + str(department_id // 2)
        stays.append(
            (
                0,
                0,
                department,
                start,
                start + timedelta(days=sample_length(rng, department_id)),
            )
        )
    folder = write_snapshot(
        tmp_path, {PATIENTS: make_patients(rng, 1), ADMISSIONS: stays}
    )
    assert stay_error_ratio(Snapshot(spark, folder)) <= 1.03


def test_forecast_is_comparable_to_weekday_mean_baseline(sample):
    assert forecast_error_ratio(count_daily_admissions(sample)) < 1.05


# Mean daily admissions for the first department, given the days left in a two-year history. The others average five.
REGIME_CHANGES = {
    "lasting rise": lambda days_left: 50 if days_left <= 84 else 5,
    "rise a year ago": lambda days_left: 200 if days_left <= 392 else 5,
    "bulk entry": lambda days_left: 5000 if days_left == 200 else 5,
    "closure": lambda days_left: 0 if days_left <= 90 else 40,
}


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize("upheaval", REGIME_CHANGES)
def test_forecast_is_comparable_to_baseline_under_regime_changes(spark, upheaval, seed):
    rng = np.random.default_rng(seed)
    end = date(2026, 1, 1)
    history = [
        (
            department,
            end - timedelta(days=days_left),
            int(rng.poisson(5 if index else REGIME_CHANGES[upheaval](days_left))),
        )
        for index, department in enumerate(DEPARTMENTS)
        for days_left in range(1, 731)
    ]
    counts_df = spark.createDataFrame(
        history, "department string, calendar_date date, admissions_count long"
    )
    assert forecast_error_ratio(counts_df) <= 1.1


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(448)]
    admissions = {day: 20 if day.weekday() >= 5 else 50 for day in days}
    history = [("Oncology", day, admissions[day]) for day in days[:-28]]
    counts_df = spark.createDataFrame(
        history, "department string, calendar_date date, admissions_count long"
    )
    forecast = dict(
        forecast_admissions(counts_df, days[-28]).drop("department").collect()
    )
    assert forecast == pytest.approx(
        {day: admissions[day] for day in days[-28:]}, rel=0.001
    )


def test_age_imputation_beats_mean_baseline_on_holdout(sample):
    is_holdout = F.abs(F.hash("patient_id").cast("long")) % 5 == 0
    masked_df = sample[PATIENTS].withColumn("age", when(~is_holdout, col("age")))
    ground_truth_df = (
        star.unique_patients(sample)
        .filter(is_holdout)
        .select("patient_id", plausible_age().alias("age"))
        .dropna()
    )
    estimates_df = estimate_missing_ages(sample | {PATIENTS: masked_df})
    pairs = (
        ground_truth_df.join(estimates_df, "patient_id")
        .select("age", "estimated_age")
        .collect()
    )
    mean_age = sum(age for age, _ in pairs) / len(pairs)
    assert mean_error(pairs) < 0.9 * mean_error([(age, mean_age) for age, _ in pairs])


def test_no_show_probability_defaults_to_half_without_training_data(small):
    assert values(predict_no_shows(small, date(2000, 1, 1)), "probability") == [0.5] * 3


# Maps each model to (output column, upper bound, SQL selecting the rows that must be scored).
COVERAGE = {
    models.no_show_model: (
        "probability",
        1,
        f"FROM staged_appointments WHERE status IN ('Completed', 'No-show') AND appointment_date >= '{CUTOFF}'",
    ),
    models.stay_length_model: (
        "predicted_days",
        80,
        f"FROM staged_admissions WHERE admission_date >= '{CUTOFF}'",
    ),
    models.admissions_forecast: (
        "forecast_count",
        100,
        """SELECT DISTINCT department, unnest(range(28)) FROM staged_admissions
           WHERE department IS NOT NULL AND admission_date IS NOT NULL""",
    ),
    models.estimate_missing_ages: (
        "estimated_age",
        120,
        "FROM unique_patients WHERE age IS NULL",
    ),
    models.patient_segments: (
        "segment",
        5,
        "FROM unique_patients WHERE patient_id IS NOT NULL",
    ),
    models.unusual_bills: ("score", math.inf, "FROM billing"),
}


def test_segments_separate_patient_cohorts_in_ascending_order_of_utilization(
    spark, tmp_path
):
    children = range(0, 40)
    adults = range(40, 80)
    seniors = range(80, 120)
    ages = {
        id_: base_age + id_ % 5
        for ids, base_age in [(children, 5), (adults, 45), (seniors, 80)]
        for id_ in ids
    }
    tables = {
        PATIENTS: [
            (id_, None, age, None, None, None, None) for id_, age in ages.items()
        ],
        APPOINTMENTS: [
            (0, id_, 1, None, None, None)
            for id_ in (*adults, *seniors)
            for _ in range(8 + id_ % 3)
        ],
        ADMISSIONS: [
            (0, id_, None, date(2025, 1, 1), date(2025, 1, 15 + id_ % 4))
            for id_ in seniors
        ],
        BILLING: [(0, id_, None, None, None, Decimal(9000 + id_)) for id_ in seniors],
    }
    segments_df = segment_patients(
        Snapshot(spark, write_snapshot(tmp_path, tables)), segments=3
    )
    expected = [
        (id_, segment)
        for segment, ids in enumerate([children, adults, seniors], 1)
        for id_ in ids
    ]
    assert_same_rows(segments_df.select("patient_id", "segment"), expected)
    assert (
        segments_df.filter("segment = 1")
        .first()
        .profile.startswith("low age, low appointment_count")
    )


def test_anomalous_bills_are_flagged_relative_to_peer_group(spark, tmp_path):
    def make_bill(
        bill_id: int,
        admission_id: int,
        charges: int,
        coverage: str = "0.5",
        discrepancy: int = 0,
    ) -> tuple:
        insurance_amount = charges * Decimal(coverage)
        return (
            bill_id,
            1,
            admission_id,
            Decimal(charges),
            insurance_amount,
            charges - insurance_amount + discrepancy,
        )

    low_cost_id = 1
    high_cost_id = 2
    stay_dates = (date(2025, 1, 1), date(2025, 1, 3))
    normal_bills = [make_bill(0, low_cost_id, 900 + n) for n in range(200)] + [
        make_bill(0, high_cost_id, 75 * n) for n in range(200, 400)
    ]
    denied_claims = [make_bill(0, low_cost_id, 1000, coverage="0")] * 25
    outliers = [
        make_bill(100, low_cost_id, 20_000),
        make_bill(101, low_cost_id, 1000, coverage="1"),
        make_bill(102, low_cost_id, 1000, discrepancy=4000),
    ]
    tables = {
        PATIENTS: [(1, "P1", 30, "Male", "A", None, "Private")],
        ADMISSIONS: [
            (low_cost_id, 1, "Radiology", *stay_dates),
            (high_cost_id, 1, "Oncology", *stay_dates),
        ],
        BILLING: [
            *normal_bills,
            *denied_claims,
            *outliers,
            (103, 1, low_cost_id, Decimal(1000), None, Decimal(500)),
        ],
    }
    flagged_df = score_bills(Snapshot(spark, write_snapshot(tmp_path, tables))).filter(
        "needs_review"
    )
    expected_reasons = {
        100: "charges",
        101: "insurance",
        102: "total",
        103: "missing_amount",
    }
    assert dict(flagged_df.select("bill_id", "reason").collect()) == expected_reasons


def test_outpatient_bills_are_scored_and_duplicate_admissions_do_not_duplicate_bills(
    spark, tmp_path
):
    def make_bill(bill_id: int, admission_id: int | None, charges: int) -> tuple:
        return bill_id, 1, admission_id, Decimal(charges), Decimal(0), Decimal(charges)

    outpatient_bills = [
        make_bill(bill_id, None, 150 + bill_id) for bill_id in range(200)
    ]
    inpatient_bills = [
        make_bill(bill_id, 1, 20_000 + 10 * bill_id) for bill_id in range(200, 400)
    ]
    stays = [
        (1, 1, "Oncology", date(2025, 1, 1), date(2025, 1, discharge_day))
        for discharge_day in (3, 3, 9)
    ]
    tables = {
        ADMISSIONS: stays,
        BILLING: [*outpatient_bills, *inpatient_bills, make_bill(400, None, 22_000)],
    }
    scored_df = score_bills(Snapshot(spark, write_snapshot(tmp_path, tables)))
    assert values(scored_df, "bill_id") == list(range(401))
    assert values(scored_df.filter("needs_review"), "bill_id") == [400]
