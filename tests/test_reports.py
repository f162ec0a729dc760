"""Report tests that compare results on small datasets with hand-calculated values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, values
from tests.snapshots import write_snapshot
from wardline.queries import activity, billing, files, quality
from wardline.schema import ADMISSIONS, APPOINTMENTS, LANDING_LINES, PATIENTS

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
SINGLE_PATIENT_ROWS = [(1, "P1", 30, "Male", "A", MARCH, "None")]


def march_date(day: int | None) -> date | None:
    return None if day is None else MARCH + timedelta(days=day - 1)


@pytest.fixture
def ward_folder(tmp_path):
    """Write a snapshot with two-night, same-day and open stays in ward A, and valid and reversed-date stays in B."""
    stays = [
        ("A", 1, 3),
        ("A", 1, 1),
        ("A", 2, None),
        ("B", 4, 9),
        ("B", 3, 2),
        (None, 9, 9),
    ]
    rows = [
        (admission_id, 1, ward, march_date(start), march_date(end))
        for admission_id, (ward, start, end) in enumerate(stays)
    ]
    return write_snapshot(
        tmp_path,
        {
            PATIENTS: SINGLE_PATIENT_ROWS,
            ADMISSIONS: [*rows, (9, 2, "A", march_date(20), None)],
        },
    )


@pytest.fixture
def delivery_folder(tmp_path):
    # These malformed lines are synthetic test data.
    lines = [
        "1,7,42.0,10.005,0,x",
        '2,"7',
        "3,7,1,1,1,1,1",
        "4,7",
        "",
        '5,7.5,,1e3,"2",2024-01-01',
    ]
    return write_snapshot(
        tmp_path,
        {LANDING_LINES: [(n, "billing.csv", line) for n, line in enumerate(lines, 1)]},
    )


def test_patient_summary_attributes_bills_to_billed_patient(spark, small_folder):
    expected = [
        (1, 1, 1, 1, 2, 2, 1300, date(2024, 2, 28), march_date(1)),
        (2, 1, 1, 1, 5, 1, 500, date(2024, 2, 28), march_date(1)),
        (3, 1, 1, 1, 0, 2, Decimal("1399.99"), march_date(2), march_date(10)),
        (4, 1, 1, 0, 0, 0, 0, APRIL, APRIL),
        (5, 0, 0, 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(activity.patient_summary(spark, small_folder), expected)


def test_workload_includes_unknown_doctors_and_excludes_unknown_patients(
    spark, small_folder
):
    expected = [
        (1, MARCH, "Cardiology", 2, 0, 2, 0, 0, 0, 2),
        (2, APRIL, None, 1, 1, 0, 0, 0, 0, 0),
        (77, MARCH, None, 1, 0, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(activity.doctor_monthly_workload(spark, small_folder), expected)


def test_scorecard_attributes_bills_to_admission_month(spark, small_folder):
    expected = [
        ("Cardiology", FEBRUARY, 0, 2, 3.5, 1300),
        ("Cardiology", MARCH, 2, 0, None, 0),
        ("Oncology", MARCH, 0, 1, None, Decimal("799.99")),
    ]
    assert_same_rows(
        activity.department_monthly_scorecard(spark, small_folder), expected
    )


def test_no_show_rates_exclude_appointments_not_due(spark, small_folder):
    expected = [
        ("0-17", "None", "New", 1, 0, 0.0),
        ("18-35", "Private", "Follow-up", 1, 0, 0.0),
        ("0-17", "Government", "Emergency", 1, 1, 1.0),
    ]
    assert_same_rows(activity.no_show_rates(spark, small_folder), expected)


def test_cohort_retention_counts_only_completed_visits(spark, small_folder):
    assert_same_rows(
        activity.registration_cohorts(spark, small_folder), [(JANUARY, 2, 2, 2, 1.0)]
    )


def test_bed_occupancy_excludes_same_day_stays_and_includes_open_stays(
    spark, ward_folder
):
    daily_counts = {
        "A": [(2, 1, 1), (1, 0, 2), (0, 1, 1), (0, 0, 1)],
        "B": [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1)],
    }
    expected = [
        (ward, march_date(day), *counts)
        for ward in daily_counts
        for day, counts in enumerate(daily_counts[ward], 1)
    ]
    assert_same_rows(activity.daily_bed_census(spark, ward_folder), expected)


def test_moving_average_includes_empty_days_but_not_days_before_calendar_start(
    spark, ward_folder
):
    daily_metrics = {
        "A": [(2, 2.0), (1, 1.5), (0, 1.0), (0, 0.75)],
        "B": [(0, 0.0), (0, 0.0), (1, 1 / 3), (1, 0.5)],
    }
    expected = [
        (ward, march_date(day), *metrics)
        for ward in daily_metrics
        for day, metrics in enumerate(daily_metrics[ward], 1)
    ]
    assert_same_rows(activity.daily_admissions_trend(spark, ward_folder), expected)


def test_billing_cube_uses_insurance_of_admitted_patient(spark, small_folder):
    cube_df = billing.billing_cube(spark, small_folder)
    unbalanced_total = Decimal("799.99")
    expected = [
        (0, "Cardiology", FEBRUARY, "None", 2, 1500, 200, 1300),
        (0, "Oncology", MARCH, "Government", 1, 1000, 200, unbalanced_total),
        (6, None, None, "None", 2, 1500, 200, 1300),
        (6, None, None, "Government", 1, 1000, 200, unbalanced_total),
        (7, None, None, None, 3, 2500, 400, 1300 + unbalanced_total),
    ]
    assert_same_rows(cube_df.filter("rollup_level IN (0, 6, 7)"), expected)
    assert values(cube_df, "rollup_level") == sorted([*range(7), *range(8)])


def test_inconsistent_bills_flags_one_cent_difference_and_patient_mismatch(
    spark, small_folder
):
    expected = [
        (2, 2, 1, 0, False, True),
        (5, 3, 3, Decimal("0.01"), True, False),
        (6, 1, 4, 0, False, True),
    ]
    assert_same_rows(billing.inconsistent_bills(spark, small_folder), expected)


def test_admission_totals_exclude_bills_of_unknown_patients(spark, small_folder):
    totals_df = billing.admission_bill_totals(spark, small_folder).drop(
        *ADMISSIONS.columns[1:]
    )
    expected = [
        (1, 2, 2, 1500, 200, 1300),
        (2, 5, 0, 0, 0, 0),
        (3, None, 1, 1000, 200, Decimal("799.99")),
    ]
    assert_same_rows(totals_df, expected)


def test_date_order_violations_use_earliest_registration(spark, tmp_path):
    tables = {
        PATIENTS: [
            (1, "P1", 30, "Male", "A", march_date(day), "None")
            for day in (10, 20, None)
        ],
        APPOINTMENTS: [
            (day, 1, 1, march_date(day), None, None) for day in (7, 7, 10, 15)
        ],
        ADMISSIONS: [
            (1, 1, "A", march_date(9), march_date(4)),
            (2, None, "A", march_date(2), march_date(1)),
            (3, 1, "A", march_date(10), None),
        ],
    }
    expected = [
        *[("appointment_before_registration", 7, 1, march_date(7), march_date(10), 3)]
        * 2,
        ("admission_before_registration", 1, 1, march_date(9), march_date(10), 1),
        ("discharge_before_admission", 1, 1, march_date(4), march_date(9), 5),
        ("discharge_before_admission", 2, None, march_date(1), march_date(2), 1),
    ]
    assert_same_rows(
        quality.date_order_violations(spark, write_snapshot(tmp_path, tables)), expected
    )


def test_unexpected_categories_suggest_canonical_value(spark, tmp_path):
    patients = [
        (1, "P1", 30, gender, "A", None, "None")
        for gender in ("Male", "male ", "male ", "unknown", None)
    ]
    expected = [
        ("patients", "gender", "male ", 2, "Male"),
        ("patients", "gender", "unknown", 1, None),
    ]
    assert_same_rows(
        quality.unexpected_categories(
            spark, write_snapshot(tmp_path, {PATIENTS: patients})
        ),
        expected,
    )


def test_column_profile_formats_min_and_max_by_data_type(spark, small_folder):
    profile = {
        row[:2]: row[2:]
        for row in quality.column_profile(spark, small_folder).collect()
    }
    assert len(profile) == 29
    assert profile["patients", "age"] == (7, 1, 4, "17", "76")
    assert profile["patients", "gender"] == (7, 1, 3, None, None)
    assert profile["admissions", "discharge_date"] == (
        4,
        1,
        3,
        "2024-03-01",
        "2024-03-11",
    )
    assert profile["billing", "service_charges"] == (6, 0, 5, "500.00", "1000.00")


def test_missing_values_are_listed_by_table_and_record(spark, small_folder):
    expected = [
        ("patients", 3, "age"),
        ("patients", 5, "gender"),
        ("doctors", 2, "department"),
    ]
    assert_same_rows(
        quality.missing_required(spark, small_folder),
        [*expected, ("appointments", 4, "patient_id")],
    )


def test_schema_is_inferred_from_parseable_lines(spark, delivery_folder):
    inferred_df = (
        files.csv_infer_schema(spark, delivery_folder)
        .filter("file_name = 'billing.csv'")
        .drop("file_name")
    )
    expected = [
        ("bill_id", 3, "integer", "integer", False),
        ("patient_id", 3, "number", "integer", True),
        ("admission_id", 1, "number", "integer", True),
        ("service_charges", 2, "string", "number", True),
        ("insurance_amount", 2, "integer", "number", True),
        ("total_bill", 2, "string", "number", True),
    ]
    assert_same_rows(inferred_df, expected)


def test_landing_defects_reports_one_row_per_malformed_line_or_bad_value(
    spark, delivery_folder
):
    expected = [
        (1, "bad_value", "total_bill", "x"),
        (2, "broken_quoting", None, None),
        (3, "surplus_fields", None, None),
        (4, "missing_fields", None, None),
        (6, "bad_value", "patient_id", "7.5"),
        (6, "bad_value", "service_charges", "1e3"),
        (6, "bad_value", "total_bill", "2024-01-01"),
    ]
    assert_same_rows(
        files.landing_defects(spark, delivery_folder).drop("file_name"), expected
    )
