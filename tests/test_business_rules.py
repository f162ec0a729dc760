"""Tests for cleaning and reporting rules on a small dataset with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, values
from tests.snapshots import small_tables, write_snapshot
from wardline.operators.frames import create_literal_df
from wardline.plans import billing, checks, condensed, dashboard, history, star, views
from wardline.schema import (
    APPOINTMENTS,
    DOCTORS,
    PATIENT_EDITS,
    PATIENTS,
    RUN_AUDIT,
    SOURCE_TABLES,
    ForeignKey,
    Table,
)
from wardline.sources.parquet import Snapshot


def test_rejects_one_row_for_exact_duplicate_and_both_for_key_conflict(small):
    assert values(checks.rejects(small, PATIENTS), "patient_id") == [2, 3, 4, 4, 5]


def test_null_foreign_key_is_not_an_orphan_but_is_excluded_from_staging(small):
    assert values(
        checks.orphans(small, ForeignKey(APPOINTMENTS, PATIENTS)), "appointment_id"
    ) == [3]
    assert values(star.staged(small, APPOINTMENTS), "appointment_id") == [1, 2, 5, 6]


def test_appointment_with_unknown_doctor_is_flagged_and_retained(small):
    assert values(
        checks.orphans(small, ForeignKey(APPOINTMENTS, DOCTORS)), "appointment_id"
    ) == [5]
    appointments_df = views.APPOINTMENT_DETAILS.derive(small)
    assert_same_rows(dashboard.total_appointments(appointments_df), [(4,)])
    assert_same_rows(
        dashboard.appointments_by_department(appointments_df), [("Cardiology", 2)]
    )


def test_null_age_defaults_to_youngest_age_group(small):
    age_groups_df = views.PATIENT_OVERVIEW.derive(small).select(
        "patient_id", "age_group"
    )
    assert_same_rows(
        age_groups_df, enumerate(["0-17", "18-35", "0-17", "56-75", "76+"], 1)
    )


def test_none_string_is_a_valid_insurance_type(small):
    expected = [
        ("Private", 2, 0.4),
        ("None", 1, 0.2),
        ("Government", 1, 0.2),
        ("Corporate", 1, 0.2),
    ]
    assert_same_rows(
        dashboard.patients_by_insurance(views.PATIENT_OVERVIEW.derive(small)), expected
    )


def test_registrations_are_sorted_by_month_and_omit_empty_months(small):
    months = dashboard.registrations_by_month(
        views.PATIENT_OVERVIEW.derive(small)
    ).collect()
    assert months == [
        (date(2024, 1, 1), 2),
        (date(2024, 2, 1), 2),
        (date(2024, 4, 1), 1),
    ]


def test_admission_is_counted_once_per_bill_except_in_daily_metrics(small):
    joined_df = star.admissions_billing(small).select("admission_id", "bill_id")
    assert_same_rows(joined_df, [(1, 1), (1, 2), (2, None), (3, 5)])
    by_department_df = dashboard.admissions_by_department(
        views.ADMISSION_DETAILS.derive(small)
    )
    assert by_department_df.collect() == [("Cardiology", 3, 2), ("Oncology", 1, 1)]
    expected_daily = [
        (date(2024, 2, 28), "Cardiology", 2, 3.5),
        (date(2024, 3, 10), "Oncology", 1, None),
    ]
    assert_same_rows(views.DAILY_ADMISSIONS.derive(small), expected_daily)


def test_reported_bill_uses_patient_id_from_admission(small):
    assert_same_rows(
        views.REPORTED_BILLS.derive(small).select("bill_id", "patient_id"),
        [(1, 1), (2, 1), (5, 3)],
    )


def test_reconciliation_accounts_for_bills_excluded_from_dashboard(small):
    assert_same_rows(
        dashboard.total_billed(views.REPORTED_BILLS.derive(small)),
        [(Decimal("2099.99"), "$2,100")],
    )
    totals_df = (
        billing.reconcile_billing(small)
        .filter("bill_rows > 0")
        .select("outcome", "file_total")
    )
    expected = {
        "reported": Decimal("2099.99"),
        "outpatient": 600,
        "unknown_patient": 900,
        "dropped_admission": 500,
    }
    assert dict(totals_df.collect()) == expected


def test_balance_check_fails_on_one_cent_mismatch(small):
    assert_same_rows(checks.bills_balance(small), [("bills_balance", 1, False)])


@pytest.mark.parametrize(("quantile_type", "q3"), [(5, 4.25), (7, 3.5)])
def test_quartiles_respect_quantile_type(small, quantile_type, q3):
    box_stats_df = dashboard.stay_distribution(
        views.ADMISSION_DETAILS.derive(small), quantile_type
    )
    assert_same_rows(
        box_stats_df.select("department", "q1", "median", "q3"),
        [("Cardiology", 2.0, 2.0, q3)],
    )


def test_metrics_do_not_materialize_many_to_many_joins(spark, small):
    def replicate_first_row(table: Table, copies: int):
        row_df = create_literal_df(spark, small_tables()[table][:1], table.schema)
        return row_df.selectExpr("*", f"explode(sequence(1, {copies}))").select(
            table.columns
        )

    raw = {table: replicate_first_row(table, 200_000) for table in SOURCE_TABLES}
    n_pairs = 200_000**2
    assert (
        dashboard.total_appointments(condensed.appointment_details(raw)).first()[0]
        == n_pairs
    )
    assert (
        dashboard.stay_distribution(condensed.admission_details(raw)).first().n
        == n_pairs
    )
    assert (
        dashboard.billing_by_department(condensed.reported_bills(raw))
        .first()
        .total_bill
        == 800 * n_pairs
    )

    raw[RUN_AUDIT] = small[RUN_AUDIT]
    assert dashboard.cards(lambda view: view.condense(raw)).first()[:4] == (
        1,
        n_pairs,
        n_pairs,
        800 * n_pairs,
    )
    bills_df = condensed.get_bills_by_department(raw)
    assert billing.fit_insurance_cover(bills_df).first().n == n_pairs
    assert_same_rows(
        billing.estimate_bill_percentiles(bills_df).select("n", "bill_estimate"),
        [(n_pairs, 800)] * 5,
    )
    assert (
        values(billing.sample_bills_for_scatter(bills_df), "department_bills")
        == [n_pairs] * 1000
    )


def test_patient_scd2_validity_intervals_are_contiguous(spark, tmp_path):
    def make_patient(city: str) -> tuple:
        return 1, "P1", 30, "Female", city, None, "None"

    monday, tuesday, friday = (datetime(2026, 1, day) for day in (5, 6, 9))
    edits = [
        (1, friday, "A"),
        (2, monday, "overruled"),
        (3, monday, "B"),
        (3, monday, "B"),
        (4, tuesday, "B"),
    ]
    tables = {
        PATIENTS: [make_patient("A")],
        PATIENT_EDITS: [(*meta, *make_patient(city)) for *meta, city in edits],
    }
    versions_df = history.build_patient_scd2(
        Snapshot(spark, write_snapshot(tmp_path, tables))
    )
    expected = [
        ("A", None, None, monday),
        ("B", 3, monday, friday),
        ("A", 1, friday, None),
    ]
    assert_same_rows(
        versions_df.select("city", "edit_id", "valid_from", "valid_to"), expected
    )
