"""Queries for the dashboard's four KPI cards and nine charts.

Every function reads from a reporting view, so all dashboards are consistent with each other and
with any BI tool on the same views. Functions that only count and sum also accept the view's
condensed form from ``wardline.plans.condensed``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from wardline.functions.money import format_dollars, money_sum
from wardline.operators.frames import combine_single_rows
from wardline.operators.statistics import (
    compute_box_plot_stats,
    count_by_category,
    weighted_count,
    with_share,
)
from wardline.plans.views import (
    ADMISSION_DETAILS,
    APPOINTMENT_DETAILS,
    LAST_RUN,
    PATIENT_OVERVIEW,
    REPORTED_BILLS,
    View,
)
from wardline.schema import ADMISSIONS


def total_patients(patients: DataFrame) -> DataFrame:
    """Count patients."""
    return patients.agg(count("*").alias("total_patients"))


def total_appointments(appointments: DataFrame) -> DataFrame:
    """Count appointments of any status."""
    return appointments.agg(weighted_count(appointments).alias("total_appointments"))


def total_admissions(admissions: DataFrame) -> DataFrame:
    """Count rows in the admissions view, where an admission appears once per bill."""
    return admissions.agg(_admissions_card(admissions))


def total_billed(bills: DataFrame) -> DataFrame:
    """Sum the amount billed for admissions after insurance, with a label in whole dollars."""
    return bills.agg(*_billing_card())


def cards(load_view: Callable[[View], DataFrame]) -> DataFrame:
    """Return the four totals and the last run in one row. ``load_view`` returns a full or condensed view.

    The condensed admissions view includes the billed totals, so one pass over it computes two cards.
    """
    admissions = load_view(ADMISSION_DETAILS)
    if "total_bill" in admissions.columns:
        admission_cards = [
            admissions.agg(_admissions_card(admissions), *_billing_card())
        ]
    else:
        admission_cards = [
            total_admissions(admissions),
            total_billed(load_view(REPORTED_BILLS)),
        ]
    return combine_single_rows(
        total_patients(load_view(PATIENT_OVERVIEW)),
        total_appointments(load_view(APPOINTMENT_DETAILS)),
        *admission_cards,
        load_view(LAST_RUN).select(
            col("status").alias("last_run_status"),
            col("run_time").alias("last_run_time"),
        ),
    )


def patients_by_age_group(patients: DataFrame) -> DataFrame:
    """Count patients per age group."""
    return count_by_category(patients, "age_group", "patient_count")


def patients_by_insurance(patients: DataFrame) -> DataFrame:
    """Count patients per insurance type, with each type's share."""
    return with_share(
        count_by_category(patients, "insurance_type", "patient_count"), "patient_count"
    )


def registrations_by_month(patients: DataFrame) -> DataFrame:
    """Count registrations per month, oldest first. Months with no registrations are omitted."""
    return count_by_category(patients, "registration_month", "patient_count").orderBy(
        "registration_month"
    )


def appointments_by_status(appointments: DataFrame) -> DataFrame:
    """Count appointments per status, in descending order."""
    return count_by_category(appointments, "status", "appointment_count").orderBy(
        desc("appointment_count"), "status"
    )


def appointments_by_department(appointments: DataFrame) -> DataFrame:
    """Count appointments by the doctor's department, in descending order. Unknown doctors are excluded."""
    counts = count_by_category(appointments, "department", "appointment_count")
    return counts.orderBy(desc("appointment_count"), "department")


def admissions_by_department(admissions: DataFrame) -> DataFrame:
    """Count view rows and distinct admissions per department, sorted by descending row count."""
    return (
        admissions.filter(isnotnull("department"))
        .groupBy(ADMISSIONS.columns)
        .agg(weighted_count(admissions).alias("appearances"))
        .groupBy("department")
        .agg(
            F.sum("appearances").alias("admission_count"),
            count("*").alias("distinct_admissions"),
        )
        .orderBy(desc("admission_count"), "department")
    )


def stay_distribution(admissions: DataFrame, quantile_type: int = 5) -> DataFrame:
    """Compute box plot statistics for length of stay per department."""
    stats = compute_box_plot_stats(
        admissions, "department", "length_of_stay_days", quantile_type
    )
    return stats.withColumnsRenamed({"min": "min_days", "max": "max_days"})


def billing_by_department(bills: DataFrame) -> DataFrame:
    """Sum the amount billed per admitting department."""
    return (
        bills.filter(isnotnull("department"))
        .groupBy("department")
        .agg(money_sum("total_bill").alias("total_bill"))
    )


def charges_vs_insurance(bills: DataFrame) -> DataFrame:
    """Return one scatter plot point per reported bill."""
    return bills.select("department", "service_charges", "insurance_amount")


def _admissions_card(admissions: DataFrame) -> Column:
    return weighted_count(admissions).alias("total_admissions")


def _billing_card() -> list[Column]:
    total = money_sum("total_bill")
    return [
        total.alias("total_billed"),
        format_dollars(total).alias("total_billed_label"),
    ]


# Maps each chart to its source view.
CHARTS = {
    patients_by_age_group: PATIENT_OVERVIEW,
    patients_by_insurance: PATIENT_OVERVIEW,
    registrations_by_month: PATIENT_OVERVIEW,
    appointments_by_status: APPOINTMENT_DETAILS,
    appointments_by_department: APPOINTMENT_DETAILS,
    admissions_by_department: ADMISSION_DETAILS,
    stay_distribution: ADMISSION_DETAILS,
    billing_by_department: REPORTED_BILLS,
    charges_vs_insurance: REPORTED_BILLS,
}
