"""Activity summaries per patient, doctor and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    some,
    zeroifnull,
)

from wardline.functions.categories import age_group
from wardline.functions.dates import length_of_stay, month_bucket
from wardline.functions.money import money_sum
from wardline.operators.frames import union_by_name
from wardline.operators.joins import skew_join
from wardline.operators.statistics import count_by_category
from wardline.plans import condensed, star
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING,
    CANCELLED,
    COMPLETED,
    DOCTORS,
    NO_SHOW,
    PATIENTS,
    SCHEDULED,
    Tables,
)
from wardline.storage import materialize

STATUS_COLUMNS = {
    "scheduled": SCHEDULED,
    "completed": COMPLETED,
    "cancelled": CANCELLED,
    "no_show": NO_SHOW,
}
# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_patient_summary(raw: Tables) -> DataFrame:
    """Summarize appointments, admissions and all bills in one row per patient.

    The four tables are unioned and aggregated once to avoid join skew from high-volume patients.
    """
    registered = raw[PATIENTS].select("patient_id", lit(True).alias("registered"))
    appointments_per_doctor = (
        raw[APPOINTMENTS]
        .groupBy("patient_id", "doctor_id")
        .agg(
            count("*").alias("appointments"),
            F.min("appointment_date").alias("first_visit"),
            F.max("appointment_date").alias("last_visit"),
        )
    )
    admissions = raw[ADMISSIONS].select(
        "patient_id",
        lit(True).alias("is_stay"),
        length_of_stay().alias("days"),
        col("admission_date").alias("first_visit"),
        col("admission_date").alias("last_visit"),
    )
    bills = raw[BILLING].select("patient_id", lit(True).alias("is_bill"), "total_bill")
    return (
        union_by_name(
            [registered, appointments_per_doctor, admissions, bills], pad=True
        )
        .filter(isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(
            some("registered").alias("registered"),
            zeroifnull(F.sum("appointments")).alias("appointment_count"),
            count("doctor_id").alias("doctor_count"),
            count("is_stay").alias("admission_count"),
            zeroifnull(F.sum("days")).alias("stay_days"),
            count("is_bill").alias("bill_count"),
            money_sum("total_bill").alias("total_bill"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
        .filter("registered")
        .drop("registered")
    )


def compute_doctor_workload(raw: Tables) -> DataFrame:
    """Count appointments by status per doctor and month, with the department and distinct patients seen."""
    group_cols = ["doctor_id", "appointment_month"]
    count_exprs = {"appointment_count": count("*")}
    count_exprs |= {
        name: count_if(col("status") == status)
        for name, status in STATUS_COLUMNS.items()
    }
    monthly_counts = (
        _get_dated_appointments(raw)
        .groupBy(*group_cols, "patient_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(group_cols)
        .agg(
            count_if(col("completed") > 0).alias("patients_seen"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    other_status = col("appointment_count") - sum(map(col, STATUS_COLUMNS))
    return monthly_counts.join(
        star.doctor_departments(raw), "doctor_id", "left"
    ).select(
        *group_cols,
        "department",
        *count_exprs,
        other_status.alias("other_status"),
        "patients_seen",
    )


def build_department_scorecard(raw: Tables) -> DataFrame:
    """Aggregate appointments, admissions, mean length of stay and amount billed per department and month.

    Unlike the dashboard, this counts each row once regardless of how many doctor rows or bills it matches.
    """
    appointments = (
        _get_dated_appointments(raw)
        .groupBy("doctor_id", col("appointment_month").alias("report_month"))
        .agg(count("*").alias("appointments"))
        .join(star.doctor_departments(raw), "doctor_id")
    )
    admissions = condensed.with_reported_bills(
        star.staged(raw, ADMISSIONS), raw, "left"
    )
    return (
        union_by_name(
            [
                appointments,
                admissions.withColumnRenamed("billing_month", "report_month"),
            ],
            pad=True,
        )
        .dropna(subset=["department", "report_month"])
        .groupBy("department", "report_month")
        .agg(
            zeroifnull(F.sum("appointments")).alias("appointment_count"),
            count("admission_date").alias("admission_count"),
            avg("length_of_stay_days").alias("avg_length_of_stay"),
            money_sum("total_bill").alias("total_bill"),
        )
    )


def get_due_appointments(raw: Tables, patients: DataFrame) -> DataFrame:
    """Inner join completed and missed appointments to ``patients``, flagging missed ones as ``no_show``."""
    due_appointments = raw[APPOINTMENTS].filter(col("status").isin(COMPLETED, NO_SHOW))
    return skew_join(
        due_appointments.withColumn("no_show", col("status") == NO_SHOW),
        patients,
        PATIENTS.key,
    )


def compute_no_show_rates(raw: Tables) -> DataFrame:
    """Compute the no-show rate of due appointments by age group, insurance type and visit type."""
    patients = star.staged(raw, PATIENTS).select(
        "patient_id", age_group().alias("age_group"), "insurance_type"
    )
    return (
        get_due_appointments(raw, patients)
        .groupBy("age_group", "insurance_type", "visit_type")
        .agg(count("*").alias("due_count"), count_if("no_show").alias("no_show_count"))
        .withColumn("no_show_rate", col("no_show_count") / col("due_count"))
    )


def compute_cohort_retention(raw: Tables) -> DataFrame:
    """Count each cohort's patients with a completed visit in their registration month and each later month.

    Months with no active patients in a cohort are omitted. Visits are deduplicated by patient and
    month before the join, which limits skew from high-volume patients.
    """
    cohort_month = month_bucket("registration_date").alias("cohort_month")
    cohort_members = materialize(
        star.unique_patients(raw).select(PATIENTS.key, cohort_month).dropna()
    )
    completed = raw[APPOINTMENTS].filter(col("status") == COMPLETED)
    active_months = completed.select(
        PATIENTS.key, month_bucket("appointment_date").alias("month")
    ).distinct()
    return (
        active_months.join(cohort_members, PATIENTS.key)
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("active_patients"))
        .join(
            count_by_category(cohort_members, "cohort_month", "cohort_size"),
            "cohort_month",
        )
        .withColumn("active_share", col("active_patients") / col("cohort_size"))
    )


def estimate_distinct_patients(raw: Tables) -> DataFrame:
    """Estimate distinct patients per department and month, plus a department total with a null month.

    A doctor's visits count toward every department that lists them. Totals merge the monthly HLL sketches.
    """
    departments = raw[DOCTORS].select("doctor_id", "department").dropna().distinct()
    visits = skew_join(
        _get_dated_appointments(raw),
        departments,
        "doctor_id",
        sample_from=raw[APPOINTMENTS],
    )
    group_cols = ["department", "appointment_month"]
    return (
        visits.groupBy(group_cols)
        .agg(hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("patients"))
        .groupingSets([group_cols, ["department"]], *group_cols)
        .agg(hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"))
    )


def _get_dated_appointments(raw: Tables) -> DataFrame:
    """Return staged appointments with a non-null doctor and date, adding ``appointment_month``."""
    appointments = star.staged(raw, APPOINTMENTS).dropna(
        subset=["doctor_id", "appointment_date"]
    )
    return appointments.withColumn(
        "appointment_month", month_bucket("appointment_date")
    )
