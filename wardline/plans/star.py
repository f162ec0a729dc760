"""Build the staging tables and the star schema from the raw tables.

Cleaning is deliberately light. Patients are deduplicated and their missing ages filled; activity
rows are dropped only if they have no matching patient. Rows that fail other validation checks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull

from wardline.functions.dates import length_of_stay
from wardline.operators.cleaning import dedup_by_key, fill_missing
from wardline.operators.frames import union_by_name
from wardline.operators.joins import (
    skew_join,
    skew_anti_join,
    fan_out_join,
    skew_semi_join,
    lookup_dimension,
)
from wardline.operators.quality import count_duplicate_keys, find_orphan_keys
from wardline.operators.sizes import materialize_with_stats
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    PATIENT_ACTIVITY_TABLES,
    PATIENTS,
    Table,
    Tables,
)
from wardline.storage import materialize

UNKNOWN_AGE = 0


def unique_patients(raw: Tables) -> DataFrame:
    """Deduplicate patients by id, without filling missing ages."""
    return dedup_by_key(raw[PATIENTS], PATIENTS.key)


def apply_staging_transforms(table: Table, df: DataFrame) -> DataFrame:
    """Fill missing ages for patients and add the length of stay for admissions."""
    if table is PATIENTS:
        return fill_missing(df, {"age": UNKNOWN_AGE})
    if table is ADMISSIONS:
        return df.withColumn("length_of_stay_days", length_of_stay())
    return df


def staged(raw: Tables, table: Table) -> DataFrame:
    """Return the cleaned rows of one source table."""
    if table is PATIENTS:
        return apply_staging_transforms(table, unique_patients(raw))
    if table in PATIENT_ACTIVITY_TABLES:
        return apply_staging_transforms(
            table, skew_semi_join(raw[table], raw[PATIENTS], PATIENTS.key)
        )
    return raw[table]


def find_orphan_patient_ids(raw: Tables) -> DataFrame:
    """Find patient ids referenced by appointments, admissions or bills but missing from the patients table.

    The result is materialized for reuse across joins.
    """
    referenced_ids = union_by_name(
        raw[table].select(PATIENTS.key) for table in PATIENT_ACTIVITY_TABLES
    )
    return materialize(find_orphan_keys(referenced_ids, raw[PATIENTS], PATIENTS.key))


def staged_in_place(raw: Tables, table: Table, unknown: DataFrame) -> DataFrame:
    """Return the same rows as ``staged``, optimized for jobs that write the full table.

    ``unknown`` is the result of ``find_orphan_patient_ids``. Rows are joined against the orphan or
    duplicate ids, which can be broadcast even when the patients table is far too large. As long as
    they are broadcast, valid rows are not shuffled and keep their order.
    """
    df, key = raw[table], PATIENTS.key
    if table is PATIENTS:
        duplicate_keys = materialize_with_stats(
            count_duplicate_keys(df, key).select(key)
        )
        unique_rows, duplicate_rows = (
            skew_join(df, duplicate_keys, key, how, nulls_equal=True)
            for how in ("anti", "semi")
        )
        df = unique_rows.unionByName(dedup_by_key(duplicate_rows, key))
    elif table in PATIENT_ACTIVITY_TABLES:
        df = skew_anti_join(df.filter(isnotnull(key)), unknown, key)
    return apply_staging_transforms(table, df)


def get_stays_with_insurance(raw: Tables) -> DataFrame:
    """Return staged admissions with the patient's insurance type. A single join both filters and enriches them."""
    insurance = unique_patients(raw).select(PATIENTS.key, "insurance_type")
    return apply_staging_transforms(
        ADMISSIONS, skew_join(raw[ADMISSIONS], insurance, PATIENTS.key)
    )


def join_bills(
    stays: DataFrame,
    bills: DataFrame,
    how: str = "left",
    sample_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join stays to their bills, taking the patient id from the stay. A left join keeps one row per unbilled stay."""
    return fan_out_join(
        stays, bills.drop(PATIENTS.key), ADMISSIONS.key, how, sample_from=sample_from
    )


def admissions_billing(raw: Tables, how: str = "left") -> DataFrame:
    """Build the admissions fact table directly from the raw tables. An inner join excludes unbilled stays."""
    return join_bills(
        staged(raw, ADMISSIONS),
        staged(raw, BILLING),
        how,
        (raw[ADMISSIONS], raw[BILLING]),
    )


def appointments_with_doctors(raw: Tables) -> DataFrame:
    """Add the doctor's department and specialization to staged appointments, one row per matching doctor row."""
    appointments = staged(raw, APPOINTMENTS)
    attributes = ["department", "specialization"]
    return lookup_dimension(
        appointments,
        raw[DOCTORS],
        DOCTORS.key,
        attributes,
        sample_from=raw[APPOINTMENTS],
    )


def doctor_departments(raw: Tables) -> DataFrame:
    """Return each doctor's alphabetically first department, so reports do not double-count appointments."""
    doctors = raw[DOCTORS].dropna(subset=[DOCTORS.key, "department"])
    return doctors.groupBy(DOCTORS.key).agg(F.min("department").alias("department"))


def daily_admissions(stays: DataFrame) -> DataFrame:
    """Compute admission counts and mean length of stay per day and department. Null keys form their own groups."""
    return stays.groupBy("admission_date", "department").agg(
        count("*").alias("admissions_count"),
        avg("length_of_stay_days").alias("avg_length_of_stay"),
    )


def daily_appointments(appointments: DataFrame) -> DataFrame:
    """Count appointments per day and status. Null keys form their own groups."""
    return appointments.groupBy("appointment_date", "status").agg(
        count("*").alias("appointment_count")
    )
