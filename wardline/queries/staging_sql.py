"""DuckDB SQL equivalents of the queries in ``wardline.queries.staging``."""

from __future__ import annotations

from wardline.queries.common_sql import (
    AGE_GROUP,
    ALL_FOREIGN_KEYS,
    COLUMN_TYPES,
    KEYS,
    WITH_STAGED,
    union_all,
)

STAGING_PATIENTS = f"{WITH_STAGED} SELECT * FROM staged_patients"
STAGING_APPOINTMENTS = f"{WITH_STAGED} SELECT * FROM staged_appointments"
STAGING_ADMISSIONS = f"{WITH_STAGED} SELECT * FROM staged_admissions"
STAGING_BILLING = f"{WITH_STAGED} SELECT * FROM staged_billing"
ADMISSIONS_BILLING = f"{WITH_STAGED} SELECT * FROM staged_admissions_billing"
DAILY_ADMISSIONS = f"{WITH_STAGED} SELECT * FROM staged_daily_admissions ORDER BY admission_date NULLS FIRST"
DAILY_APPOINTMENTS = f"{WITH_STAGED} SELECT * FROM staged_daily_appointments ORDER BY appointment_date NULLS FIRST"


def _constrained_ctes(table: str) -> str:
    """Build CTEs that keep the first row per non-null key, then enforce foreign keys against retained parent rows."""
    fk_conditions = [
        f"({column} IS NULL OR {column} IN (SELECT {column} FROM kept_{parent}))"
        for child, column, parent in ALL_FOREIGN_KEYS
        if child == table
    ]
    order_by = ", ".join(f"{name} NULLS LAST" for name in COLUMN_TYPES[table])
    return f"""
first_{table} AS (
    SELECT * FROM {table} WHERE {KEYS[table]} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEYS[table]} ORDER BY {order_by}) = 1),
kept_{table} AS (SELECT * FROM first_{table} WHERE {" AND ".join(fk_conditions) or "true"})"""


WITH_CONSTRAINED = f"WITH {','.join(map(_constrained_ctes, KEYS))}"
CONSTRAINED_STAGING = WITH_CONSTRAINED + union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS raw_rows, count(*) - count({key}) AS null_key_rows,
               count({key}) - count(DISTINCT {key}) AS duplicate_rows,
               count(DISTINCT {key}) - (SELECT count(*) FROM kept_{table}) AS broken_reference_rows,
               (SELECT count(*) FROM kept_{table}) AS kept_rows
        FROM {table}"""
    for table, key in KEYS.items()
)

DEDUP_BY_KEY = f"{WITH_STAGED} SELECT * FROM unique_patients"
FILL_MISSING = "SELECT * REPLACE (coalesce(age, 0) AS age) FROM patients"
LENGTH_OF_STAY = "SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay_days FROM admissions"
AGE_BANDS = f"SELECT patient_id, age, {AGE_GROUP} AS age_group FROM patients"
MONTH_BUCKET = """
SELECT appointment_id, appointment_date, CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month
FROM appointments"""
KEEP_REFERENCED = "SELECT * FROM billing SEMI JOIN admissions USING (admission_id)"
LOOKUP_DIMENSION = "SELECT a.*, department, specialization FROM appointments a LEFT JOIN doctors USING (doctor_id)"
