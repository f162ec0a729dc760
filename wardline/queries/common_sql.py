"""CTEs and table constraints shared by the reference SQL queries.

The constraints are deliberately duplicated here so that a mistake in ``wardline.schema`` fails the tests.
"""

from __future__ import annotations

from collections.abc import Iterable

MONEY = "DECIMAL(10,2)"
COLUMN_TYPES = {
    "patients": {
        "patient_id": "BIGINT",
        "name": "VARCHAR",
        "age": "INTEGER",
        "gender": "VARCHAR",
        "city": "VARCHAR",
        "registration_date": "DATE",
        "insurance_type": "VARCHAR",
    },
    "doctors": {
        "doctor_id": "BIGINT",
        "name": "VARCHAR",
        "department": "VARCHAR",
        "specialization": "VARCHAR",
        "experience_years": "INTEGER",
    },
    "appointments": {
        "appointment_id": "BIGINT",
        "patient_id": "BIGINT",
        "doctor_id": "BIGINT",
        "appointment_date": "DATE",
        "status": "VARCHAR",
        "visit_type": "VARCHAR",
    },
    "admissions": {
        "admission_id": "BIGINT",
        "patient_id": "BIGINT",
        "department": "VARCHAR",
        "admission_date": "DATE",
        "discharge_date": "DATE",
    },
    "billing": {
        "bill_id": "BIGINT",
        "patient_id": "BIGINT",
        "admission_id": "BIGINT",
        "service_charges": MONEY,
        "insurance_amount": MONEY,
        "total_bill": MONEY,
    },
}
# Required columns per table, with the primary key first.
REQUIRED_COLUMNS = {
    "patients": ("patient_id", "age", "gender"),
    "doctors": ("doctor_id", "department"),
    "appointments": ("appointment_id", "patient_id", "doctor_id"),
    "admissions": ("admission_id", "patient_id", "department"),
    "billing": ("bill_id", "patient_id", "total_bill"),
}
KEYS = {table: required[0] for table, required in REQUIRED_COLUMNS.items()}
# Foreign keys as (child table, column, parent table).
NIGHTLY_FOREIGN_KEYS = (
    ("appointments", "patient_id", "patients"),
    ("appointments", "doctor_id", "doctors"),
    ("admissions", "patient_id", "patients"),
    ("billing", "patient_id", "patients"),
)
ALL_FOREIGN_KEYS = (*NIGHTLY_FOREIGN_KEYS, ("billing", "admission_id", "admissions"))


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def total(amount: str) -> str:
    """Build an exact decimal sum that defaults to 0 when there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(20,2))"


def dedup_patients_sql(source: str) -> str:
    """Build a query that deduplicates ``source`` by patient ID, keeping the first row in sort order."""
    return f"""
    SELECT * FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY name NULLS LAST, age NULLS LAST, gender NULLS LAST, city NULLS LAST,
                 registration_date NULLS LAST, insurance_type NULLS LAST) = 1"""


def latest_edits_sql(key: str, edits_table: str) -> str:
    """Build a query for the latest edit per key, breaking ties by highest edit ID."""
    return f"""
    SELECT * FROM {edits_table}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY edited_at DESC, edit_id DESC) = 1"""


def landed_columns_sql(table: str) -> str:
    """Build a select list that simulates a CSV round trip by converting empty strings to null."""
    types = COLUMN_TYPES[table]
    return ", ".join(
        f"nullif({name}, '') AS {name}" if dtype == "VARCHAR" else name
        for name, dtype in types.items()
    )


def with_landed_tables(query: str) -> str:
    """Wrap the query in CTEs that simulate a CSV round trip of each source table."""
    ctes = ", ".join(
        f"{table} AS (SELECT {landed_columns_sql(table)} FROM {table})"
        for table in COLUMN_TYPES
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


def rejected_rows_sql(table: str) -> str:
    """Build a query for the distinct rows with a missing required value or a duplicate key."""
    has_nulls = " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS[table])
    return f"SELECT DISTINCT * FROM {table} QUALIFY count(*) OVER (PARTITION BY {KEYS[table]}) > 1 OR {has_nulls}"


def orphan_rows_sql(child: str, column: str, parent: str) -> str:
    """Build a query for child rows whose non-null foreign key has no match in the parent table."""
    return f"SELECT * FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"


WITH_STAGED = f"""
WITH RECURSIVE
unique_patients AS ({dedup_patients_sql("patients")}),
staged_patients AS (SELECT * REPLACE (coalesce(age, 0) AS age) FROM unique_patients),
staged_doctors AS (SELECT * FROM doctors),
staged_appointments AS (SELECT * FROM appointments SEMI JOIN patients USING (patient_id)),
staged_admissions AS (
    SELECT *, CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay_days
    FROM admissions SEMI JOIN patients USING (patient_id)),
staged_billing AS (SELECT * FROM billing SEMI JOIN patients USING (patient_id)),
staged_admissions_billing AS (
    SELECT a.*, bill_id, service_charges, insurance_amount, total_bill
    FROM staged_admissions a LEFT JOIN staged_billing b ON a.admission_id = b.admission_id),
staged_daily_admissions AS (
    SELECT admission_date, department, count(*) AS admissions_count, avg(length_of_stay_days) AS avg_length_of_stay
    FROM staged_admissions GROUP BY ALL),
staged_daily_appointments AS (
    SELECT appointment_date, status, count(*) AS appointment_count FROM staged_appointments GROUP BY ALL),
doctor_departments AS (SELECT doctor_id, min(department) AS department FROM doctors GROUP BY ALL)
"""

AGE_GROUP = """
CASE WHEN age < 18 THEN '0-17' WHEN age < 36 THEN '18-35' WHEN age < 56 THEN '36-55' WHEN age < 76 THEN '56-75'
     ELSE '76+' END"""

WITH_VIEWS = f"""{WITH_STAGED},
vw_patient_overview AS (
    SELECT patient_id, gender, age, {AGE_GROUP} AS age_group, city, insurance_type, registration_date,
           CAST(date_trunc('month', registration_date) AS DATE) AS registration_month
    FROM staged_patients),
vw_appointments AS (
    SELECT appointment_id, appointment_date, CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month,
           status, visit_type, patient_id, doctor_id, department, specialization
    FROM staged_appointments LEFT JOIN doctors USING (doctor_id)),
vw_admissions AS (
    SELECT * EXCLUDE (bill_id, service_charges, insurance_amount, total_bill),
           CAST(date_trunc('month', admission_date) AS DATE) AS admission_month
    FROM staged_admissions_billing),
vw_billing AS (
    SELECT bill_id, admission_id, a.patient_id, department, service_charges, insurance_amount, total_bill,
           admission_date, CAST(date_trunc('month', admission_date) AS DATE) AS billing_month
    FROM staged_admissions a JOIN staged_billing USING (admission_id) WHERE bill_id IS NOT NULL),
vw_daily_admissions AS (SELECT * FROM staged_daily_admissions),
vw_daily_appointments AS (SELECT * FROM staged_daily_appointments),
vw_last_run AS (
    SELECT status, run_time, message FROM run_audit QUALIFY row_number() OVER (ORDER BY run_time DESC, id DESC) = 1)
"""
