"""DuckDB reference SQL for ``wardline.queries.quality``."""

from __future__ import annotations

from wardline.queries.common_sql import (
    ALL_FOREIGN_KEYS,
    COLUMN_TYPES,
    KEYS,
    NIGHTLY_FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    WITH_STAGED,
    orphan_rows_sql,
    rejected_rows_sql,
    union_all,
)
from wardline.schema import CATEGORY_COLUMNS

_ISSUES = {f"{table}_rejected": (table, rejected_rows_sql(table)) for table in KEYS}
_ISSUES |= {
    f"{fk[0]}_orphan_{fk[1]}": (fk[0], orphan_rows_sql(*fk))
    for fk in NIGHTLY_FOREIGN_KEYS
}
VALIDATE_RAW_TABLES = union_all(
    f"""SELECT '{name}' AS check_name, (SELECT count(*) FROM {table}) AS row_count,
               count(*) AS issue_count, count(*) > 0 AS file_written
        FROM ({issues_sql})""" for name, (table, issues_sql) in _ISSUES.items()
)

# SQL templates that select the violations of each acceptance check; {0} is the table name prefix.
_VIOLATIONS = {
    "unique_patient_ids": "SELECT 1 FROM {0}patients GROUP BY patient_id HAVING count(*) > 1",
    "appointments_have_patients": "SELECT 1 FROM {0}appointments ANTI JOIN {0}patients USING (patient_id)",
    "bills_balance": "FROM {0}billing WHERE service_charges - insurance_amount - total_bill IS DISTINCT FROM 0",
}
_CHECK_RESULT_COLUMNS = "count(*) AS violations, count(*) = 0 AS passed"
POST_LOAD_CHECKS = WITH_STAGED + union_all(
    f"SELECT '{layer}' AS layer, '{name}' AS check_name, {_CHECK_RESULT_COLUMNS} FROM ({template.format(prefix)})"
    for layer, prefix in (("raw", ""), ("staging", "staged_"))
    for name, template in _VIOLATIONS.items()
)
EXPECT_UNIQUE, EXPECT_REFERENCES, EXPECT_BALANCE = (
    f"SELECT '{name}' AS check_name, {_CHECK_RESULT_COLUMNS} FROM ({template.format('')})"
    for name, template in _VIOLATIONS.items()
)

MISSING_REQUIRED = union_all(
    f"""SELECT '{table}' AS table_name, {required[0]} AS record_id,
               concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in required)})
                   AS missing_columns
        FROM {table} WHERE missing_columns <> ''"""
    for table, required in REQUIRED_COLUMNS.items()
)

DUPLICATE_KEYS = """
SELECT *, count(*) OVER same_id AS key_rows, count(DISTINCT a) OVER same_id AS key_versions
FROM appointments a WINDOW same_id AS (PARTITION BY appointment_id) QUALIFY key_rows > 1"""

REJECTED_ROWS = rejected_rows_sql("patients")
REJECT_SINK = rejected_rows_sql("billing")

ORPHAN_ROWS = union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS fk_col, '{parent}' AS parent_table,
               {KEYS[child]} AS record_id, {column} AS fk_value
        FROM ({orphan_rows_sql(child, column, parent)})"""
    for child, column, parent in ALL_FOREIGN_KEYS
)

TABLE_CHECK_SUMMARY = union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, count(*) AS issue_count
        FROM ({rejected_rows_sql(table)})"""
    for table in KEYS
)

FK_CHECK_SUMMARY = union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS fk_col, '{parent}' AS parent_table, count(*) AS orphan_count
        FROM ({orphan_rows_sql(child, column, parent)})"""
    for child, column, parent in NIGHTLY_FOREIGN_KEYS
)

DATE_ORDER_VIOLATIONS = """
WITH registrations AS (SELECT patient_id, min(registration_date) AS registered FROM patients GROUP BY ALL),
dated(rule_name, record_id, patient_id, event_date, limit_date) AS (
    SELECT 'discharge_before_admission', admission_id, patient_id, discharge_date, admission_date FROM admissions
    UNION ALL
    SELECT 'admission_before_registration', admission_id, patient_id, admission_date, registered
    FROM admissions JOIN registrations USING (patient_id)
    UNION ALL
    SELECT 'appointment_before_registration', appointment_id, patient_id, appointment_date, registered
    FROM appointments JOIN registrations USING (patient_id))
SELECT *, CAST(limit_date - event_date AS INTEGER) AS days_early FROM dated WHERE event_date < limit_date"""

UNEXPECTED_CATEGORIES = union_all(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {name} AS value, count(*) AS row_count, suggestion
        FROM {table.name} LEFT JOIN unnest({list(allowed_values)}) AS t(suggestion)
            ON lower(suggestion) = lower(trim({name}, ' '))
        WHERE {name} NOT IN {allowed_values} GROUP BY ALL"""
    for table, values_by_column in CATEGORY_COLUMNS.items()
    for name, allowed_values in values_by_column.items()
)

COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               if('{dtype}' = 'VARCHAR', NULL, min({name})::VARCHAR) AS min_value,
               if('{dtype}' = 'VARCHAR', NULL, max({name})::VARCHAR) AS max_value
        FROM {table}"""
    for table, types in COLUMN_TYPES.items()
    for name, dtype in types.items()
)
