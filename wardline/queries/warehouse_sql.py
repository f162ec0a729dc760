"""DuckDB SQL equivalents of the queries in ``wardline.queries.warehouse``."""

from __future__ import annotations

from collections.abc import Mapping

from wardline.queries.common_sql import (
    COLUMN_TYPES,
    KEYS,
    WITH_STAGED,
    WITH_VIEWS,
    with_landed_tables,
    orphan_rows_sql,
    rejected_rows_sql,
    total,
    union_all,
)
from wardline.queries.files_sql import LINE_ACCOUNT, WITH_PARSED, try_cast_sql

# Source table or CTE for each warehouse table.
_LOG_TABLES = {
    "raw.ingestion_metadata": "ingestion_metadata",
    "raw.run_audit": "run_audit",
}
_STAGING = {f"staging.{table}": f"staged_{table}" for table in KEYS}
_ANALYTICS = {
    "analytics.dim_patients": "staged_patients",
    "analytics.dim_doctors": "staged_doctors",
    "analytics.fact_appointments": "staged_appointments",
    "analytics.fact_admissions_billing": "staged_admissions_billing",
    "analytics.agg_daily_admissions": "staged_daily_admissions",
    "analytics.agg_daily_appointments": "staged_daily_appointments",
}
_NEXT_RUN_ID = "(SELECT coalesce(max(id), 0) + 1 FROM run_audit)"
_LAST_LOAD_ID = "(SELECT coalesce(max(id), 0) FROM ingestion_metadata)"


def _row_counts_sql(tables: Mapping[str, str]) -> str:
    return union_all(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {source}"
        for name, source in tables.items()
    )


def _patient_orphan_count_sql(table: str) -> str:
    if table in ("patients", "doctors"):
        return "0::BIGINT"
    return (
        f"(SELECT count(*) FROM ({orphan_rows_sql(table, 'patient_id', 'patients')}))"
    )


_REFRESH_REPORT = union_all(f"""SELECT '{table}' AS table_name, count(*) AS raw_rows,
               (SELECT count(*) FROM ({rejected_rows_sql(table)})) AS rejected_rows, {_patient_orphan_count_sql(table)} AS orphan_rows,
               (SELECT count(*) FROM staged_{table}) AS staged_rows, {_NEXT_RUN_ID} AS run_id, 'SUCCESS' AS status
        FROM {table}""" for table in KEYS)
DAILY_REFRESH = with_landed_tables(WITH_STAGED + _REFRESH_REPORT)

RAW_INGEST = f"""
SELECT {_LAST_LOAD_ID} + place AS id, file_name, row_count, 'SUCCESS' AS status, null_fields, quarantined_lines
FROM ({LINE_ACCOUNT})"""

_CONTROL_TOTAL_EXPRS = {
    "patients": "0",
    "doctors": "0",
    "appointments": "0",
    "admissions": "length_of_stay_days",
    "billing": "total_bill",
    "admissions_billing": "total_bill",
    "daily_admissions": "admissions_count",
    "daily_appointments": "appointment_count",
}
_CONTROL_TOTALS = union_all(
    f"SELECT '{dataset}' AS dataset, count(*) AS row_count, {total(expr)} AS control_total FROM staged_{dataset}"
    for dataset, expr in _CONTROL_TOTAL_EXPRS.items()
)
TRANSFORM_TO_PROCESSED = with_landed_tables(WITH_STAGED + _CONTROL_TOTALS)

LOAD_WAREHOUSE = f"""{WITH_STAGED} {_row_counts_sql(_STAGING | _ANALYTICS)}
UNION ALL SELECT 'raw.run_audit', count(*) + 1 FROM run_audit"""
LOAD_STAGING = WITH_STAGED + _row_counts_sql(_STAGING)
LOAD_ANALYTICS = WITH_STAGED + _row_counts_sql(_ANALYTICS)

CREATE_WAREHOUSE = union_all(
    f"""SELECT '{name}' AS table_name, CAST(row_number() OVER () AS INTEGER) AS column_position, column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
               {f"(SELECT count(*) FROM {source})" if name in _LOG_TABLES else "0::BIGINT"} AS row_count
        FROM (DESCRIBE {WITH_STAGED} SELECT * FROM {source})"""
    for name, source in (_LOG_TABLES | _STAGING | _ANALYTICS).items()
)

_VIEWS = "patient_overview appointments admissions billing daily_admissions daily_appointments last_run".split()
REGISTER_VIEWS = WITH_VIEWS + union_all(
    f"SELECT 'vw_{view}' AS view_name, count(*) AS row_count FROM vw_{view}"
    for view in _VIEWS
)

INGESTION_LOG = f"""
SELECT * EXCLUDE (ingested_at) FROM ingestion_metadata
UNION ALL SELECT id, file_name, row_count, status FROM ({RAW_INGEST})"""

AUDIT_RUN = f"""
SELECT * EXCLUDE (run_time) FROM run_audit UNION ALL SELECT {_NEXT_RUN_ID}, 'SUCCESS', 'Pipeline completed'"""


def _invalid_values_sql(table: str) -> str:
    failed_casts = union_all(
        f"SELECT '{name}' AS column_name, {name} AS raw_value FROM {table}_text WHERE {try_cast_sql(name, dtype)} IS NULL"
        for name, dtype in COLUMN_TYPES[table].items()
    )
    staged_sources = {
        "patients": "(SELECT DISTINCT patient_id FROM patients_typed)",
        "doctors": "doctors_typed",
    }
    return f"""
    SELECT '{table}' AS table_name, column_name, raw_value, count(raw_value) AS bad_count,
           (SELECT count(*) FROM {table}_text) AS raw_rows,
           (SELECT count(defect) FROM {table}_lines) AS quarantined_lines,
           (SELECT count(*) FROM {staged_sources.get(table, f"{table}_typed SEMI JOIN patients_typed USING (patient_id)")})
               AS staged_rows
    FROM (SELECT 1) LEFT JOIN ({failed_casts}) ON raw_value IS NOT NULL GROUP BY column_name, raw_value"""


REFRESH_KEEPING_RAW_TEXT = WITH_PARSED + union_all(
    map(_invalid_values_sql, COLUMN_TYPES)
)
