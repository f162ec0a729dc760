"""DuckDB reference SQL for ``wardline.queries.database``."""

from __future__ import annotations

from wardline.queries.common_sql import (
    ALL_FOREIGN_KEYS,
    COLUMN_TYPES,
    KEYS,
    WITH_STAGED,
    union_all,
)
from wardline.queries.files_sql import WITH_PARSED
from wardline.queries.staging_sql import WITH_CONSTRAINED

JDBC_SINK = f"{WITH_STAGED} SELECT *, (SELECT count(*) + 2 FROM run_audit) AS audit_rows FROM staged_admissions_billing"

JDBC_SCAN = """
SELECT 'table' AS read_mode, * FROM billing
UNION ALL
SELECT 'query', * FROM billing WHERE admission_id IS NOT NULL"""

# Expected output of database_raw_layer, excluding the load timestamp.
LAST_RAW_LOADS = WITH_PARSED + union_all(
    f"""SELECT (SELECT coalesce(max(id), 0) + 5 + {index} FROM ingestion_metadata) AS id, '{table}.csv' AS file_name,
               count(*) AS row_count, 'SUCCESS' AS status,
               (SELECT count(*) + 2 FROM ingestion_metadata log WHERE log.file_name = '{table}.csv') AS load_count,
               count(*) AS stored_rows, {" + ".join(f"count(*) - count({name})" for name in types)} AS null_fields,
               coalesce(sum(length(concat({", ".join(types)}))), 0)::BIGINT AS text_length
        FROM {table}_text"""
    for index, (table, types) in enumerate(COLUMN_TYPES.items(), 1)
)

DATABASE_KEYED_STAGING = WITH_CONSTRAINED + union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{"foreign" if parent else "primary"}' AS key_type,
               nullif('{parent}', '') AS parent_table, count(*) AS row_count,
               count(DISTINCT {column}) AS distinct_values, true AS enforced
        FROM kept_{table}"""
    for table, column, parent in [
        *((*key, "") for key in KEYS.items()),
        *ALL_FOREIGN_KEYS,
    ]
)
