"""DuckDB reference SQL for ``wardline.queries.files``."""

from __future__ import annotations

from wardline.queries.common_sql import (
    AGE_GROUP,
    COLUMN_TYPES,
    MONEY,
    WITH_STAGED,
    total,
    union_all,
)

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
TYPE_NAMES = {
    "BIGINT": "integer",
    "INTEGER": "integer",
    MONEY: "number",
    "DATE": "date",
    "VARCHAR": "string",
}


def try_cast_sql(column: str, dtype: str) -> str:
    if dtype == "VARCHAR":
        return column
    if dtype == "DATE":
        pattern = r"\d{4}-\d\d-\d\d"
        expr = f"if({column} >= '0001', {column}, NULL)"
    elif dtype == MONEY:
        truncated_amount = rf"regexp_extract({column}, '-?\d+(\.\d{{1,3}})?')"
        pattern = r"-?\d+(\.\d+)?"
        expr = f"round(TRY_CAST({truncated_amount} AS DECIMAL(30,3)), 2)"
    else:
        pattern = r"-?\d+(\.0+)?"
        expr = f"split_part({column}, '.', 1)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({expr} AS {dtype}) END"


def _build_file_ctes(table: str) -> str:
    """Build CTEs for a table's CSV lines, string-valued rows, and typed rows with invalid value counts."""
    types = COLUMN_TYPES[table]
    string_columns = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(types, 1)
    )
    casts = {name: try_cast_sql(f"t.{name}", dtype) for name, dtype in types.items()}
    typed_columns = ", ".join(f"{expr} AS {name}" for name, expr in casts.items())
    invalid_count = " + ".join(
        f"(t.{name} IS NOT NULL AND {expr} IS NULL)::INTEGER"
        for name, expr in casts.items()
    )
    return f"""
{table}_lines AS (
    SELECT *, CASE WHEN NOT sound THEN 'broken_quoting'
                   WHEN len(fields) > {len(types)} THEN 'surplus_fields' END AS defect
    FROM split_lines WHERE file_name = '{table}.csv'),
{table}_text AS (SELECT line_id, len(fields) AS width, {string_columns} FROM {table}_lines WHERE defect IS NULL AND line <> ''),
{table}_typed AS (SELECT {typed_columns}, {invalid_count} AS bad_values FROM {table}_text t)"""


WITH_PARSED = f"""
WITH split_lines AS (
    SELECT *, regexp_full_match(line, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') AS sound,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '({CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM landing_lines),
{",".join(map(_build_file_ctes, COLUMN_TYPES))}
"""

LINE_ACCOUNT = WITH_PARSED + union_all(
    f"""SELECT '{table}.csv' AS file_name, {index} AS place, count(*) AS row_count,
               {" + ".join(f"count(*) - count({name})" for name in types)} AS null_fields,
               (SELECT count(defect) FROM {table}_lines) AS quarantined_lines,
               (SELECT count(*) FROM {table}_lines WHERE line = '') AS empty_lines
        FROM {table}_text"""
    for index, (table, types) in enumerate(COLUMN_TYPES.items(), 1)
)

CSV_SCAN = f"{WITH_PARSED} SELECT * EXCLUDE (bad_values) FROM patients_typed"
CONFORM_SCHEMA = f"{WITH_PARSED} SELECT * FROM billing_typed"

_INFERRED_TYPES = union_all(
    rf"""SELECT '{table}.csv' AS file_name, '{name}' AS column_name, count({name}) AS value_count,
                CASE WHEN value_count = 0 THEN 'string'
                     WHEN bool_and(regexp_full_match({name}, '-?\d+')) THEN 'integer'
                     WHEN bool_and(regexp_full_match({name}, '-?\d+(\.\d+)?')) THEN 'number'
                     WHEN count({try_cast_sql(name, "DATE")}) = value_count THEN 'date'
                     ELSE 'string' END AS inferred_type,
                '{TYPE_NAMES[dtype]}' AS declared_type
         FROM {table}_text"""
    for table, types in COLUMN_TYPES.items()
    for name, dtype in types.items()
)
CSV_INFER_SCHEMA = f"{WITH_PARSED} SELECT *, inferred_type <> declared_type AS differs FROM ({_INFERRED_TYPES})"

_LINE_DEFECTS = [
    f"""SELECT line_id, file_name, coalesce(defect, 'missing_fields') AS defect,
               NULL::VARCHAR AS column_name, NULL::VARCHAR AS raw_value
        FROM {table}_lines l WHERE line <> '' AND (l.defect IS NOT NULL OR len(fields) < {len(types)})"""
    for table, types in COLUMN_TYPES.items()
]
_BAD_VALUES = [
    f"""SELECT line_id, '{table}.csv', 'bad_value', '{name}', {name}
        FROM {table}_text WHERE width = {len(types)} AND {name} IS NOT NULL AND {try_cast_sql(name, dtype)} IS NULL"""
    for table, types in COLUMN_TYPES.items()
    for name, dtype in types.items()
]
LANDING_DEFECTS = WITH_PARSED + union_all(_LINE_DEFECTS + _BAD_VALUES)

LANDING_TO_DEPARTMENT_BILLING = f"""{WITH_PARSED}
SELECT department, count(*) AS bill_count, {total("total_bill")} AS total_bill
FROM admissions_typed a JOIN billing_typed b USING (admission_id)
WHERE bill_id IS NOT NULL AND department IS NOT NULL
  AND a.patient_id IN (SELECT patient_id FROM patients_typed)
  AND b.patient_id IN (SELECT patient_id FROM patients_typed)
GROUP BY department"""

PARQUET_SCAN = "SELECT * FROM appointments"

PARQUET_SINK = f"""{WITH_STAGED}
SELECT *, CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month FROM staged_appointments"""

GENERATE_LANDING_FILES = """
SELECT table_name, units * row_count AS row_count, units * ids AS distinct_ids, units * blanks AS blank_ages,
       units * orphans AS orphan_rows, 0::BIGINT AS out_of_range_rows
FROM (SELECT *, (SELECT (count(*) + 499) // 500 FROM patients) AS units
      FROM (VALUES ('patients', 503, 500, 10, 0), ('doctors', 50, 50, 0, 0), ('appointments', 800, 800, 0, 5),
                   ('admissions', 300, 300, 0, 0), ('billing', 350, 350, 0, 0))
           AS per_unit(table_name, row_count, ids, blanks, orphans))"""

_QUASI_IDENTIFIERS = ("age_group", "gender", "insurance_type", "city")
_SUPPRESSION_LEVEL_CTES = ",".join(
    f"""
level_{level} AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY {", ".join(("true", *_QUASI_IDENTIFIERS[: 4 - level]))}) AS group_size)
    FROM {f"level_{level - 1}" if level else "described"} earlier WHERE earlier.group_size < 5)"""
    for level in range(5)
)
DEIDENTIFIED_PATIENT_EXTRACT = f"""{WITH_STAGED},
described AS (
    SELECT {AGE_GROUP} AS age_group, gender, insurance_type, city, 0 AS group_size,
           (SELECT count(*) FROM admissions a WHERE a.patient_id = p.patient_id) AS admission_count,
           (SELECT {total("total_bill")} FROM billing b WHERE b.patient_id = p.patient_id) AS total_bill
    FROM staged_patients p WHERE patient_id IS NOT NULL),{_SUPPRESSION_LEVEL_CTES}
""" + union_all(
    f"""SELECT {", ".join(f"if({index + level < 4}, {name}, NULL) AS {name}" for index, name in enumerate(_QUASI_IDENTIFIERS))},
               {level} AS hidden_traits, group_size, admission_count, total_bill
        FROM level_{level} WHERE group_size >= 5"""
    for level in range(5)
)
