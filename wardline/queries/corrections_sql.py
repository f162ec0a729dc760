"""DuckDB reference SQL for ``wardline.queries.corrections``, computing each result as a full rebuild."""

from __future__ import annotations

from wardline.queries.common_sql import (
    COLUMN_TYPES,
    KEYS,
    WITH_STAGED,
    dedup_patients_sql,
    landed_columns_sql,
    latest_edits_sql,
    orphan_rows_sql,
    union_all,
)

MERGE_PATIENT_EDITS = f"""{WITH_STAGED},
winners AS ({latest_edits_sql("patient_id", "patient_edits")})
SELECT *, NULL::BIGINT AS last_edit_id, 'untouched' AS origin FROM staged_patients ANTI JOIN winners USING (patient_id)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at) REPLACE (coalesce(age, 0) AS age), edit_id,
       if(EXISTS (FROM patients p WHERE p.patient_id = winners.patient_id), 'updated', 'inserted')
FROM winners"""

PATIENT_VERSIONS = f"""{WITH_STAGED},
states AS (
    FROM unique_patients
    UNION ALL BY NAME
    FROM patient_edits QUALIFY row_number() OVER (PARTITION BY patient_id, edited_at ORDER BY edit_id DESC) = 1),
changes AS (
    SELECT *, row({", ".join(COLUMN_TYPES["patients"])}) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY edited_at NULLS FIRST))
SELECT * EXCLUDE (edited_at, state), edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY patient_id ORDER BY edited_at NULLS FIRST) AS valid_to
FROM changes"""

INCREMENTAL_DAILY_APPOINTMENTS = f"""
WITH winners AS ({latest_edits_sql("appointment_id", "appointment_edits")}),
states AS (
    SELECT *, 'before' AS state FROM appointments
    UNION ALL SELECT *, 'after' FROM appointments ANTI JOIN winners USING (appointment_id)
    UNION ALL SELECT * EXCLUDE (edit_id, edited_at), 'after' FROM winners)
SELECT appointment_date, status,
       count(*) FILTER (state = 'before') AS count_before, count(*) FILTER (state = 'after') AS count_after
FROM states SEMI JOIN patients USING (patient_id) GROUP BY ALL"""

RECOVER_ORPHANS = union_all(
    f"""SELECT '{table}' AS table_name, {KEYS[table]} AS record_id, patient_id,
               recovered_at IS NOT NULL AS recovered, recovered_at
        FROM ({orphan_rows_sql(table, "patient_id", "patients")})
        LEFT JOIN (SELECT patient_id, min(edited_at) AS recovered_at FROM patient_edits GROUP BY ALL)
        USING (patient_id)""" for table in ("appointments", "admissions", "billing")
)

_LANDED_PATIENT_COLUMNS = landed_columns_sql("patients")
REFRESH_AFTER_EDITS = f"""
WITH winners AS ({latest_edits_sql("patient_id", "patient_edits")}),
first_file AS (SELECT {_LANDED_PATIENT_COLUMNS} FROM patients),
second_file AS (FROM first_file ANTI JOIN winners USING (patient_id) UNION ALL SELECT {_LANDED_PATIENT_COLUMNS} FROM winners),
runs AS (
    SELECT *, 1 AS run FROM ({dedup_patients_sql("first_file")})
    UNION ALL SELECT *, 2 FROM ({dedup_patients_sql("second_file")}))
SELECT insurance_type, count(*) FILTER (run = 1) AS patients_before, count(*) FILTER (run = 2) AS patients_after,
       coalesce(sum(visits) FILTER (run = 1), 0)::BIGINT AS appointments_before,
       coalesce(sum(visits) FILTER (run = 2), 0)::BIGINT AS appointments_after
FROM runs LEFT JOIN (SELECT patient_id, count(*) AS visits FROM appointments GROUP BY ALL) USING (patient_id)
GROUP BY insurance_type"""

INSURANCE_AT_VISIT = f"""{WITH_STAGED},
winners AS ({latest_edits_sql("appointment_id", "appointment_edits")}),
latest AS ({latest_edits_sql("patient_id", "patient_edits")}),
visits AS MATERIALIZED (
    SELECT appointment_id, patient_id, appointment_date, row_number() OVER () AS visit
    FROM (FROM appointments ANTI JOIN winners USING (appointment_id) UNION ALL BY NAME FROM winners)
    WHERE patient_id IN (SELECT patient_id FROM patients UNION SELECT patient_id FROM patient_edits))
SELECT appointment_id, v.patient_id, appointment_date, e.edit_id AS patient_edit_id,
       if(e.edit_id IS NULL, p.insurance_type, e.insurance_type) AS insurance_then,
       if(latest.edit_id IS NULL, p.insurance_type, latest.insurance_type) AS insurance_now
FROM visits v
LEFT JOIN unique_patients p ON p.patient_id = v.patient_id
LEFT JOIN latest ON latest.patient_id = v.patient_id
LEFT JOIN patient_edits e ON e.patient_id = v.patient_id AND e.edited_at < appointment_date + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY visit ORDER BY e.edited_at DESC, e.edit_id DESC) = 1"""
