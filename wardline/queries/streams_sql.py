"""DuckDB SQL equivalents of the queries in ``wardline.queries.streams``, computed in one batch over all rows."""

from __future__ import annotations

from wardline.queries.common_sql import WITH_STAGED, latest_edits_sql
from wardline.queries.files_sql import LINE_ACCOUNT

STREAM_RAW_INGEST = f"SELECT * EXCLUDE (place) FROM ({LINE_ACCOUNT})"

STREAM_VALIDATE_APPOINTMENTS = """
WITH looked_up AS (
    SELECT *, EXISTS (FROM patients p WHERE p.patient_id = a.patient_id) AS staged,
           EXISTS (FROM doctors d WHERE d.doctor_id = a.doctor_id) AS has_doctor
    FROM appointments a)
SELECT appointment_id, patient_id, doctor_id,
       appointment_id IS NULL OR patient_id IS NULL OR doctor_id IS NULL AS missing_required,
       patient_id IS NOT NULL AND NOT staged AS unknown_patient,
       doctor_id IS NOT NULL AND NOT has_doctor AS unknown_doctor, staged
FROM looked_up WHERE missing_required OR unknown_patient OR unknown_doctor"""

STREAM_PATIENT_DEDUP = f"""{WITH_STAGED}
SELECT *, (SELECT count(*) FROM patients p WHERE p.patient_id IS NOT DISTINCT FROM s.patient_id) AS rows_seen
FROM staged_patients s"""

STREAM_DAILY_APPOINTMENTS = f"{WITH_STAGED} SELECT * FROM staged_daily_appointments"
STREAM_DAILY_ADMISSIONS = f"{WITH_STAGED} SELECT * FROM staged_daily_admissions"
STREAM_ADMISSIONS_BILLING = f"{WITH_STAGED} SELECT * FROM staged_admissions_billing"

STREAM_APPOINTMENT_UPSERT = f"""
SELECT w.* EXCLUDE (edit_id, edited_at), edit_id AS last_edit_id, edited_at AS last_edited_at, edit_count
FROM ({latest_edits_sql("appointment_id", "appointment_edits")}) w
JOIN (SELECT appointment_id, count(DISTINCT edit_id) AS edit_count FROM appointment_edits GROUP BY ALL)
USING (appointment_id)"""
