"""DuckDB SQL equivalents of the queries in ``wardline.queries.reporting``."""

from __future__ import annotations

from wardline.queries.common_sql import WITH_VIEWS, total

VW_PATIENT_OVERVIEW = f"{WITH_VIEWS} SELECT * FROM vw_patient_overview"
VW_APPOINTMENTS = f"{WITH_VIEWS} SELECT * FROM vw_appointments"
VW_ADMISSIONS = f"{WITH_VIEWS} SELECT * FROM vw_admissions"
VW_BILLING = f"{WITH_VIEWS} SELECT * FROM vw_billing"
VW_DAILY_ADMISSIONS = f"{WITH_VIEWS} SELECT * FROM vw_daily_admissions"
VW_DAILY_APPOINTMENTS = f"{WITH_VIEWS} SELECT * FROM vw_daily_appointments"
VW_LAST_RUN = f"{WITH_VIEWS} SELECT * FROM vw_last_run"

RUN_HISTORY = "SELECT *, row_number() OVER (ORDER BY run_time DESC, id DESC) AS recency FROM run_audit ORDER BY recency"

INGESTION_HISTORY = """
SELECT *, lag(ingested_at) OVER loads AS previous_ingested_at, row_count - lag(row_count) OVER loads AS row_change,
       lead(id) OVER loads IS NULL AS is_latest
FROM ingestion_metadata WINDOW loads AS (PARTITION BY file_name ORDER BY ingested_at, id)"""

_BILLED_CARD = f"""
SELECT total_billed, format('${{:,}}', CAST(
           CASE WHEN abs(total_billed % 1) = 0.5 THEN 2 * round(total_billed * 0.5) ELSE round(total_billed) END
           AS BIGINT)) AS total_billed_label
FROM (SELECT {total("total_bill")} AS total_billed FROM vw_billing)"""

TOTAL_PATIENTS = (
    f"{WITH_VIEWS} SELECT count(*) AS total_patients FROM vw_patient_overview"
)
TOTAL_APPOINTMENTS = (
    f"{WITH_VIEWS} SELECT count(*) AS total_appointments FROM vw_appointments"
)
TOTAL_ADMISSIONS = (
    f"{WITH_VIEWS} SELECT count(*) AS total_admissions FROM vw_admissions"
)
TOTAL_BILLED = WITH_VIEWS + _BILLED_CARD

DASHBOARD_CARDS = f"""{WITH_VIEWS}
SELECT (SELECT count(*) FROM vw_patient_overview) AS total_patients,
       (SELECT count(*) FROM vw_appointments) AS total_appointments,
       (SELECT count(*) FROM vw_admissions) AS total_admissions,
       total_billed, total_billed_label,
       (SELECT status FROM vw_last_run) AS last_run_status,
       (SELECT run_time FROM vw_last_run) AS last_run_time
FROM ({_BILLED_CARD})"""

PATIENTS_BY_AGE_GROUP = f"""{WITH_VIEWS}
SELECT age_group, count(*) AS patient_count FROM vw_patient_overview GROUP BY ALL"""

PATIENTS_BY_INSURANCE = f"""{WITH_VIEWS}
SELECT insurance_type, count(*) AS patient_count, count(*) / sum(count(*)) OVER () AS share
FROM vw_patient_overview WHERE insurance_type IS NOT NULL GROUP BY insurance_type"""

REGISTRATIONS_BY_MONTH = f"""{WITH_VIEWS}
SELECT registration_month, count(*) AS patient_count
FROM vw_patient_overview WHERE registration_month IS NOT NULL GROUP BY ALL ORDER BY registration_month"""

APPOINTMENTS_BY_STATUS = f"""{WITH_VIEWS}
SELECT status, count(*) AS appointment_count
FROM vw_appointments WHERE status IS NOT NULL GROUP BY ALL ORDER BY appointment_count DESC, status"""

APPOINTMENTS_BY_DEPARTMENT = f"""{WITH_VIEWS}
SELECT department, count(*) AS appointment_count
FROM vw_appointments WHERE department IS NOT NULL GROUP BY ALL ORDER BY appointment_count DESC, department"""

ADMISSIONS_BY_DEPARTMENT = f"""{WITH_VIEWS}
SELECT department, count(*) AS admission_count, count(DISTINCT a) AS distinct_admissions
FROM vw_admissions a WHERE department IS NOT NULL GROUP BY ALL ORDER BY admission_count DESC, department"""


def _quartile_sql(quantile: float) -> str:
    rank = f"least(greatest(n * {quantile}::DOUBLE + 0.5, 1), n)"
    return f"(1 - {rank} % 1) * days[floor({rank})::BIGINT] + ({rank} % 1) * days[ceil({rank})::BIGINT]"


STAY_DISTRIBUTION = f"""{WITH_VIEWS},
sorted AS (
    SELECT department, count(*) AS n, list(length_of_stay_days ORDER BY length_of_stay_days) AS days
    FROM vw_admissions WHERE department IS NOT NULL AND length_of_stay_days IS NOT NULL GROUP BY department),
boxes AS (SELECT *, {_quartile_sql(0.25)} AS q1, {_quartile_sql(0.5)} AS median, {_quartile_sql(0.75)} AS q3 FROM sorted),
fenced AS (
    SELECT *, [d FOR d IN days IF d BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside FROM boxes)
SELECT department, n, days[1] AS min_days, q1, median, q3, days[-1] AS max_days,
       inside[1] AS lower_whisker, inside[-1] AS upper_whisker, n - len(inside) AS outlier_count
FROM fenced"""

BILLING_BY_DEPARTMENT = f"""{WITH_VIEWS}
SELECT department, {total("total_bill")} AS total_bill
FROM vw_billing WHERE department IS NOT NULL GROUP BY department"""

CHARGES_VS_INSURANCE = (
    f"{WITH_VIEWS} SELECT department, service_charges, insurance_amount FROM vw_billing"
)
