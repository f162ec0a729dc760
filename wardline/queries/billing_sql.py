"""DuckDB reference SQL for the exact queries in ``wardline.queries.billing``."""

from __future__ import annotations

from wardline.queries.common_sql import WITH_STAGED, WITH_VIEWS, total

_AMOUNT_TOTALS = ", ".join(
    f"{total(name)} AS {name}"
    for name in ("service_charges", "insurance_amount", "total_bill")
)

ADMISSION_BILL_TOTALS = f"""{WITH_STAGED}
SELECT a.*, count(b.admission_id) AS bill_count, {_AMOUNT_TOTALS}
FROM (SELECT DISTINCT * FROM staged_admissions) a LEFT JOIN staged_billing b ON a.admission_id = b.admission_id
GROUP BY ALL"""

INCONSISTENT_BILLS = f"""{WITH_STAGED},
flagged AS (
    SELECT bill_id, patient_id, admission_id,
           CAST(service_charges - insurance_amount - total_bill AS DECIMAL(12,2)) AS difference,
           difference IS DISTINCT FROM 0 AS unbalanced,
           EXISTS (FROM admissions a WHERE a.admission_id = b.admission_id)
               AND NOT EXISTS (FROM admissions a WHERE a.admission_id = b.admission_id AND a.patient_id = b.patient_id)
               AS other_patient
    FROM staged_billing b)
SELECT * FROM flagged WHERE unbalanced OR other_patient"""

BILLING_RECONCILIATION = f"""{WITH_STAGED},
matched AS (
    SELECT *, (SELECT count(*) FROM staged_admissions a WHERE a.admission_id = b.admission_id) AS stays FROM billing b),
explained AS (
    SELECT total_bill, stays,
           CASE WHEN patient_id IS NULL THEN 'null_patient'
                WHEN NOT EXISTS (FROM patients p WHERE p.patient_id = b.patient_id) THEN 'unknown_patient'
                WHEN admission_id IS NULL THEN 'outpatient'
                WHEN NOT EXISTS (FROM admissions a WHERE a.admission_id = b.admission_id) THEN 'unknown_admission'
                WHEN stays = 0 THEN 'dropped_admission'
                WHEN bill_id IS NULL THEN 'null_bill_id'
                ELSE 'reported' END AS outcome
    FROM matched b),
outcomes(outcome) AS (
    VALUES ('null_patient'), ('unknown_patient'), ('outpatient'), ('unknown_admission'), ('dropped_admission'),
           ('null_bill_id'), ('reported'))
SELECT outcome, count(stays) AS bill_rows, {total("total_bill")} AS file_total,
       {total("if(outcome = 'reported', total_bill * stays, 0)")} AS dashboard_total
FROM outcomes LEFT JOIN explained USING (outcome) GROUP BY outcome"""

BILLING_CUBE = f"""{WITH_VIEWS}
SELECT CAST(grouping(department, billing_month, insurance_type) AS INTEGER) AS rollup_level,
       department, billing_month, insurance_type, count(*) AS bill_count, {_AMOUNT_TOTALS}
FROM vw_billing JOIN unique_patients USING (patient_id)
GROUP BY CUBE (department, billing_month, insurance_type) HAVING count(*) > 0"""

INSURANCE_COVER_FIT = f"""{WITH_VIEWS}
SELECT department, count(*) AS n,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM (SELECT department, service_charges AS x, insurance_amount AS y FROM vw_billing)
WHERE department IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY department"""

TOP_BILLED_PATIENTS = f"""{WITH_VIEWS},
totals AS (
    SELECT department, patient_id, count(*) AS bill_count, {total("total_bill")} AS total_bill
    FROM vw_billing WHERE department IS NOT NULL GROUP BY department, patient_id)
SELECT department,
       CAST(row_number() OVER (PARTITION BY department ORDER BY total_bill DESC, patient_id) AS INTEGER) AS bill_rank,
       patient_id, bill_count, total_bill
FROM totals QUALIFY bill_rank <= 10"""
