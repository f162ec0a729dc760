"""DuckDB reference SQL for the exact queries in ``wardline.queries.activity``, using brute force where simpler."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from wardline.queries.common_sql import WITH_STAGED, WITH_VIEWS, total

PATIENT_SUMMARY = f"""
WITH visits AS (
    SELECT patient_id, count(*) AS n, count(DISTINCT doctor_id) AS doctors,
           min(appointment_date) AS earliest, max(appointment_date) AS latest
    FROM appointments GROUP BY ALL),
stays AS (
    SELECT patient_id, count(*) AS n, sum(discharge_date - admission_date) AS days,
           min(admission_date) AS earliest, max(admission_date) AS latest
    FROM admissions GROUP BY ALL),
bills AS (SELECT patient_id, count(*) AS n, {total("total_bill")} AS billed FROM billing GROUP BY ALL)
SELECT patient_id, coalesce(v.n, 0) AS appointment_count, coalesce(v.doctors, 0) AS doctor_count,
       coalesce(s.n, 0) AS admission_count, coalesce(s.days, 0)::BIGINT AS stay_days,
       coalesce(b.n, 0) AS bill_count, coalesce(b.billed, 0)::DECIMAL(20,2) AS total_bill,
       least(v.earliest, s.earliest) AS first_visit, greatest(v.latest, s.latest) AS last_visit
FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL)
LEFT JOIN visits v USING (patient_id) LEFT JOIN stays s USING (patient_id) LEFT JOIN bills b USING (patient_id)"""

DOCTOR_MONTHLY_WORKLOAD = f"""{WITH_STAGED}
SELECT doctor_id, CAST(date_trunc('month', appointment_date) AS DATE) AS appointment_month, department,
       count(*) AS appointment_count,
       count(*) FILTER (status = 'Scheduled') AS scheduled, count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Cancelled') AS cancelled, count(*) FILTER (status = 'No-show') AS no_show,
       count(*) FILTER (coalesce(status, '') NOT IN ('Scheduled', 'Completed', 'Cancelled', 'No-show')) AS other_status,
       count(DISTINCT patient_id) FILTER (status = 'Completed') AS patients_seen
FROM staged_appointments LEFT JOIN doctor_departments USING (doctor_id)
WHERE doctor_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY ALL"""

DEPARTMENT_MONTHLY_SCORECARD = f"""{WITH_VIEWS},
visits AS (
    SELECT department, CAST(date_trunc('month', appointment_date) AS DATE) AS report_month, count(*) AS n
    FROM staged_appointments JOIN doctor_departments USING (doctor_id) GROUP BY ALL),
stays AS (
    SELECT department, CAST(date_trunc('month', admission_date) AS DATE) AS report_month, count(*) AS n,
           avg(length_of_stay_days) AS avg_length_of_stay
    FROM staged_admissions GROUP BY ALL),
bills AS (SELECT department, billing_month AS report_month, sum(total_bill) AS billed FROM vw_billing GROUP BY ALL)
SELECT department, report_month, coalesce(visits.n, 0) AS appointment_count, coalesce(stays.n, 0) AS admission_count,
       avg_length_of_stay, coalesce(billed, 0)::DECIMAL(20,2) AS total_bill
FROM visits FULL JOIN stays USING (department, report_month) LEFT JOIN bills USING (department, report_month)
WHERE department IS NOT NULL AND report_month IS NOT NULL"""

NO_SHOW_RATES = f"""{WITH_VIEWS}
SELECT age_group, insurance_type, visit_type, count(*) AS due_count,
       count(*) FILTER (status = 'No-show') AS no_show_count, avg((status = 'No-show')::INTEGER) AS no_show_rate
FROM appointments JOIN vw_patient_overview USING (patient_id) WHERE status IN ('Completed', 'No-show') GROUP BY ALL"""

REGISTRATION_COHORTS = f"""{WITH_VIEWS},
members AS (
    SELECT patient_id, registration_month AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM vw_patient_overview WHERE patient_id IS NOT NULL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, appointment_date) AS INTEGER) AS months_later,
       count(DISTINCT patient_id) AS active_patients, cohort_size, active_patients / cohort_size AS active_share
FROM members JOIN appointments USING (patient_id)
WHERE status = 'Completed' AND appointment_date >= cohort_month GROUP BY cohort_month, months_later, cohort_size"""

# Date spine: one row per department and day, from the earliest to the latest admission date in `stays`.
_CALENDAR = """
calendar AS (
    SELECT department,
           CAST(unnest(generate_series((SELECT min(admission_date) FROM stays), (SELECT max(admission_date) FROM stays),
                                       INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM (SELECT DISTINCT department FROM stays))"""

DAILY_ADMISSIONS_TREND = f"""{WITH_STAGED},
stays AS (FROM staged_admissions WHERE department IS NOT NULL AND admission_date IS NOT NULL), {_CALENDAR}
SELECT c.department, calendar_date, count(admission_date) AS admissions_count,
       avg(count(admission_date)) OVER (PARTITION BY c.department ORDER BY calendar_date ROWS 6 PRECEDING) AS mean_7d
FROM calendar c LEFT JOIN stays s ON s.department = c.department AND admission_date = calendar_date
GROUP BY c.department, calendar_date"""

DAILY_BED_CENSUS = f"""{WITH_STAGED},
stays AS (
    FROM staged_admissions
    WHERE department IS NOT NULL AND admission_date IS NOT NULL AND coalesce(length_of_stay_days, 0) >= 0), {_CALENDAR}
SELECT department, calendar_date,
       count(*) FILTER (admission_date = calendar_date) AS admitted,
       count(*) FILTER (discharge_date = calendar_date) AS discharged,
       count(*) FILTER (admission_date <= calendar_date AND coalesce(discharge_date > calendar_date, true)) AS occupied
FROM calendar JOIN stays USING (department) GROUP BY ALL"""

READMISSIONS = f"""{WITH_STAGED},
followed AS (
    SELECT admission_id, patient_id, department, discharge_date,
           (SELECT min(later.admission_date) FROM admissions later
            WHERE later.patient_id = s.patient_id AND later.admission_date > s.discharge_date) AS next_admission_date
    FROM staged_admissions s WHERE length_of_stay_days >= 0)
SELECT *, CAST(next_admission_date - discharge_date AS INTEGER) AS days_to_next,
       coalesce(days_to_next <= 30, false) AS readmitted
FROM followed"""

DISCHARGE_FOLLOW_UP = f"""{WITH_STAGED},
visits AS (FROM appointments WHERE status = 'Completed')
SELECT admission_id, patient_id, discharge_date,
       (SELECT min(appointment_date) FROM visits v
        WHERE v.patient_id = s.patient_id AND appointment_date > discharge_date) AS first_visit_date,
       (SELECT count(*) FROM visits v
        WHERE v.patient_id = s.patient_id AND appointment_date - discharge_date BETWEEN 1 AND 30) AS visits_30d
FROM staged_admissions s WHERE length_of_stay_days >= 0"""

CARE_EPISODES = f"""{WITH_STAGED},
stays AS (FROM staged_admissions WHERE length_of_stay_days >= 0),
starts AS (
    SELECT DISTINCT patient_id, admission_date AS episode_start FROM stays s
    WHERE NOT EXISTS (FROM stays earlier WHERE earlier.patient_id = s.patient_id
                      AND earlier.admission_date < s.admission_date AND earlier.discharge_date >= s.admission_date))
SELECT s.patient_id, episode_start, max(discharge_date) AS episode_end, count(*) AS stay_count,
       CAST(max(discharge_date) - episode_start AS INTEGER) AS episode_days
FROM stays s ASOF JOIN starts ON s.patient_id = starts.patient_id AND admission_date >= episode_start
GROUP BY s.patient_id, episode_start"""

_PAGE_RANK_CTES = ",".join(
    f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT doctor_id, handovers_in, handovers_out,
           (0.15 + 0.85 * sum(if(handovers_out = 0, score, 0)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0) AS score
    FROM scores_{step} LEFT JOIN (
        SELECT receiver AS doctor_id, sum(score / handovers_out) AS received
        FROM handovers JOIN scores_{step} s ON giver = s.doctor_id GROUP BY receiver) USING (doctor_id))"""
    for step in range(20)
)
DOCTOR_HANDOVER_RANK = f"""{WITH_STAGED},
handovers AS MATERIALIZED (
    SELECT lag(doctor_id) OVER (
               PARTITION BY patient_id ORDER BY appointment_date, appointment_id NULLS LAST, doctor_id) AS giver,
           doctor_id AS receiver
    FROM staged_appointments WHERE status = 'Completed' AND appointment_date IS NOT NULL AND doctor_id IS NOT NULL
    QUALIFY giver <> receiver),
scores_0 AS MATERIALIZED (
    SELECT doctor_id, count(*) FILTER (doctor_id = receiver) AS handovers_in,
           count(*) FILTER (doctor_id = giver) AS handovers_out, 1 / count(*) OVER () AS score
    FROM (SELECT *, unnest([giver, receiver]) AS doctor_id FROM handovers) GROUP BY doctor_id),
{_PAGE_RANK_CTES}
SELECT * FROM scores_20"""

DUPLICATE_PATIENT_CLUSTERS = f"""
WITH RECURSIVE people AS (
    SELECT patient_id, age,
           nullif(translate(replace(name, ' ', ''), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS name,
           nullif(translate(replace(city, ' ', ''), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS city
    FROM patients WHERE patient_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.patient_id AS near, b.patient_id AS far
    FROM people a JOIN people b ON a.name = b.name AND (a.city = b.city OR a.age = b.age)),
reachable(patient_id, other) AS (
    SELECT patient_id, patient_id FROM people
    UNION
    SELECT patient_id, far FROM reachable JOIN links ON other = near)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY patient_id"""
