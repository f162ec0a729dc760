"""The seven reporting views that every dashboard reads.

Each is one SQL query over a source. In a warehouse or a database the source is the stored star
schema; for an ad hoc report it is derived from the raw tables within the same query plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardline.functions.categories import AGE_GROUPS, OLDEST_AGE_GROUP, bucketize_sql
from wardline.plans import condensed, star
from wardline.schema import ADMISSIONS, APPOINTMENTS, PATIENTS, RUN_AUDIT, Tables
from wardline.sources.parquet import MONTH_COLUMN
from wardline.sources.warehouse import MONTHLY, SCHEMAS, Warehouse

# Truncating a date to its month is the only difference between the SQL dialects.
SPARK_MONTH = "trunc({}, 'month')"
POSTGRES_MONTH = "CAST(date_trunc('month', {}) AS DATE)"


@dataclass(frozen=True)
class View:
    """A view defined by a ``query`` over ``{source}``, which is either ``stored_source`` or ``derived_source``.

    The ``{month}`` placeholder is the ``dated_by`` column truncated to the month. Warehouse fact tables
    are in the ``{facts}`` schema, where that month is the partition column.
    """

    name: str
    query: str
    stored_source: str
    derived_source: Callable[[Tables], DataFrame]
    dated_by: str | None = None
    condensed_form: Callable[[Tables], DataFrame] | None = None

    def definition(
        self, prefix: str = "", month: str = SPARK_MONTH, fact_schema: str = "analytics"
    ) -> str:
        """Return the CREATE OR REPLACE VIEW statement, with ``prefix`` prepended to schema names."""
        source = self.stored_source.format(
            facts=prefix + fact_schema,
            **{schema: prefix + schema for schema in SCHEMAS},
        )
        query = self.query.format(source=source, month=month.format(self.dated_by))
        return f"CREATE OR REPLACE VIEW {prefix}reporting.{self.name} AS\n{query}"

    def create(self, warehouse: Warehouse) -> None:
        """Create or replace the view in the warehouse's reporting schema."""
        month_expr = MONTH_COLUMN if "{facts}" in self.stored_source else SPARK_MONTH
        warehouse.spark.sql(self.definition(warehouse.prefix, month_expr, MONTHLY))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the view from the warehouse."""
        return warehouse.read(f"reporting.{self.name}")

    def derive(self, raw: Tables) -> DataFrame:
        """Compute the view directly from the raw tables, matching its contents after a refresh."""
        source = self.derived_source(raw)
        query = self.query.format(
            source="{source}", month=SPARK_MONTH.format(self.dated_by)
        )
        return source.sparkSession.sql(query, source=source)

    def condense(self, raw: Tables) -> DataFrame:
        """Compute the view for aggregation, representing join fan-out as weights instead of repeated rows."""
        return (self.condensed_form or self.derive)(raw)


PATIENT_OVERVIEW = View(
    "vw_patient_overview",
    f"""SELECT patient_id, gender, age,
       {bucketize_sql("age", AGE_GROUPS, OLDEST_AGE_GROUP)} AS age_group,
       city, insurance_type, registration_date, {{month}} AS registration_month
       FROM {{source}}""",
    stored_source="{analytics}.dim_patients",
    derived_source=lambda raw: star.staged(raw, PATIENTS),
    dated_by="registration_date",
)
APPOINTMENT_DETAILS = View(
    "vw_appointments",
    """SELECT appointment_id, appointment_date, {month} AS appointment_month,
       status, visit_type, patient_id, doctor_id, department, specialization
       FROM {source}""",
    # A stored view cannot sample for hot keys. It joins two base tables, so AQE can split skewed partitions.
    stored_source="{facts}.fact_appointments LEFT JOIN {analytics}.dim_doctors USING (doctor_id)",
    derived_source=star.appointments_with_doctors,
    dated_by="appointment_date",
    condensed_form=condensed.appointment_details,
)
ADMISSION_DETAILS = View(
    "vw_admissions",
    """SELECT admission_id, patient_id, department, admission_date, discharge_date, length_of_stay_days,
       {month} AS admission_month
       FROM {source}""",
    stored_source="{facts}.fact_admissions_billing",
    derived_source=star.admissions_billing,
    dated_by="admission_date",
    condensed_form=condensed.admission_details,
)
REPORTED_BILLS = View(
    "vw_billing",
    """SELECT bill_id, admission_id, patient_id, department, service_charges, insurance_amount, total_bill,
       admission_date, {month} AS billing_month
       FROM {source} WHERE bill_id IS NOT NULL""",
    stored_source="{facts}.fact_admissions_billing",
    derived_source=lambda raw: star.admissions_billing(raw, "inner"),
    dated_by="admission_date",
    condensed_form=condensed.reported_bills,
)
DAILY_ADMISSIONS = View(
    "vw_daily_admissions",
    "SELECT * FROM {source}",
    stored_source="{analytics}.agg_daily_admissions",
    derived_source=lambda raw: star.daily_admissions(star.staged(raw, ADMISSIONS)),
)
DAILY_APPOINTMENTS = View(
    "vw_daily_appointments",
    "SELECT * FROM {source}",
    stored_source="{analytics}.agg_daily_appointments",
    derived_source=lambda raw: star.daily_appointments(star.staged(raw, APPOINTMENTS)),
)
LAST_RUN = View(
    "vw_last_run",
    "SELECT status, run_time, message FROM {source} ORDER BY run_time DESC, id DESC LIMIT 1",
    stored_source="{raw}.run_audit",
    derived_source=lambda raw: raw[RUN_AUDIT],
)

VIEWS = (
    PATIENT_OVERVIEW,
    APPOINTMENT_DETAILS,
    ADMISSION_DETAILS,
    REPORTED_BILLS,
    DAILY_ADMISSIONS,
    DAILY_APPOINTMENTS,
    LAST_RUN,
)


def create_views(warehouse: Warehouse) -> None:
    """Create or replace all views. They are not materialized, so this is needed only when a definition changes."""
    warehouse.create()
    for view in VIEWS:
        view.create(warehouse)
