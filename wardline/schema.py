"""Hospital table definitions, shared by the readers, validation and the warehouse DDL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)

# Allowed values for the categorical columns.
GENDERS = ("Male", "Female", "Other")
INSURANCE_TYPES = ("Private", "Government", "None", "Corporate")
VISIT_TYPES = ("New", "Follow-up", "Emergency", "Consultation")
STATUSES = SCHEDULED, COMPLETED, CANCELLED, NO_SHOW = (
    "Scheduled",
    "Completed",
    "Cancelled",
    "No-show",
)
DEPARTMENTS = (
    "Cardiology",
    "Neurology",
    "Orthopedics",
    "Pediatrics",
    "Oncology",
    "General Medicine",
    "Emergency",
    "Radiology",
)


def columns(*base_schemas: StructType, **more: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, data_type) for name, data_type in more.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition whose first column is the intended primary key.

    Source files are edited by hand, so the data may violate the primary key and ``also_required``
    constraints. Both are checked during validation.
    """

    name: str
    schema: StructType
    also_required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> tuple[str, ...]:
        return (self.key, *self.also_required)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent`` and shares its name."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key


# Maps each table definition to a DataFrame with the declared column types.
Tables = Mapping[Table, DataFrame]

PATIENTS = Table(
    "patients",
    columns(
        patient_id=BIGINT,
        name=TEXT,
        age=INT,
        gender=TEXT,
        city=TEXT,
        registration_date=DATE,
        insurance_type=TEXT,
    ),
    also_required=("age", "gender"),
)
DOCTORS = Table(
    "doctors",
    columns(
        doctor_id=BIGINT,
        name=TEXT,
        department=TEXT,
        specialization=TEXT,
        experience_years=INT,
    ),
    also_required=("department",),
)
APPOINTMENTS = Table(
    "appointments",
    columns(
        appointment_id=BIGINT,
        patient_id=BIGINT,
        doctor_id=BIGINT,
        appointment_date=DATE,
        status=TEXT,
        visit_type=TEXT,
    ),
    also_required=("patient_id", "doctor_id"),
)
ADMISSIONS = Table(
    "admissions",
    columns(
        admission_id=BIGINT,
        patient_id=BIGINT,
        department=TEXT,
        admission_date=DATE,
        discharge_date=DATE,
    ),
    also_required=("patient_id", "department"),
)
AMOUNT_COLUMNS = columns(
    service_charges=MONEY, insurance_amount=MONEY, total_bill=MONEY
)
BILLING = Table(
    "billing",
    columns(
        columns(bill_id=BIGINT, patient_id=BIGINT, admission_id=BIGINT), AMOUNT_COLUMNS
    ),
    also_required=("patient_id", "total_bill"),
)

SOURCE_TABLES = (PATIENTS, DOCTORS, APPOINTMENTS, ADMISSIONS, BILLING)
PATIENT_ACTIVITY_TABLES = (APPOINTMENTS, ADMISSIONS, BILLING)

CATEGORY_COLUMNS = {
    PATIENTS: {"gender": GENDERS, "insurance_type": INSURANCE_TYPES},
    DOCTORS: {"department": DEPARTMENTS},
    APPOINTMENTS: {"status": STATUSES, "visit_type": VISIT_TYPES},
    ADMISSIONS: {"department": DEPARTMENTS},
}

# Foreign keys validated nightly. The billing-to-admissions foreign key is checked only on request.
NIGHTLY_FOREIGN_KEYS = (
    ForeignKey(APPOINTMENTS, PATIENTS),
    ForeignKey(APPOINTMENTS, DOCTORS),
    ForeignKey(ADMISSIONS, PATIENTS),
    ForeignKey(BILLING, PATIENTS),
)
FOREIGN_KEYS = (*NIGHTLY_FOREIGN_KEYS, ForeignKey(BILLING, ADMISSIONS))


def get_foreign_keys(child: Table) -> list[ForeignKey]:
    """Return all foreign keys declared on ``child``."""
    return [foreign_key for foreign_key in FOREIGN_KEYS if foreign_key.child is child]


LANDING_LINES = Table(
    "landing_lines", columns(line_id=BIGINT, file_name=TEXT, line=TEXT)
)
QUARANTINE_SCHEMA = columns(file_name=TEXT, defect=TEXT, line=TEXT)

EDIT_METADATA_COLUMNS = columns(edit_id=BIGINT, edited_at=UTC_TIME)
PATIENT_EDITS = Table("patient_edits", columns(EDIT_METADATA_COLUMNS, PATIENTS.schema))
APPOINTMENT_EDITS = Table(
    "appointment_edits", columns(EDIT_METADATA_COLUMNS, APPOINTMENTS.schema)
)

INGESTION_METADATA = Table(
    "ingestion_metadata",
    columns(
        id=BIGINT, file_name=TEXT, ingested_at=UTC_TIME, row_count=BIGINT, status=TEXT
    ),
)
RUN_AUDIT = Table(
    "run_audit", columns(id=BIGINT, run_time=UTC_TIME, status=TEXT, message=TEXT)
)

STAGED_ADMISSIONS_SCHEMA = columns(ADMISSIONS.schema, length_of_stay_days=INT)
ADMISSIONS_BILLING_SCHEMA = columns(
    columns(STAGED_ADMISSIONS_SCHEMA, bill_id=BIGINT), AMOUNT_COLUMNS
)

# Schemas of the datasets written by the transform stage.
PROCESSED_DATASETS = {
    "patients": PATIENTS.schema,
    "doctors": DOCTORS.schema,
    "appointments": APPOINTMENTS.schema,
    "admissions": STAGED_ADMISSIONS_SCHEMA,
    "billing": BILLING.schema,
    "admissions_billing": ADMISSIONS_BILLING_SCHEMA,
    "daily_admissions": columns(
        admission_date=DATE,
        department=TEXT,
        admissions_count=BIGINT,
        avg_length_of_stay=DoubleType(),
    ),
    "daily_appointments": columns(
        appointment_date=DATE, status=TEXT, appointment_count=BIGINT
    ),
}

# Datasets partitioned by month, mapped to the date column that determines the partition.
MONTHLY_DATASETS = {
    "appointments": "appointment_date",
    "admissions_billing": "admission_date",
}

# Maps each published table to the processed dataset it is loaded from.
STAGING_TABLES = {f"staging.{table.name}": table.name for table in SOURCE_TABLES}
ANALYTICS_TABLES = {
    "analytics.dim_patients": "patients",
    "analytics.dim_doctors": "doctors",
    "analytics.fact_appointments": "appointments",
    "analytics.fact_admissions_billing": "admissions_billing",
    "analytics.agg_daily_admissions": "daily_admissions",
    "analytics.agg_daily_appointments": "daily_appointments",
}
PUBLISHED_TABLES = STAGING_TABLES | ANALYTICS_TABLES
