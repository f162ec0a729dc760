"""Data quality checks and reports for the hospital's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from wardline.functions.categories import normalize_category
from wardline.operators import quality
from wardline.operators.frames import add_label_columns, union_by_name
from wardline.operators.joins import skew_join
from wardline.operators.profiling import find_frequent_values, profile_columns
from wardline.operators.statistics import count_by_category
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING,
    CATEGORY_COLUMNS,
    PATIENT_ACTIVITY_TABLES,
    PATIENTS,
    SOURCE_TABLES,
    ForeignKey,
    Table,
    Tables,
    get_foreign_keys,
)

FREQUENT_KEY_MIN_SHARE = 0.002


def rejects(raw: Tables, table: Table) -> DataFrame:
    """Return a table's distinct rows that have a missing required value or a duplicate key."""
    return quality.rejected_rows(raw[table], table.required, table.key)


def orphans(raw: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return the full child rows that violate a foreign key."""
    return quality.orphan_rows(
        raw[foreign_key.child], raw[foreign_key.parent], foreign_key.column
    )


def find_missing_values(raw: Tables) -> DataFrame:
    """Return one row per source record with missing required values, listing the affected columns."""
    return union_by_name(
        quality.missing_required(raw[table], table.required).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("record_id"),
            "missing_columns",
        )
        for table in SOURCE_TABLES
    )


def list_orphans(orphans_by_fk: Mapping[ForeignKey, DataFrame]) -> DataFrame:
    """Return one row per orphan record and violated foreign key, with the unmatched value."""
    return union_by_name(
        add_label_columns(
            df.select(
                col(foreign_key.child.key).alias("record_id"),
                col(foreign_key.column).alias("fk_value"),
            ),
            **_get_foreign_key_labels(foreign_key),
        )
        for foreign_key, df in orphans_by_fk.items()
    )


def summarize_table_checks(raw: Tables) -> DataFrame:
    """Count total and rejected rows per source table."""
    return union_by_name(
        raw[table]
        .agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        .withColumn("issue_count", rejects(raw, table).agg(count("*")).scalar())
        for table in SOURCE_TABLES
    )


def summarize_foreign_key_checks(
    raw: Tables, foreign_keys: tuple[ForeignKey, ...]
) -> DataFrame:
    """Count orphan rows per foreign key."""
    return union_by_name(
        add_label_columns(
            orphans(raw, foreign_key).agg(count("*").alias("orphan_count")),
            **_get_foreign_key_labels(foreign_key),
        )
        for foreign_key in foreign_keys
    )


def unique_patient_ids(tables: Tables) -> DataFrame:
    """Acceptance check: patient ids are unique."""
    return quality.expect_unique(tables[PATIENTS], PATIENTS.key, "unique_patient_ids")


def appointments_have_patients(tables: Tables) -> DataFrame:
    """Acceptance check: every appointment references an existing patient."""
    return quality.expect_references(
        tables[APPOINTMENTS],
        tables[PATIENTS],
        PATIENTS.key,
        "appointments_have_patients",
    )


def bills_balance(tables: Tables) -> DataFrame:
    """Acceptance check: every bill's total equals charges minus insurance, to the cent."""
    expected_total = col("service_charges") - col("insurance_amount")
    return quality.expect_balance(
        tables[BILLING], expected_total, col("total_bill"), "bills_balance"
    )


def run_acceptance_checks(tables: Tables) -> DataFrame:
    """Run all acceptance checks. Failures are returned as rows, so they do not block other checks."""
    return union_by_name(
        check(tables)
        for check in (unique_patient_ids, appointments_have_patients, bills_balance)
    )


def find_date_order_violations(raw: Tables) -> DataFrame:
    """Find discharges before admission, and visits before the patient's earliest registration."""

    def build_events(rule_name: str, table: Table, date_col: str) -> DataFrame:
        event_exprs = {
            "rule_name": lit(rule_name),
            "record_id": col(table.key),
            "event_date": col(date_col),
        }
        return raw[table].withColumns(event_exprs)

    event_cols = ["rule_name", "record_id", "patient_id", "event_date"]
    discharges = build_events(
        "discharge_before_admission", ADMISSIONS, "discharge_date"
    )
    visits = [
        build_events(
            "admission_before_registration", ADMISSIONS, "admission_date"
        ).select(event_cols),
        build_events(
            "appointment_before_registration", APPOINTMENTS, "appointment_date"
        ).select(event_cols),
    ]
    registrations = (
        raw[PATIENTS]
        .groupBy(PATIENTS.key)
        .agg(F.min("registration_date").alias("limit_date"))
    )
    return (
        discharges.select(*event_cols, col("admission_date").alias("limit_date"))
        .unionByName(skew_join(union_by_name(visits), registrations, PATIENTS.key))
        .filter(col("event_date") < col("limit_date"))
        .withColumn("days_early", datediff("limit_date", "event_date"))
    )


def find_unexpected_categories(raw: Tables) -> DataFrame:
    """Return invalid category values with their row counts and a suggested correction, if any.

    Cleaning leaves text unchanged, so each invalid value appears as a separate bar on the dashboard.
    """

    def count_invalid_values(
        table: Table, col_name: str, valid_values: Sequence[str]
    ) -> DataFrame:
        invalid = (
            raw[table]
            .filter(~col(col_name).isin(*valid_values))
            .select(col(col_name).alias("value"))
        )
        counts = count_by_category(invalid, "value", "row_count").withColumn(
            "suggestion", normalize_category("value", valid_values)
        )
        return add_label_columns(counts, table_name=table.name, column_name=col_name)

    return union_by_name(
        count_invalid_values(table, *spec)
        for table, specs in CATEGORY_COLUMNS.items()
        for spec in specs.items()
    )


def profile_source_columns(raw: Tables) -> DataFrame:
    """Profile the nulls, distinct values and range of every source column."""
    return profile_columns({table.name: raw[table] for table in SOURCE_TABLES})


def find_frequent_keys(
    raw: Tables, min_share: float = FREQUENT_KEY_MIN_SHARE
) -> DataFrame:
    """Find hot keys in foreign key columns, such as walk-in records and placeholder ids."""

    def find_in_table(table: Table) -> DataFrame:
        fk_cols = [foreign_key.column for foreign_key in get_foreign_keys(table)]
        return add_label_columns(
            find_frequent_values(raw[table], fk_cols, min_share), child_table=table.name
        )

    return union_by_name(
        map(find_in_table, PATIENT_ACTIVITY_TABLES)
    ).withColumnsRenamed({"column_name": "fk_col", "value": "fk_value"})


def _get_foreign_key_labels(foreign_key: ForeignKey) -> dict[str, str]:
    child = foreign_key.child
    parent = foreign_key.parent
    return {
        "child_table": child.name,
        "fk_col": foreign_key.column,
        "parent_table": parent.name,
    }
