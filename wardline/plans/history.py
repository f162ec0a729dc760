"""History of pipeline runs, file loads and patient record versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, isnotnull, struct, unix_date, when

from wardline.operators.cleaning import dedup_by_key, latest_by_key
from wardline.operators.frames import union_by_name
from wardline.operators.joins import skew_join, skew_semi_join
from wardline.operators.sequences import number_rows, add_previous_value
from wardline.plans import star
from wardline.plans.edits import EDIT_ORDER, upsert_latest_edits
from wardline.schema import (
    APPOINTMENT_EDITS,
    APPOINTMENTS,
    PATIENT_EDITS,
    PATIENTS,
    Tables,
)
from wardline.storage import materialize


def build_run_history(audit_log: DataFrame) -> DataFrame:
    """Return all runs, newest first, with a ``recency`` row number. Ties are broken by highest id."""
    newest_day_first = -unix_date(col("run_time").cast("date"))
    return number_rows(
        audit_log, [desc("run_time"), desc("id")], newest_day_first, "recency"
    ).orderBy("recency")


def build_ingestion_history(ingestion_log: DataFrame) -> DataFrame:
    """Compare each load with the previous load of the same file to reveal incomplete or duplicated deliveries."""
    load_info = struct("ingested_at", "row_count")
    load_date = col("ingested_at").cast("date")
    loads = add_previous_value(
        ingestion_log, "file_name", ["ingested_at", "id"], load_info, chunk=load_date
    )
    return loads.select(
        *ingestion_log.columns,
        col("previous.ingested_at").alias("previous_ingested_at"),
        (col("row_count") - col("previous.row_count")).alias("row_change"),
        col("is_last").alias("is_latest"),
    )


def build_patient_scd2(raw: Tables) -> DataFrame:
    """Build the SCD Type 2 patient dimension, with one row per record version.

    ``valid_from`` is inclusive and null for the original row; ``valid_to`` is exclusive and null for
    the current row. Among edits with the same timestamp, the last to arrive wins, and no-op edits
    create no version. Only edited patients are sorted, in hourly chunks.
    """
    edits, key = raw[PATIENT_EDITS], PATIENTS.key
    originals = dedup_by_key(skew_semi_join(raw[PATIENTS], edits, key), key)
    snapshots = union_by_name(
        [originals, latest_by_key(edits, [key, "edited_at"], ["edit_id"])], pad=True
    )

    record = struct(*PATIENTS.columns)
    hour_bucket = struct(col("edited_at").cast("date"), hour("edited_at"))
    with_previous = add_previous_value(
        snapshots, key, ["edited_at"], record, hour_bucket
    )
    changes = materialize(
        with_previous.filter(~record.eqNullSafe(col("previous"))).select(
            snapshots.columns
        )
    )
    versions = add_previous_value(
        changes, key, [desc("edited_at")], col("edited_at"), hour_bucket
    )
    unedited = star.unique_patients(raw).join(edits.select(key).distinct(), key, "anti")
    validity_cols = [
        col("edited_at").alias("valid_from"),
        col("previous").alias("valid_to"),
    ]
    return union_by_name([unedited, versions], pad=True).select(
        *PATIENTS.columns, "edit_id", *validity_cols
    )


def join_insurance_as_of_visit(raw: Tables) -> DataFrame:
    """Return known patients' corrected appointments, with insurance as of the end of that day and as of now.

    This as-of join avoids the fan-out of joining appointments to all of a patient's edits. Edits are
    reduced to the latest per day and appointments to distinct days, then a per-patient window with at
    most one row per day forward-fills the edits. Unedited patients are excluded from the window.
    """
    key = PATIENTS.key
    edits = raw[PATIENT_EDITS]
    date_col = "appointment_date"
    appointments = upsert_latest_edits(
        raw[APPOINTMENTS], raw[APPOINTMENT_EDITS], APPOINTMENTS
    )
    visits = materialize(appointments.select(APPOINTMENTS.key, key, date_col))
    edit_struct = struct(*EDIT_ORDER, "insurance_type").alias("edit")
    edit_days = edits.select(
        key, col("edited_at").cast("date").alias(date_col), edit_struct
    )
    visit_days = skew_semi_join(visits, edits, key).select(key, date_col).dropna()
    timeline = (
        union_by_name([edit_days, visit_days], pad=True)
        .groupBy(key, date_col)
        .agg(F.max("edit").alias("edit"))
    )
    effective_edits = timeline.select(
        key,
        date_col,
        F.max("edit")
        .over(Window.partitionBy(key).orderBy(date_col))
        .alias("edit_then"),
    )

    registered = star.unique_patients(raw).select(key, "insurance_type")
    patients = registered.join(
        edit_days.groupBy(key).agg(F.max("edit").alias("edit_now")), key, "full"
    )
    joined = skew_join(
        skew_join(visits, patients, key),
        effective_edits,
        [key, date_col],
        "left",
        sample_from=visits,
    )

    def resolve_insurance(suffix: str) -> Column:
        edited_insurance = when(
            isnotnull(f"edit_{suffix}"), col(f"edit_{suffix}.insurance_type")
        )
        return edited_insurance.otherwise(col("insurance_type")).alias(
            f"insurance_{suffix}"
        )

    edit_id = col("edit_then.edit_id").alias("patient_edit_id")
    return joined.select(
        *visits.columns, edit_id, resolve_insurance("then"), resolve_insurance("now")
    )
