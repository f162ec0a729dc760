"""Patient flow over time: bed occupancy, readmissions, follow-ups and handovers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    width_bucket,
)

from wardline.functions.records import record
from wardline.operators.graph import page_rank
from wardline.operators.joins import skew_join, skew_semi_join
from wardline.operators.sequences import (
    fill_calendar,
    merge_intervals,
    find_next_events,
    add_previous_value,
)
from wardline.operators.sizes import get_shuffle_partitions
from wardline.operators.skew import find_hot_keys
from wardline.plans import star
from wardline.schema import ADMISSIONS, APPOINTMENTS, COMPLETED, PATIENTS, Tables
from wardline.storage import materialize

RETURN_WINDOW_DAYS = 30
MOVING_AVERAGE_DAYS = 7
PAGE_RANK_ITERATIONS = 20


def count_daily_admissions(raw: Tables) -> DataFrame:
    """Count staged admissions per department and ``calendar_date``, materialized to avoid recomputation."""
    admissions = (
        star.staged(raw, ADMISSIONS)
        .select("department", col("admission_date").alias("calendar_date"))
        .dropna()
    )
    return materialize(
        admissions.groupBy("department", "calendar_date").agg(
            count("*").alias("admissions_count")
        )
    )


def compute_admissions_trend(raw: Tables) -> DataFrame:
    """Compute gap-filled daily admissions per department, with a trailing seven-day moving average."""
    counts = count_daily_admissions(raw)
    trailing_window = (
        Window.partitionBy("department")
        .orderBy("calendar_date")
        .rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    filled = fill_calendar(counts, "department", "calendar_date", spanning=counts)
    return filled.withColumn("mean_7d", avg("admissions_count").over(trailing_window))


def compute_bed_census(raw: Tables) -> DataFrame:
    """Compute end-of-day bed occupancy per department. Stays with no discharge date are treated as ongoing.

    Occupancy is the cumulative sum of admissions minus discharges, which avoids exploding each stay
    into one row per day.
    """
    admission_event = record(
        calendar_date=col("admission_date"), admitted=1, discharged=0
    )
    discharge_event = record(
        calendar_date=col("discharge_date"), admitted=0, discharged=1
    )
    stays = star.staged(raw, ADMISSIONS).dropna(subset=["department", "admission_date"])
    daily_counts = materialize(
        stays.filter(isnull("discharge_date") | _is_finished_stay())
        .select("department", inline(array(admission_event, discharge_event)))
        .groupBy("department", "calendar_date")
        .agg(
            F.sum("admitted").alias("admitted"), F.sum("discharged").alias("discharged")
        )
    )
    filled = fill_calendar(
        daily_counts,
        "department",
        "calendar_date",
        spanning=daily_counts.filter(col("admitted") > 0),
    )
    cumulative_window = Window.partitionBy("department").orderBy("calendar_date")
    return filled.withColumn(
        "occupied", F.sum(col("admitted") - col("discharged")).over(cumulative_window)
    )


def find_readmissions(raw: Tables, within_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Return each finished stay with the patient's next admission. Same-day transfers are not readmissions."""
    days_to_next = datediff("next_event_date", "discharge_date")
    return _join_post_discharge_events(
        raw, raw[ADMISSIONS], "admission_date", within_days
    ).select(
        "admission_id",
        "patient_id",
        "department",
        "discharge_date",
        col("next_event_date").alias("next_admission_date"),
        days_to_next.alias("days_to_next"),
        coalesce(days_to_next <= within_days, lit(False)).alias("readmitted"),
    )


def find_discharge_follow_ups(
    raw: Tables, within_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Return each finished stay with its first completed follow-up visit and the count within ``within_days``."""
    completed = raw[APPOINTMENTS].filter(col("status") == COMPLETED)
    return _join_post_discharge_events(
        raw, completed, "appointment_date", within_days
    ).select(
        "admission_id",
        "patient_id",
        "discharge_date",
        col("next_event_date").alias("first_visit_date"),
        col("events_within").alias(f"visits_{within_days}d"),
    )


def build_care_episodes(raw: Tables) -> DataFrame:
    """Merge each patient's overlapping stays and same-day transfers into continuous episodes."""
    merged = merge_intervals(
        raw[ADMISSIONS].filter(_is_finished_stay()),
        "patient_id",
        "admission_date",
        "discharge_date",
    )
    episodes = _filter_known_patients(merged, raw).toDF(
        "patient_id", "episode_start", "episode_end", "stay_count"
    )
    return episodes.withColumn("episode_days", datediff("episode_end", "episode_start"))


def build_handover_edges(raw: Tables) -> DataFrame:
    """Build edges whose ``weight`` counts consecutive completed visits from doctor ``source`` to ``target``.

    To avoid skew, visits for hot keys, such as a patient id shared by walk-ins, are sorted in chunks
    partitioned by date and appointment id bucket.
    """
    completed = raw[APPOINTMENTS].filter(col("status") == COMPLETED)
    visits = completed.dropna(
        subset=["patient_id", "appointment_date", "doctor_id"]
    ).drop("status", "visit_type")
    order_by = ["appointment_date", asc_nulls_last("appointment_id"), "doctor_id"]

    def with_previous_doctor(df: DataFrame, chunk: Column | None = None) -> DataFrame:
        return add_previous_value(df, PATIENTS.key, order_by, col("doctor_id"), chunk)

    hot_keys = find_hot_keys(visits, [PATIENTS.key], raw[APPOINTMENTS])
    transitions = with_previous_doctor(
        _filter_known_patients(visits.filter(~hot_keys.match()), raw)
    )
    if hot_keys:
        hot_visits = visits.filter(hot_keys.match())
        low, high = hot_visits.approxQuantile(
            "appointment_id", [0.01, 0.99], 0.005
        ) or (0.0, 0.0)
        id_bucket = width_bucket(
            "appointment_id", lit(low), lit(high), get_shuffle_partitions(visits)
        )
        # Duplicate visits are adjacent and have the same doctor, so deduplicating loses no handovers.
        valid_visits = skew_semi_join(
            hot_visits, raw[PATIENTS], PATIENTS.key, sample_from=raw[APPOINTMENTS]
        ).distinct()
        transitions = transitions.unionByName(
            with_previous_doctor(valid_visits, struct("appointment_date", id_bucket))
        )
    return (
        transitions.filter(col("previous") != col("doctor_id"))
        .groupBy(col("previous").alias("source"), col("doctor_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_handover_rank(
    raw: Tables, iterations: int = PAGE_RANK_ITERATIONS
) -> DataFrame:
    """Compute handover counts and PageRank for each doctor in the handover graph. Scores sum to 1."""
    return page_rank(build_handover_edges(raw), iterations).toDF(
        "doctor_id", "handovers_in", "handovers_out", "score"
    )


def _is_finished_stay() -> Column:
    """Return a predicate for stays with both dates set and discharge on or after admission."""
    return col("discharge_date") >= col("admission_date")


def _filter_known_patients(df: DataFrame, raw: Tables) -> DataFrame:
    """Keep rows whose patient id exists in the patients table.

    Assumes few rows per patient, so a plain semi join is not skewed and shares its shuffle with a window.
    """
    return df.join(raw[PATIENTS].select(PATIENTS.key).distinct(), PATIENTS.key, "semi")


def _join_post_discharge_events(
    raw: Tables, events: DataFrame, event_date_col: str, within_days: int
) -> DataFrame:
    """Join the finished stays of known patients to a summary of their post-discharge events."""
    finished_stays = raw[ADMISSIONS].filter(_is_finished_stay())
    next_events = find_next_events(
        finished_stays,
        events,
        PATIENTS.key,
        "discharge_date",
        event_date_col,
        within_days,
    )
    return skew_join(
        finished_stays,
        _filter_known_patients(next_events, raw),
        [PATIENTS.key, "discharge_date"],
    )
