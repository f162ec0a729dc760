"""Queries that inject defects into real tables to test validation at production scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from wardline.functions.draws import SeededRandom
from wardline.operators import defects
from wardline.plans import synthetic
from wardline.schema import APPOINTMENTS, PATIENTS, Table
from wardline.sources.parquet import Snapshot


def inject_nulls(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Return all patients with about 2% of ages set to null."""
    is_sampled = _sample_at_generated_rate(
        PATIENTS, synthetic.NULL_AGES_PER_UNIT, seed, "blank"
    )
    return defects.inject_nulls(Snapshot(spark, folder)[PATIENTS], "age", is_sampled)


def inject_duplicates(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Return all patients plus exact duplicates of about 0.6% of the rows."""
    is_sampled = _sample_at_generated_rate(
        PATIENTS, synthetic.DUPLICATE_PATIENTS_PER_UNIT, seed, "copy"
    )
    return defects.inject_duplicates(Snapshot(spark, folder)[PATIENTS], is_sampled)


def inject_orphans(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Return all appointments with about 0.6% changed to reference a nonexistent patient."""
    raw = Snapshot(spark, folder)
    is_sampled = _sample_at_generated_rate(
        APPOINTMENTS, synthetic.ORPHAN_APPOINTMENTS_PER_UNIT, seed, "orphan"
    )
    unused_id = defects.find_unused_key(raw[PATIENTS], PATIENTS.key)
    return defects.inject_orphans(
        raw[APPOINTMENTS], PATIENTS.key, is_sampled, unused_id
    )


def _sample_at_generated_rate(
    table: Table, defects_per_unit: int, seed: int, label: str
) -> Column:
    return SeededRandom(seed, table.columns).chance(
        label, defects_per_unit / synthetic.ROWS_PER_UNIT[table]
    )
