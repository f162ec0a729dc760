"""Transform stage: clean, join and aggregate the raw tables into eight Parquet datasets."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import star
from wardline.schema import (
    MONTHLY_DATASETS,
    PATIENTS,
    PROCESSED_DATASETS,
    SOURCE_TABLES,
    Tables,
)
from wardline.session import run_concurrently
from wardline.sources.parquet import (
    Dataset,
    mark_complete,
    latest_version_path,
    next_version_path,
    write_by_month,
)
from wardline.storage import qualify_path, exists


def transform(
    raw: Tables, folder: str, unknown_patients: DataFrame | None = None
) -> dict[str, Dataset]:
    """Write a new version of the processed datasets under ``folder`` and return the persisted datasets.

    The join and aggregations read the persisted cleaned tables, so no table is cleaned twice.
    Pass ``unknown_patients`` to reuse orphan patient ids already computed from the same tables.
    """
    spark = raw[PATIENTS].sparkSession
    version = next_version_path(spark, folder, also=PROCESSED_DATASETS)
    orphan_ids = (
        star.find_orphan_patient_ids(raw)
        if unknown_patients is None
        else unknown_patients
    )

    def write_datasets(
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> dict[str, Dataset]:
        def write_dataset(name: str) -> Dataset:
            write_by_month(
                builders[name](), f"{version}/{name}", MONTHLY_DATASETS.get(name)
            )
            return _open(spark, version, name)

        return run_concurrently(spark, write_dataset, builders)

    cleaned = write_datasets(
        {
            table.name: partial(star.staged_in_place, raw, table, orphan_ids)
            for table in SOURCE_TABLES
        }
    )
    admissions, billing, appointments = (
        cleaned[name].rows for name in ("admissions", "billing", "appointments")
    )
    derived = write_datasets(
        {
            "admissions_billing": lambda: star.join_bills(admissions, billing),
            "daily_admissions": lambda: star.daily_admissions(admissions).orderBy(
                "admission_date"
            ),
            "daily_appointments": lambda: star.daily_appointments(appointments).orderBy(
                "appointment_date"
            ),
        }
    )
    mark_complete(spark, version)
    return cleaned | derived


def read_processed(spark: SparkSession, folder: str) -> dict[str, Dataset]:
    """Return the datasets from the latest transform run, keyed by name.

    Raise ``FileNotFoundError`` if that run is incomplete, so a restart cannot publish partial or stale data.
    """
    version = latest_version_path(spark, folder)
    if not exists(spark, f"{version}/_SUCCESS"):
        raise FileNotFoundError(
            f"{folder} holds no complete datasets of the last run; run the transform stage first"
        )
    return run_concurrently(spark, partial(_open, spark, version), PROCESSED_DATASETS)


def _open(spark: SparkSession, version: str, name: str) -> Dataset:
    path = qualify_path(spark, f"{version}/{name}")
    return Dataset(
        path,
        spark.read.schema(PROCESSED_DATASETS[name]).parquet(
            path, recursiveFileLookup=True
        ),
    )
