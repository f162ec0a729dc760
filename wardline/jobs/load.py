"""Load stage: publish the processed datasets as the staging tables and the star schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardline.plans import star
from wardline.schema import PUBLISHED_TABLES, SOURCE_TABLES, Table, Tables
from wardline.session import run_concurrently
from wardline.sources.parquet import Dataset
from wardline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def publish(
    datasets: Mapping[str, Dataset | DataFrame],
    target: Warehouse,
    table_to_dataset: Mapping[str, str],
) -> dict[str, int]:
    """Overwrite each table with its mapped dataset and return the row counts by table."""
    row_counts = run_concurrently(
        target.spark,
        lambda name: target.replace(name, datasets[table_to_dataset[name]]),
        table_to_dataset,
    )
    logger.info("Published %s", row_counts)
    return row_counts


def load(datasets: Mapping[str, Dataset], target: Warehouse) -> dict[str, int]:
    """Publish all eleven tables. Datasets already stored in the warehouse are not rewritten.

    The load is not atomic across tables. Rerun it to recover from a partial failure. Readers can
    identify a complete load by the SUCCESS entry logged after it.
    """
    return publish(datasets, target, PUBLISHED_TABLES)


def load_staging_from_raw(
    raw: Tables, target: Warehouse, tables: Sequence[Table] = SOURCE_TABLES
) -> dict[str, int]:
    """Clean raw tables and load them directly into staging, without building the star schema."""
    cleaned = {table.name: star.staged(raw, table) for table in tables}
    return publish(cleaned, target, {f"staging.{name}": name for name in cleaned})
