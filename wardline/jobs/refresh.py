"""Nightly refresh: load the five source files into the star schema and produce a run report.

Each stage reads only the persisted output of earlier stages and overwrites its own. A failed stage
can therefore be retried independently, and an interrupted run resumed from it. Every failed attempt
is written to the audit log; SUCCESS is logged only when the run completes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from wardline.jobs.ingest import ingest, raw_tables
from wardline.jobs.load import load
from wardline.jobs.transform import read_processed, transform
from wardline.jobs.validate import validate
from wardline.operators.frames import count_rows_per_frame, union_by_name
from wardline.plans.star import find_orphan_patient_ids
from wardline.schema import PATIENTS
from wardline.sources.landing import Landing
from wardline.sources.logs import SUCCESS, failure_logged, last_id, log_run
from wardline.sources.warehouse import AUDIT_LOG, Warehouse

STAGES = ("ingest", "validate", "transform", "load", "report")
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 120.0

VALIDATION_SUMMARY = "raw.validation_summary"
REFRESH_REPORT = "raw.refresh_report"

logger = logging.getLogger(__name__)


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    *,
    from_stage: str = STAGES[0],
    raw_as_text: bool = False,
    retries: int = MAX_RETRIES,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the pipeline starting at ``from_stage`` and return a row count report per source table."""
    stages = STAGES[_get_stage_index(from_stage) :]
    run_stages(
        stages,
        landing,
        warehouse.create(),
        raw_as_text=raw_as_text,
        retries=retries,
        retry_delay=retry_delay,
    )
    run_id = lit(last_id(warehouse.read(AUDIT_LOG))).cast("bigint")
    return warehouse.read(REFRESH_REPORT).withColumns(
        {"run_id": run_id, "status": lit(SUCCESS)}
    )


def run_stages(
    stages: Sequence[str],
    landing: Landing,
    warehouse: Warehouse,
    *,
    raw_as_text: bool = False,
    retries: int = MAX_RETRIES,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the given stages, retrying each up to ``retries`` times before re-raising the last error."""
    rejects_path = warehouse.location("rejects")
    processed_path = warehouse.location("processed")
    # Memoize these DataFrames so that stages share them and reuse the hot keys detected in each.
    get_raw_tables = cache(lambda: raw_tables(warehouse))
    get_orphan_ids = cache(lambda: find_orphan_patient_ids(get_raw_tables()))
    stage_fns = (
        lambda: ingest(landing, warehouse, as_text=raw_as_text),
        lambda: warehouse.replace(
            VALIDATION_SUMMARY,
            validate(get_raw_tables(), rejects_path, unknown_patients=get_orphan_ids()),
        ),
        lambda: transform(get_raw_tables(), processed_path, get_orphan_ids()),
        lambda: load(read_processed(warehouse.spark, processed_path), warehouse),
        lambda: _finalize_run(warehouse),
    )
    for stage in stages:
        _run_with_retries(
            stage, stage_fns[_get_stage_index(stage)], warehouse, retries, retry_delay
        )


def _run_with_retries(
    stage: str,
    stage_fn: Callable[[], object],
    warehouse: Warehouse,
    retries: int,
    retry_delay: float,
) -> None:
    for retries_left in range(max(retries, 0), -1, -1):
        logger.info("Starting %s", stage)
        try:
            with failure_logged(warehouse):
                stage_fn()
            return
        except Exception as error:
            if not retries_left:
                raise
            logger.warning(
                "%s failed and is retried in %g seconds: %s", stage, retry_delay, error
            )
            sleep(retry_delay)


def _get_stage_index(stage: str) -> int:
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}")
    return STAGES.index(stage)


def _finalize_run(warehouse: Warehouse) -> None:
    """Write the refresh report, then log the run as successful."""
    staged_counts = count_rows_per_frame(
        {table.name: df for table, df in warehouse.layer("staging").items()},
        "table_name",
    )
    issue_count = col("issue_count")
    report = (
        union_by_name(
            [
                warehouse.read(VALIDATION_SUMMARY),
                staged_counts.withColumnRenamed("row_count", "staged_rows"),
            ],
            pad=True,
        )
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("raw_rows"),
            F.sum(when(isnull("fk_col"), issue_count)).alias("rejected_rows"),
            F.sum(when(col("fk_col") == PATIENTS.key, issue_count).otherwise(0)).alias(
                "orphan_rows"
            ),
            F.max("staged_rows").alias("staged_rows"),
        )
    )
    warehouse.replace(REFRESH_REPORT, report)
    log_run(warehouse)
