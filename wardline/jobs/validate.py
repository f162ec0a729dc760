"""Validate stage: write invalid rows to reject files without removing them from the raw tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.operators.frames import create_literal_df
from wardline.operators.joins import skew_semi_join
from wardline.plans import checks
from wardline.schema import (
    BIGINT,
    NIGHTLY_FOREIGN_KEYS,
    PATIENTS,
    SOURCE_TABLES,
    TEXT,
    ForeignKey,
    Table,
    Tables,
    columns,
)
from wardline.session import run_concurrently
from wardline.sources.csv_files import write_rejects
from wardline.sources.logs import utc_now

SUMMARY_SCHEMA = columns(
    check_name=TEXT,
    table_name=TEXT,
    fk_col=TEXT,
    row_count=BIGINT,
    issue_count=BIGINT,
    reject_file=TEXT,
)

logger = logging.getLogger(__name__)


def check_name(target: Table | ForeignKey) -> str:
    """Return the name of a table or foreign key check, which is also used for its reject file."""
    return (
        f"{target.name}_rejected"
        if isinstance(target, Table)
        else f"{target.child.name}_orphan_{target.column}"
    )


def validate(
    raw: Tables,
    rejects_root: str,
    foreign_keys: Sequence[ForeignKey] = NIGHTLY_FOREIGN_KEYS,
    unknown_patients: DataFrame | None = None,
) -> DataFrame:
    """Run all checks and return one summary row per check. Invalid rows never fail the stage.

    Each run writes to its own folder under ``rejects_root``. A passing check writes no file, and
    its ``reject_file`` is null. Pass ``unknown_patients`` to reuse orphan patient ids already
    computed from the same tables.
    """
    spark = raw[PATIENTS].sparkSession
    run_folder = f"{rejects_root}/{utc_now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    row_counts = run_concurrently(
        spark, lambda table: raw[table].count(), SOURCE_TABLES
    )

    def run_check(target: Table | ForeignKey) -> tuple:
        if isinstance(target, Table):
            table = target
            fk_col = None
            invalid_df = checks.rejects(raw, target)
        elif target.parent is PATIENTS and unknown_patients is not None:
            table, fk_col = target.child, target.column
            invalid_df = skew_semi_join(raw[table], unknown_patients, fk_col)
        else:
            table = target.child
            fk_col = target.column
            invalid_df = checks.orphans(raw, target)
        name = check_name(target)
        rejects = write_rejects(invalid_df, run_folder, name)
        logger.info("%s: %d of %d rows", name, rejects.count, row_counts[table])
        return name, table.name, fk_col, row_counts[table], rejects.count, rejects.path

    summary_rows = run_concurrently(spark, run_check, [*SOURCE_TABLES, *foreign_keys])
    return create_literal_df(spark, list(summary_rows.values()), SUMMARY_SCHEMA)
