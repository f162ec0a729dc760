"""Apply edits to source tables as full-row upserts with last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.operators.cleaning import latest_by_key
from wardline.operators.joins import skew_anti_join
from wardline.schema import Table

EDIT_ORDER = ("edited_at", "edit_id")


def get_latest_edits(edits: DataFrame, table: Table) -> DataFrame:
    """Return the latest edit for each key."""
    return latest_by_key(edits, table.key, EDIT_ORDER)


def upsert_latest_edits(df: DataFrame, edits: DataFrame, table: Table) -> DataFrame:
    """Upsert the latest edit for each key, replacing all existing rows with that key."""
    return skew_anti_join(df, edits, table.key).unionByName(
        get_latest_edits(edits, table).select(table.columns)
    )
