"""Data cleaning operators: deduplication, null filling and schema enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    map_filter,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from wardline.functions.parsing import parse
from wardline.operators.joins import JoinKeys, normalize_keys


def nulls_last(column_names: Sequence[str]) -> Column:
    """Build a struct sort key that orders by the columns ascending, with nulls last."""
    return struct(
        *(
            expr
            for name in column_names
            for expr in (isnull(name).alias(f"_no_{name}"), col(name))
        )
    )


def dedup_by_key(
    rows: DataFrame,
    keys: JoinKeys,
    /,
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate to one complete row per key, treating null as a regular key value.

    Keeps the first row by ``order_by`` and then by the remaining columns, ascending with nulls
    last, so the result is independent of input order. Uses an aggregation to reduce each key's
    rows before the shuffle, whereas a window would send them all to one task.

    ``aggregates`` are computed over all rows of the key and replace columns of the same name.
    """
    tiebreak_cols = [
        name
        for name in rows.columns
        if name not in (*normalize_keys(keys), *order_by, *aggregates)
    ]
    return _keep_one_per_key(
        rows, keys, F.min(nulls_last([*order_by, *tiebreak_cols])), aggregates
    )


def latest_by_key(
    rows: DataFrame, keys: JoinKeys, /, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like ``dedup_by_key``, but keep the latest row by ``order_by``. Nulls sort as oldest."""
    tiebreak_cols = [
        name
        for name in rows.columns
        if name not in (*normalize_keys(keys), *order_by, *aggregates)
    ]
    return _keep_one_per_key(
        rows, keys, F.max(struct(*order_by, *tiebreak_cols)), aggregates
    )


def fill_missing(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in the given columns with defaults, preserving each column's type."""
    return rows.withColumns(
        {
            name: coalesce(name, lit(value).cast(rows.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def conform(
    rows: DataFrame, schema: StructType, invalid_count_col: str | None = None
) -> DataFrame:
    """Select and cast columns to match the schema. Values that fail conversion become null.

    ``invalid_count_col`` names an extra column with the number of failed conversions in each row.
    """
    source_types = {field.name: field.dataType for field in rows.schema}

    def cast_column(name: str, target_type: DataType) -> Column | str:
        if source_types.get(name) == target_type:
            return name
        value = col(name)
        return (
            parse(value, target_type)
            if source_types.get(name) == StringType()
            else value.try_cast(target_type)
        ).alias(name)

    typed_cols = [cast_column(field.name, field.dataType) for field in schema]
    if invalid_count_col is None:
        return rows.select(typed_cols)
    non_null_count = sum(isnotnull(name).cast("int") for name in schema.fieldNames())
    typed_df = rows.select(*typed_cols, non_null_count.alias(invalid_count_col))
    return typed_df.withColumn(
        invalid_count_col, col(invalid_count_col) - non_null_count
    )


def conform_with_rescued_data(
    raw_df: DataFrame, schema: StructType, rescued_col: str
) -> DataFrame:
    """Parse string columns like ``conform``, appending a map of unparseable values keyed by column name.

    The map is null for rows that parse cleanly, so its storage overhead is negligible.
    """
    non_string_cols = [field.name for field in schema if field.dataType != StringType()]
    typed_cols = [
        parse(col(field.name), field.dataType).alias(field.name) for field in schema
    ]
    map_args = [
        expr
        for column in non_string_cols
        for expr in (lit(column), when(isnull(column), col(rescued_col)[column]))
    ]
    rescued_map = map_filter(
        create_map(*map_args), lambda _, raw_value: raw_value.isNotNull()
    )
    parsed_df = raw_df.select(*typed_cols, struct(*non_string_cols).alias(rescued_col))
    return parsed_df.withColumn(
        rescued_col, when(coalesce(*map_args[1::2]).isNotNull(), rescued_map)
    )


def _keep_one_per_key(
    rows: DataFrame,
    keys: JoinKeys,
    row_selector: Column,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    keys = normalize_keys(keys)
    grouped_df = rows.groupBy(keys).agg(
        row_selector.alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    retained_cols = [name for name in rows.columns if name not in aggregates]
    return grouped_df.select(
        *(
            name if name in keys else col("_row")[name].alias(name)
            for name in retained_cols
        ),
        *aggregates,
    )
