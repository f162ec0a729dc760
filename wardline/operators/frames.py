"""Helpers for creating, combining, counting and caching DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, inline, lit, zeroifnull
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Empty inputs contribute nulls."""
    union_df = union_by_name(dfs, pad=True)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def sum_by(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum each non-key column per key across the DataFrames, defaulting to 0. Null keys are included."""
    union_df = union_by_name(dfs, pad=True)
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*sums)


def add_label_columns(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source DataFrame after a union."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def count_rows_per_frame(dfs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its name in ``label_col``."""
    return union_by_name(
        add_label_columns(df.agg(count("*").alias("row_count")), **{label_col: name})
        for name, df in dfs.items()
    )


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows during a write to avoid an extra pass. Read ``observation.get["rows"]`` afterwards."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame by embedding a few rows, such as log entries, in the query plan.

    Rows are serialized as JSON, which avoids starting a Python worker and prevents time zone shifts.
    """
    payload = json.dumps(
        [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(payload), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)
