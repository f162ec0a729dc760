"""Profile table columns, scanning each column once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

from wardline.functions.parsing import INTEGER, NUMBER_PATTERN, parse
from wardline.functions.records import record
from wardline.operators.frames import create_literal_df, union_by_name
from wardline.schema import INT, TEXT, columns

COLUMN_NAMES_SCHEMA = columns(number=INT, table_name=TEXT, column_name=TEXT)
SKETCH_MERGE_GROUPS = 256


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table and column, plus min and max for non-strings.

    Columns of the same type are unpivoted into one aggregation, so each column is scanned once and
    duplicate values are combined before the shuffle.
    """
    table_fields = [
        (table, field) for table, df in tables.items() for field in df.schema
    ]
    structs_by_type = defaultdict(lambda: defaultdict(list))
    for index, (table, field) in enumerate(table_fields):
        structs_by_type[field.dataType][table].append(
            record(number=index, value=col(field.name))
        )

    def profile_type(data_type: DataType) -> DataFrame:
        unpivoted_df = union_by_name(
            tables[table].select(inline(array(structs)))
            for table, structs in structs_by_type[data_type].items()
        )
        range_value = lit(None) if isinstance(data_type, StringType) else col("value")
        return (
            unpivoted_df.groupBy("number", "value")
            .count()
            .groupBy("number")
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(when(isnull("value"), col("count"))).alias("null_count"),
                count("value").alias("distinct_count"),
                F.min(range_value).cast("string").alias("min_value"),
                F.max(range_value).cast("string").alias("max_value"),
            )
        )

    profiles = union_by_name(map(profile_type, structs_by_type))
    column_entries = [
        (index, table, field.name) for index, (table, field) in enumerate(table_fields)
    ]
    columns_df = create_literal_df(
        profiles.sparkSession, column_entries, COLUMN_NAMES_SCHEMA
    )
    return columns_df.join(profiles, "number", "left").drop("number").fillna(0)


def infer_types(unpivoted_df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Infer a type per ``name_col``: the first of integer, number, date and string that fits all its values."""
    raw_value = col(value_col)
    value_type = (
        when(raw_value.rlike(INTEGER), "integer")
        .when(raw_value.rlike(NUMBER_PATTERN), "number")
        .when(parse(raw_value, DateType()).isNotNull(), "date")
        .otherwise("string")
    )

    def all_types_in(*type_names: str) -> Column:
        return every(col("kind").isin(*type_names))

    inferred_type = (
        when(all_types_in("integer"), "integer")
        .when(all_types_in("integer", "number"), "number")
        .when(all_types_in("date"), "date")
        .otherwise("string")
    )
    value_types_df = unpivoted_df.filter(raw_value.isNotNull()).select(
        name_col, value_type.alias("kind")
    )
    return value_types_df.groupBy(name_col).agg(
        count("*").alias("value_count"), inferred_type.alias("inferred_type")
    )


def get_type_name(data_type: DataType) -> str:
    """Map a Spark data type to the type name used by ``infer_types``."""
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, NumericType):
        return "number"
    return "date" if isinstance(data_type, DateType) else "string"


def find_frequent_values(
    df: DataFrame, column_names: Sequence[str], min_support: float
) -> DataFrame:
    """Find values that make up at least a ``min_support`` fraction of a column's non-null rows.

    The columns must have the same type. A frequent-items sketch avoids shuffling all distinct values.
    Its error is below ``min_support / 5``, so no frequent value is missed and none below
    ``min_support / 2`` is reported. Sketches are merged in two stages so that no task reads them all.
    """
    max_items_tracked = round(20 / min_support)
    top_k = round(2 / min_support)
    structs = [record(column_name=name, value=col(name)) for name in column_names]
    sketches = (
        df.select(inline(array(structs)))
        .filter(isnotnull("value"))
        .groupBy("column_name", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("value_count"),
        )
    )
    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        sketches.groupBy("column_name")
        .agg(top_values.alias("top"), F.sum("value_count").alias("value_count"))
        .select(
            "column_name", inline("top").alias("value", "row_estimate"), "value_count"
        )
        .filter(col("row_estimate") >= 0.75 * min_support * col("value_count"))
    )
