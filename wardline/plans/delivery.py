"""Parse and validate a raw CSV delivery, given as a DataFrame of ``file_name`` and ``line``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from wardline.functions.csv_lines import (
    BROKEN_QUOTING,
    SURPLUS_FIELDS,
    field_text,
    has_valid_quoting,
    split_fields,
)
from wardline.functions.parsing import is_unparseable
from wardline.functions.records import look_up
from wardline.operators.cleaning import conform
from wardline.operators.frames import create_literal_df
from wardline.operators.profiling import infer_types, get_type_name
from wardline.schema import INT, SOURCE_TABLES, TEXT, Table, columns
from wardline.sources.csv_files import ParsedCsv, parse_lines

MISSING_FIELDS = "missing_fields"
BAD_VALUE = "bad_value"

# The columns of all files in one list, so they can be checked in a single pass over the lines.
ALL_COLUMNS = [
    (table.file_name, field) for table in SOURCE_TABLES for field in table.schema
]
DECLARED_TYPES_SCHEMA = columns(
    number=INT, file_name=TEXT, column_name=TEXT, declared_type=TEXT
)


def parse_file(lines: DataFrame, table: Table) -> ParsedCsv:
    """Parse a table's file, returning its rows as strings along with any malformed lines."""
    return parse_lines(lines.filter(col("file_name") == table.file_name), table.columns)


def parse_typed_rows(
    lines: DataFrame, table: Table, count_bad_as: str | None = None
) -> DataFrame:
    """Parse a table's rows and cast them to the declared schema."""
    return conform(parse_file(lines, table).rows, table.schema, count_bad_as)


def compare_types(lines: DataFrame) -> DataFrame:
    """Compare the inferred and declared type of each column in each file."""
    is_parseable = isnull("line_defect") | (col("line_defect") == MISSING_FIELDS)
    inferred = infer_types(_explode_fields(lines, is_parseable), "number", "text")
    declared = [
        (i, file, field.name, get_type_name(field.dataType))
        for i, (file, field) in enumerate(ALL_COLUMNS)
    ]
    return (
        create_literal_df(lines.sparkSession, declared, DECLARED_TYPES_SCHEMA)
        .join(inferred, "number", "left")
        .fillna({"value_count": 0, "inferred_type": get_type_name(TEXT)})
        .select(
            "file_name", "column_name", "value_count", "inferred_type", "declared_type"
        )
        .withColumn("differs", col("inferred_type") != col("declared_type"))
    )


def find_defects(lines: DataFrame) -> DataFrame:
    """List defects for the sender to fix: one row per malformed line, or per unparseable value in a well-formed line."""
    col_index = col("number")
    text = col("text")
    is_defect = isnotnull("line_defect")
    for data_type in dict.fromkeys(
        field.dataType for _, field in ALL_COLUMNS if field.dataType != TEXT
    ):
        matching_indices = [
            i for i, (_, field) in enumerate(ALL_COLUMNS) if field.dataType == data_type
        ]
        is_defect |= col_index.isin(matching_indices) & is_unparseable(text, data_type)
    defects = _explode_fields(lines, isnull("line_defect")).filter(is_defect)
    return defects.select(
        "line_id",
        "file_name",
        coalesce("line_defect", lit(BAD_VALUE)).alias("defect"),
        get(lit([field.name for _, field in ALL_COLUMNS]), col_index).alias(
            "column_name"
        ),
        text.alias("raw_value"),
    )


def _explode_fields(lines: DataFrame, should_explode: Column) -> DataFrame:
    """Return the non-empty lines of known files, each with its ``line_defect``, if any.

    Lines matching ``should_explode`` are exploded into one row per field, with the field's ``text``
    and its index in ``ALL_COLUMNS`` as ``number``.
    """
    files = [file for file, _ in ALL_COLUMNS]
    line = col("line")
    expected_field_count = look_up(
        col("file_name"), {file: files.count(file) for file in files}
    )
    col_offset = look_up(col("file_name"), {file: files.index(file) for file in files})
    line_defect = (
        when(isnull("fields"), BROKEN_QUOTING)
        .when(size("fields") > expected_field_count, SURPLUS_FIELDS)
        .when(size("fields") < expected_field_count, MISSING_FIELDS)
    )
    return (
        lines.filter(col("file_name").isin(*dict.fromkeys(files)) & (line != ""))
        .withColumn("fields", when(has_valid_quoting(line), split_fields(line)))
        .withColumns({"line_defect": line_defect, "first_column": col_offset})
        .select(
            "*",
            posexplode_outer(when(should_explode, col("fields"))).alias(
                "position", "field"
            ),
        )
        .withColumns(
            {
                "number": col("first_column") + col("position"),
                "text": field_text(col("field")),
            }
        )
    )
