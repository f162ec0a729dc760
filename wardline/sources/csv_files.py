"""Read and write CSV files with a header and RFC 4180 quoting. A path may be one file or a folder of part files.

Only empty fields are parsed as null: 'None', 'NA' and 'null' remain strings, and whitespace is not trimmed.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from wardline.functions.csv_lines import (
    closes_quoted_field,
    field_text,
    has_at_most_n_fields,
    opens_quoted_field,
    split_fields,
    quarantine_reason,
)
from wardline.operators.cleaning import conform
from wardline.operators.frames import create_empty_df, union_by_name
from wardline.schema import TEXT, columns
from wardline.sources.csv_records import stitch_records, without_carriage_return
from wardline.storage import materialize_with_aggregate, require_replaceable

# Other readers cannot split a file with multi-line values, so cap the rows per file to limit their task size.
ROWS_PER_FILE = 2_000_000
# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
ROW_NUMBER_MASK = (1 << 33) - 1
# If unset, charToEscapeQuoteEscaping is NUL, and Spark's reader drops that character from quoted values.
INFER_SCHEMA_OPTIONS = {
    "header": True,
    "inferSchema": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class Dialect:
    """Record delimiter options. In both modes files are splittable, and a malformed quote affects only one line.

    With ``multiline``, quoted values may contain line breaks, and records end with LF or CRLF.
    Otherwise each line is a record, and ``line_end`` sets the only accepted line terminator;
    by default LF, CRLF and CR are all accepted.
    """

    multiline: bool = False
    line_end: str | None = None


SINGLE_LINE = Dialect()
MULTILINE = Dialect(multiline=True)


@dataclass(frozen=True)
class ParsedCsv:
    """CSV records split into parsed ``rows`` (one string column per field), ``unreadable`` and ``empty`` lines.

    ``unreadable`` holds each malformed ``line`` and its ``defect``. ``record_count``, when known, excludes
    headers and empty lines, so a matching row count means that no record was malformed.
    """

    rows: DataFrame
    unreadable: DataFrame
    empty: DataFrame
    record_count: int | None = None


@dataclass(frozen=True)
class Rejects:
    """Rows that failed validation, with their count and CSV output path (None if there are no rows)."""

    rows: DataFrame
    count: int
    path: str | None


def parse_lines(lines_df: DataFrame, column_names: Sequence[str]) -> ParsedCsv:
    """Parse the ``line`` column into the given columns.

    Empty lines are skipped and missing trailing fields are null. Lines with malformed quoting or
    too many fields go to ``unreadable``.
    """
    line, width = col("line"), len(column_names)
    fields_df = lines_df.filter(
        (line != "") & has_at_most_n_fields(line, width)
    ).select(split_fields(line).alias("fields"))
    parsed_df = fields_df.select(
        [
            field_text(get("fields", i)).alias(name)
            for i, name in enumerate(column_names)
        ]
    )
    malformed_df = lines_df.select(
        quarantine_reason(line, width).alias("defect"), "line"
    ).filter(isnotnull("defect"))
    return ParsedCsv(
        parsed_df, malformed_df, lines_df.filter(line == "").select("line")
    )


def scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    column_names: Sequence[str],
    dialect: Dialect = MULTILINE,
) -> ParsedCsv:
    """Read the given columns as strings. Each file may order its columns differently or have extra ones."""
    by_header = defaultdict(list)
    text_df = (
        spark.read.text(paths, lineSep="\n" if dialect.multiline else dialect.line_end)
        if paths
        else None
    )
    for file in _describe_files(text_df, column_names[0], dialect) if paths else ():
        by_header[file.header].append(file)
    if not by_header:
        return replace(
            parse_lines(create_empty_df(spark, columns(line=TEXT)), column_names),
            record_count=0,
        )
    parts = [
        _parse_files(text_df, files, column_names, dialect, only=len(by_header) == 1)
        for files in by_header.values()
    ]
    return ParsedCsv(
        union_by_name(part.rows for part in parts),
        union_by_name(part.unreadable for part in parts),
        union_by_name(part.empty for part in parts),
        sum(part.record_count for part in parts),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dialect: Dialect = MULTILINE,
) -> DataFrame:
    """Read CSV into a typed DataFrame. Malformed lines are dropped, and values that cannot be cast become null.

    Without a schema, Spark's built-in reader infers the types, which only suits small, well-formed files.
    """
    if schema is None:
        return spark.read.csv(
            path,
            multiLine=dialect.multiline,
            lineSep=dialect.line_end,
            **INFER_SCHEMA_OPTIONS,
        )
    return conform(scan_csv(spark, path, schema.fieldNames(), dialect).rows, schema)


def write_csv(
    rows: DataFrame, path: str, mode: str = "errorifexists", *, compressed: bool = False
) -> None:
    """Write a folder of UTF-8 part files that round-trip through the ``MULTILINE`` dialect.

    Nulls and empty strings are both written as empty fields. The path must not exist unless
    ``mode`` allows it, and even "overwrite" only replaces a previous export.
    ``compressed`` writes gzip files, which are not splittable but have at most ``ROWS_PER_FILE`` rows each.
    """
    if mode.lower() == "overwrite":
        require_replaceable(rows.sparkSession, path)
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode=mode,
        compression="gzip" if compressed else None,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_lines(
    lines_df: DataFrame, path: str, column_names: Sequence[str], line_end: str
) -> None:
    """Write the ``line`` column verbatim to a new folder, with a header in each part file."""
    is_first_row = monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK) == 0
    text_df = lines_df.select(
        concat(
            when(is_first_row, ",".join(column_names) + line_end).otherwise(""), "line"
        )
    )
    text_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=line_end)


def write_rejects(rows: DataFrame, folder: str, name: str) -> Rejects:
    """Write rejected rows, if any, to ``folder/name``.

    The folder must be unique to the run, so that stale output is never mistaken for the current run's.
    """
    rejects_df, count = materialize_with_aggregate(rows, F.count("*"))
    if not count:
        return Rejects(rejects_df, count, path=None)
    write_csv(rejects_df, f"{folder}/{name}")
    return Rejects(rejects_df, count, f"{folder}/{name}")


def _line_column(dialect: Dialect) -> Column:
    return without_carriage_return(col("value")) if dialect.multiline else col("value")


def _describe_files(
    text_df: DataFrame, column_name: str, dialect: Dialect
) -> list[Row]:
    """Collect one row of statistics per non-empty file, without splitting lines into fields.

    ``header`` is the first line, or null if it does not contain ``column_name``. ``header_lines`` counts
    the lines equal to it, and ``lines`` counts all non-empty lines. ``open`` and ``close`` flag whether
    any line may open or close a multi-line quoted field.
    """
    line = _line_column(dialect)
    position = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    annotated_df = text_df.filter(line != "").select(
        "_metadata.file_path",
        when(line.contains(column_name), line).alias("header"),
        position.alias("place"),
        (lit(dialect.multiline) & opens_quoted_field(col("value"))).alias("open"),
        (lit(dialect.multiline) & closes_quoted_field(col("value"))).alias("close"),
    )
    quote_aggs = [F.max(name).alias(name) for name in ("open", "close")]
    grouped = annotated_df.groupBy("file_path", "header")
    stats_df = grouped.agg(
        F.count("*").alias("n"), F.min("place").alias("place"), *quote_aggs
    )
    header_aggs = [
        min_by("header", "place").alias("header"),
        min_by("n", "place").alias("header_lines"),
    ]
    return (
        stats_df.groupBy("file_path")
        .agg(*header_aggs, F.sum("n").alias("lines"), *quote_aggs)
        .collect()
    )


def _parse_files(
    text_df: DataFrame,
    files: list[Row],
    column_names: Sequence[str],
    dialect: Dialect,
    only: bool,
) -> ParsedCsv:
    """Parse files that share a header. Set ``only`` to skip the path filter when ``text_df`` has no other files."""
    header = files[0].header
    header_columns = next(csv.reader((header or "").splitlines()), [])
    if missing := [name for name in column_names if name not in header_columns]:
        raise ValueError(
            f"The header of {files[0].file_path} lacks {', '.join(missing if header else column_names[:1])}"
        )
    if "\r" in header:
        raise ValueError(
            f"The lines of {files[0].file_path} end in CR alone; read it with one record on each line"
        )
    if not only:
        text_df = text_df.filter(
            col("_metadata.file_path").isin([file.file_path for file in files])
        )
    if dialect.multiline and any(file.open and file.close for file in files):
        records_df, continuation_count = stitch_records(text_df, len(header_columns))
    else:
        records_df = text_df.select(_line_column(dialect).alias("line"))
        continuation_count = 0

    # Only the first line of each file is a header. Later lines identical to it are data.
    data_df = records_df.filter(col("line") != header)
    if sum(file.header_lines for file in files) > len(files):
        repeat_count = records_df.filter(col("line") == header).count() - len(files)
        data_df = data_df.unionByName(
            text_df.sparkSession.range(repeat_count).select(lit(header).alias("line"))
        )
    parsed = parse_lines(data_df, [f"_{i}" for i in range(len(header_columns))])
    selected_df = parsed.rows.select(
        [col(f"_{header_columns.index(name)}").alias(name) for name in column_names]
    )
    return replace(
        parsed,
        rows=selected_df,
        record_count=sum(file.lines - 1 for file in files) - continuation_count,
    )
