"""Expressions for validating and parsing a single CSV line or record (RFC 4180).

Spark's CSV reader tolerates malformed quoting and returns a best-effort row. These
expressions detect malformed lines so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",\r\n]*+)'

BROKEN_QUOTING = "broken_quoting"
SURPLUS_FIELDS = "surplus_fields"


def has_valid_quoting(line: Column) -> Column:
    """True if every field is either properly quoted or free of quotes and line breaks."""
    return line.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")


def has_at_most_n_fields(line: Column, width: int) -> Column:
    """True if the line has valid quoting and at most ``width`` fields."""
    return line.rlike(rf"\A{FIELD}(?:,{FIELD}){{0,{width - 1}}}+\z")


def has_unbalanced_quotes(line: Column) -> Column:
    """True if the line contains an odd number of double quotes."""
    return line.contains('"') & (
        (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
    )


def opens_quoted_field(line: Column) -> Column:
    """True if the line ends in an unterminated quoted field and is otherwise well-formed."""
    return line.contains('"') & line.rlike(rf'\A(?:{FIELD},)*+"{QUOTED_TEXT}\z')


def closes_quoted_field(line: Column) -> Column:
    """True if the line could continue and close a quoted field opened on an earlier line."""
    return line.contains('"') & line.rlike(rf'\A{QUOTED_TEXT}"(?:,|\r?\z)')


def quarantine_reason(line: Column, width: int) -> Column:
    """Return the reason for quarantining a line, or null if the line is parseable or empty."""
    return when(
        ~has_at_most_n_fields(line, width),
        when(has_valid_quoting(line), SURPLUS_FIELDS).otherwise(BROKEN_QUOTING),
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving quotes. Most lines have no quotes and use a plain split."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
