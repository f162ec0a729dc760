"""Strict parsing of strings into typed values.

Spark's casts are too lenient for hand-edited files: they trim whitespace, accept exponents and partial
dates, and truncate fractions. Here, values that do not match the expected format become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

INTEGER = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Integer columns that contain nulls are exported as floats, so 42 arrives as "42.0".
INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range.

    Decimals are rounded half away from zero to the type's scale.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, DecimalType):
        return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(text.rlike(ISO_DATE_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """True if the text is non-null but cannot be parsed as ``data_type``."""
    return text.isNotNull() & parse(text, data_type).isNull()
