"""Tests for column expressions."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, transform

from wardline.functions.categories import age_group, bucketize_sql, normalize_category
from wardline.functions.csv_lines import (
    BROKEN_QUOTING,
    SURPLUS_FIELDS,
    field_text,
    split_fields,
    quarantine_reason,
)
from wardline.functions.dates import length_of_stay, month_bucket
from wardline.functions.draws import SeededRandom, in_exact_sample
from wardline.functions.money import format_dollars
from wardline.functions.parsing import parse
from wardline.schema import BIGINT, DATE, INT, MONEY, STATUSES


def assert_maps(spark, data_type: str, expression, expected: dict) -> None:
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``expected`` to its value."""
    df = spark.createDataFrame([(value,) for value in expected], f"x {data_type}")
    assert dict(df.select("x", expression).collect()) == expected


@pytest.fixture(params=["true", "false"])
def either_cast_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_int_accepts_whole_numbers_and_never_truncates(spark, either_cast_mode):
    valid = {"42": 42, "42.0": 42, "-7.000": -7, "007": 7, "2147483647": 2**31 - 1}
    invalid = ["35.5", "42.", "+7", " 7", "7\n", "1e3", "٧", "2147483648", "-", None]
    assert_maps(spark, "string", parse(col("x"), INT), valid | dict.fromkeys(invalid))


def test_parse_bigint_preserves_precision(spark):
    expected = {
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    assert_maps(spark, "string", parse(col("x"), BIGINT), expected)


def test_parse_money_rounds_half_away_from_zero(spark, either_cast_mode):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        "0" * 60 + "12": "12.00",
    }
    invalid = ["99999999.995", "$1,200.00", ".5", "1e2", "9" * 60]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_maps(spark, "string", parse(col("x"), MONEY), expected)


def test_parse_date_requires_valid_full_iso_date(spark, either_cast_mode):
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024",
        "2024-01-01T00:00",
        "0000-01-01",
        "2024-13-01",
    ]
    assert_maps(
        spark,
        "string",
        parse(col("x"), DATE),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_quarantine_reason_flags_only_malformed_lines(spark):
    # The malformed lines are synthetic test data.
    valid = ["", "a", "a,b", '"a,b",""""', '"a\rb",', '"' + '""' * 50_000 + '"']
    malformed = ['a"b,c', '"a', '"a"b,c', '"a" ,b', "a\rb", 'a,b,c,"d']
    expected = (
        dict.fromkeys(valid)
        | dict.fromkeys(malformed, BROKEN_QUOTING)
        | {"a,b,": SURPLUS_FIELDS}
    )
    assert_maps(spark, "string", quarantine_reason(col("x"), 2), expected)


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    expected = {
        " a ,,\\": [" a ", None, "\\"],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
    }
    expected |= {'"\\",': ["\\", None], '""""': ['"']}
    assert_maps(
        spark, "string", transform(split_fields(col("x")), field_text), expected
    )


def test_age_group_bounds_are_inclusive(spark):
    groups = {
        "0-17": [-1, 0, 17],
        "18-35": [18, 35],
        "36-55": [36, 55],
        "56-75": [56, 75],
        "76+": [76, 999, None],
    }
    assert_maps(
        spark,
        "int",
        age_group("x"),
        {age: label for label, ages in groups.items() for age in ages},
    )


def test_bucketize_sql_rejects_label_containing_quote():
    with pytest.raises(ValueError, match="label"):
        bucketize_sql("age", [(1, "it's")], "rest")


def test_normalize_category_ignores_only_case_and_surrounding_spaces(spark):
    expected = {
        " no-SHOW ": "No-show",
        "Completed": "Completed",
        "no show": None,
        None: None,
    }
    assert_maps(spark, "string", normalize_category("x", STATUSES), expected)


def test_format_dollars_rounds_half_to_even(spark):
    labels = {
        "2099.99": "$2,100",
        "0.50": "$0",
        "1.50": "$2",
        "-34.60": "$-35",
        "1234566.50": "$1,234,566",
    }
    assert_maps(
        spark,
        "decimal(20,2)",
        format_dollars("x"),
        {Decimal(amount): text for amount, text in labels.items()},
    )


def test_length_of_stay_counts_calendar_days(spark):
    expected = {
        date(2024, 3, 1): 2,
        date(2024, 2, 28): 0,
        date(2024, 2, 27): -1,
        None: None,
    }
    assert_maps(spark, "date", length_of_stay(lit(date(2024, 2, 28)), "x"), expected)


def test_month_bucket_truncates_to_first_day_of_month(spark):
    assert_maps(
        spark,
        "date",
        month_bucket("x"),
        {date(2024, 2, 29): date(2024, 2, 1), None: None},
    )


def test_seeded_random_values_are_uniform_and_independent(spark):
    rng = SeededRandom(7, ["id"])
    pair_counts = Counter(
        spark.range(9000)
        .select(rng.integer("a", 1, 3), rng.choice("b", "xyz"))
        .collect()
    )
    assert len(pair_counts) == 9
    assert all(880 < count < 1120 for count in pair_counts.values())


@pytest.mark.parametrize(
    ("picks", "among"), [(0, 10), (1, 2), (10, 500), (7, 1024), (5, 5)]
)
def test_exact_sample_has_requested_size(spark, picks, among):
    assert (
        spark.range(1, among + 1)
        .filter(in_exact_sample("id", picks, among, 42, "test"))
        .count()
        == picks
    )
