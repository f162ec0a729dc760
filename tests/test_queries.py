"""Every query with an exact result must match the rows and types of its reference SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.comparison import assert_matches_sql
from wardline.queries.catalog import get_all_queries

QUERIES = get_all_queries()

# Approximations, samples and models. Their results are checked in dedicated test modules.
INEXACT = {
    *(
        "approx_frequent_keys",
        "approx_bill_quantiles",
        "approx_distinct_patients",
        "charges_scatter_sample",
    ),
    *("inject_nulls", "inject_duplicates", "inject_orphans"),
    *("no_show_model", "stay_length_model", "admissions_forecast"),
    *("estimate_missing_ages", "patient_segments", "unusual_bills"),
}


def check(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    reference_sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper()
    )
    assert_matches_sql(query(spark, folder), reference_sql, folder)


@pytest.mark.parametrize("name", sorted(INEXACT))
def test_inexact_queries_return_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
