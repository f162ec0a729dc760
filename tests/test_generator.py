"""Tests that synthetic tables are deterministic and contain the requested number of injected defects."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.comparison import assert_same_rows, sort_rows, values
from tests.snapshots import write_snapshot
from wardline.operators.frames import create_empty_df
from wardline.plans import checks
from wardline.plans.synthetic import Generator
from wardline.queries import rehearsal
from wardline.schema import APPOINTMENTS, FOREIGN_KEYS, INSURANCE_TYPES, PATIENTS, Table
from wardline.sources.parquet import Snapshot

AS_OF = date(2025, 12, 31)


def test_unit_scale_has_expected_row_counts_schemas_and_defects(spark):
    tables = Generator(spark, 1, AS_OF).delivery()
    assert [df.count() for df in tables.values()] == [503, 50, 800, 300, 350]
    assert [df.dtypes for df in tables.values()] == [
        create_empty_df(spark, table.schema).dtypes for table in tables
    ]
    ages = values(tables[PATIENTS].distinct(), "age")
    assert (len(ages), ages.count(None)) == (500, 10)
    assert values(
        checks.summarize_foreign_key_checks(tables, FOREIGN_KEYS), "orphan_count"
    ) == [0, 0, 0, 0, 5]


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline, reseeded = (
        Generator(spark, 1, AS_OF, seed).delivery() for seed in (42, 43)
    )
    monkeypatch.setattr("wardline.plans.synthetic.ROWS_PER_TASK", 25)
    for table, df in Generator(spark, 1, AS_OF).delivery().items():
        assert sort_rows(df) == sort_rows(baseline[table]) != sort_rows(reseeded[table])


def test_generated_values_match_expected_ranges_and_distributions(spark):
    generator = Generator(spark, 40, AS_OF)
    patients_df = generator.patients()
    stays = generator.admissions().collect()
    bills = generator.billing().collect()
    assert set(values(patients_df, "age")) == set(range(96))
    assert Counter(values(patients_df, "insurance_type")) == pytest.approx(
        dict.fromkeys(INSURANCE_TYPES, 5000), rel=0.05
    )
    assert {(stay.discharge_date - stay.admission_date).days for stay in stays} == set(
        range(1, 21)
    )
    assert {(AS_OF - stay.admission_date).days for stay in stays} == set(range(730))
    assert all(500 <= bill.service_charges <= 20_000 for bill in bills)
    assert all(
        0 <= 5 * bill.insurance_amount <= 4 * bill.service_charges for bill in bills
    )
    assert sum(bill.admission_id is None for bill in bills) / len(
        bills
    ) == pytest.approx(5 / 305, rel=0.2)


def diff_table(spark, folder: str, table: Table, query) -> tuple[list, list, int]:
    """Return the rows that ``query`` removed, the rows it added, and the table's original row count."""
    before = Counter(Snapshot(spark, folder)[table].collect())
    after = Counter(query(spark, folder).collect())
    return (
        list((before - after).elements()),
        list((after - before).elements()),
        before.total(),
    )


def test_inject_nulls_changes_only_age(spark, data_folder):
    removed, added, row_count = diff_table(
        spark, f"{data_folder}/sf0.01", PATIENTS, rehearsal.inject_nulls
    )
    assert_same_rows(
        added, [(row.asDict() | {"age": None}).values() for row in removed]
    )
    assert len(added) / row_count == pytest.approx(0.02, rel=0.3)


def test_inject_duplicates_adds_exact_copies(spark, data_folder):
    folder = f"{data_folder}/sf0.01"
    removed, added, row_count = diff_table(
        spark, folder, PATIENTS, rehearsal.inject_duplicates
    )
    assert not removed
    assert set(added) <= set(Snapshot(spark, folder)[PATIENTS].collect())
    assert len(added) / row_count == pytest.approx(0.006, rel=0.5)


def test_injected_orphans_match_no_patient_even_if_max_bigint_id_exists(
    spark, tmp_path
):
    patient_ids = [None, 1, 2, 2**63 - 1]
    tables = {
        PATIENTS: [(patient_id, *[None] * 6) for patient_id in patient_ids],
        APPOINTMENTS: [
            (appointment_id, 1, 1, None, None, None) for appointment_id in range(8000)
        ],
    }
    removed, added, _ = diff_table(
        spark, write_snapshot(tmp_path, tables), APPOINTMENTS, rehearsal.inject_orphans
    )
    assert sorted(row.appointment_id for row in added) == sorted(
        row.appointment_id for row in removed
    )
    assert not {row.patient_id for row in added} & set(patient_ids)
    assert len(added) == pytest.approx(50, rel=0.4)
