"""Streaming tests: output is up to date after each micro-batch, and crashes cause no data loss or duplicates."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, values
from wardline.operators.frames import create_literal_df, union_by_name
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    BIGINT,
    BILLING,
    DOCTORS,
    PATIENTS,
    Table,
    columns,
)
from wardline.sources.batches import BatchTable
from wardline.sources.parquet import Snapshot
from wardline.streaming.admissions_fact import AdmissionsFactStream
from wardline.streaming.aggregates import DailyAdmissionsStream
from wardline.streaming.ingestion import AppointmentValidationStream
from wardline.streaming.job import StreamJob, backfill
from wardline.streaming.upserts import PatientStream


@pytest.fixture
def crashing(monkeypatch):
    """Fail a job's second micro-batch once, after it writes its output but before Spark commits it."""
    original_start = StreamJob.start
    crashed_batches = []

    def start_and_recover(job, stream, **options):
        def apply_and_crash_once(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            if batch_id == 2 and not crashed_batches:
                crashed_batches.append(batch_id)
                raise OSError("power cut")

        job.apply = apply_and_crash_once
        try:
            original_start(job, stream, **options).awaitTermination()
        except StreamingQueryException as error:
            assert "power cut" in str(error)
        return original_start(job, stream, **options)

    monkeypatch.setattr(StreamJob, "start", start_and_recover)
    yield
    assert crashed_batches


class StreamSourceFolder:
    """A Parquet directory used as the streaming source for one table."""

    def __init__(self, snapshot: Snapshot, table: Table, root) -> None:
        self.rows = snapshot[table]
        self.folder = root / f"{table.name} inbox"
        self.folder.mkdir()
        self.stream = snapshot.spark.readStream.schema(table.schema).parquet(
            str(self.folder)
        )

    def deliver(self, condition: str) -> None:
        self.rows.filter(condition).write.parquet(str(self.folder), mode="append")


def test_bill_is_buffered_until_admission_arrives_and_replaces_unbilled_row(
    small, tmp_path, either_strategy
):
    admissions_source = StreamSourceFolder(small, ADMISSIONS, tmp_path)
    billing_source = StreamSourceFolder(small, BILLING, tmp_path)
    steps = [
        (billing_source, "bill_id = 1", []),
        (admissions_source, "true", [(1, 1), (2, None), (3, None)]),
        (billing_source, "bill_id > 1", [(1, 1), (1, 2), (2, None), (3, 5)]),
    ]
    for source, condition, expected in steps:
        source.deliver(condition)
        job = AdmissionsFactStream(small[PATIENTS], str(tmp_path / "job"))
        job.start(admissions_source.stream, billing_source.stream).awaitTermination()
        assert_same_rows(job.read().select("admission_id", "bill_id"), expected)


def test_files_read_per_batch_stay_bounded_as_batches_accumulate(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardline.sources.batches.COMPACTED_FILE_BYTES", 4000)
    original_read_near = BatchTable.read_near
    file_counts = []

    def read_and_count_files(table, df, **options):
        pruned_df = original_read_near(table, df, **options)
        file_counts.append(len(pruned_df.inputFiles()))
        return pruned_df

    monkeypatch.setattr(BatchTable, "read_near", read_and_count_files)
    job = AdmissionsFactStream(small[PATIENTS], str(tmp_path))
    for batch_id in range(1, 37):
        # Every batch also contains a bill for the first admission.
        admissions_df = create_literal_df(
            spark, [(1000 * batch_id, 1, None, None, None)], ADMISSIONS.schema
        )
        bill_rows = [
            (batch_id, 1, admission_id, None, None, None)
            for admission_id in (1000, 1000 * batch_id + 1000)
        ]
        input_dfs = [
            admissions_df.withColumn("is_bill", lit(False)),
            create_literal_df(spark, bill_rows, BILLING.schema),
        ]
        job.apply(
            union_by_name(input_dfs, pad=True).fillna({"is_bill": True}).coalesce(1),
            batch_id,
        )
    assert values(job.read(), "admission_id") == [1000] * 36 + [
        1000 * batch_id for batch_id in range(2, 37)
    ]
    assert job.read().filter("bill_id IS NULL").isEmpty()
    assert max(file_counts) <= 3


def test_redelivered_edit_reads_only_the_file_containing_its_key(spark, tmp_path):
    schema = columns(edit_id=BIGINT)
    edits_table = BatchTable(spark, str(tmp_path), schema, "edit_id")
    for batch_id in range(1, 6):
        edits_table.write(
            batch_id,
            create_literal_df(
                spark, [(1000 * batch_id,), (1000 * batch_id + 500,)], schema
            ),
        )
    pruned_df = edits_table.read_near(
        create_literal_df(spark, [(1000,), (9000,), (None,), (-(2**63),)], schema)
    )
    assert values(pruned_df, "edit_id") == [1000, 1500]


def test_running_job_aggregates_late_row_by_event_date(small, tmp_path):
    source = StreamSourceFolder(small, ADMISSIONS, tmp_path)
    job = DailyAdmissionsStream(small[PATIENTS], str(tmp_path / "job"))
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for condition, expected_cardiology in [
            ("admission_id <> 2", (1, 2.0)),
            ("admission_id = 2", (2, 3.5)),
        ]:
            source.deliver(condition)
            query.processAllAvailable()
            assert_same_rows(
                job.read().drop("admission_date"),
                [("Cardiology", *expected_cardiology), ("Oncology", 1, None)],
            )
    finally:
        query.stop()


def test_rejected_appointment_of_known_patient_is_also_staged(small, tmp_path):
    job = AppointmentValidationStream(small[PATIENTS], small[DOCTORS], str(tmp_path))
    backfill(job, small[APPOINTMENTS])
    assert values(job.staging.read(), "appointment_id") == [1, 2, 5, 6]
    assert values(job.rejects.read(), "appointment_id") == [3, 4, 5]


def test_upsert_replaces_default_age_with_later_non_null_age(spark, tmp_path):
    job = PatientStream(spark, str(tmp_path))
    for batch_id, (age, expected_age) in enumerate([(None, 0), (40, 40), (50, 40)], 1):
        job.apply(
            create_literal_df(
                spark, [(1, "P1", age, "Male", "A", None, "None")], PATIENTS.schema
            ),
            batch_id,
        )
        assert_same_rows(
            job.read().select("age", "rows_seen"), [(expected_age, batch_id)]
        )
