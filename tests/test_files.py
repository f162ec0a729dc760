"""Tests for CSV and Parquet I/O and incremental batch tables. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows, values
from tests.snapshots import EDGE_CASE_TEXTS
from wardline.functions.csv_lines import BROKEN_QUOTING, SURPLUS_FIELDS
from wardline.operators.frames import create_literal_df, sum_by
from wardline.schema import BIGINT, INT, PATIENTS, TEXT, columns
from wardline.sources.batches import BatchTable, MergeTable
from wardline.sources.csv_files import (
    SINGLE_LINE,
    MULTILINE,
    read_csv,
    scan_csv,
    write_csv,
)
from wardline.sources.parquet import Snapshot, read_parquet, write_parquet
from wardline.storage import (
    CHECKPOINT_SETTING,
    qualify_path,
    get_checkpoint_folder,
    materialize,
)

NOTES_SCHEMA = columns(id=INT, text=TEXT, more=TEXT)


def write_csv_file(tmp_path: Path, content: str) -> str:
    (tmp_path / "file.csv").write_bytes(content.encode())
    return str(tmp_path / "file.csv")


def test_csv_export_round_trips_arbitrary_text_with_spark_and_python_readers(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices('a,"\\\r\n #\t\0﻿é', k=rng.randint(1, 5)))
            for _ in range(3000)
        ),
    ]
    rows = [(text, row_id, rng.choice(texts)) for row_id, text in enumerate(texts)] + [
        (None, None, None)
    ]
    schema = columns(text=TEXT, id=INT, more=TEXT)
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path), mode="overwrite")
    assert_same_rows(read_csv(spark, str(tmp_path), schema, MULTILINE), rows)

    records = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            records += list(csv.reader(lines))[1:]
    assert sorted(records) == sorted(
        ["" if value is None else str(value) for value in row] for row in rows
    )


def test_csv_overwrite_replaces_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv(
        spark.createDataFrame(
            [(row_id, "old", None) for row_id in range(9)], NOTES_SCHEMA
        ),
        path,
    )
    write_csv(
        spark.createDataFrame([(1, "new", "")], NOTES_SCHEMA), path, mode="overwrite"
    )
    assert_same_rows(read_csv(spark, path, NOTES_SCHEMA), [(1, "new", None)])


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_parquet, read_parquet)]
)
def test_default_write_mode_raises_if_path_exists(spark, tmp_path, write, read):
    path = str(tmp_path / "export")
    write(spark.createDataFrame([(1, "old", "m")], NOTES_SCHEMA), path)
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark.createDataFrame([(2, "new", "m")], NOTES_SCHEMA), path)
    assert_same_rows(read(spark, path, NOTES_SCHEMA), [(1, "old", "m")])


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_overwrite_rejects_files_not_written_by_spark(spark, tmp_path, write):
    source_path = write_csv_file(tmp_path, "id\n1\n")
    for path in (source_path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            write(spark.range(1), path, mode="overwrite")
    assert Path(source_path).read_text() == "id\n1\n"


def test_malformed_lines_are_quarantined_without_affecting_valid_rows(spark, tmp_path):
    parsed = scan_csv(
        spark,
        write_csv_file(tmp_path, 'id,text,more\n1,"open\n2,NA,""\n\n3\n4,a,b,c\n'),
        NOTES_SCHEMA.fieldNames(),
    )
    assert_same_rows(parsed.rows, [("2", "NA", None), ("3", None, None)])
    assert_same_rows(
        parsed.unreadable, [(BROKEN_QUOTING, '1,"open'), (SURPLUS_FIELDS, "4,a,b,c")]
    )


def test_multiline_scan_quarantines_rows_with_extra_fields_despite_column_pruning(
    spark, tmp_path
):
    path = write_csv_file(tmp_path, 'id,text,more\n1,"a\nb",c\n2,short\n3,a,b,c\n')
    parsed = scan_csv(spark, path, NOTES_SCHEMA.fieldNames(), MULTILINE)
    assert_same_rows(parsed.rows, [("1", "a\nb", "c"), ("2", "short", None)])
    assert (parsed.rows.count(), values(parsed.rows, "id")) == (2, ["1", "2"])
    assert (parsed.unreadable.count(), values(parsed.unreadable, "line")) == (
        1,
        ["3,a,b,c"],
    )


@pytest.mark.parametrize("dialect", [SINGLE_LINE, MULTILINE])
def test_columns_are_resolved_by_header_with_bom_and_crlf(spark, tmp_path, dialect):
    path = write_csv_file(tmp_path, '﻿more,unknown,"id",text\r\nm,u,42.0,t\r\n')
    assert_same_rows(read_csv(spark, path, NOTES_SCHEMA, dialect), [(42, "t", "m")])


def test_header_missing_schema_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks more"):
        read_csv(spark, write_csv_file(tmp_path, "id,text\n1,a\n"), NOTES_SCHEMA)


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    df = read_csv(
        spark,
        write_csv_file(
            tmp_path, "id,text,more\n" + "".join(f"{n},a,b\n" for n in range(999))
        ),
        NOTES_SCHEMA,
    )
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert values(df, "id") == list(range(999))


def format_csv(*fields: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_embedded_newlines_and_malformed_quotes_is_read_in_parallel(
    spark, tmp_path, configure, either_strategy, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    multi_split_text = "\n".join(
        f'pasted, "line", {line_number}' for line_number in range(150)
    )
    texts = [
        "plain",
        "two\nlines",
        "both\r\nends",
        "\n",
        "a\n\n7,x,y\nb",
        "plain",
        "id,text,more",
    ]
    rows = [
        (str(n), multi_split_text if n == 300 else texts[n % 7], texts[n % 5])
        for n in range(500)
    ]
    malformed = {
        1: '900,"open,z',
        8: '901,stray"quote,z',
        14: '902,"open,z',
        15: '903,x,closed"',
        499: '904,"open',
    }
    lines = [
        format_csv(*row).removesuffix("\r\n")
        for row in [NOTES_SCHEMA.fieldNames(), *rows]
    ]
    for index in sorted(malformed, reverse=True):
        lines.insert(index + 1, malformed[index])
    parsed = scan_csv(
        spark, write_csv_file(tmp_path, line_end.join(lines)), NOTES_SCHEMA.fieldNames()
    )
    assert_same_rows(parsed.rows, rows)
    assert_same_rows(
        parsed.unreadable, [(BROKEN_QUOTING, line) for line in malformed.values()]
    )
    assert parsed.rows.select(spark_partition_id()).distinct().count() > 1


def test_closing_quote_does_not_start_new_record(spark, tmp_path):
    parsed = scan_csv(
        spark, write_csv_file(tmp_path, "text\n" + '"\n"\n' * 5), ["text"]
    )
    assert values(parsed.rows, "text") == ["\n"] * 5


def test_sample_patients_round_trip_through_single_csv_file(
    spark, data_folder, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300k")
    patients = (
        Snapshot(spark, f"{data_folder}/sf0.1")[PATIENTS].replace("", None).collect()
    )
    path = write_csv_file(
        tmp_path, "".join(format_csv(*row) for row in [PATIENTS.columns, *patients])
    )
    assert_same_rows(read_csv(spark, path, PATIENTS.schema), patients)


@pytest.mark.parametrize("dialect", [SINGLE_LINE, MULTILINE])
def test_each_part_file_uses_only_its_first_line_as_header(spark, tmp_path, dialect):
    (tmp_path / "part one.csv").write_text("id,text,more\n1,a,b\nid,text,more\n")
    (tmp_path / "part two.csv").write_text("more,id,text\nd,2,c\n")
    (tmp_path / "part three.csv").write_text("")
    df = scan_csv(spark, str(tmp_path), NOTES_SCHEMA.fieldNames(), dialect).rows
    assert_same_rows(df, [("1", "a", "b"), ("2", "c", "d"), ("id", "text", "more")])
    (tmp_path / "part four.csv").write_text("3,e,f\nid,text,more\n")
    with pytest.raises(ValueError, match="four.csv lacks id"):
        scan_csv(spark, str(tmp_path), NOTES_SCHEMA.fieldNames(), dialect)


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, "id,age,day\n1,42.0,2024-01-31\n"))
    assert df.dtypes == [("id", "int"), ("age", "double"), ("day", "date")]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for text in ("old", "new"):
        assert (
            write_parquet(
                spark.createDataFrame([(1, text, "m")], NOTES_SCHEMA),
                str(tmp_path),
                ["text"],
                "overwrite",
            )
            == 1
        )
    assert values(read_parquet(spark, str(tmp_path)), "text") == ["new"]


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_folder = qualify_path(spark, get_checkpoint_folder(spark))
    assert all(
        qualify_path(spark, path).startswith(checkpoint_folder)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


COUNTS_SCHEMA = columns(k=BIGINT, n=BIGINT)


def make_totals_table(spark, folder: Path) -> MergeTable:
    return MergeTable(
        spark, str(folder), COUNTS_SCHEMA, "k", lambda df: sum_by(["k"], df)
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "snapshots"), [("10m", 3), ("20k", 1), ("-1", 1)]
)
def test_small_merges_rewrite_table_only_below_broadcast_threshold(
    spark, tmp_path, configure, broadcast_limit, snapshots
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = make_totals_table(spark, tmp_path)
    table.initialize(spark.range(20_000).selectExpr("id AS k", "1L AS n"))
    for batch_id in (1, 2, 2):
        table.merge(
            batch_id, create_literal_df(spark, [(5, 10), (None, 3)], COUNTS_SCHEMA)
        )
    assert_same_rows(
        make_totals_table(spark, tmp_path).read().filter("n > 1"), [(5, 21), (None, 6)]
    )
    assert_same_rows(table.read(before=2).filter("n > 1"), [(5, 11), (None, 3)])
    assert table.read().count() == 20_001
    assert (
        len(
            {
                folder.name.partition("-")[0]
                for folder in (tmp_path / "snapshots").iterdir()
            }
        )
        == snapshots
    )


def test_failed_merge_preserves_last_committed_state(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    table.merge(1, create_literal_df(spark, [(1, 1)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            2,
            spark.range(9).selectExpr(
                "id AS k", "if(id = 8, raise_error('disk full'), 1L) AS n"
            ),
        )
    (tmp_path / "snapshots" / "00000002" / "_temporary").mkdir(
        parents=True, exist_ok=True
    )
    (tmp_path / "_state-1.json").write_text('[2, [["snapsh')
    assert table.next_batch() == 2
    assert_same_rows(table.read(), [(1, 1)])
    with pytest.raises(ValueError, match="already holds"):
        table.initialize(table.read())


def test_compaction_deletes_only_batches_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardline.sources.batches.FAN_IN", 3)
    monkeypatch.setattr("wardline.sources.batches.GRACE_BATCHES", 2)
    BatchTable(spark, str(tmp_path), COUNTS_SCHEMA).write(
        1, create_literal_df(spark, [(1, 1)], COUNTS_SCHEMA)
    )
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for batch_id in (2, 3, 4, 4, *range(5, 13)):
        table.write(batch_id, create_literal_df(spark, [(batch_id, 1)], COUNTS_SCHEMA))
    assert values(table.read(), "k") == list(range(1, 13))
    assert values(table.read(before=12), "k") == list(range(1, 12))
    assert len(table.read().inputFiles()) == 4
    assert {int(folder.name[:8]) for folder in (tmp_path / "batches").iterdir()} == {
        1,
        4,
        10,
        11,
        12,
    }
