"""End-to-end CLI tests, from synthetic data generation to dashboard export."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, values
from tests.snapshots import write_small_files
from wardline.cli import main
from wardline.jobs.refresh import STAGES
from wardline.queries.catalog import get_all_queries
from wardline.schema import DOCTORS
from wardline.sources.csv_files import read_csv
from wardline.sources.parquet import read_parquet
from wardline.streaming.ingestion import RawIngestStream


def test_warehouse_built_from_generated_files_passes_checks(spark, tmp_path, capsys):
    landing, root, charts, result = (
        str(tmp_path / name) for name in ("landing", "warehouse", "charts", "result")
    )
    warehouse_args = [root, "--prefix", "generated_"]
    assert main(["generate", landing, "--units", "2"]) == 0
    assert main(["generate", landing, "--as-of", "2025-12-31", "--replace"]) == 0
    assert main(["refresh", landing, *warehouse_args, "--retries", "0"]) == 0
    assert "|appointments|800|0|5|795|1|SUCCESS|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert main(["check", *warehouse_args]) == 0

    assert main(["dashboard", *warehouse_args, "--output", charts]) == 0
    cards = read_csv(spark, f"{charts}/cards").first()
    assert (cards.total_patients, cards.total_appointments, cards.last_run_status) == (
        500,
        795,
        "SUCCESS",
    )
    assert len(list((tmp_path / "charts").iterdir())) == 10

    assert main(["query", "staging_patients", f"{root}/raw", "--output", result]) == 0
    assert read_parquet(spark, result).count() == 500


def test_stages_run_individually_and_failed_check_exits_nonzero(
    spark, tmp_path, capsys
):
    landing = write_small_files(tmp_path / "landing")
    warehouse_args = [str(tmp_path / "warehouse"), "--prefix", "staged_"]
    for stage in STAGES:
        assert (
            main(
                [
                    "refresh",
                    landing,
                    *warehouse_args,
                    "--only-stage",
                    stage,
                    "--retries",
                    "0",
                ]
            )
            == 0
        )
    assert values(spark.table("staged_raw.run_audit"), "status") == ["SUCCESS"]
    assert main(["check", *warehouse_args]) == 1
    assert "bills_balance: FAILED, violations: 1" in capsys.readouterr().out


def test_watch_ingests_new_files_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "raw")
    inbox.mkdir()
    for n_batches, batch_name in enumerate(["monday", "tuesday"], 1):
        write_small_files(inbox / batch_name)
        assert main(["watch", str(inbox), output]) == 0
        doctors_df = RawIngestStream(spark, output).tables[DOCTORS].read()
        assert values(doctors_df, "name") == ["Doc1"] * n_batches + ["Doc2"] * n_batches


def test_watch_maps_columns_by_file_header(spark, tmp_path):
    batch_dir = tmp_path / "inbox" / "night [1]"
    output = str(tmp_path / "raw")
    batch_dir.mkdir(parents=True)
    (batch_dir / DOCTORS.file_name).write_text(
        ",".join(reversed(DOCTORS.columns)) + '\n5,Spec,Oncology,"Doc\n1",7\n'
    )
    assert main(["watch", str(batch_dir.parent), output]) == 0
    assert_same_rows(
        RawIngestStream(spark, output).tables[DOCTORS].read(),
        [("7", "Doc\n1", "Oncology", "Spec", "5")],
    )


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


@pytest.mark.parametrize(
    "arguments",
    [[], ["query", "unknown", "folder"], ["check", "folder", "--conf", "novalue"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "error:" in capsys.readouterr().err


def test_publish_requires_database_config(monkeypatch):
    for name in ("PG_HOST", "WARDLINE_JDBC_URL"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit, match="PG_HOST"):
        main(["publish", "warehouse"])
