"""Append-only streaming jobs: raw ingestion and validation of incoming records."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull
from pyspark.sql.types import BooleanType

from wardline.operators.frames import (
    cached,
    add_label_columns,
    create_literal_df,
    union_by_name,
)
from wardline.operators.joins import flag_matched_rows
from wardline.operators.quality import has_missing_required
from wardline.plans.delivery import parse_file
from wardline.schema import (
    APPOINTMENTS,
    BIGINT,
    DOCTORS,
    INGESTION_METADATA,
    PATIENTS,
    QUARANTINE_SCHEMA,
    SOURCE_TABLES,
    TEXT,
    Table,
    columns,
)
from wardline.session import run_concurrently
from wardline.sources.batches import BatchTable
from wardline.sources.csv_files import ParsedCsv, scan_csv
from wardline.sources.logs import FileLoad, utc_now
from wardline.streaming.job import StreamJob

# Spark's binaryFile source requires this schema. The content column is never selected, so it is not read.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_file_path_stream(
    spark: SparkSession, input_folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new source file in a folder or its subfolders."""
    name_glob = "{" + ",".join(table.file_name for table in SOURCE_TABLES) + "}"
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "pathGlobFilter": name_glob,
    }
    return spark.readStream.load(
        input_folder, "binaryFile", BINARY_FILE_SCHEMA, **options
    ).select("path")


class RawIngestStream(StreamJob):
    """Parse a stream of ``file_name`` and ``line`` and append it to the five raw tables as strings.

    Malformed lines go to ``quarantine``. Each batch adds one ``log`` row per file, which includes
    the number of empty lines skipped. Lines from unrecognized files are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.tables = {
            table: BatchTable(
                spark,
                f"{folder}/{table.name}",
                columns(**dict.fromkeys(table.columns, TEXT)),
            )
            for table in SOURCE_TABLES
        }
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.log = BatchTable(
            spark,
            f"{folder}/log",
            columns(INGESTION_METADATA.schema, empty_lines=BIGINT),
        )

    def apply(self, df: DataFrame, batch_number: int) -> None:
        with cached(df) as lines_df:
            self._append(
                {table: parse_file(lines_df, table) for table in SOURCE_TABLES},
                batch_number,
            )

    def _append(self, files: Mapping[Table, ParsedCsv], batch_number: int) -> None:
        spark = self.log.spark
        dfs_by_target = {
            self.tables[table]: parsed.rows for table, parsed in files.items()
        }
        malformed_dfs = (
            add_label_columns(parsed.unreadable, file_name=table.file_name)
            for table, parsed in files.items()
        )
        dfs_by_target[self.quarantine] = union_by_name(malformed_dfs)
        row_counts = run_concurrently(
            spark,
            lambda target: target.write(batch_number, dfs_by_target[target]),
            dfs_by_target,
        )
        empty_lines_df = union_by_name(
            add_label_columns(parsed.empty, table=table.name)
            for table, parsed in files.items()
        )
        empty_counts = Counter(dict(empty_lines_df.groupBy("table").count().collect()))
        first_id = (batch_number - 1) * len(SOURCE_TABLES) + 1
        log_entries = [
            (
                log_id,
                *FileLoad(table.file_name, utc_now(), row_counts[self.tables[table]]),
                empty_counts[table.name],
            )
            for log_id, table in enumerate(SOURCE_TABLES, first_id)
        ]
        self.log.write(
            batch_number, create_literal_df(spark, log_entries, self.log.schema)
        )


class FileIngestStream(RawIngestStream):
    """Ingest files from ``read_file_path_stream`` into the raw tables, parsing them as the nightly refresh does."""

    def apply(self, df: DataFrame, batch_number: int) -> None:
        spark = df.sparkSession
        # Escape glob characters, because Spark readers treat paths as patterns.
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for (path,) in df.collect()]

        def scan_table(table: Table) -> ParsedCsv:
            return scan_csv(
                spark,
                [path for path in paths if path.endswith(f"/{table.file_name}")],
                table.columns,
            )

        self._append(run_concurrently(spark, scan_table, SOURCE_TABLES), batch_number)


class AppointmentValidationStream(StreamJob):
    """Stage incoming appointments of known patients, and write every row that fails validation to ``rejects``.

    As in the nightly refresh, a rejected row may still be written to ``staging``.
    """

    FLAGS = ("missing_required", "unknown_patient", "unknown_doctor", "staged")

    def __init__(self, patients: DataFrame, doctors: DataFrame, folder: str) -> None:
        super().__init__(folder)
        self._patients, self._doctors = patients, doctors
        rejects_schema = columns(
            APPOINTMENTS.schema, **dict.fromkeys(self.FLAGS, BooleanType())
        )
        self.staging = BatchTable(
            patients.sparkSession, f"{folder}/staging", APPOINTMENTS.schema
        )
        self.rejects = BatchTable(
            patients.sparkSession, f"{folder}/rejects", rejects_schema
        )

    def apply(self, df: DataFrame, batch_number: int) -> None:
        flagged_df = flag_matched_rows(df, self._patients, PATIENTS.key, "staged")
        flagged_df = flag_matched_rows(
            flagged_df, self._doctors, DOCTORS.key, "known_doctor", sample_from=df
        )
        error_flags = {
            "missing_required": has_missing_required(APPOINTMENTS.required),
            "unknown_patient": isnotnull(PATIENTS.key) & ~col("staged"),
            "unknown_doctor": isnotnull(DOCTORS.key) & ~col("known_doctor"),
        }
        with cached(flagged_df.withColumns(error_flags)) as checked_df:
            self.staging.write(batch_number, checked_df.filter("staged"))
            self.rejects.write(batch_number, checked_df.filter(greatest(*error_flags)))
