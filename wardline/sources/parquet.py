"""Read and write Parquet as standalone datasets, versioned tables, or a snapshot of all tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.dates import month_bucket
from wardline.operators.cleaning import conform
from wardline.operators.frames import counted
from wardline.schema import Table
from wardline.storage import (
    DATASET_ENTRY_GLOBS,
    qualify_path,
    exists,
    glob_paths,
    read_bytes,
    require_replaceable,
    write_bytes,
)

# Overwrite all partitions and write a _SUCCESS marker, regardless of the cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Matches a table's numbered version folders.
VERSION_GLOB = "v[0-9][0-9][0-9][0-9][0-9][0-9]"
MONTH_COLUMN = "month"
# Each nightly run adds a version of every table, so use stronger compression than Spark's default.
TABLE_COMPRESSION = "zstd"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing a schema avoids a schema inference job."""
    return spark.read.load(path, format="parquet", schema=schema)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compression: str | None = None,
) -> int:
    """Write a dataset to a new ``path`` and return its row count.

    An existing dataset is replaced only when ``mode`` is "overwrite", which replaces all partitions.
    """
    if mode.lower() == "overwrite":
        require_replaceable(rows.sparkSession, path)
    rows, observation = counted(rows)
    rows.write.options(**WRITE_OPTIONS).parquet(
        path, mode, partitionBy=list(partition_by), compression=compression
    )
    return observation.get["rows"]


class Dataset(NamedTuple):
    """A fully written, immutable ``folder`` and its ``rows``."""

    folder: str
    rows: DataFrame


def write_by_month(rows: DataFrame, path: str, date_column: str | None) -> int:
    """Write a table version, partitioned by the month of ``date_column`` if given, and return its row count."""
    if date_column is None:
        return write_parquet(rows, path, compression=TABLE_COMPRESSION)
    partitioned_df = rows.withColumn(MONTH_COLUMN, month_bucket(date_column)).hint(
        "rebalance", MONTH_COLUMN
    )
    return write_parquet(
        partitioned_df, path, [MONTH_COLUMN], compression=TABLE_COMPRESSION
    )


def latest_version_path(spark: SparkSession, folder: str, plus: int = 0) -> str:
    """Return the path of the highest-numbered version, complete or not, offset by ``plus`` versions."""
    versions = (
        int(path.rpartition("/v")[2])
        for path in glob_paths(spark, f"{folder}/{VERSION_GLOB}")
    )
    return f"{folder}/v{max(versions, default=0) + plus:06d}"


def next_version_path(
    spark: SparkSession, folder: str, also: Iterable[str] = ()
) -> str:
    """Return the next version path. The folder may contain only Spark output, versions and the names in ``also``."""
    require_replaceable(
        spark, folder, ",".join([DATASET_ENTRY_GLOBS, VERSION_GLOB, *also])
    )
    return latest_version_path(spark, folder, plus=1)


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Write the ``_SUCCESS`` marker for a version that was not produced by a single Spark job."""
    write_bytes(spark, f"{version_path}/_SUCCESS", b"")


def link_version(spark: SparkSession, version_path: str, relative_path: str) -> None:
    """Commit a version as a link to the dataset at a path relative to the table folder."""
    write_bytes(spark, f"{version_path}/_LINK", relative_path.encode())
    mark_complete(spark, version_path)


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the data path of a table's latest complete version, resolving any link.

    If there is no such version, return the folder itself if it is a complete dataset, otherwise None.
    """
    markers = glob_paths(spark, f"{folder}/{VERSION_GLOB}/_SUCCESS")
    if not markers:
        return folder if exists(spark, f"{folder}/_SUCCESS") else None
    version_path = f"{folder}/{max(marker.split('/')[-2] for marker in markers)}"
    link = read_bytes(spark, f"{version_path}/_LINK")
    return qualify_path(spark, f"{folder}/{link.decode()}") if link else version_path


class Snapshot(dict[Table, DataFrame]):
    """The typed but uncleaned tables in a folder, each stored as ``<table>.parquet`` or ``<table>``.

    A warehouse's ``raw`` folder has this layout. Tables are loaded lazily, so unused ones
    need not exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self.spark = spark
        self.folder = folder

    def __missing__(self, table: Table) -> DataFrame:
        table_path = f"{self.folder}/{table.name}"
        if not exists(self.spark, table_path):
            self[table] = read_parquet(
                self.spark, f"{table_path}.parquet", table.schema
            )
        else:
            # A raw table may have been stored with string columns.
            version_path = current_version_path(self.spark, table_path)
            df = read_parquet(
                self.spark,
                version_path or table_path,
                None if version_path else table.schema,
            )
            self[table] = conform(df, table.schema)
        return self[table]
