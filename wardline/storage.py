"""Hadoop file system helpers, and materialization of intermediate results in a shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardline.session import Item, run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Entries Spark writes to a dataset folder: part files, markers, staging folders and partitions.
DATASET_ENTRY_GLOBS = "part-*,_*,.spark-staging-*,*=*"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared checkpoint folder.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and supports column pruning.
    """
    path = new_work_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(dfs: Mapping[Item, DataFrame]) -> dict[Item, DataFrame]:
    """Materialize several DataFrames concurrently, for example to avoid re-parsing files for every join."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(spark, lambda name: materialize(dfs[name]), dfs)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate computed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its file system's scheme and authority, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def require_replaceable(
    spark: SparkSession, path: str, allowed_globs: str = DATASET_ENTRY_GLOBS
) -> None:
    """Raise FileExistsError if the path contains anything but Spark output, since an overwrite would delete it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, allowed_pattern = _get_fs_and_path(spark, f"{path}/{{{allowed_globs}}}")
    if fs.exists(hadoop_path):
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(allowed_pattern) or []):
            raise FileExistsError(
                f"{path} is not a dataset that Spark wrote, so it is not replaced"
            )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. The target must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


class FolderAllocator:
    """Allocates unique folder paths and deletes only the folders it allocated."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate a unique path with the given prefix."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a folder if this instance allocated it."""
        if path in self._made:
            self._made.remove(path)
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
