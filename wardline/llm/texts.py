"""Distribute texts evenly across tasks and process them in size-limited slices to bound memory usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardline.operators.sizes import estimate_size_bytes
from wardline.storage import qualify_path, new_work_folder, write_bytes

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 512 * 1024
# Above this input size per core, the scan already has enough splits and needs no repartitioning.
SPREAD_BYTES_PER_CORE = 16 * 1024 * 1024

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores, as text processing costs far more than a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < num_cores * SPREAD_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after preparing the workers to run this package's code."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and limit the Arrow batch size, unless the session already sets a limit.

    Spark's default suits numeric rows. Text batches with that many rows are much larger, and every
    running task buffers them off-heap in both the JVM and the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    path = f"{new_work_folder(spark, 'code')}/{package_dir.name}-sources.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _contexts_with_package.add(sc)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totaling at most ``max_size`` each. An oversized item gets its own range."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield start, end
        start = end


def iter_text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield batch slices with about ``max_bytes`` of ``text``, plus their decoded texts. Texts are never split."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            rows = batch.slice(start, end - start)
            yield rows, [
                text.decode(errors="replace")
                for text in rows["text"].cast(pa.large_binary()).to_pylist()
            ]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element (or matrix row) ``offsets``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )
