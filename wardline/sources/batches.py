"""Incrementally updated Parquet tables for streaming jobs and corrections.

A table is a list of *segments*, which are immutable directories. Two small state files record that
list as of the latest batch and the previous one. A batch is committed once its state file is written,
so an interrupted write leaves the previous state readable, and replaying the latest batch replaces it
without duplicating rows. No batch requires a listing of the table directory.

Segments at the same level are compacted, so the segment count grows logarithmically with the batch count.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnotnull, lit, shiftright
from pyspark.sql.types import StructType

from wardline.operators.frames import create_empty_df
from wardline.operators.joins import JoinKeys, skew_join, normalize_keys
from wardline.operators.sizes import estimate_size_bytes, is_broadcastable
from wardline.sources.parquet import write_parquet
from wardline.storage import FolderAllocator, read_bytes, write_bytes

# Number of same-level segments that are compacted into one segment at the next level.
FAN_IN = 8
SNAPSHOT_LEVEL = -1
COMPACTED_FILE_BYTES = 32 * 1024 * 1024
# Retain superseded segments for this many batches so in-flight reads can finish.
GRACE_BATCHES = 32
# Maximum number of ranges used to summarize a batch's keys.
MAX_KEY_RANGES = 10_000
MAX_PENDING_RATIO = 0.25


class Segment(NamedTuple):
    """A table subdirectory (``folder``) and its ``parts``: data paths with their min and max keys, if known."""

    folder: str
    level: int
    parts: list[tuple[str, int | None, int | None]]


class TableState(NamedTuple):
    """The segments as of ``batch``, oldest first. ``slot`` identifies which of the two state files records them."""

    batch: int
    segments: list[Segment]
    slot: int


class BatchTable:
    """An append-only table. Batch IDs must increase; only the latest batch may be replayed.

    With an integer ``key``, compaction range-partitions rows by that key, and ``read_near`` skips
    files that cannot contain the requested keys. An instance deletes superseded segments after a
    grace period, but only those it wrote itself.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._folders = FolderAllocator(spark)
        self._superseded: deque[tuple[int, str]] = deque()

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or 0 if there is none."""
        return max(self.state().batch, 0)

    def state(self, before: float = math.inf) -> TableState:
        """Return the current state, or the state prior to batch ``before``, which must be the latest batch or later."""
        states = [TableState(-1, [], 1)]
        for slot in (0, 1):
            # Ignore missing or partially written state files.
            with suppress(ValueError):
                batch_id, segments = json.loads(
                    read_bytes(self.spark, self._state_file(slot)) or b""
                )
                states.append(
                    TableState(
                        batch_id, [Segment(*segment) for segment in segments], slot
                    )
                )
        if before < max(state.batch for state in states):
            raise ValueError(f"{self.path} already holds batches after {before}")
        return max(
            (state for state in states if state.batch < before),
            key=lambda state: state.batch,
        )

    def write(self, batch_id: int, rows: DataFrame) -> int:
        """Append a batch and return its row count."""
        prev_state = self.state(batch_id)
        segments = self._compacted(prev_state.segments, batch_id)
        segment, row_count = self._store(f"batches/{batch_id:08d}", 0, rows)
        self._commit(prev_state, batch_id, [*segments, segment])
        return row_count

    def rewrite(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with a snapshot segment, which is never compacted."""
        prev_state = self.state(batch_id)
        self._commit(
            prev_state,
            batch_id,
            [self._store(f"snapshots/{batch_id:08d}", SNAPSHOT_LEVEL, rows)[0]],
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its contents prior to batch ``before``."""
        return self.read_segments(self.state(before).segments)

    def read_last(self) -> DataFrame:
        """Read the rows written by the latest batch."""
        return self.read_segments(self.state().segments[-1:])

    def read_segments(self, segments: Iterable[Segment]) -> DataFrame:
        """Read the rows in the given segments."""
        return self._read(
            [path for segment in segments for path, _, _ in segment.parts]
        )

    def read_near(self, rows: DataFrame, before: float = math.inf) -> DataFrame:
        """Read only files that may share a non-null key with ``rows``. The result can include non-matching rows."""
        shift, buckets = _compute_key_ranges(rows, self.key)

        def overlaps_keys(low: int, high: int) -> bool:
            return bisect_left(buckets, low >> shift) < bisect_left(
                buckets, (high >> shift) + 1
            )

        parts = [
            part for segment in self.state(before).segments for part in segment.parts
        ]
        return self._read(
            [
                path
                for path, low, high in parts
                if low is not None and overlaps_keys(low, high)
            ]
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _store(self, prefix: str, level: int, rows: DataFrame) -> tuple[Segment, int]:
        path = self._folders.new(f"{self.path}/{prefix}")
        rows = rows.to(self.schema)
        bounds = Observation()
        if self.key:
            rows = rows.observe(
                bounds, F.min(self.key).alias("low"), F.max(self.key).alias("high")
            )
        row_count = write_parquet(rows, path)
        folder = path.removeprefix(f"{self.path}/")
        low, high = (
            (bounds.get["low"], bounds.get["high"]) if self.key else (None, None)
        )
        return (
            Segment(folder, level, [(folder, low, high)] if row_count else []),
            row_count,
        )

    def _compacted(self, segments: list[Segment], batch_id: int) -> list[Segment]:
        while len(segments) >= FAN_IN and segments[-FAN_IN].level == segments[-1].level:
            df = self.read_segments(segments[-FAN_IN:])
            num_files = 1 + estimate_size_bytes(df) // COMPACTED_FILE_BYTES
            df = (
                df.repartitionByRange(num_files, self.key)
                if self.key
                else df.coalesce(num_files)
            )
            merged, _ = self._store(
                f"compacted/{batch_id:08d}", segments[-1].level + 1, df
            )
            if self.key and num_files > 1 and merged.parts:
                file_path = concat(lit(f"{merged.folder}/"), "_metadata.file_name")
                bounds_df = (
                    self.read_segments([merged])
                    .groupBy(file_path)
                    .agg(F.min(self.key), F.max(self.key))
                )
                merged = merged._replace(parts=list(map(tuple, bounds_df.collect())))
            segments = [*segments[:-FAN_IN], merged]
        return segments

    def _commit(
        self, prev_state: TableState, batch_id: int, segments: list[Segment]
    ) -> None:
        write_bytes(
            self.spark,
            self._state_file(1 - prev_state.slot),
            json.dumps([batch_id, segments]).encode(),
        )
        live_folders = {seg.folder for seg in segments}
        self._superseded = deque(
            entry for entry in self._superseded if entry[1] not in live_folders
        )
        self._superseded.extend(
            (batch_id, seg.folder)
            for seg in prev_state.segments
            if seg.folder not in live_folders
        )
        while self._superseded and self._superseded[0][0] + GRACE_BATCHES <= batch_id:
            self._folders.discard(f"{self.path}/{self._superseded.popleft()[1]}")

    def _state_file(self, slot: int) -> str:
        return f"{self.path}/_state-{slot}.json"


class MergeTable:
    """A keyed table that upserts rows using ``combine``.

    ``combine`` reduces rows with the table's schema to the state of each key. It must be commutative
    and associative, such as summing values or selecting the latest edit.

    Small tables are rewritten on every merge (copy-on-write). Large tables store each batch alongside
    the latest snapshot and combine them at read time (merge-on-read), rewriting once pending changes
    reach ``MAX_PENDING_RATIO`` of the snapshot size. Amortized merge cost therefore scales with batch
    size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: JoinKeys,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = BatchTable(spark, path, schema)
        self._keys = normalize_keys(keys)
        self._combine = combine

    def initialize(self, rows: DataFrame) -> None:
        """Write already combined rows as the initial snapshot (batch 0)."""
        self._table.rewrite(0, rows)

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest committed merge."""
        return self._table.last_batch() + 1

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Merge rows as the given batch. Batch IDs must increase; only the latest batch may be replayed."""
        base_df, changes_df, _ = self._state(batch_id)
        if is_broadcastable(base_df) or estimate_size_bytes(
            changes_df
        ) >= MAX_PENDING_RATIO * estimate_size_bytes(base_df):
            self._table.rewrite(
                batch_id, self._applied(base_df, changes_df.unionByName(rows))
            )
        else:
            self._table.write(batch_id, self._combine(rows))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its contents prior to batch ``before``."""
        base_df, changes_df, has_pending = self._state(before)
        return self._applied(base_df, changes_df) if has_pending else base_df

    def _state(self, before: float) -> tuple[DataFrame, DataFrame, bool]:
        """Return the latest snapshot, the changes written since, and whether any batches are pending."""
        segments = self._table.state(before).segments
        return (
            self._table.read_segments(segments[:1]),
            self._table.read_segments(segments[1:]),
            len(segments) > 1,
        )

    def _applied(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if is_broadcastable(base_df) or not is_broadcastable(changes_df):
            return self._combine(base_df.unionByName(changes_df))
        # For a small update to a large table, combine only the changed keys to avoid shuffling the other rows.
        changed_keys_df = changes_df.select(self._keys)
        matched_df = skew_join(
            base_df, changed_keys_df, self._keys, "semi", nulls_equal=True
        )
        unmatched_df = skew_join(
            base_df, changed_keys_df, self._keys, "anti", nulls_equal=True
        )
        return unmatched_df.unionByName(
            self._combine(matched_df.unionByName(changes_df))
        )


def _compute_key_ranges(rows: DataFrame, key: str) -> tuple[int, list[int]]:
    """Return a bit shift and the sorted, distinct buckets ``key >> shift``. The shift limits the bucket count.

    Unlike a single min/max range, buckets keep file pruning effective when one row arrives very late.
    """
    non_null_df = rows.filter(isnotnull(key))
    for shift in range(6, 64, 6):
        buckets = (
            non_null_df.select(shiftright(key, shift))
            .distinct()
            .take(MAX_KEY_RANGES + 1)
        )
        if len(buckets) <= MAX_KEY_RANGES:
            break
    return shift, sorted(bucket for (bucket,) in buckets)
