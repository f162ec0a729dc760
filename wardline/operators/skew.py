"""Detect hot keys and salt them to distribute their rows across tasks.

Skew is common in real tables: one patient record is shared by all walk-ins, a placeholder ID marks
unknown patients, and null can be a hot key too. Adaptive query execution can split a skewed join
only when both sides read directly from a shuffle, which a deduplicated lookup side does not, and
it cannot split a window at all.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, LongType, StructField

from wardline.operators.sizes import (
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"
# Salts are hash-partitioned. Using this many per partition's worth of rows evens out collisions.
SALTS_PER_PARTITION = 16
# Several hundred sampled rows per partition are enough to distinguish hot keys from merely common ones.
SAMPLE_BYTES_PER_PARTITION = 8 * 1024
# Join sizes are overestimated by orders of magnitude, so a lower bound guards against an empty sample.
MIN_SAMPLE_FRACTION = 0.001
# Cap the partition count used for detection, or a modest table could have thousands of harmless hot keys.
SMALL_PARTITION_BYTES = 256 * 1024
SMALL_PARTITION_COUNT = 32
INITIAL_COLLECT_LIMIT = 16

COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The values of the ``keys`` columns that need salting. Falsy when there are none.

    ``salts`` maps each hot key's hash to its number of salts. A row's salt is derived from the
    ``spread_by`` column, plus the partition ID if ``has_copies`` marks that column as skewed too.
    """

    keys: tuple[str, ...]
    spread_by: str
    salts: Mapping[int, int] = field(default_factory=dict)
    has_copies: bool = False

    def __bool__(self) -> bool:
        return bool(self.salts)

    def match(self) -> Column:
        """Return a non-null predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.salts)

    def scatter(self, df: DataFrame, salt_col: str = SALT_COLUMN) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salts. Other rows get 0.

        Unlike a random number or a row number, the salt is deterministic across task retries.
        The partition ID is used only when needed because it blocks predicate pushdown.
        """
        row_hash = (
            F.hash(self.spread_by, spark_partition_id())
            if self.has_copies
            else F.hash(self.spread_by)
        )
        return df.withColumn(salt_col, row_hash.bitwiseAND(self._last_salt()))

    def replicate(self, df: DataFrame, salt_col: str = SALT_COLUMN) -> DataFrame:
        """Replicate hot-key rows once per salt, so they match each salted row of their key exactly once."""
        return df.withColumn(salt_col, explode(sequence(lit(0), self._last_salt())))

    def _last_salt(self) -> Column:
        """Return the key's highest salt. Salt counts are powers of two, so it is a bit mask with few branches."""
        max_salt = when(~self.match(), 0)
        for salt_count in sorted(set(self.salts.values()), reverse=True):
            key_hashes = [
                key_hash
                for key_hash, count in self.salts.items()
                if count == salt_count
            ]
            max_salt = max_salt.when(
                xxhash64(*self.keys).isin(key_hashes), salt_count - 1
            )
        return max_salt.otherwise(0)


_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys]] = (
    WeakKeyDictionary()
)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_from: DataFrame | None = None
) -> HotKeys:
    """Find the keys that would each fill more than half of a shuffle partition.

    Detection uses a sample and is cached per DataFrame. It affects only how work is distributed,
    never the query results. Pass the table that ``df`` was derived from as ``sample_from``, so
    that sampling does not recompute upstream joins.
    """
    source_df = df if sample_from is None else sample_from
    sampled_keys = tuple(key for key in keys if key in source_df.columns)
    non_key_fields = [
        column
        for column in df.schema
        if column.name in source_df.columns and column.name not in keys
    ]
    salt_source_col = _choose_salt_source_column(non_key_fields) or sampled_keys[0]
    source_cache = _hot_keys_cache.setdefault(source_df, {})
    if (sampled_keys, salt_source_col) not in source_cache:
        source_cache[sampled_keys, salt_source_col] = _sample_hot_keys(
            source_df, sampled_keys, salt_source_col
        )
    return source_cache[sampled_keys, salt_source_col]


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, splitting large counts across tasks."""
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK))
    chunked_df = df.withColumn("_first", explode(chunk_starts)).repartition(
        get_shuffle_partitions(df)
    )
    chunk_end = least(count_col, col("_first") + COPIES_PER_CHUNK) - 1
    return chunked_df.withColumn("_copy", explode(sequence("_first", chunk_end))).drop(
        count_col, "_first", "_copy"
    )


def _choose_salt_source_column(columns: Sequence[StructField]) -> str | None:
    """Choose a likely high-cardinality column: the first long (usually an ID), else the first atomic one."""
    candidates = (
        column
        for data_type in (LongType, AtomicType)
        for column in columns
        if isinstance(column.dataType, data_type)
    )
    return next((column.name for column in candidates), None)


def _sample_hot_keys(
    df: DataFrame, keys: tuple[str, ...], salt_source_col: str
) -> HotKeys:
    if is_broadcastable(df):
        return HotKeys(keys, salt_source_col)
    size_bytes = max(estimate_size_bytes(df), 1)
    num_partitions = min(
        get_shuffle_partitions(df),
        max(SMALL_PARTITION_COUNT, size_bytes // SMALL_PARTITION_BYTES),
    )
    sample_df = df.sample(
        min(
            1.0,
            max(
                MIN_SAMPLE_FRACTION,
                num_partitions * SAMPLE_BYTES_PER_PARTITION / size_bytes,
            ),
        ),
        seed=0,
    )
    hashed_df = sample_df.select(
        xxhash64(*keys).alias("key"), xxhash64(salt_source_col).alias("spread")
    )
    hot_shares = _collect_shares_above(
        hashed_df.rollup("key", "spread").agg(F.count("*").alias("rows")),
        0.5 / num_partitions,
    )
    salt_counts = {
        key_hash: 2
        ** math.ceil(math.log2(SALTS_PER_PARTITION * num_partitions * share))
        for (key_hash, salt_source_hash), share in hot_shares.items()
        if salt_source_hash is None
    }
    return HotKeys(
        keys,
        salt_source_col,
        salt_counts,
        has_copies=len(hot_shares) > len(salt_counts),
    )


def _collect_shares_above(
    rollup_df: DataFrame, threshold: float
) -> dict[tuple[int, int | None], float]:
    """Collect the groups whose share of all rows exceeds ``threshold``: under ``1 / threshold`` per rollup level.

    An initial fetch of the largest groups, which includes the grand total, usually finds them all.
    """
    top_groups = rollup_df.orderBy(desc("rows")).take(INITIAL_COLLECT_LIMIT)
    total_rows = top_groups[0].rows if top_groups else 0
    if (
        len(top_groups) == INITIAL_COLLECT_LIMIT
        and top_groups[-1].rows > threshold * total_rows
    ):
        top_groups = rollup_df.filter(col("rows") > threshold * total_rows).collect()
    shares = {
        (group.key, group.spread): group.rows / total_rows
        for group in top_groups
        if group.key is not None
    }
    return {group: share for group, share in shares.items() if share > threshold}
