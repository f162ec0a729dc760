"""Assign documents to size-balanced shards using longest-processing-time scheduling (Graham, 1969).

Groups of co-located documents are assigned, largest first, to the least loaded shard. Groups of the
same size are interchangeable, so the scheduler only needs a histogram of sizes, which has fewer than
``sqrt(2 * total size)`` rows. The schedule specifies how many groups of each size a shard receives,
and each group is mapped to its shard by its rank among the groups of that size.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, octet_length, sha2, struct, unhex

from wardline.llm.numbering import add_row_numbers
from wardline.llm.texts import Batches, map_batches, text_or_empty
from wardline.operators.joins import skew_join
from wardline.storage import materialize

ID_BYTES = 8


def assign_shards(
    documents_df: DataFrame,
    shards: int,
    group_col: str = "text",
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard``, ``slot`` and the pass-through columns in ``carry``.

    ``size`` is the text's length in UTF-8 bytes plus 8 for the id, and ``slot`` is a consecutive row
    number within the shard. Documents with the same ``group_col`` value share a shard, with null
    treated as an empty string. Load ties go to the lowest shard number. Duplicate rows and rows with
    null ids each get a slot. Empty input produces no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    members_df = materialize(
        documents_df.select(
            struct("doc_id", *carry).alias("row"),
            unhex(sha2(text_or_empty(group_col), 256)).alias("group"),
            (octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
        )
    )
    groups_df = materialize(
        members_df.groupBy("group").agg(F.sum("size").alias("load"))
    )
    assigned_df = materialize(
        skew_join(members_df, _assign_groups(groups_df, shards), "group")
    )
    numbered_df = add_row_numbers(assigned_df, "shard", ["row.doc_id", "group"], "slot")
    return numbered_df.select("row.*", "size", "shard", "slot")


def write_shards(
    documents_df: DataFrame, path: str, shards: int, group_col: str = "text"
) -> None:
    """Write ids and texts to a new Parquet dataset, partitioned by shard and sorted by slot."""
    assigned_df = assign_shards(documents_df, shards, group_col, carry=["text"])
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class ShardLoads:
    """A min-heap of shards ordered by load."""

    def __init__(self, shards: int) -> None:
        self.heap = [(0, shard) for shard in range(shards)]

    def deal(self, size: int, count: int) -> Counter[int]:
        """Assign each of ``count`` equal-sized groups to the least loaded shard and return the counts per shard."""
        shard_counts = (
            self._fill_evenly(size, count) if count > 8 * len(self.heap) else Counter()
        )
        for _ in range(count - shard_counts.total()):
            load, shard = self.heap[0]
            heapq.heapreplace(self.heap, (load + size, shard))
            shard_counts[shard] += 1
        return shard_counts

    def _fill_evenly(self, size: int, count: int) -> Counter[int]:
        """Assign groups in bulk, binary searching for the highest load all shards can reach with ``count`` groups."""

        def count_required_groups(target: int) -> dict[int, int]:
            return {
                shard: -((load - target) // size)
                for load, shard in self.heap
                if load < target
            }

        targets = range(self.heap[0][0], self.heap[0][0] + size * count + 1)
        max_target = targets[
            bisect_right(
                targets,
                count,
                key=lambda target: sum(count_required_groups(target).values()),
            )
            - 1
        ]
        shard_counts = Counter(count_required_groups(max_target))
        self.heap = sorted(
            (load + size * shard_counts[shard], shard) for load, shard in self.heap
        )
        return shard_counts


def _assign_groups(groups_df: DataFrame, shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    histogram_df = (
        groups_df.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("load"))
    )
    schedule_df = materialize(
        map_batches(
            histogram_df,
            partial(_schedule_groups, shards=shards),
            "load long, takers array<int>, ends array<long>",
        )
    )
    ranked_df = skew_join(
        add_row_numbers(groups_df, "load", ["group"], "rank"),
        schedule_df,
        "load",
        sample_from=groups_df,
    )
    range_index = F.size(F.filter("ends", lambda end: end <= col("rank")))
    return ranked_df.select("group", get("takers", range_index).alias("shard"))


def _schedule_groups(histogram: Batches, shards: int) -> Batches:
    """For each group size, yield the assigned shards and the exclusive end of each shard's rank range."""
    loads = ShardLoads(shards)
    for batch in histogram:
        assignments = list(
            map(loads.deal, batch["load"].to_pylist(), batch["count"].to_pylist())
        )
        shard_ids = pa.array(
            [list(shard_counts) for shard_counts in assignments], pa.list_(pa.int32())
        )
        ends = pa.array(
            [list(accumulate(shard_counts.values())) for shard_counts in assignments],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {"load": batch["load"], "takers": shard_ids, "ends": ends}
        )
