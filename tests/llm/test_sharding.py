"""Tests for shard assignment against a greedy min-heap reference that assigns one group at a time."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from wardline.llm.sharding import ShardLoads, assign_shards, write_shards


def reference_shard_loads(sizes, shards: int) -> dict[int, int]:
    heap = [(0, shard) for shard in range(shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


def assert_valid_shard_assignment(spark, rows: list[tuple], shards: int) -> None:
    assignments = assign_shards(
        documents(spark, rows), shards, carry=["text"]
    ).collect()
    assert_same_rows(
        [row[:3] for row in assignments],
        [(*row, len((row[1] or "").encode()) + 8) for row in rows],
    )
    group_sizes = Counter()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        group_sizes[row.text or ""] += row.size
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len({(row.text or "", row.shard) for row in assignments}) == len(group_sizes)
    assert loads == reference_shard_loads(group_sizes.values(), shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(20))
def test_batch_assignment_matches_sequential_assignment(seed):
    rng = random.Random(seed)
    histogram = {
        size: rng.choice([1, 2, 30, 900])
        for size in rng.sample([10**6, *range(1, 300)], 25)
    }
    loads = ShardLoads(rng.randint(1, 9))
    for size in sorted(histogram, reverse=True):
        assert loads.deal(size, histogram[size]).total() == histogram[size]
    assert {shard: load for load, shard in loads.heap} == reference_shard_loads(
        Counter(histogram).elements(), len(loads.heap)
    )


def test_shard_loads_match_reference_with_ties_and_skew(spark, either_strategy):
    rng = random.Random(1)
    texts = [
        "copy" if i % 3 == 0 else str(i).ljust(rng.choice([9, 9, 50, 700]))
        for i in range(3000)
    ]
    assert_valid_shard_assignment(spark, list(enumerate(texts)), 24)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert_valid_shard_assignment(spark, rows, 5)


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    rows = [(i, "text " * i) for i in range(60)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        row.slot
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ] == list(range(20))
