"""Represent documents as sets of word shingles, globally ordered with rare shingles first.

Most shingles occur in only one document and cannot contribute to an overlap. They are shuffled once,
packed into six bytes each, and only their count is retained. Each shared shingle is encoded as a
*rank*: its document frequency bucket followed by its hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardline.llm.texts import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    iter_text_slices,
)
from wardline.llm.words import Words, mix_hashes, non_blanks, window_hashes
from wardline.operators.sizes import get_shuffle_partitions

KEY_BYTES = 6
RANK_BYTES = KEY_BYTES + 1
KEY_BITS = 8 * KEY_BYTES
KEY_MASK = np.uint64((1 << KEY_BITS) - 1)
CLASSES_PER_DOUBLING = 4
SKETCH_WORDS = 16
SHINGLES_PER_TASK = 1_500_000
BLOCK_SCHEMA = "task int, values binary, owner_steps binary"
# Pack several text slices together to avoid sending tiny blocks to each counting task.
SLICES_PER_BLOCK = 6
# The fraction of a counting task's input that makes a shingle hot, and its expected count in the sample.
HOT_SHARE, HOT_SIGHTINGS = 1 / 8, 16

HotShingles = tuple[np.ndarray, np.ndarray]


def build_shingle_sets(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the per-text offsets.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    words = Words(texts, non_blanks())
    windows = window_hashes(words.hashes, range(width))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingle_sets.append(np.sort(windows[start : end - width + 1]))
        else:
            shingle_sets.append(
                window_hashes(words.hashes[start:end], range(width))[:1]
            )
    hashes = np.concatenate(shingle_sets)
    offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
    is_first = np.append(hashes != np.roll(hashes, 1), True)
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def summarize_sets(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size`` and ``fingerprint`` per ``doc_id``. Equal sets have equal fingerprints."""
    return map_batches(
        texts_df,
        partial(_summarize_batches, width=width),
        "doc_id long, size long, fingerprint binary",
    )


def build_ranked_sets(
    texts_df: DataFrame,
    width: int,
    total_size: int,
    wanted: DataFrame,
    min_shared: Fraction,
) -> DataFrame:
    """Return each ``doc_id`` and set ``size`` with the sorted ``ranks`` and ``sketch`` of its shared shingles.

    The result is limited to the ids and sizes in ``wanted``, and to documents that share at least a
    ``min_shared`` fraction of their shingles with other documents. Each rank flips one bit of the
    sketch. Shingles are shuffled in packed blocks, first by shingle for counting and then by document.
    """
    tasks = max(
        get_shuffle_partitions(texts_df), math.ceil(total_size / SHINGLES_PER_TASK)
    )
    hot = _find_hot_shingles(texts_df, width, HOT_SHARE * total_size / tasks)
    shingles_df = map_batches(
        texts_df,
        partial(_partition_shingles, width=width, tasks=tasks, hot=hot),
        BLOCK_SCHEMA,
    )
    ranks_df = map_batches(
        shingles_df.repartitionById(tasks, "task"),
        partial(_partition_ranks, tasks=tasks, hot=hot),
        BLOCK_SCHEMA,
    )
    sizes_df = map_batches(
        wanted.select("doc_id", "size"),
        partial(_partition_sizes, tasks=tasks),
        BLOCK_SCHEMA,
    )
    by_document_df = ranks_df.unionByName(sizes_df).repartitionById(tasks, "task")
    schema = "doc_id long, size long, ranks array<long>, sketch array<long>"
    return map_batches(
        by_document_df, partial(_assemble_ranked_sets, min_shared=min_shared), schema
    )


def _find_hot_shingles(
    texts_df: DataFrame, width: int, min_frequency: float
) -> HotShingles:
    """Return sorted keys and estimated frequencies for shingles in roughly ``min_frequency`` or more documents.

    There are at most about ``1 / HOT_SHARE`` hot shingles per task. Sampling only affects partitioning
    and shingle order; the resulting document pairs are the same for any order.
    """
    sample_interval = max(1, int(min_frequency / HOT_SIGHTINGS))
    sample_df = texts_df.filter(pmod(xxhash64("doc_id"), lit(sample_interval)) == 0)
    counts_df = (
        map_batches(sample_df, partial(_keys, width=width), "key long")
        .groupBy("key")
        .count()
    )
    hot_rows = sorted(counts_df.filter(col("count") >= HOT_SIGHTINGS).collect())
    keys, counts = np.array(hot_rows, np.uint64).reshape(-1, 2).T
    return keys, counts.astype(np.int64) * sample_interval


def _summarize_batches(batches: Batches, width: int) -> Batches:
    for batch, texts in iter_text_slices(batches):
        hashes, offsets = build_shingle_sets(texts, width)
        hash_sums = [
            np.diff(np.cumsum(np.insert(terms, 0, 0))[offsets])
            for terms in (hashes, mix_hashes(hashes))
        ]
        fingerprints = to_binary_array(
            np.column_stack(hash_sums), np.arange(len(offsets))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "fingerprint": fingerprints,
            }
        )


def _keys(batches: Batches, width: int) -> Batches:
    for _, texts in iter_text_slices(batches):
        yield pa.record_batch(
            {"key": (build_shingle_sets(texts, width)[0] & KEY_MASK).view(np.int64)}
        )


def _partition_shingles(
    batches: Batches, width: int, tasks: int, hot: HotShingles
) -> Batches:
    """Partition shingles by hash, salting hot shingles with the document id to avoid skew."""

    def hash_with_doc_ids(
        batch: pa.RecordBatch, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = build_shingle_sets(texts, width)
        return hashes, np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))

    for slices in batched(
        starmap(hash_with_doc_ids, iter_text_slices(batches)), SLICES_PER_BLOCK
    ):
        hashes, doc_ids = map(np.concatenate, zip(*slices, strict=True))
        keys = hashes & KEY_MASK
        is_hot = _lookup_hot_frequencies(keys, hot) > 0
        hashes[is_hot] = mix_hashes(hashes[is_hot] + doc_ids[is_hot].view(np.uint64))
        yield _pack_blocks(keys, doc_ids, hashes, tasks, KEY_BYTES)


def _partition_ranks(batches: Batches, tasks: int, hot: HotShingles) -> Batches:
    """Count a task's shingles (at most about ``SHINGLES_PER_TASK``), then rank and partition shared ones by document."""
    keys, doc_ids = _unpack_blocks(batches, KEY_BYTES)
    order = np.argsort(keys)
    keys = keys[order]
    counts = np.diff(_find_run_bounds(keys))
    estimates = _lookup_hot_frequencies(keys, hot)
    frequencies = np.where(estimates > 0, estimates, np.repeat(counts, counts))
    is_shared = frequencies > 1
    buckets = (np.log2(frequencies[is_shared]) * CLASSES_PER_DOUBLING).astype(np.uint64)
    shared_doc_ids = doc_ids[order[is_shared]]
    yield _pack_blocks(
        buckets << KEY_BITS | keys[is_shared],
        shared_doc_ids,
        mix_hashes(shared_doc_ids.view(np.uint64)),
        tasks,
        RANK_BYTES,
    )


def _partition_sizes(batches: Batches, tasks: int) -> Batches:
    """Partition set sizes by document, encoded as values in frequency bucket 0.

    No shared shingle falls in that bucket, so each size sorts before its document's ranks.
    """
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield _pack_blocks(
            batch["size"].to_numpy(),
            doc_ids,
            mix_hashes(doc_ids.view(np.uint64)),
            tasks,
            RANK_BYTES,
        )


def _assemble_ranked_sets(batches: Batches, min_shared: Fraction) -> Batches:
    values, doc_ids = _unpack_blocks(batches, RANK_BYTES)
    order = np.lexsort((values, doc_ids))
    values = values[order].view(np.int64)
    doc_ids = doc_ids[order]
    doc_offsets = _find_run_bounds(doc_ids)
    is_rank = values >> KEY_BITS > 0
    doc_starts = doc_offsets[:-1]
    shared_counts = np.diff(doc_offsets) - 1
    sizes = np.where(is_rank[doc_starts], 0, values[doc_starts])
    is_eligible = (sizes > 0) & (
        shared_counts * min_shared.denominator >= sizes * min_shared.numerator
    )
    ranks = values[np.repeat(is_eligible, shared_counts + 1) & is_rank]
    offsets = sizes_to_offsets(shared_counts[is_eligible])

    sketch_offsets = np.arange(len(offsets)) * SKETCH_WORDS
    sketches = np.zeros(sketch_offsets[-1], np.int64)
    word_indices = (
        np.repeat(sketch_offsets[:-1], shared_counts[is_eligible])
        + (ranks >> 6) % SKETCH_WORDS
    )
    np.bitwise_xor.at(sketches, word_indices, 1 << (ranks & 63))
    columns = [
        doc_ids[doc_starts[is_eligible]],
        sizes[is_eligible],
        to_list_array(ranks, offsets),
        to_list_array(sketches, sketch_offsets),
    ]
    yield pa.record_batch(columns, ["doc_id", "size", "ranks", "sketch"])


def _pack_blocks(
    values: np.ndarray, doc_ids: np.ndarray, hashes: np.ndarray, tasks: int, width: int
) -> pa.RecordBatch:
    """Hash-partition values into one block per target task, storing ``width`` bytes and the document id of each.

    Ids are delta-encoded. Most deltas are zero or small, so they compress very well.
    """
    task_ids = (((hashes >> 32) * np.uint64(tasks)) >> 32).astype(
        np.min_scalar_type(tasks)
    )
    order = np.lexsort((doc_ids, task_ids))
    block_offsets = _find_run_bounds(task_ids[order])
    doc_ids = doc_ids[order]
    deltas = np.diff(doc_ids, prepend=0)
    deltas[block_offsets[:-1]] = doc_ids[block_offsets[:-1]]
    return pa.record_batch(
        {
            "task": task_ids[order[block_offsets[:-1]]].astype(np.int32),
            "values": to_binary_array(
                values[order, None].astype("<u8").view(np.uint8)[:, :width],
                block_offsets,
            ),
            "owner_steps": to_binary_array(deltas.astype("<i8"), block_offsets),
        }
    )


def _unpack_blocks(batches: Batches, width: int) -> tuple[np.ndarray, np.ndarray]:
    packed, doc_ids = [], [np.empty(0, np.int64)]
    for batch in batches:
        packed += batch["values"].to_pylist()
        doc_ids += [
            np.frombuffer(deltas, "<i8").cumsum()
            for deltas in batch["owner_steps"].to_pylist()
        ]
    value_bytes = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, width)
    return np.pad(value_bytes, ((0, 0), (0, 8 - width))).view("<u8")[
        :, 0
    ], np.concatenate(doc_ids)


def _lookup_hot_frequencies(keys: np.ndarray, hot: HotShingles) -> np.ndarray:
    """Return the estimated frequency of each hot key, and 0 for all other keys."""
    hot_keys, estimates = hot
    frequencies = np.zeros(len(keys), np.int64)
    candidates = np.flatnonzero(
        np.isin(keys.astype(np.uint16), hot_keys.astype(np.uint16), kind="table")
    )
    hot_indices = np.searchsorted(hot_keys, keys[candidates]).clip(
        max=len(hot_keys) - 1
    )
    frequencies[candidates] = estimates[hot_indices] * (
        hot_keys[hot_indices] == keys[candidates]
    )
    return frequencies


def _find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)
