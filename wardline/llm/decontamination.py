"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words that a mask selects from a window, so it tolerates substitutions at
the positions that the mask ignores. Documents and benchmark items are joined on seed, and each hit
is verified by comparing the surrounding words. Words are case-insensitive runs of letters and digits.

A size-bounded Bloom filter drops seeds absent from the benchmark before the join, so only documents
with a likely hit are shuffled. A higher false positive rate affects run time but not the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardline.llm.texts import (
    Batches,
    to_list_array,
    map_batches,
    positions_within_runs,
    spread,
    iter_text_slices,
    text_or_empty,
)
from wardline.llm.words import Words, letters_and_digits, mix_hashes, window_hashes
from wardline.operators.joins import skew_join, fan_out_join
from wardline.storage import materialize, materialize_with_aggregate

SEEDED_SCHEMA = (
    "key long, words array<long>, seeds array<struct<seed: long, place: int>>"
)
BLOOM_BITS_PER_SEED = 256
MAX_BLOOM_BITS = 1 << 28
BLOOM_PROBES = 6
BLOOM_PAGE_BITS = 1 << 16


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks and the thresholds that define an overlap.

    An *overlap* is ``window`` consecutive words that match a benchmark item with at most ``substitutions``
    mismatches. Items shorter than the window are compared in full, with proportionally fewer substitutions,
    and also use ``short_masks``. Items with fewer than ``shortest_item`` words would match by chance and
    are never reported. The masks are validated to produce a hit for every overlap, regardless of its
    length or the positions of its substitutions.
    """

    masks: tuple[str, ...] = (
        "111111",
        "11001111",
        "111010101",
        "1101001011",
        "110100010011",
    )
    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8
    short_masks: tuple[str, ...] = (
        "1110111",
        "11110011",
        "101011011",
        "101101101",
        "110101011",
        "110110101",
    )

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("No mask fits in the shortest item")
        for length in (*range(self.shortest_item, self.window), self.window):
            masks = self.places(short=length < self.window)
            shifted_masks = [
                {shift + pos for pos in mask}
                for mask in masks
                for shift in range(length - mask[-1])
            ]
            mismatch_sets = combinations(range(length), self.allowed[length])
            if not all(
                any(mask.isdisjoint(mismatches) for mask in shifted_masks)
                for mismatches in mismatch_sets
            ):
                raise ValueError(
                    f"These masks would miss some overlaps of {length} words"
                )

    @property
    def allowed(self) -> list[int]:
        """The maximum number of substitutions for each overlap length from 0 to ``window``."""
        return [
            self.substitutions * length // self.window
            for length in range(self.window + 1)
        ]

    def places(self, short: bool) -> list[list[int]]:
        """Return the positions selected by each mask, including ``short_masks`` if ``short`` is set."""
        masks = (*self.masks, *self.short_masks) if short else self.masks
        return [[pos for pos, bit in enumerate(mask) if bit == "1"] for mask in masks]


DEFAULT_FAMILY = SeedFamily()


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_FAMILY
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each document row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each overlap holds the ``item_id`` and a
    zero-based range in the document, from ``first_word`` to ``end_word`` (exclusive). Null and empty
    texts never match on either side. Duplicate rows and null ids are preserved, and each row is
    checked on its own text. Duplicate benchmark items count once.
    """
    matches = _find_overlaps(documents, benchmark, family)
    overlaps = sort_array(
        collect_list(struct("first_word", "end_word", "item_id"))
    ).alias("overlaps")
    overlaps_by_key = materialize(matches.groupBy("key").agg(overlaps))
    joined = documents.select("doc_id", _row_key("doc_id").alias("key")).join(
        overlaps_by_key, "key", "left"
    )
    contaminated = isnotnull("overlaps").alias("contaminated")
    return joined.select(
        "doc_id", contaminated, coalesce("overlaps", array()).alias("overlaps")
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_FAMILY
) -> DataFrame:
    """Drop documents that overlap a benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        _find_overlaps(documents, benchmark, family).select("key").distinct()
    )
    keyed = documents.select(struct("*").alias("row"), _row_key("doc_id").alias("key"))
    return keyed.join(contaminated_keys, "key", "anti").select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return one row per document-item alignment that contains an overlap, with the document's ``key``."""
    item_texts = benchmark.select(
        _row_key("item_id").alias("key"), "item_id", text_or_empty().alias("text")
    ).distinct()
    items = map_batches(
        item_texts.drop("item_id"),
        partial(_extract_seeds, family=family, short=True),
        SEEDED_SCHEMA,
    )
    items, seed_count = materialize_with_aggregate(
        items.join(item_texts.drop("text"), "key"), F.sum(size("seeds"))
    )
    has_short = not items.filter(
        size("words").between(family.shortest_item, family.window - 1)
    ).isEmpty()
    bloom = _seed_filter(items, seed_count or 1)
    texts = spread(
        documents.select(_row_key("doc_id").alias("key"), text_or_empty().alias("text"))
    )
    candidates = map_batches(
        texts,
        partial(_extract_seeds, family=family, short=has_short, wanted=bloom),
        SEEDED_SCHEMA,
    )
    candidates = materialize(candidates.dropDuplicates(["key"]))

    doc_seeds = candidates.select("key", inline("seeds"))
    item_seeds = items.select("key", inline("seeds")).toDF(
        "item_key", "seed", "item_place"
    )
    shift = (col("place") - col("item_place")).alias("shift")
    hits = fan_out_join(doc_seeds, item_seeds, "seed").groupBy("key", "item_key", shift)
    alignments = materialize(
        hits.agg(F.min("place").alias("first_hit"), F.max("place").alias("last_hit"))
    )
    item_words = items.select("key", "item_id", "words").toDF(
        "item_key", "item_id", "item_words"
    )
    with_items = skew_join(alignments, item_words, "item_key")
    return _verify(
        skew_join(with_items, candidates.drop("seeds"), "key", sample_from=alignments),
        family,
    )


def _verify(alignments: DataFrame, family: SeedFamily) -> DataFrame:
    """Verify each alignment with a sliding window, from before the first hit to after the last."""
    shift = col("shift")
    item_length = size("item_words")
    start = greatest(col("first_hit") - family.window, shift, lit(0))
    length = (
        least(col("last_hit") + family.window, shift + item_length, size("words"))
        - start
    )
    doc_slice = F.slice("words", start + 1, length)
    item_slice = F.slice("item_words", start - shift + 1, length)
    window_length = least(item_length, lit(family.window))
    compared = alignments.filter(item_length >= family.shortest_item).select(
        "key",
        "item_id",
        start.alias("first"),
        zip_with(
            doc_slice, item_slice, lambda doc_word, item_word: doc_word != item_word
        ).alias("differs"),
        window_length.alias("window"),
        get(lit(family.allowed), window_length).alias("allowed"),
    )

    def get_overlap_start(_: Column, offset: Column) -> Column:
        window = F.slice("differs", offset + 1, col("window"))
        within_tolerance = size(array_remove(window, False)) <= col("allowed")
        return when(
            (size(window) == col("window")) & within_tolerance, col("first") + offset
        )

    with_starts = compared.withColumn(
        "starts", array_compact(transform("differs", get_overlap_start))
    )
    first_word = array_min("starts")
    end_word = array_max("starts") + col("window")
    verified = with_starts.filter(size("starts") > 0)
    return verified.select(
        "key", "item_id", first_word.alias("first_word"), end_word.alias("end_word")
    )


def _row_key(id_column: str) -> Column:
    """Hash the id and text into a surrogate key that distinguishes rows with null or duplicate ids."""
    return xxhash64(id_column, text_or_empty())


def _extract_seeds(
    batches: Batches, family: SeedFamily, short: bool, wanted: np.ndarray | None = None
) -> Batches:
    """Yield each row's word hashes and the seeds that pass the Bloom filter ``wanted``, skipping rows with no seeds.

    Without a filter the rows are benchmark items, and the masks enabled by ``short`` apply only to short items.
    """
    for batch, texts in iter_text_slices(batches):
        words = Words(texts, letters_and_digits())
        row_indexes = words.owners()
        offsets = positions_within_runs(words.counts)
        remaining = words.counts[row_indexes] - offsets
        seeds, positions = [], []
        for mask_index, mask in enumerate(family.places(short)):
            hashes = window_hashes(words.hashes, mask) + np.uint64(mask_index)
            selected = (
                np.arange(len(hashes))
                if wanted is None
                else _find_bloom_matches(hashes, wanted)
            )
            if wanted is None and mask_index >= len(family.masks):
                selected = selected[words.counts[row_indexes] < family.window]
            positions.append(selected[remaining[selected] > mask[-1]])
            seeds.append(hashes[positions[-1]])
        order = np.argsort(np.concatenate(positions), kind="stable")
        seeds = np.concatenate(seeds)[order]
        positions = np.concatenate(positions)[order]
        fields = [seeds.view(np.int64), offsets[positions].astype(np.int32)]
        seed_structs = pa.StructArray.from_arrays(fields, ["seed", "place"])
        columns = {
            "key": batch["key"],
            "words": to_list_array(words.hashes.view(np.int64), words.bounds),
            "seeds": to_list_array(
                seed_structs, np.searchsorted(positions, words.bounds)
            ),
        }
        yield pa.record_batch(columns).take(np.unique(row_indexes[positions]))


def _seed_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds page by page on the executors, and collect its bytes."""
    bits = min(
        MAX_BLOOM_BITS,
        max(BLOOM_PAGE_BITS, 1 << (seed_count * BLOOM_BITS_PER_SEED).bit_length() - 1),
    )
    partial_pages = map_batches(
        items.select("seeds.seed"),
        partial(_build_bloom_pages, bits=bits),
        "page long, bits binary",
    )
    pages = map_batches(
        partial_pages.repartition("page"), _merge_bloom_pages, "page long, bits binary"
    )
    bloom = np.zeros((bits // BLOOM_PAGE_BITS, BLOOM_PAGE_BITS // 8), np.uint8)
    for page, content in pages.collect():
        bloom[page] = np.frombuffer(content, np.uint8)
    return bloom.ravel()


def _build_bloom_pages(batches: Batches, bits: int) -> Batches:
    bloom = np.zeros(bits // 8, np.uint8)
    for batch in batches:
        hashes = batch["seed"].flatten().to_numpy().view(np.uint64)
        for _ in range(BLOOM_PROBES):
            np.bitwise_or.at(bloom, *_locate_bloom_bits(hashes, bloom))
            hashes = mix_hashes(hashes)
    yield from _serialize_bloom_pages(
        dict(enumerate(bloom.reshape(-1, BLOOM_PAGE_BITS // 8)))
    )


def _merge_bloom_pages(batches: Batches) -> Batches:
    pages: dict[int, np.ndarray] = {}
    for batch in batches:
        for page, content in zip(
            batch["page"].to_pylist(), batch["bits"].to_pylist(), strict=True
        ):
            pages[page] = np.frombuffer(content, np.uint8) | pages.get(page, 0)
    yield from _serialize_bloom_pages(pages)


def _serialize_bloom_pages(pages: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if nonzero_pages := {
        page: content.tobytes() for page, content in pages.items() if content.any()
    }:
        yield pa.record_batch(
            {"page": list(nonzero_pages), "bits": list(nonzero_pages.values())}
        )


def _find_bloom_matches(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indexes of the hashes that pass the Bloom filter. Each probe skips hashes already rejected."""
    indexes = np.arange(len(hashes))
    for _ in range(BLOOM_PROBES):
        byte_indexes, bit_masks = _locate_bloom_bits(hashes, bloom)
        passed = np.flatnonzero(bloom[byte_indexes] & bit_masks)
        indexes = indexes[passed]
        hashes = mix_hashes(hashes[passed])
    return indexes


def _locate_bloom_bits(
    hashes: np.ndarray, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> 3) & (len(bloom) - 1)).view(np.int64), np.uint8(1) << (
        hashes.astype(np.uint8) & 7
    )
