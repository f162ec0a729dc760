"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Spark computes a histogram of piece lengths, ``wardline.llm.packing_plan`` builds a plan from it, and
each piece is joined to its placement by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from wardline.llm.numbering import add_row_numbers
from wardline.llm.packing_plan import PackingPlan, Placement
from wardline.llm.texts import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    select_id_and_text,
    map_batches,
    positions_within_runs,
    spread,
    iter_text_slices,
)
from wardline.llm.tokens import ENCODE_BATCH_BYTES, Vocabulary
from wardline.operators.frames import create_literal_df
from wardline.storage import materialize

PLACEMENT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in Placement._fields]
)


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and the binary ``ids``.
    Token ids are unsigned little-endian integers of ``id_bytes`` bytes; ``ids_crc32`` is the checksum of
    their four-byte encoding. Only a document's last piece can be shorter than ``capacity``. Null or empty
    text yields one piece containing the end token. Duplicate rows and null ids are processed normally.
    """
    tokenize = partial(
        _tokenize_and_split,
        vocabulary=vocabulary,
        capacity=capacity,
        id_type=np.dtype(f"<u{id_bytes}"),
    )
    schema = (
        "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )
    return map_batches(spread(select_id_and_text(documents)), tokenize, schema)


def pack(
    pieces: DataFrame,
    capacity: int,
    groups: int = 256,
    large_shares: Sequence[float] = (0.3, 1 / 3, 0.4),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset``, overwriting those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are passed through. One plan is built
    per value in ``large_shares``, and the first with the fewest sequences is used. Ties between pieces
    of equal length are broken by a hash of their id, and duplicates are all placed. Empty input
    returns no rows.
    """
    payload = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        payload.select(
            struct("*").alias("row"), col("length").cast("long").alias("length")
        )
    )
    # Map all invalid lengths to 0, which the plan rejects, so at most capacity + 1 rows are collected.
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(materialized.groupBy(length).count().collect())
    plans = (PackingPlan(histogram, capacity, groups, share) for share in large_shares)
    plan = min(plans, key=lambda candidate: candidate.sequences)

    placements = broadcast(
        create_literal_df(pieces.sparkSession, plan.placements, PLACEMENT_SCHEMA)
    )
    ranked = add_row_numbers(
        materialized, "length", ["row.doc_id", "row.piece"], "rank"
    )
    relative_rank = col("rank") - col("first_rank")
    assigned = ranked.join(placements, "length").filter(
        (relative_rank >= 0) & (relative_rank < col("pieces"))
    )
    return assigned.select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated binary ``ids`` and piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, capacity: int, id_type: np.dtype
) -> Batches:
    for batch, texts in iter_text_slices(batches, ENCODE_BATCH_BYTES):
        ids, offsets = vocabulary.encode(texts)
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(
                f"The id {ids.max()} does not fit in {id_type.itemsize} bytes"
            )
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = positions_within_runs(piece_counts)
        lengths = np.minimum(
            capacity, token_counts[doc_indices] - piece_indices * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(ids.astype(id_type), sizes_to_offsets(lengths)),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(sizes_to_offsets(lengths))
                ],
            }
        )
