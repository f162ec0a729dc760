"""Tests that sequence packing places each token exactly once in a near-minimal number of sequences."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids, prose
from wardline.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from wardline.llm.packing_plan import (
    PackingPlan,
    solve_cutting_stock,
    build_linear_groups,
)
from wardline.llm.queries import TOKENIZER_FILE
from wardline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary


def assert_contiguous(placements, capacity: int) -> int:
    """Assert that (sequence, offset, length) triples are contiguous and within capacity; return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)


@pytest.mark.parametrize("seed", range(12))
def test_plan_places_each_piece_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 10, 100, 2048])
    lengths = [
        min(capacity, math.ceil(rng.expovariate(3 / capacity)))
        for _ in range(rng.choice([1, 50, 5000]))
    ]
    plan = PackingPlan(
        Counter(lengths), capacity, groups=rng.choice([30, 256]), large_share=1 / 3
    )
    ranks, placements = [], []
    for (
        length,
        first_rank,
        n_pieces,
        first_seq,
        per_seq,
        first_offset,
    ) in plan.placements:
        ranks += [(length, first_rank + piece) for piece in range(n_pieces)]
        placements += [
            (first_seq + n // per_seq, first_offset + n % per_seq * length, length)
            for n in range(n_pieces)
        ]
    assert sorted(ranks) == sorted(
        (length, n) for length, count in Counter(lengths).items() for n in range(count)
    )
    assert (
        assert_contiguous(placements, capacity)
        == plan.sequences
        <= 1.02 * sum(lengths) / capacity + 2
    )


def test_linear_groups_have_equal_counts_and_are_keyed_by_max_length():
    groups = build_linear_groups({90: 1, 80: 4, 70: 2, 60: 2}, groups=3)
    assert {size: list(group) for size, group in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        70: [(70, 1), (60, 2)],
    }


def test_cutting_stock_uses_fewer_sequences_than_best_fit():
    billion = 10**9
    demand = {51: 6 * billion, 27: 6 * billion, 26: 6 * billion, 23: 12 * billion}
    assert PackingPlan(demand, 100, groups=5, large_share=1).sequences == 11 * billion
    assert (
        PackingPlan(demand, 100, groups=5, large_share=0.2).sequences <= 9 * billion + 1
    )
    patterns = {tuple(sizes) for sizes, _ in solve_cutting_stock(demand, 100)}
    assert patterns == {(51, 26, 23), (27, 27, 23, 23)}


MANY_ROWS = [
    (n, "a copy" if n % 3 == 0 else prose(random.Random(n), n % 150))
    for n in range(900)
]


@pytest.mark.parametrize(
    "rows", [MANY_ROWS, EDGE_CASE_ROWS, []], ids=["many", "odd", "none"]
)
def test_sequences_contain_each_piece_at_its_offset(spark, rows):
    capacity, expected = 256, []
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], TOKEN_ID_DTYPE)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start:][:capacity]),
                    ids[start:][:capacity].tobytes(),
                )
            )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), Vocabulary.load(TOKENIZER_FILE, 0), capacity
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'clash' AS offset", "'clash' AS rank"), capacity
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    n_sequences = assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], capacity
    )
    assert n_sequences <= 1.02 * sum(row.length for row in packed_rows) / capacity + 1
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][TOKEN_ID_DTYPE.itemsize * row.offset :].startswith(
            row.ids
        )
        for row in packed_rows
    )
