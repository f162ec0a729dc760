"""Plan a bin packing using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a length histogram and represents identical sequences as a single range, so
its size and cost depend on the capacity rather than on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7
# Every intermediate basis is a feasible packing, so stopping a stalled search drops no pieces.
PIVOTS_PER_SIZE = 20

LengthCounts = deque[tuple[int, int]]


class Placement(NamedTuple):
    """An assignment of ``pieces`` pieces of one ``length``, starting at ``first_rank``, to consecutive sequences.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` contiguous pieces from ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same used capacity."""

    first: int
    sequences: int
    used: int


class PackingPlan:
    """A plan whose ``placements`` assign every piece in a histogram to one of ``sequences`` sequences.

    Pieces longer than ``large_share`` of the capacity are split into ``groups`` equal-count groups
    and rounded up to their group's maximum length. A linear program chooses how often to use each
    configuration of those few sizes, then actual pieces are substituted for the rounded ones. Small
    pieces, and the few large ones left after rounding down the solution, are placed by best fit.
    """

    def __init__(
        self,
        histogram: Mapping[int, int],
        capacity: int,
        groups: int,
        large_share: float,
    ) -> None:
        if not all(0 < length <= capacity for length in histogram):
            raise ValueError(f"Lengths must be from 1 to {capacity}")
        self.capacity = capacity
        self.sequences = 0
        self.placements: list[Placement] = []
        self._placed: Counter[int] = Counter()
        self._open: list[SequenceRange] = []

        # A full-capacity piece always needs its own sequence, so exclude it from grouping.
        large_counts = {
            length: count
            for length, count in histogram.items()
            if large_share * capacity < length < capacity
        }
        queues = build_linear_groups(large_counts, groups)
        demand = {
            size: sum(count for _, count in queue) for size, queue in queues.items()
        }
        for sizes, num_sequences in solve_cutting_stock(demand, capacity):
            self._substitute([queues[size] for size in sizes], num_sequences)
        for length in sorted(histogram, reverse=True):
            self._best_fit(length, histogram[length] - self._placed[length])

    def _substitute(self, queues: Sequence[LengthCounts], num_sequences: int) -> None:
        """Open new sequences and assign each one piece from every queue, until that queue is exhausted."""
        seq_ranges = [self._new_run(num_sequences)]
        for queue in queues:
            seq_ranges = [
                subrange
                for seq_range in seq_ranges
                for subrange in self._draw(queue, seq_range)
            ]
        for seq_range in seq_ranges:
            self._keep_open(seq_range)

    def _draw(
        self, queue: LengthCounts, seq_range: SequenceRange
    ) -> Iterator[SequenceRange]:
        while queue and seq_range.sequences:
            length, count = queue.popleft()
            if count > seq_range.sequences:
                queue.appendleft((length, count - seq_range.sequences))
            filled, seq_range = self._place(
                length, seq_range, min(count, seq_range.sequences), 1
            )
            yield filled
        if seq_range.sequences:
            yield seq_range

    def _best_fit(self, length: int, count: int) -> None:
        """Place each piece in the fullest sequence that fits it, which stays the best fit until it is out of space."""
        while count:
            best_index = bisect_left(self._open, length, key=self._room)
            if best_index < len(self._open):
                seq_range = self._open.pop(best_index)
            else:
                seq_range = self._new_run(max(1, count // (self.capacity // length)))
            per_sequence = min(count, self._room(seq_range) // length)
            filled, remainder = self._place(
                length,
                seq_range,
                min(seq_range.sequences, count // per_sequence),
                per_sequence,
            )
            count -= filled.sequences * per_sequence
            self._keep_open(filled)
            self._keep_open(remainder)

    def _place(
        self,
        length: int,
        seq_range: SequenceRange,
        num_sequences: int,
        per_sequence: int,
    ) -> tuple[SequenceRange, SequenceRange]:
        """Add pieces to the first ``num_sequences`` of a range, and return that subrange and the remainder."""
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_sequences * per_sequence,
                seq_range.first,
                per_sequence,
                seq_range.used,
            )
        )
        self._placed[length] += num_sequences * per_sequence
        filled = SequenceRange(
            seq_range.first, num_sequences, seq_range.used + length * per_sequence
        )
        return filled, SequenceRange(
            seq_range.first + num_sequences,
            seq_range.sequences - num_sequences,
            seq_range.used,
        )

    def _new_run(self, num_sequences: int) -> SequenceRange:
        self.sequences += num_sequences
        return SequenceRange(self.sequences - num_sequences, num_sequences, 0)

    def _keep_open(self, seq_range: SequenceRange) -> None:
        if seq_range.sequences and self._room(seq_range):
            insort(self._open, seq_range, key=self._room)

    def _room(self, seq_range: SequenceRange) -> int:
        return self.capacity - seq_range.used


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, LengthCounts]:
    """Map each rounded size to its original lengths and counts. Groups with the same maximum length are merged."""
    cardinality = -(-sum(histogram.values()) // groups)
    queues: dict[int, LengthCounts] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            queues.setdefault(rounded_size, deque()).append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return queues


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return size configurations that fit in a sequence, with usage counts rounded down from the LP relaxation.

    Uses the simplex method with column generation and a knapsack pricing problem (Gilmore and Gomory, 1961).
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    knapsack = _Knapsack(sizes, capacity)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = knapsack.dearest(dual_prices)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        direction = inverse @ entering
        candidate_rows = np.flatnonzero(direction > TOLERANCE)
        leaving = candidate_rows[
            np.argmin(
                inverse[candidate_rows] @ demand_counts / direction[candidate_rows]
            )
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering
    usage = np.floor(inverse @ demand_counts + TOLERANCE).astype(np.int64)
    return [
        (np.repeat(sizes, basis[:, column]).tolist(), int(usage[column]))
        for column in np.flatnonzero(usage > 0)
    ]


class _Knapsack:
    """Unbounded knapsack solver that uses dynamic programming over the capacity remaining after each piece."""

    def __init__(self, sizes: np.ndarray, capacity: int) -> None:
        # Each step stores, per remaining capacity and size, whether the size fits and the index of
        # the next state, or -1 if no further piece would fit.
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []
        capacities = np.array([capacity])
        while len(capacities):
            remaining = capacities[:, None] - sizes
            usable = remaining >= sizes.min()
            capacities = np.unique(remaining[usable])
            self.steps.append(
                (
                    remaining >= 0,
                    np.where(usable, np.searchsorted(capacities, remaining), -1),
                )
            )

    def dearest(self, prices: np.ndarray) -> np.ndarray:
        """Return the piece count per size for the configuration with the highest total price."""
        gains, best_values = [], np.zeros(1)
        for fits, next_states in reversed(self.steps):
            gains.append((prices + best_values[next_states]) * fits)
            best_values = np.append(gains[-1].max(axis=1, initial=0), 0)
        counts, state = np.zeros(len(prices), np.int64), 0
        for (_, next_states), gain in zip(self.steps, reversed(gains), strict=True):
            size_index = gain[state].argmax()
            if state < 0 or gain[state, size_index] <= 0:
                break
            counts[size_index] += 1
            state = next_states[state, size_index]
        return counts
