"""Deterministic pseudorandom expressions.

Each value is derived from a hash of the seed, a label and the row's key columns. Unlike ``rand(seed)``,
it does not depend on partitioning or row order, so a retried task produces the same values.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    element_at,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

FRACTION_BITS = 52


@dataclass(frozen=True)
class SeededRandom:
    """Per-row random values keyed by the ``identity`` columns. Different labels give independent values."""

    seed: int
    identity: Sequence[str]

    def _bits(self, label: str) -> Column:
        # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
        hash_inputs = [
            expr for name in self.identity for expr in (isnull(name), col(name))
        ]
        return xxhash64(lit(self.seed), lit(label), *hash_inputs)

    def uniform(self, label: str) -> Column:
        """Return a uniform random value in the open interval (0, 1)."""
        return (
            shiftrightunsigned(self._bits(label), 64 - FRACTION_BITS) + 0.5
        ) / 2.0**FRACTION_BITS

    def integer(self, label: str, low: int, high: int | Column) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return pmod(self._bits(label), lit(high) - low + 1) + low

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Return one of ``values``, chosen uniformly at random."""
        return element_at(
            lit(list(values)), self.integer(label, 1, len(values)).cast("int")
        )

    def day(self, label: str, start_date: date, end_date: date) -> Column:
        """Return a random date between ``start_date`` and ``end_date``, inclusive."""
        return date_add(
            lit(start_date),
            self.integer(label, 0, (end_date - start_date).days).cast("int"),
        )

    def chance(self, label: str, probability: float) -> Column:
        """True with the given probability."""
        return self.uniform(label) < probability


def in_exact_sample(
    row_number_column: str,
    sample_size: int,
    population_size: int,
    seed: int,
    label: str,
) -> Column:
    """True for exactly ``sample_size`` of the rows numbered 1 to ``population_size``.

    An affine map whose multiplier is coprime to ``population_size`` permutes the row numbers, so
    sample membership can be evaluated per row, without a sort or shuffle.
    """
    if sample_size >= population_size:
        return lit(True)
    rng = random.Random(f"{seed}/{label}")
    multiplier = rng.randint(population_size // 4, population_size)
    while math.gcd(multiplier, population_size) != 1:
        multiplier += 1
    permuted = col(row_number_column).cast(
        "decimal(19,0)"
    ) * multiplier + rng.randrange(population_size)
    return pmod(permuted, lit(population_size)) < sample_size
