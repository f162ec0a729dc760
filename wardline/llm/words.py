"""Vectorized word tokenization and hashing for batches of texts, using NumPy.

An *alphabet* maps each code point to a positive code, or to 0 for word separators. Characters with
the same code are treated as equal. Hashes are 64-bit and do not resist crafted collisions.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

from wardline.llm.texts import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
BASE = 0x9E3779B97F4A7C15
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)

MIN_POWERS = 1 << 20


@cache
def non_blanks() -> np.ndarray:
    """Return an alphabet that splits only on ASCII whitespace and lowercases only A-Z."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    codes[[ord(char) for char in " \t\n\v\f\r"]] = 0
    return codes


@cache
def letters_and_digits() -> np.ndarray:
    """Return a case-insensitive alphabet in which words are sequences of Unicode letters and digits."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    codes = code_points.copy()
    for code_point in np.flatnonzero(np.char.isupper(characters)):
        codes[code_point] = ord(chr(code_point).lower()[0])
    codes[~np.char.isalnum(characters)] = 0
    return codes


class Words:
    """Tokenized texts stored in flat arrays. The words of text ``i`` are in the slice ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray) -> None:
        joined = " ".join(["", *texts, ""])
        codes = alphabet.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        in_word = codes != 0
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        powers, inverse_powers = _compute_hash_powers(
            max(MIN_POWERS, 1 << len(codes).bit_length())
        )
        self._sums = np.cumsum(codes * powers[: len(codes)])
        self._before, self._unshift = (
            self._sums[self._starts - 1],
            inverse_powers[self._starts],
        )
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hashes_until(self._ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and exclusive end offsets within its text, in code points."""
        text_starts = np.repeat(self._text_starts[:-1], self.counts)
        return self._starts - text_starts, self._ends - text_starts

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return the hash of each word's first ``length`` characters."""
        return self._hashes_until(np.minimum(self._ends, self._starts + length))

    def _hashes_until(self, ends: np.ndarray) -> np.ndarray:
        return mix_hashes((self._sums[ends - 1] - self._before) * self._unshift)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return, for each word, a combined hash of the words at the given ``offsets`` after it.

    Windows ignore text boundaries, so the caller must filter out those that cross one.
    """
    padded = np.concatenate((hashes, np.zeros(max(offsets), np.uint64)))
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= np.uint64(BASE)
        combined += padded[offset : offset + len(hashes)]
    return mix_hashes(combined)


@lru_cache(maxsize=2)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Compute powers of the base and its modular inverse, used to hash any substring from two prefix sums."""
    return tuple(
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (BASE, pow(BASE, -1, 1 << 64))
    )
