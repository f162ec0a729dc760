"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

A label sequence's score is the sum of its tagged words' feature weights, plus the transition weight
``bond`` for each adjacent pair of tagged words. For binary labels this is the general form
(Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wardline.llm.words import BASE, Words

STEM_LENGTHS = (3, 4, 5, 6, 7)
FEATURE_BITS = 20
# Inference multiplies odds instead of working in log space, so scores are clipped to prevent overflow.
MAX_LOG_ODDS = 30
# Features seen fewer times than this get smaller updates, so shared features outweigh incidental context words.
FULL_STEP_OCCURRENCES = 8


class SequenceBatch(NamedTuple):
    """Concatenated texts: hashed feature indices by feature type and word, and a sequence start mask."""

    features: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, words: Words) -> SequenceBatch:
        """Build hashed features from each word, its stems, and the previous and next words."""
        is_start = np.zeros(len(words.hashes), bool)
        is_start[words.bounds[:-1][words.counts > 0]] = True
        prev_hashes = np.roll(words.hashes, 1) * ~is_start
        next_hashes = np.roll(words.hashes * ~is_start, -1)
        hashes = [
            words.hashes,
            *map(words.stem_hashes, STEM_LENGTHS),
            prev_hashes,
            next_hashes,
        ]
        salts = np.cumprod(np.full(len(hashes), BASE, np.uint64))
        return cls(
            ((np.stack(hashes) * salts[:, None]) >> (64 - FEATURE_BITS)).astype(
                np.int32
            ),
            is_start,
        )


class SpanTagger:
    """CRF tagger with one weight per feature hash bucket, a ``bias`` and a transition weight (``bond``)."""

    def __init__(self) -> None:
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.bias = -float(MAX_LOG_ODDS)
        self.bond = 0.0

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        return forward_backward(self._scores(batch), self.bond, batch.begins)[0]

    def fit(
        self,
        examples: Sequence[tuple[SequenceBatch, np.ndarray]],
        steps: int = 240,
        learning_rate: float = 1.5,
    ) -> SpanTagger:
        """Maximize the label likelihood with AdaGrad, using one batch per step and every batch at least once.

        A feature can have a positive weight only if it occurs on at least two tagged words, which avoids
        memorizing single examples. If no words are tagged, training is skipped; an unfitted model tags nothing.
        """
        num_tagged, num_words = (
            sum(map(count_fn, (labels for _, labels in examples)))
            for count_fn in (np.sum, len)
        )
        if not num_tagged:
            return self
        self.bias = float(np.log(num_tagged / (num_words - num_tagged + 1)))
        tagged_features = np.concatenate(
            [batch.features[:, labels].ravel() for batch, labels in examples]
        )
        max_weights = np.where(
            np.bincount(tagged_features, minlength=len(self.weights)) > 1,
            np.float32(np.inf),
            0,
        )
        weight_sum_sq = np.full_like(self.weights, FULL_STEP_OCCURRENCES**2)
        bias_sum_sq = 1.0
        transition_sum_sq = 1.0
        for step in range(max(steps, len(examples))):
            grad_weights, grad_bias, grad_transition = self._gradients(
                *examples[step % len(examples)]
            )
            weight_sum_sq += grad_weights**2
            bias_sum_sq = bias_sum_sq + grad_bias**2
            transition_sum_sq = transition_sum_sq + grad_transition**2
            self.weights = np.minimum(
                self.weights + learning_rate * grad_weights / np.sqrt(weight_sum_sq),
                max_weights,
            )
            self.bias += learning_rate * grad_bias / bias_sum_sq**0.5
            self.bond += learning_rate * grad_transition / transition_sum_sq**0.5
        return self

    def _gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, float, float]:
        """Return the log-likelihood gradients: observed minus expected feature counts."""
        unary_marginals, pairwise_marginals = forward_backward(
            self._scores(batch), self.bond, batch.begins
        )
        residuals = labels - unary_marginals
        grad_weights = np.bincount(
            batch.features.ravel(),
            np.tile(residuals, len(batch.features)),
            len(self.weights),
        )
        is_tagged_pair = labels & np.roll(labels, 1) & ~batch.begins
        return (
            grad_weights.astype(np.float32),
            float(residuals.sum()),
            float(is_tagged_pair.sum() - pairwise_marginals.sum()),
        )

    def _scores(self, batch: SequenceBatch) -> np.ndarray:
        return self.weights.take(batch.features).sum(axis=0, dtype=float) + self.bias


def forward_backward(
    scores: np.ndarray, transition_weight: float, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact marginal probabilities that each word is tagged, and that both it and the previous word are.

    Messages are represented as odds. Transitions do not cross text boundaries, so texts are independent.
    """
    odds = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    transition_factors = np.where(is_start, 1.0, np.exp(transition_weight))
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds, odds * transition_factors, ones)
    backward = _solve_recurrence(
        odds[::-1], (odds * np.roll(transition_factors, -1))[::-1], ones
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_potential = transition_factors * prev_forward * backward
    return marginal_odds / (1 + marginal_odds), ~is_start * pair_potential / (
        1 + prev_forward + backward + pair_potential
    )


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (p[t] + q[t] * x[t - 1]) / (1 + r[t] * x[t - 1])`` for all ``t``, with initial value 0.

    Two consecutive steps compose into one of the same form. Recursively solving for every second
    value (cyclic reduction) takes O(log n) array operations for a sequence of length n.
    """
    values = p.copy()
    if len(p) > 1:
        even = slice(0, len(p) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (1 + r[odd] * p[even])
        values[odd] = _solve_recurrence(
            (p[odd] + q[odd] * p[even]) * scale,
            (p[odd] * r[even] + q[odd] * q[even]) * scale,
            (r[even] + r[odd] * q[even]) * scale,
        )
        prev_values = values[1:-1:2]
        values[2::2] = (p[2::2] + q[2::2] * prev_values) / (1 + r[2::2] * prev_values)
    return values
