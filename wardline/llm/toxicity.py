"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The tagger is trained on word-level labels. These come from annotated spans or, with only document
labels, from the words and stems that distinguish toxic documents. A document's score is based on
the marginals of its most toxic passage, so clean text cannot dilute it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.crf import STEM_LENGTHS, SequenceBatch, SpanTagger
from wardline.llm.texts import (
    SLICE_BYTES,
    Batches,
    sizes_to_offsets,
    select_id_and_text,
    to_list_array,
    map_batches,
    split_ranges_by_size,
    spread,
    iter_text_slices,
)
from wardline.llm.training import LabelledSample, sigmoid
from wardline.llm.words import Words, letters_and_digits, window_hashes

Spans = Sequence[tuple[int, int]]

PASSAGE_WORDS = 256
# A toxic cue (word or stem) must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic ``calibration`` coefficients that map its marginals to a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, sample: LabelledSample, spans: Sequence[Spans] | None = None
    ) -> ToxicityModel:
        """Train on a labelled sample, using the offsets of each text's toxic ``spans`` if provided.

        An empty sample gives a model that finds no spans and scores every document 0.5.
        """
        if not sample.texts:
            return cls(SpanTagger(), np.zeros(3))
        chunks = [
            slice(*bounds)
            for bounds in split_ranges_by_size(
                np.array([len(text) for text in sample.texts]), SLICE_BYTES
            )
        ]

        def tokenize() -> Iterator[Words]:
            """Tokenize lazily by chunk. Recomputing is cheaper than holding all of the sample's words in memory."""
            return (
                Words(sample.texts[chunk], letters_and_digits()) for chunk in chunks
            )

        if spans is None:
            labels = _labels_from_documents(tokenize, sample.labels)
        else:
            labels = [
                _labels_from_spans(words, spans[chunk])
                for words, chunk in zip(tokenize(), chunks, strict=True)
            ]
        sequence_batches = list(map(SequenceBatch.of, tokenize()))
        tagger = SpanTagger().fit(list(zip(sequence_batches, labels, strict=True)))
        features = list(
            map(
                _build_calibration_features,
                tokenize(),
                map(tagger.marginals, sequence_batches),
            )
        )
        return cls(tagger, _fit_logistic_regression(np.concatenate(features), sample))

    def assess(self, texts: Sequence[str]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and its spans of consecutive words with a toxicity marginal of at least 0.5."""
        words = Words(texts, letters_and_digits())
        sequence_batch = SequenceBatch.of(words)
        marginals = self.tagger.marginals(sequence_batch)
        is_toxic = marginals >= 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~sequence_batch.begins
        first_words = np.flatnonzero(is_toxic & ~continues_span)
        last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        starts, ends = words.offsets()
        spans = pa.StructArray.from_arrays(
            [starts[first_words], ends[last_words]], ["start", "end"]
        )
        scores = sigmoid(
            _build_calibration_features(words, marginals) @ self.calibration
        )
        return scores, to_list_array(spans, np.searchsorted(first_words, words.bounds))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and toxic ``spans`` with ``start`` and ``end`` offsets.

    Offsets are zero-based, end-exclusive and measured in code points. A text that is null or has
    no words gets no spans and the intercept-only score. Duplicate rows and null ids are
    preserved.
    """
    schema = "doc_id long, score double, spans array<struct<start: long, end: long>>"
    return map_batches(
        spread(select_id_and_text(documents)),
        partial(_score_batches, model=model),
        schema,
    )


def _score_batches(batches: Batches, model: ToxicityModel) -> Batches:
    for batch, texts in iter_text_slices(batches):
        scores, spans = model.assess(texts)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
        )


def _build_calibration_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and the log-scaled toxic word count and length of the most toxic passage.

    Each word is weighted by its squared marginal, so many low-confidence words do not add up to a high score.
    """
    prefix_sums = np.concatenate(([0], np.cumsum(marginals**2)))
    passage_ends = np.minimum(
        np.arange(len(marginals)) + PASSAGE_WORDS,
        np.repeat(words.bounds[1:], words.counts),
    )
    passage_scores = np.append(prefix_sums[passage_ends] - prefix_sums[:-1], 0)
    max_scores = np.maximum.reduceat(passage_scores, words.bounds[:-1]) * (
        words.counts > 0
    )
    relative_lengths = np.minimum(words.counts / PASSAGE_WORDS, 1)
    return np.column_stack(
        (np.ones(len(max_scores)), np.log1p(max_scores), np.log1p(relative_lengths))
    )


def _fit_logistic_regression(
    features: np.ndarray, sample: LabelledSample, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression to the document labels using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        fitted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample.weights * (sample.labels - fitted))
            - l2_penalty * coefficients
        )
        neg_hessian = features.T * (
            sample.weights * fitted * (1 - fitted)
        ) @ features + l2_penalty * np.eye(len(gradient))
        coefficients += np.linalg.solve(neg_hessian, gradient)
    return coefficients


def _labels_from_spans(words: Words, spans: Sequence[Spans]) -> np.ndarray:
    """Label the words that overlap an annotated span in their text."""
    starts, ends = words.offsets()
    labels = np.zeros(len(starts), bool)
    for lo, hi, text_spans in zip(
        words.bounds[:-1], words.bounds[1:], spans, strict=True
    ):
        for start, end in text_spans:
            labels[lo:hi] |= (starts[lo:hi] < end) & (ends[lo:hi] > start)
    return labels


def _labels_from_documents(
    tokenize: Callable[[], Iterator[Words]], doc_labels: np.ndarray
) -> list[np.ndarray]:
    """Label the words in toxic documents that match a toxic cue, either in full or by stem."""
    word_counts = [words.counts for words in tokenize()]
    in_toxic_doc = np.repeat(doc_labels == 1, np.concatenate(word_counts))
    # Deduplicate words by trigram context within each class, so duplicate documents do not inflate the counts.
    context_hashes = (
        np.roll(window_hashes(words.hashes, range(3)), 1) for words in tokenize()
    )
    unique_idx = np.unique(
        np.concatenate(list(context_hashes)) + in_toxic_doc, return_index=True
    )[1]
    word_labels = np.zeros(len(in_toxic_doc), bool)
    for stem_length in (None, *STEM_LENGTHS):
        hashes = np.concatenate(
            [
                words.stem_hashes(stem_length) if stem_length else words.hashes
                for words in tokenize()
            ]
        )
        word_labels[in_toxic_doc] |= np.isin(
            hashes[in_toxic_doc],
            _find_toxic_cues(hashes[unique_idx], in_toxic_doc[unique_idx]),
        )
    return np.split(word_labels, sizes_to_offsets(list(map(np.sum, word_counts)))[1:-1])


def _find_toxic_cues(hashes: np.ndarray, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Return the hashes whose lift in toxic documents is high and significant after a multiple-testing correction."""
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return hashes[:0]
    candidates, toxic_counts = np.unique(hashes[in_toxic_doc], return_counts=True)
    clean_hashes = np.sort(hashes[~in_toxic_doc])
    clean_counts = np.searchsorted(
        clean_hashes, candidates, side="right"
    ) - np.searchsorted(clean_hashes, candidates)
    base_rate = in_toxic_doc.mean()
    toxic_rate = toxic_counts / (toxic_counts + clean_counts + 1e-9)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log((1 - toxic_rate) / (1 - base_rate))
    lift = toxic_counts / base_rate / ((clean_counts + 0.5) / (1 - base_rate))
    return candidates[
        (lift >= MIN_LIFT) & (log_likelihood_ratio >= np.log(len(candidates)))
    ]
