"""A convolutional text classifier over UTF-8 bytes, implemented in NumPy.

Each text is split into chunks that overlap by ``width - 1`` bytes, so every convolution window falls
in exactly one chunk. Each chunk is convolved and max-pooled, then passed to a hidden layer along with
its fill ratio (the non-padding fraction). This lets the model detect missing features, such as a lack
of variety. Hidden activations are mean-pooled over all chunks to compute the text's probability.

The filters are too narrow to detect repeated words. Bytes that continue a repetition are therefore
replaced with a single repeat marker, so the model generalizes from one repeated word to any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardline.llm.texts import sizes_to_offsets, positions_within_runs
from wardline.llm.training import Adam, LabelledSample, sigmoid

# These bytes never occur in UTF-8, so they are safe as the padding (EDGE) and repeat (ECHO) markers.
EDGE, ECHO = b"\xff", b"\xfe"
# A byte is a repeat if it ends an ECHO_RUN-byte sequence that also occurs up to ECHO_REACH bytes earlier.
ECHO_RUN, ECHO_REACH = 8, 24
# Sized so that a batch's activations fit in the CPU cache.
CHUNKS_PER_BATCH = 16
# Scales the fill feature to roughly the combined magnitude of the pooled features.
FILL_SCALE = 6
# Very short texts are rare, so this fraction of each training batch is truncated to a few words.
TRUNCATED_FRACTION = 1 / 8


class ByteNetwork:
    """Byte-level CNN with ``filters`` filters of ``width`` bytes, over chunks that start every ``stride`` bytes.

    An unfitted model predicts a probability of 0.5 for every text.
    """

    def __init__(
        self,
        filters: int = 64,
        width: int = 5,
        stride: int = 128,
        hidden: int = 32,
        seed: int = 0,
    ) -> None:
        self.width = width
        self.stride = stride
        self.seed = seed
        rng = np.random.default_rng(seed)
        # Convolving one-hot bytes reduces to summing one embedding lookup per window position.
        self.kernels = rng.normal(0, 1, (width, 256, filters)).astype(np.float32)
        self.hidden_weights = rng.normal(
            0, filters**-0.5, (filters + 1, hidden)
        ).astype(np.float32)
        self.hidden_bias = np.zeros(hidden, np.float32)
        self.output_weights = np.zeros(hidden, np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.kernels,
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each full text. An empty text is scored as one chunk of padding."""
        chunks, offsets = self.chunks(texts)
        chunk_logits = (
            self._hidden(_append_fill_feature(self._pool(chunks), chunks))
            @ self.output_weights
        )
        return sigmoid(
            np.add.reduceat(chunk_logits, offsets[:-1]) / np.diff(offsets)
            + self.output_bias
        )

    def fit(
        self,
        sample: LabelledSample,
        steps: int = 700,
        batch_size: int = 48,
        chunks_per_text: int = 4,
    ) -> ByteNetwork:
        """Minimize cross-entropy, estimating each text's mean activation from uniformly sampled chunks."""
        if not sample.texts:
            return self
        rng = np.random.default_rng(self.seed)
        chunks, offsets = self.chunks(sample.texts)
        # Max-pooled values start out positive. Zero-centre them to avoid saturating the hidden layer.
        self.kernels[0] -= self._pool(rng.choice(chunks, 1000)).mean(axis=0)
        optimizer = Adam(self.parameters, rate=0.02, steps=steps)
        for _ in range(steps):
            text_indices = rng.integers(len(sample.texts), size=batch_size)
            chunk_indices = rng.integers(
                offsets[text_indices, None],
                offsets[text_indices + 1, None],
                (batch_size, chunks_per_text),
            )
            batch = chunks[chunk_indices]
            for text_chunks in batch[: int(TRUNCATED_FRACTION * batch_size)]:
                text_chunks[:, rng.integers(self.width, self.stride // 2) :] = ord(EDGE)
            optimizer.step(
                self.gradients(
                    batch, sample.labels[text_indices], sample.weights[text_indices]
                )
            )
        return self

    def chunks(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte matrix with one row per chunk, and the row offsets that delimit each text."""
        encoded = [EDGE + text.encode() for text in texts]
        chunk_counts = np.array([-(-len(text) // self.stride) for text in encoded])
        # The padding also prevents repeat detection from matching across text boundaries.
        padded_sizes = chunk_counts * self.stride + max(self.width - 1, ECHO_REACH)
        padded = b"".join(
            text.ljust(size, EDGE)
            for text, size in zip(encoded, padded_sizes, strict=True)
        )
        starts = (
            np.repeat(sizes_to_offsets(padded_sizes)[:-1], chunk_counts)
            + positions_within_runs(chunk_counts) * self.stride
        )
        windows = sliding_window_view(
            _encode_with_repeat_flags(padded), self.stride + self.width - 1
        )
        return windows[starts], sizes_to_offsets(chunk_counts)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return per-parameter gradients of the weighted mean cross-entropy. Texts must have equal chunk counts."""
        batch_size, chunks_per_text, chunk_length = chunks.shape
        chunks = chunks.reshape(-1, chunk_length)
        activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        max_indices = (activations == pooled).argmax(axis=0)
        inputs = _append_fill_feature(pooled, chunks)
        hidden = self._hidden(inputs)
        mean_hidden = hidden.reshape(batch_size, chunks_per_text, -1).mean(axis=1)

        grad_logits = (
            sample_weights
            * (sigmoid(mean_hidden @ self.output_weights + self.output_bias) - labels)
            / batch_size
        )
        grad_hidden = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.output_weights
            * (1 - hidden**2)
        )
        grad_pooled = grad_hidden @ self.hidden_weights[:-1].T
        # Max pooling backpropagates only to each filter's argmax window.
        num_filters = pooled.shape[1]
        grad_kernels = np.empty_like(self.kernels)
        for position in range(self.width):
            flat_indices = np.take_along_axis(
                chunks, max_indices + position, axis=1
            ).astype(np.int64) * num_filters + np.arange(num_filters)
            grad_kernels[position] = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), 256 * num_filters
            ).reshape(256, num_filters)
        grad_output = [mean_hidden.T @ grad_logits, grad_logits.sum(keepdims=True)]
        return [
            grad_kernels,
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            *grad_output,
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations with shape (windows, chunks, filters)."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        activations = self.kernels[0].take(columns[: self.stride], axis=0)
        for position in range(1, self.width):
            activations += self.kernels[position].take(
                columns[position : position + self.stride], axis=0
            )
        return activations

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        batch_starts = range(0, len(chunks), CHUNKS_PER_BATCH)
        return np.concatenate(
            [
                self._convolve(chunks[start : start + CHUNKS_PER_BATCH]).max(axis=0)
                for start in batch_starts
            ]
        )

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(inputs @ self.hidden_weights + self.hidden_bias)


def _encode_with_repeat_flags(text: bytes) -> np.ndarray:
    """Return the bytes with repeats replaced by ``ECHO``. Each overlapping n-gram is compared as one integer."""
    symbols = np.frombuffer(text, np.uint8)
    ngrams = np.ndarray(
        len(text) - ECHO_RUN + 1, f"u{ECHO_RUN}", text, strides=(1,)
    ).copy()
    is_repeat = np.zeros(len(text), bool)
    for distance in range(1, ECHO_REACH + 1):
        is_repeat[distance + ECHO_RUN - 1 :] |= ngrams[distance:] == ngrams[:-distance]
    return np.where(is_repeat & (symbols != ord(EDGE)), np.uint8(ord(ECHO)), symbols)


def _append_fill_feature(pooled: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    fill_ratio = ((chunks != ord(EDGE)).sum(axis=1) + 1) / chunks.shape[1]
    return np.column_stack((pooled, FILL_SCALE * np.log(fill_ratio)))
