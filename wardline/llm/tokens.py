"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardline.llm.texts import BATCH_BYTES, sizes_to_offsets

# Token ids are stored in Spark binary columns with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger batches have a higher share of repeated words. This limit avoids splitting a typical Arrow batch.
ENCODE_BATCH_BYTES = 2 * BATCH_BYTES
CACHED_WORDS = 500_000
WORDS_PER_CALL = 128
SEPARATOR = "~"
# Contains every ASCII whitespace character, between and around the character classes that tokenizers distinguish.
WHITESPACE_PROBE_TEXT = (
    " The quick  brown\tfox's\nden ,\r\n12 34\vof\fthe . . café \u0301a\n\n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the end-of-document token ``end_id``."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder`` (default: ``TOKENIZER_DIR``). Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        encoder = _get_encoder(self.definition)
        end_bytes = array("I", [self.end_id]).tobytes()
        encoded = [document + end_bytes for document in encoder.encode(texts)]
        # Arrow's memory pool would otherwise retain memory that NumPy and later tasks on this worker cannot use.
        pa.default_memory_pool().release_unused()
        token_ids = np.frombuffer(b"".join(encoded), np.uint32).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return token_ids, sizes_to_offsets(
            [len(document) // TOKEN_ID_DTYPE.itemsize for document in encoded]
        )


class _CachingEncoder:
    """A tokenizer with a bounded LRU cache of token ids per word.

    If the tokenizer discards whitespace, texts can be encoded word by word, and most words are
    cache hits. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())
        self.separator = self._ids(SEPARATOR)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([WHITESPACE_PROBE_TEXT, *added_tokens])
        self.drops_blanks = self._by_word([probe]) == [self._ids(probe)]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token ids as bytes."""
        return (
            self._by_word(texts) if self.drops_blanks else list(map(self._ids, texts))
        )

    def _by_word(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.values.dictionary_encode()
        token_ids = self._recall(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, token_ids), b""
        ).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        The words move to the front of the cache, evicting the least recently used entries if it is full.
        """
        word_indices = pc.index_in(self.known_words, value_set=words)
        is_used = word_indices.is_valid()
        is_unused = word_indices.is_null()
        hit_indices = word_indices.filter(is_used).to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        word_batches = batched(
            words.take(miss_indices).to_numpy(zero_copy_only=False), WORDS_PER_CALL
        )
        encoded = pa.array(
            [
                token_ids
                for batch in word_batches
                for token_ids in self._ids_of_each(batch)
            ],
            pa.binary(),
        )
        token_ids = pa.concat_arrays([self.known_ids.filter(is_used), encoded]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
        self.known_words = pa.concat_arrays(
            [words, self.known_words.filter(is_unused)]
        )[:CACHED_WORDS]
        self.known_ids = pa.concat_arrays(
            [token_ids, self.known_ids.filter(is_unused)]
        )[:CACHED_WORDS]
        return token_ids

    def _ids_of_each(self, words: Sequence[str]) -> list[bytes]:
        """Encode the words in a single tokenizer call, which is much cheaper than one call per word.

        Falls back to per-word calls if a word's encoded bytes collide with the separator's.
        """
        parts = (
            self._ids(f" {SEPARATOR} ".join(words)).split(self.separator)
            if self.separator
            else []
        )
        if len(parts) == len(words) and not any(
            len(part) % TOKEN_ID_DTYPE.itemsize for part in parts
        ):
            return parts
        return list(map(self._ids, words))

    def _ids(self, text: str) -> bytes:
        return array(
            "I",
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
