"""Tests that token IDs round-trip losslessly through PFOR block encoding and token files."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids, prose
from wardline.llm.pfor import BLOCK_SIZE, HEADER_DTYPE, decode_blocks, encode_blocks
from wardline.llm.queries import TOKENIZER_FILE
from wardline.llm.token_files import TokenFile, read_token_files, write_token_files
from wardline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary

DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)
TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\r\v\f\x1c\x85  ́~'sΣİ1.", "word", "<|endoftext|>"]
)


@DETERMINISTIC_SETTINGS
@given(
    st.integers(0, 32),
    st.integers(1, 700),
    st.floats(0, 0.5),
    st.sampled_from([1, 50, 90, 100]),
)
def test_block_encoding_round_trips(bit_width, count, outlier_fraction, percentile):
    rng = np.random.default_rng(count)
    inliers = rng.integers(0, 1 << bit_width, count)
    outliers = rng.integers(0, 1 << 32, count)
    values = np.where(rng.random(count) < outlier_fraction, outliers, inliers).astype(
        np.uint32
    )
    data, offsets = encode_blocks(values, percentile)
    assert np.array_equal(decode_blocks(data, offsets[:-1])[:count], values)


def test_outlier_is_patched_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[17] = 2**32 - 1
    data, _ = encode_blocks(values, 90)
    assert data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE)[0].tolist() == (
        1_000_000,
        3,
        1,
        4,
    )
    assert len(data) == HEADER_DTYPE.itemsize + 3 * BLOCK_SIZE // 8 + 5


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(file_name, texts):
    ids, offsets = Vocabulary.load(file_name, 7).encode(texts)
    expected = [[*reference_token_ids(text, file_name), 7] for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("wardline.llm.tokens.CACHED_WORDS", 50)
    for seed in range(3):
        text = prose(random.Random(seed), 2000)
        assert Vocabulary.load(TOKENIZER_FILE, 1).encode([text])[0].tolist() == [
            *reference_token_ids(text),
            1,
        ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, rows):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), output_dir, Vocabulary.load(TOKENIZER_FILE, 1), files=3
    )
    (tmp_path / "token files" / "tokens-000000-of-a-lost-task.pfor").write_bytes(
        b"half"
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    expected_ids = [[*reference_token_ids(text), 1] for _, text in sorted_rows]
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in sorted_rows]
    assert [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in stored_rows
    ] == expected_ids
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected_ids))
    )


def test_token_file_supports_range_reads_and_detects_truncation(spark, tmp_path):
    text = prose(random.Random(1), 500)
    write_token_files(
        documents(spark, [(1, text)]), str(tmp_path), Vocabulary.load(TOKENIZER_FILE, 1)
    )
    [content] = [path.read_bytes() for path in tmp_path.glob("*.pfor")]
    for start, end in [(0, 1), (127, 129), (256, 384), (300, 900)]:
        assert (
            TokenFile(pa.BufferReader(content)).tokens(start, end).tolist()
            == reference_token_ids(text)[start:end]
        )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))
