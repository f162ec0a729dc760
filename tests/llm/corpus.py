"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from wardline.llm.queries import TOKENIZER_FILE
from wardline.storage import materialize

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ".split()
# Column names the operators use themselves, added to inputs to test for collisions.
CONFLICTING_COLUMNS = (
    "row key blob path group size load shard slot rank score spans start length ids piece offset sequence_id host "
    "wrapper vector distance kept n_words label component fingerprint words count _bucket _salt"
).split()


def prose(rng: random.Random, num_words: int) -> str:
    """Generate punctuated text from random synthetic words."""

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [""] * 9 + [",", "."]
        )

    return " ".join(make_word() for _ in range(num_words))


def substitute_words(rng: random.Random, text: str, count: int) -> str:
    """Return the text with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = prose(random.Random(0), 120_000)
# Nulls, blanks, very long text, non-Latin scripts, boundary IDs, an ID with two texts and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, LONG_TEXT),
    (6, "İß ΣΣ 山田 花子 \U0001f3e5\0 é ~ <|endoftext|>"),
    (7, "a first text under this id"),
    (7, "the second text under this id"),
    (8, "a row that comes twice in a row"),
    (8, "a row that comes twice in a row"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, "ONE"),
    (-(2**63), "x" * 5000),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Materialize (doc_id, text) rows, adding null ``lang`` and ``source`` columns and ``CONFLICTING_COLUMNS``."""
    constants = dict.fromkeys(
        ["lang", "source"], lit(None).cast("string")
    ) | dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    return materialize(
        spark.createDataFrame(list(rows), "doc_id long, text string").withColumns(
            constants
        )
    )


@cache
def plain_tokenizer(file_name: str = TOKENIZER_FILE) -> Tokenizer:
    """Load the Hugging Face tokenizer directly, without any wrapper."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file_name}")


def reference_token_ids(text: str | None, file_name: str = TOKENIZER_FILE) -> list[int]:
    """Return the token IDs of the full text without adding special tokens."""
    return plain_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids
