"""Test decontamination against a brute-force comparison of every document window with every benchmark item."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.comparison import assert_same_rows, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    substitute_words,
)
from wardline.llm.decontamination import SeedFamily, decontaminate, find_contamination


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def overlaps(text: str, item: str) -> bool:
    doc_hashes, item_hashes = (
        np.array(list(map(hash, re.findall(r"[^\W_]+", s.lower()))))
        for s in (text, item)
    )
    window_size = min(13, len(item_hashes))
    if window_size < 8 or len(doc_hashes) < window_size:
        return False
    mismatches = sliding_window_view(doc_hashes, window_size)[
        :, None
    ] != sliding_window_view(item_hashes, window_size)
    return mismatches.sum(axis=2).min() <= 3 * window_size // 13


@pytest.mark.parametrize("filter_probes", [6, 0], ids=["filtered", "unfiltered"])
def test_detected_items_match_brute_force(
    spark, either_strategy, monkeypatch, filter_probes
):
    if not filter_probes:
        monkeypatch.setattr(
            "wardline.llm.decontamination._seed_filter",
            lambda *_: np.full(8, 255, np.uint8),
        )
    rng = random.Random(1)
    items = [prose(rng, length) for length in (5, 7, 8, 12, 13, 13, 14, 20, 40)]
    texts = []
    for _ in range(300):
        item = rng.choice(items)
        passage = substitute_words(rng, item, rng.randrange(len(item.split()) // 2))
        texts.append(
            " ".join(
                [
                    prose(rng, rng.choice([0, 30])),
                    passage,
                    prose(rng, rng.choice([0, 30])),
                ]
            )
        )
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(text, item)]
        for text in texts
    ]
    assert 50 < sum(map(bool, expected)) < 250
    assert_same_rows(
        result_df.select("doc_id", "overlaps.item_id"), enumerate(expected)
    )


def test_short_items_match_up_to_substitution_limit_at_any_position(spark):
    rng = random.Random(5)
    max_substitutions = {8: 1, 9: 2, 10: 2, 11: 2, 12: 2}
    items = {length: prose(rng, length) for length in max_substitutions}
    positives = []
    negatives = []
    # The altered passages are made up for the test.
    for length, item in items.items():
        for texts, count in (
            (positives, max_substitutions[length]),
            (negatives, max_substitutions[length] + 1),
        ):
            for positions in combinations(range(length), count):
                texts.append(
                    " ".join(
                        "x" if i in positions else word
                        for i, word in enumerate(item.split())
                    )
                )
    docs = documents(spark, enumerate(positives + negatives))
    items_df = benchmark(spark, items.items())
    contaminated_ids = values(
        find_contamination(docs, items_df).filter("contaminated"), "doc_id"
    )
    assert len(contaminated_ids) == len(positives)
    assert contaminated_ids == list(range(len(positives)))
    assert values(decontaminate(docs, items_df), "doc_id") == list(
        range(len(positives), len(positives + negatives))
    )


def test_matching_ignores_case_and_punctuation_and_reports_span(spark):
    item = prose(random.Random(2), 20)
    reformatted = (
        "three words before " + item.upper().replace(" ", " -\n") + " and after"
    )
    result_df = find_contamination(
        documents(spark, [(1, reformatted)]), benchmark(spark, [(5, item)])
    )
    assert_same_rows(result_df, [(1, True, [(3, 23, 5)])])


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = prose(random.Random(3), 15)
    leaks = [
        (7, item),
        (None, item),
        (9, f"{LONG_TEXT} {item}"),
        (10, item),
        (10, item),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *leaks])
    items_df = benchmark(spark, [(1, item), (1, item), (None, None), (2, "")])
    result_df = find_contamination(docs, items_df)
    assert result_df.count() == docs.count()
    assert_same_rows(
        result_df.filter("contaminated").selectExpr("doc_id", "size(overlaps)"),
        [(row[0], 1) for row in leaks],
    )
    clean_df = decontaminate(docs, items_df)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, prose(random.Random(4), 30))]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert values(
        find_contamination(documents(spark, rows), benchmark(spark, [])), "contaminated"
    ) == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(masks=("111111", "11001111"))


def test_rejects_masks_that_could_miss_a_short_item():
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(short_masks=())
