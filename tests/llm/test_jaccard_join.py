"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    substitute_words,
)
from wardline.llm.components import label_components
from wardline.llm.jaccard_join import JaccardJoin, drop_near_duplicates


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: float = 0.75
) -> list[tuple]:
    pairs = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    scored = (
        (left, right, overlap, len(sets[left]) + len(sets[right]) - overlap)
        for left, right, overlap in pairs
    )
    return [
        pair
        for pair in scored
        if pair[2] and pair[2] >= Fraction(str(threshold)) * pair[3]
    ]


def reference_component_labels(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for source, target, *_ in edges:
        low, high = sorted((labels[source], labels[target]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def expected_components(texts: dict[int, str | None]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in reference_component_labels(
            sets, brute_force_similar_pairs(sets)
        ).items()
    ]


def make_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate texts by editing, truncating and extending earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    footer = prose(rng, 25)
    texts = [prose(rng, rng.choice([3, 7, 12, 40, 150])) for _ in range(25)]
    for _ in range(375):
        parent = rng.choice(texts)
        truncated = parent.rsplit(" ", rng.randrange(6))[0]
        texts.append(
            rng.choice(
                [
                    parent,
                    substitute_words(rng, parent, 1),
                    truncated,
                    f"{parent} {footer}",
                ]
            )
        )
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


def test_components_match_brute_force(spark, either_strategy):
    texts = make_near_duplicate_texts(1)
    assert_same_rows(
        JaccardJoin(documents(spark, texts.items())).components(),
        expected_components(texts),
    )


def test_components_are_independent_of_hot_shingles_tiling_and_leader_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr("wardline.llm.shingles.HOT_SHARE", 0.005)
    monkeypatch.setattr("wardline.llm.jaccard_join.TILE_SIDE", 5)
    leader_pairs = JaccardJoin._leader_pairs
    texts = make_near_duplicate_texts(2)
    monkeypatch.setattr(
        JaccardJoin,
        "_leader_pairs",
        lambda join: leader_pairs(join).filter("one % 3 = 0"),
    )
    assert_same_rows(
        JaccardJoin(documents(spark, texts.items())).components(),
        expected_components(texts),
    )


@pytest.mark.parametrize(
    ("threshold", "width", "fragments"), [(0.75, 5, 8), (0.4, 2, 3), (0.9, 3, 1)]
)
def test_finds_all_similar_pairs_of_distinct_sets_with_exact_overlap(
    spark, threshold, width, fragments
):
    texts = make_near_duplicate_texts(3)
    join = JaccardJoin(documents(spark, texts.items()), threshold, width, fragments)
    min_id_by_set = {
        shingles(texts[doc_id], width): doc_id for doc_id in sorted(texts, reverse=True)
    }
    assert_same_rows(
        join.links(),
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
            threshold,
        ),
    )
    members = [
        (doc_id, min_id_by_set[shingles(text, width)]) for doc_id, text in texts.items()
    ]
    assert_same_rows(join.representatives().drop("n_shingles"), members)


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    rows = enumerate(
        [
            "a b c d e f g",
            "A\tB\nC D E F G H",
            "a b c d e f g x y",
            "É",
            "é",
            "p q",
            "p q",
        ]
    )
    components = (
        JaccardJoin(documents(spark, rows)).components().orderBy("doc_id").collect()
    )
    assert [row.component_id for row in components] == [0, 0, 2, 3, 4, 5, 6]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    verify = JaccardJoin._verify
    candidate_counts = []

    def verify_spy(join, candidates_df):
        candidate_counts.append(candidates_df.distinct().count())
        return verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    original = prose(rng, 150)
    texts = [
        original,
        *(substitute_words(rng, original, rng.randrange(4)) for _ in range(3000)),
    ]
    assert set(
        values(
            JaccardJoin(documents(spark, enumerate(texts))).components(), "component_id"
        )
    ) == {0}
    assert sum(candidate_counts) < 25 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, LONG_TEXT[20_000:])]
    min_text_by_id = {
        doc_id: text for doc_id, text in reversed(rows) if doc_id is not None
    }
    docs_df = documents(spark, rows)
    assert_same_rows(
        JaccardJoin(docs_df).components(), expected_components(min_text_by_id)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [None, None, -(2**63), *range(1, 9)]


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_component_labels_are_independent_of_task_count(spark, links_per_task):
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(300), 2)) for _ in range(200)]
    labels_df = label_components(
        spark.createDataFrame(edges, "source long, target long"), links_per_task
    )
    assert dict(labels_df.collect()) == reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
