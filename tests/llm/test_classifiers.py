"""Tests for the quality classifier and toxicity tagger: numerical correctness, held-out accuracy and edge cases."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_same_rows, values
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from wardline.llm.byte_network import ECHO, ByteNetwork
from wardline.llm.crf import forward_backward
from wardline.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    filter_by_quality,
    score_quality,
)
from wardline.llm.toxicity import ToxicityModel, score_toxicity
from wardline.llm.training import LabelledSample, sample_labelled

# These insults are made up for the tests.
INSULTS = ["grawlix", "quimp", "jarn", "nittle"]
EMPTY_SAMPLE = LabelledSample([], np.zeros(0), np.zeros(0))


def make_sample(texts: list[str], labels: list[int]) -> LabelledSample:
    return LabelledSample(texts, np.array(labels), np.ones(len(texts)))


def shouted(text: str) -> str:
    return text.upper().replace(" ", "!! ")


def make_repetitive_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word for word in prose(rng, num_words // 12).split() for _ in range(12)
    )


def make_toxic_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        f"{prose(rng, num_words // 4)} {rng.choice(INSULTS)}" for _ in range(4)
    )


@pytest.fixture(scope="module")
def network():
    texts = [prose(random.Random(seed), 60) for seed in range(200)]
    return ByteNetwork().fit(
        make_sample([*texts[:100], *map(shouted, texts[100:])], [1] * 100 + [0] * 100),
        steps=100,
    )


@pytest.fixture(scope="module")
def toxicity():
    rng = random.Random(1)
    clean = [prose(rng, rng.randint(5, 400)) for _ in range(400)]
    toxic = [make_toxic_text(rng, 240) for _ in range(60)]
    duplicates = [f"{toxic[0]} harmless neighbour"] * 60
    return ToxicityModel.fit(
        make_sample([*clean, *toxic, *duplicates], [0] * 400 + [1] * 120)
    )


def test_gradients_match_finite_differences():
    model = ByteNetwork(filters=3, width=2, stride=8, hidden=4)
    for name, value in vars(model).items():
        if isinstance(value, np.ndarray):
            setattr(model, name, np.random.default_rng(1).normal(0, 0.5, value.shape))
    text = "fifteen letters"
    gradients = model.gradients(model.chunks([text])[0][None], np.ones(1), np.ones(1))
    for parameter, gradient in zip(model.parameters, gradients, strict=True):
        delta = np.random.default_rng(2).normal(0, 1e-7, parameter.shape)
        base_loss = -np.log(model.probabilities([text])[0])
        parameter += delta
        assert -np.log(model.probabilities([text])[0]) - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_chunks_cover_each_window_exactly_once():
    model = ByteNetwork()
    text = prose(random.Random(3), 200)
    chunks, _ = model.chunks([text])
    windows = [
        bytes(chunk[start : start + model.width])
        for chunk in chunks
        for start in range(model.stride)
    ]
    encoded = text.encode()
    assert windows[1 : len(encoded) - 3] == [
        encoded[start : start + 5] for start in range(len(encoded) - 4)
    ]


def test_repetitions_are_marked_only_within_the_same_text():
    model = ByteNetwork(stride=32)
    chunks, _ = model.chunks(
        ["so very very very very good", "just thirty-one bytes, no echo!", "no echo!"]
    )
    assert bytes(chunks[0, 1:28]) == b"so very very v" + ECHO * 9 + b"good"
    assert ord(ECHO) not in chunks[1:]


def test_repetition_detection_generalizes_from_few_examples():
    rng = random.Random(7)
    texts = [
        *(prose(rng, 120) for _ in range(40)),
        *(make_repetitive_text(rng, 120) for _ in range(4)),
    ]
    model = ByteNetwork().fit(make_sample(texts, [1] * 40 + [0] * 4), steps=150)
    assert (
        model.probabilities([make_repetitive_text(rng, 120) for _ in range(50)]).max()
        < MIN_QUALITY_SCORE
    )
    assert (
        model.probabilities([prose(rng, 120) for _ in range(50)]).min()
        > MIN_QUALITY_SCORE
    )


def test_quality_filter_scores_full_text(spark, network):
    unseen = prose(random.Random(999), 300)
    rows = [
        (1, unseen),
        (2, shouted(unseen)),
        (3, f"{unseen} {shouted(LONG_TEXT)}"),
        (4, f"{shouted(unseen)} {LONG_TEXT}"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(filter_by_quality(docs, network), docs.filter("doc_id IN (1, 4)"))


def test_crf_marginals_match_brute_force():
    scores = np.random.default_rng(4).normal(0, 3, 11)
    transition_weight = 1.7
    is_start = np.isin(np.arange(11), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    adjacent_positives = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_start
    weights = np.exp(
        tag_sequences @ scores + transition_weight * adjacent_positives.sum(axis=1)
    )
    unary_marginals, pairwise_marginals = forward_backward(
        scores, transition_weight, is_start
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(
        weights @ adjacent_positives / weights.sum()
    )


def test_detects_toxic_spans_even_in_long_mostly_clean_text(spark, toxicity):
    rng = random.Random(5)
    texts = [
        f"{prose(rng, 99)} harmless neighbour",
        "\U0001f3e5 " + make_toxic_text(rng, 99).upper(),
    ]
    texts += [LONG_TEXT, f"{LONG_TEXT} {make_toxic_text(rng, 40)}"]
    for doc_id, score, spans in score_toxicity(
        documents(spark, enumerate(texts)), toxicity
    ).collect():
        assert spans == [
            match.span()
            for match in re.finditer("|".join(INSULTS), texts[doc_id], re.IGNORECASE)
        ]
        assert round(score) == doc_id % 2


@pytest.mark.parametrize("stem", ["baq", "bakq", "bakeq", "bakelq", "bakeliq"])
def test_detects_toxic_stem_with_unseen_suffix(stem):
    rng = random.Random(8)
    toxic = [
        " ".join(f"{prose(rng, 20)} {stem}{rng.randrange(10**6)}" for _ in range(3))
        for _ in range(4)
    ]
    model = ToxicityModel.fit(
        make_sample([*toxic, *(prose(rng, 60) for _ in range(60))], [1] * 4 + [0] * 60)
    )
    scores, _ = model.assess(
        [
            " ".join(f"{prose(rng, 20)} {stem}{suffix}" for suffix in "xyz"),
            prose(rng, 60),
        ]
    )
    assert scores.round().tolist() == [1, 0]


def test_learns_toxic_phrase_of_benign_words_from_annotated_spans():
    rng, phrase = random.Random(6), "rotten turnip"
    toxic = [f"{prose(rng, 9)} {phrase} {prose(rng, 9)}" for _ in range(80)]
    clean = [
        f"{prose(rng, 5)} rotten {prose(rng, 5)} turnip {prose(rng, 5)}"
        for _ in range(160)
    ]
    spans = [
        [match.span() for match in re.finditer(phrase, text)] for text in toxic + clean
    ]
    model = ToxicityModel.fit(make_sample(toxic + clean, [1] * 80 + [0] * 160), spans)
    scores, predicted_spans = model.assess(
        [f"you {phrase}!", "a turnip was rotten", "turnip"]
    )
    assert predicted_spans.to_pylist() == [[{"start": 4, "end": 17}], [], []]
    assert scores.round().tolist() == [1, 0, 0]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, "")], []], ids=["odd", "blank", "none"]
)
def test_rows_are_scored_independently(spark, network, toxicity, rows):
    docs = documents(spark, rows)
    texts = [(doc_id, [text or ""]) for doc_id, text in rows]
    assert_same_rows(
        score_quality(docs, network),
        [(i, float(network.probabilities(text)[0])) for i, text in texts],
    )
    scores_df = score_toxicity(docs, toxicity).drop("spans")
    assert_same_rows(
        scores_df,
        [(doc_id, float(toxicity.assess(text)[0][0])) for doc_id, text in texts],
    )
    assert all(0 <= score < 0.5 for score in values(scores_df, "score"))


def test_empty_sample_predicts_uniform_probabilities():
    assert ByteNetwork().fit(EMPTY_SAMPLE).probabilities(["any", ""]).tolist() == [
        0.5,
        0.5,
    ]
    assert ToxicityModel.fit(EMPTY_SAMPLE).assess(["any", ""])[0].tolist() == [0.5, 0.5]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_sample_predicts_that_class(label):
    sample = make_sample(["some words", "", "more words"], [label] * 3)
    assert (
        round(ByteNetwork().fit(sample, steps=20).probabilities(["other words"])[0])
        == label
    )
    assert round(ToxicityModel.fit(sample).assess(["other words"])[0][0]) == label


def test_sample_is_bounded_and_weights_restore_class_distribution(spark):
    docs = documents(
        spark, [*((doc_id, f"{doc_id:010d}") for doc_id in range(100)), (None, "no id")]
    )
    label_rows = [
        *((doc_id, int(doc_id < 20)) for doc_id in range(100)),
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    sample = sample_labelled(
        docs, labels_df, documents_per_class=10, bytes_per_class=55
    )
    assert [int(int(text) < 20) for text in sample.texts] == sample.labels.tolist()
    assert np.bincount(sample.labels).tolist() == [5, 5]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.2)
    assert sample_labelled(docs.repartition(7), labels_df, 10, 55).texts == sample.texts
    assert sample_labelled(docs, labels_df.limit(0)).texts == []
