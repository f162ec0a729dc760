"""Tests for text statistics against a pure Python reference, and for robust distances against NumPy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from wardline.llm.quality_rules import evaluate_documents
from wardline.llm.robust import fit_estimates, add_robust_distances
from wardline.storage import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\n",
        "\r",
        "\v",
        "#|",
        " ",
        "\U0001f3e5",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)),
    ]
    evaluated_df = evaluate_documents(documents(spark, rows))
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_handles_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()


def test_outliers_are_detected_per_source(spark, either_strategy):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(100, 400)) for _ in range(401)]
    tabular_ids = set(range(40)) | set(range(220, 401))
    rows = [
        (doc_id, text.replace(" ", " | ") if doc_id in tabular_ids else text)
        for doc_id, text in enumerate(texts)
    ]
    source = when(col("doc_id") < 200, "stories").when(col("doc_id") < 400, "tables")
    evaluated_df = evaluate_documents(
        documents(spark, rows).withColumn("source", source)
    )
    assert values(evaluated_df.filter("NOT kept"), "doc_id") == [
        *range(40),
        *range(200, 220),
    ]
    assert evaluated_df.filter("doc_id = 400").first().distance == pytest.approx(
        0, abs=1e-6
    )


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[900, 500, 0], [500, 400, -50], [0, -50, 100]])
    points = rng.multivariate_normal([10, 20, 30], covariance, 5000)
    # Each coordinate is within its normal range, so these outliers are only detectable through the correlation.
    points[:1000] = rng.normal([60, -20, 30], 5, (1000, 3))
    rows = [(row_id, "g", True, point) for row_id, point in enumerate(points.tolist())]
    df = materialize(
        spark.createDataFrame(
            rows, "id long, group string, fitted boolean, vector array<double>"
        )
    )
    estimate = fit_estimates(df, 3, support=0.6, max_steps=30).first()
    precision = np.reshape(estimate.precision, (3, 3))
    assert estimate.center == pytest.approx([10, 20, 30], abs=3)
    assert estimate.log_determinant == pytest.approx(-np.linalg.slogdet(precision)[1])
    assert np.linalg.eigvals(precision @ covariance).real == pytest.approx(
        [0.85] * 3, abs=0.2
    )

    distances_df = add_robust_distances(df, 3, support=0.6)
    assert min(values(distances_df.filter("id < 1000"), "distance")) > np.quantile(
        values(distances_df.filter("id >= 1000"), "distance"), 0.99
    )
