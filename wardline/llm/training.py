"""Shared classifier training utilities: size-limited sampling of labelled texts and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wardline.llm.texts import select_id_and_text
from wardline.operators.frames import union_by_name


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated ``texts`` with 0/1 ``labels`` and ``weights`` (mean 1) that restore the true class distribution."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 4000,
    bytes_per_class: int = 8_000_000,
) -> LabelledSample:
    """Collect a deterministic, stratified sample of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Each class is sampled in order of hashed id until it reaches the document or byte limit.
    Null ids and null labels are dropped, and conflicting labels resolve to 1.
    """
    labels_df = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("doc_id IS NOT NULL")
    labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    class_counts = dict(labels_df.groupBy("label").count().collect())
    id_hash = xxhash64("doc_id")
    sampled_ids = union_by_name(
        labels_df.filter(col("label") == label)
        .orderBy(id_hash)
        .limit(documents_per_class)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    candidates_df = (
        select_id_and_text(documents)
        .join(broadcast(sampled_ids), "doc_id")
        .filter(text_bytes <= bytes_per_class)
    )
    class_window = (
        Window.partitionBy("label")
        .orderBy(id_hash, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_bytes = F.sum(text_bytes).over(class_window)
    sample_df = candidates_df.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= bytes_per_class
    )
    rows = sorted(sample_df.select(id_hash, "text", "label").collect())

    classes = np.array([row.label for row in rows], np.int64)
    weights = (
        np.array([class_counts[row.label] for row in rows], float)
        / np.bincount(classes)[classes]
    )
    return LabelledSample(
        [row.text for row in rows], classes, weights * len(rows) / max(weights.sum(), 1)
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays linearly to 0 over ``steps``."""

    MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.99

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update. The loss gradients must be in the same order as the parameters."""
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        rate *= (1 - self.SQUARE_MOMENTUM**self.taken) ** 0.5 / (
            1 - self.MOMENTUM**self.taken
        )
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            first_moment += (1 - self.MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
