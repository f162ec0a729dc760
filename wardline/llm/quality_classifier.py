"""Score document quality with a fitted ``ByteNetwork`` in a single pass with no shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wardline.llm.byte_network import ByteNetwork
from wardline.llm.texts import prepare_workers, spread, iter_text_slices, text_or_empty

# Below 0.5, because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Null text is scored as an empty string. Duplicate rows and null ids are preserved.
    """
    return spread(documents).select("doc_id", _score(documents, model).alias("score"))


def filter_by_quality(
    documents: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, keeping all columns."""
    return spread(documents).filter(_score(documents, model) >= min_score)


def _score(documents: DataFrame, model: ByteNetwork) -> Column:
    prepare_workers(documents.sparkSession)

    @arrow_udf("double")
    def predict_quality(text_array: pa.Array) -> pa.Array:
        slices = iter_text_slices(pa.table({"text": text_array}).to_batches())
        return pa.array(
            np.concatenate([[], *(model.probabilities(texts) for _, texts in slices)])
        )

    return predict_quality(text_or_empty())
