"""Reject documents whose statistics are outliers for their language and source, using Spark SQL.

Two fixed rules reject texts that are too short or too repetitive. The rest are compared against
a robust estimate of their group's distribution, which low-quality documents cannot distort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wardline.llm.robust import add_robust_distances
from wardline.llm.texts import spread, text_or_empty
from wardline.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# At this word count, sampling noise in the statistics roughly equals the variation between long texts.
NOISY_WORDS = 50
# The 99.9th percentile of the Mahalanobis distance for a six-dimensional normal distribution.
MAX_DISTANCE = 4.74


def evaluate_documents(
    documents: DataFrame, max_distance: float = MAX_DISTANCE, support: float = 0.75
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` fields, ``base_failed``, robust ``distance`` and ``kept``.

    The distance is measured from the central ``support`` fraction of the documents that have the same
    ``lang`` and ``source`` and pass the fixed rules, and is scaled down for short texts. Null is treated
    as a regular language or source value, and the only document in a group has distance 0. Null or
    empty text has no words and fails the fixed rules. Duplicate rows and null ids are all counted and
    preserved in the output.
    """
    group_key = to_json(struct("lang", "source")).alias("group")
    texts = spread(documents.select("doc_id", group_key, text_or_empty().alias("text")))
    stats_df = texts.select(
        "doc_id", "group", inline(array(text_statistics(col("text"))))
    )
    num_words = col("n_words")
    failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )
    features = _build_features()
    features_df = materialize(
        stats_df.withColumns(
            {"base_failed": failed, "fitted": ~failed, "vector": array(*features)}
        )
    )

    scored_df = add_robust_distances(features_df, len(features), support).drop(
        "group", "fitted", "vector"
    )
    scored_df = scored_df.withColumn(
        "distance", col("distance") * sqrt(num_words / (num_words + NOISY_WORDS))
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by any 5-gram that occurs more than once.
    """
    lines = F.filter(split(text, r"\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": _evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_stats)


def _build_features() -> list[Column]:
    """Build approximately normal features by taking logs of sizes and square roots of ratios.

    Each feature is scaled so that a difference of one unit is negligible.
    """
    num_words = greatest("n_words", lit(1))
    num_chars = greatest("word_chars", lit(1))
    return [
        log(num_words) / 1.0,
        log(num_chars / num_words) / 0.1,
        sqrt(col("n_symbols") / num_chars) / 0.04,
        sqrt(col("n_capitals") / num_chars) / 0.06,
        sqrt(col("n_dup_lines") / num_words) / 0.05,
        sqrt(col("n_repeat_words") / num_words) / 0.2,
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, compared by 64-bit hash. Most texts have none and skip the sort."""

    def count_covered(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("hash"), i.alias("at"))
            )
        )
        starts = _evaluate_once(
            sorted_ngrams, lambda arr: sort_array(_find_adjacent_duplicates(arr)["at"])
        )
        return when(size(array_distinct(ngrams)) == size(ngrams), 0).otherwise(
            _evaluate_once(starts, _count_covered_words)
        )

    ngram_starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    hashes = transform(
        ngram_starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return when(
        size(words) > WINDOW_WORDS, _evaluate_once(hashes, count_covered)
    ).otherwise(0)


def _find_adjacent_duplicates(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["hash"].isin(
            get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
        )

    return F.filter(sorted_ngrams, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, without double-counting overlaps."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if a lambda references it per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]
