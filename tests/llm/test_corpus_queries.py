"""Tests for the corpus queries and pipeline, using a sample corpus and injected test cases."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, length, when

import corpus_pipeline
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    values,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    substitute_words,
)
from wardline.llm import queries, queries_sql
from wardline.llm.secret_scan import MASK
from wardline.llm.tables import held_out, read_table
from wardline.storage import materialize

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def folder(data_folder):
    return f"{data_folder}/sf0.01"


def write_modified_corpus(spark, folder: str, path, **overrides) -> str:
    for name in TABLES:
        overrides.get(name, read_table(spark, folder, name)).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement", "ignored"),
    [
        (
            queries.quality_verdicts,
            queries_sql.TEXT_STATISTICS,
            ["n_capitals", "distance", "kept"],
        ),
        (queries.near_duplicate_groups, queries_sql.SHINGLE_COUNTS, ["component_id"]),
        (
            queries.balanced_shards,
            queries_sql.DOCUMENT_SIZES,
            ["text_crc32", "law", "shard", "slot", "grown_shard"],
        ),
    ],
    ids=["statistics", "shingles", "sizes"],
)
def test_counts_match_reference_sql(spark, folder, query, statement, ignored):
    assert_matches_sql(query(spark, folder).drop(*ignored), statement, folder)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_each_class(spark, data_folder, query, label):
    sf_dir = f"{data_folder}/sf0.1"
    eval_df = (
        query(spark, sf_dir)
        .where("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    recall_df = eval_df.groupBy(label).agg(
        avg((col("predicted") == col(label)).cast("int")).alias("recall")
    )
    assert min(values(recall_df, "recall")) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    labels_df = read_table(spark, folder, "labels")
    for doc_id, is_held_out in labels_df.select("doc_id", held_out()).collect():
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    flipped_df = labels_df.withColumn(
        "toxic", when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    modified_folder = write_modified_corpus(spark, folder, tmp_path, labels=flipped_df)
    before, after = (
        queries.load_training_sample(spark, sf_dir, "toxic")
        for sf_dir in (folder, modified_folder)
    )
    assert (before.texts, before.labels.tolist()) == (
        after.texts,
        after.labels.tolist(),
    )


def test_token_checksums_match_reference_tokenizer(spark, sample_folder):
    rows = (
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, zlib.crc32(np.array([*reference_token_ids(text), 1], "<u4")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.stored_tokens(spark, sample_folder).select("doc_id", "ids_crc32"),
        expected,
    )
    first_piece_crcs = [
        (doc_id, zlib.crc32(np.array([*reference_token_ids(text), 0][:2048], "<u4")))
        for doc_id, text in rows
    ]
    pieces_df = queries.packed_pieces(spark, sample_folder)
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id", "ids_crc32"), first_piece_crcs
    )


@pytest.mark.parametrize("query", [queries.secret_findings, queries.quality_verdicts])
def test_sql_operator_plans_have_no_python_udfs_or_rdd_scans(
    spark, sample_folder, monkeypatch, query
):
    writer_cls = type(spark.range(0).write)
    original_parquet, plans = writer_cls.parquet, []

    def record_plan_and_write(self, *args, **kwargs):
        plans.append(get_physical_plan(self._df))
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    materialize(query(spark, sample_folder))
    assert len(plans) > 2
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_each_stage_handles_injected_documents_and_edge_cases(spark, folder):
    labelled_df = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    words = " ".join(
        values(labelled_df.where("quality = 1 AND lang = 'en'"), "text")
    ).split()
    rng = random.Random(1)
    clean_texts = [
        " ".join(word for word in rng.choices(words, k=300) if len(word) < 12)
        for _ in range(4)
    ]
    benchmark_text = values(read_table(spark, folder, "benchmark"), "text")[0]
    injected = {
        100: clean_texts[0],
        101: clean_texts[1].replace(" ", "### "),
        102: substitute_words(rng, clean_texts[0], 2),
        103: f"{clean_texts[2]} {benchmark_text}",
        # This password is made up for the test.
        104: f"{clean_texts[3]} password=made-up-word",
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *injected.items()]).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_ids_by_stage = [
        [100, 102, 103, 104],
        [100, 103, 104],
        [100, 104],
        [100, 104],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        assert (
            values(docs.where("doc_id BETWEEN 100 AND 104"), "doc_id") == expected_ids
        )
    redacted_text = f"{clean_texts[3]} password={MASK}"
    assert_same_rows(
        docs.where("doc_id = 104").select("text", "n_chars"),
        [(redacted_text, len(redacted_text))],
    )
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs, folder)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == Counter(
        row.doc_id
        for row in docs.collect()
        for _ in [*reference_token_ids(row.text), 0]
    )


def test_cli_writes_nearly_full_sequences(spark, sample_folder, tmp_path):
    corpus_pipeline.main([sample_folder, str(tmp_path / "sequences")])
    sequences = [
        np.frombuffer(ids, "<u2")
        for ids in values(spark.read.parquet(str(tmp_path / "sequences")), "ids")
    ]
    assert max(map(len, sequences)) == queries.SEQUENCE_TOKENS
    assert np.mean(list(map(len, sequences))) > 0.97 * queries.SEQUENCE_TOKENS


def test_pipeline_returns_no_rows_for_empty_corpus(spark, folder, tmp_path):
    sf_dir = write_modified_corpus(
        spark,
        folder,
        tmp_path,
        **{name: read_table(spark, folder, name).limit(0) for name in TABLES},
    )
    assert corpus_pipeline.run(spark, sf_dir).isEmpty()
