"""Queries that run each operator on a corpus folder with the pipeline's settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wardline.llm import packing, sharding, token_files
from wardline.llm.byte_network import ByteNetwork
from wardline.llm.decontamination import find_contamination
from wardline.llm.html_extraction import extract_articles
from wardline.llm.jaccard_join import JaccardJoin
from wardline.llm.quality_classifier import MIN_QUALITY_SCORE, score_quality
from wardline.llm.quality_rules import evaluate_documents
from wardline.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger
from wardline.llm.tables import held_out, read_table, read_training_labels
from wardline.llm.texts import text_or_empty
from wardline.llm.tokens import Vocabulary
from wardline.llm.toxicity import ToxicityModel, score_toxicity
from wardline.llm.training import LabelledSample, sample_labelled
from wardline.storage import new_work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.5


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained without the held-out labels."""
    model = ToxicityModel.fit(load_training_sample(spark, folder, "toxic"))
    return _with_prediction(
        score_toxicity(read_table(spark, folder, "documents"), model),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, using a model trained without the held-out labels."""
    model = ByteNetwork().fit(load_training_sample(spark, folder, "quality"))
    return _with_prediction(
        score_quality(read_table(spark, folder, "documents"), model), MIN_QUALITY_SCORE
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    return evaluate_documents(read_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark passages it contains."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest of the base-rule matches.

    A base-rule span covers the whole match, so the span of an assignment starts at the variable name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    findings = BlobLedger(spark, new_work_folder(spark, "ledger"), rules).scan(
        read_table(spark, folder, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's location and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, FILE_END_ID)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_dir, vocabulary
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing.pack(
        token_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    sharded = sharding.assign_shards(
        read_table(spark, folder, "documents"), NUM_SHARDS, carry=[checksum]
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def token_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for packing. The vocabulary is small enough for two-byte token ids."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, SEQUENCE_END_ID)
    return packing.tokenize_into_pieces(
        documents, vocabulary, SEQUENCE_TOKENS, id_bytes=2
    )


def load_training_sample(
    spark: SparkSession, folder: str, label: str
) -> LabelledSample:
    """Load a size-limited sample for training a classifier on ``label``."""
    return sample_labelled(
        read_table(spark, folder, "documents"),
        read_training_labels(spark, folder, label),
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    other_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *other_cols
    )
