"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory,
which also contains the labels and benchmark tables. All stages but the last preserve their input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardline.llm.byte_network import ByteNetwork
from wardline.llm.decontamination import decontaminate
from wardline.llm.jaccard_join import drop_near_duplicates
from wardline.llm.packing import assemble_sequences, pack
from wardline.llm.quality_classifier import filter_by_quality
from wardline.llm.queries import SEQUENCE_TOKENS, token_pieces, load_training_sample
from wardline.llm.secret_scan import BlobLedger
from wardline.llm.tables import read_table
from wardline.session import build_session
from wardline.storage import materialize, new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_by_quality(
        docs, ByteNetwork().fit(load_training_sample(spark, sf_dir, "quality"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each document and recompute ``n_chars``."""
    redacted_df = BlobLedger(spark, new_work_folder(spark, "ledger")).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into pieces, and assign each piece a position in a sequence."""
    return pack(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus into Parquet files with one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
