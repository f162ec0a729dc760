"""Write and read a corpus as compressed token ids, sorted by ``doc_id``.

Each task writes one file for a range of document ids, with this little-endian layout::

    ``wardline.llm.pfor`` blocks, which may span document boundaries
    block index      i64 x (num_blocks + 1)   byte offset of each block
    document index   i64 x (num_docs + 1)     token offset of each document
    document ids     i64 x num_doc_ids        documents with a null id come last and have no entry
    footer           num_blocks, num_docs, num_doc_ids as i64, followed by the format signature

Spark commits a manifest of the files. Only files listed in the manifest belong to the corpus, so
orphaned files from failed or retried tasks are harmless.
"""

from __future__ import annotations

import math
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from wardline.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from wardline.llm.texts import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    select_id_and_text,
    map_batches,
    split_ranges_by_size,
    iter_text_slices,
)
from wardline.llm.tokens import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, Vocabulary
from wardline.operators.sizes import get_shuffle_partitions
from wardline.storage import qualify_path, make_folder

SIGNATURE = b"WLPFOR01"
FOOTER = struct.Struct("<qqq8s")
MANIFEST_SCHEMA = "part int, file string, documents long, tokens long"
TOKENS_PER_READ = 256 * 1024


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    percentile: float = 90,
    files: int | None = None,
) -> None:
    """Tokenize all documents and write them to ``folder``.

    The folder must be on a file system accessible to Arrow and must not already contain a corpus.
    At most ``files`` files are written, by default one per shuffle partition. Null or empty text is
    encoded as just the end-of-document token. Rows with duplicate ids are all written, ordered by
    text, and null ids sort last. Empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    spark = documents_df.sparkSession
    make_folder(spark, folder)
    id_order = asc_nulls_last("doc_id")
    partitioned_df = select_id_and_text(documents_df).repartitionByRange(
        files or get_shuffle_partitions(documents_df), id_order
    )
    write_partition = partial(
        _write_part,
        folder=qualify_path(spark, folder),
        vocabulary=vocabulary,
        percentile=percentile,
    )
    map_batches(
        partitioned_df.sortWithinPartitions(id_order, "text"),
        write_partition,
        MANIFEST_SCHEMA,
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is safe here because the manifest has only one row per file.
    token_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    files_df = manifest_df.select(
        "file", token_offset.alias("first_token")
    ).repartition(max(1, manifest_df.count()))
    read_partition = partial(_read_parts, folder=qualify_path(spark, folder))
    return map_batches(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileWriter:
    """Appends documents to a stream, buffering only the indexes and less than one block of token ids."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self.stream, self.percentile = stream, percentile
        self.waiting = np.empty(0, TOKEN_ID_DTYPE)
        self.block_sizes: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.doc_ids: list[np.ndarray] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and the ``offsets`` that delimit them."""
        self.doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self.lengths.append(np.diff(offsets))
        self.waiting = np.concatenate((self.waiting, token_ids))
        self._write_blocks(len(self.waiting) // BLOCK_SIZE * BLOCK_SIZE)

    def finish(self) -> tuple[int, int]:
        """Write the last block, the indexes and the footer, and return the document and token counts."""
        self._write_blocks(len(self.waiting))
        block_sizes, lengths, doc_ids = map(
            np.concatenate, (self.block_sizes, self.lengths, self.doc_ids)
        )
        self.stream.write(
            np.concatenate(
                (sizes_to_offsets(block_sizes), sizes_to_offsets(lengths), doc_ids)
            ).astype("<i8")
        )
        self.stream.write(
            FOOTER.pack(len(block_sizes), len(lengths), len(doc_ids), SIGNATURE)
        )
        return len(lengths), int(lengths.sum())

    def _write_blocks(self, num_tokens: int) -> None:
        if num_tokens:
            data, offsets = encode_blocks(self.waiting[:num_tokens], self.percentile)
            self.stream.write(data)
            self.block_sizes.append(np.diff(offsets))
            self.waiting = self.waiting[num_tokens:]


class TokenFile:
    """A random-access reader for one token file. Also usable without Spark, e.g. in a training data loader."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_start = source.size() - FOOTER.size
        footer = source.read_at(FOOTER.size, max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(SIGNATURE):
            raise ValueError("This is not a complete token file")
        num_blocks, num_docs, num_doc_ids, _ = FOOTER.unpack(footer)
        index_bytes = 8 * (num_blocks + num_docs + num_doc_ids + 2)
        indexes = np.frombuffer(
            source.read_at(index_bytes, footer_start - index_bytes), "<i8"
        )
        self.block_bounds, self.bounds, doc_ids = np.split(
            indexes, [num_blocks + 1, num_blocks + num_docs + 2]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids), pa.nulls(num_docs - num_doc_ids, pa.int64())]
        )
        self.source = source

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.bounds[-1]:
            raise IndexError(f"The file has no tokens from {start} to {end}")
        block_offsets = self.block_bounds[
            start // BLOCK_SIZE : math.ceil(end / BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self.source.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: end - start]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches limited by token count."""
        for start, end in split_ranges_by_size(np.diff(self.bounds), TOKENS_PER_READ):
            doc_offsets = self.bounds[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:end],
                    "start": token_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(
                        self.tokens(doc_offsets[0], doc_offsets[-1]),
                        doc_offsets - doc_offsets[0],
                    ),
                }
            )


def _write_part(
    batches: Batches, folder: str, vocabulary: Vocabulary, percentile: float
) -> Batches:
    slices = iter_text_slices(batches, ENCODE_BATCH_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.pfor"
    file_system, path = _resolve_filesystem(f"{folder}/{file_name}")
    with file_system.open_output_stream(path) as stream:
        writer = TokenFileWriter(stream, percentile)
        for batch, texts in chain([first_slice], slices):
            writer.append(batch["doc_id"], *vocabulary.encode(texts))
        num_docs, num_tokens = writer.finish()
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            "documents": [num_docs],
            "tokens": [num_tokens],
        }
    )


def _read_parts(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(f"{folder}/{entry['file']}")
        with file_system.open_input_file(path) as source:
            yield from TokenFile(source).documents(entry["first_token"])


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
