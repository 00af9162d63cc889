"""Token ids of a corpus as ORC files that readers can split by stripe and prune by document id.

Each row is one document: `doc_id`, `n_tokens`, `checksum` and `ids`. Rows are in
ascending doc_id order within and across files (file names follow the order).
ORC stores the ids run-length encoded, keeps row indexes with the smallest and
largest doc_id of every stretch of rows, and a Bloom filter on doc_id, so a
lookup of a few documents skips nearly everything else.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.token_encoding import tokenizer_definition, word_encoder
from lakeshore.llm.words import text_slices
from lakeshore.operators.windows import prior_sum
from lakeshore.session import work_dir

END_ID = 2
ROWS_PER_INDEX_ENTRY = 1000


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    raw = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
    return np.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], dtype=np.int64)


def encode_documents(documents: DataFrame, definition, end_id: int = END_ID) -> DataFrame:
    """One row per document: doc_id, n_tokens, checksum and ids, the text's token ids followed by `end_id`.

    A null or blank text has the end id alone. Other columns are ignored.
    """

    def encode(batches):
        encoder = word_encoder(definition.value)
        for batch in text_slices(batches):
            ids, offsets = encoder.encode_texts(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(_checksums(ids, offsets)), lists],
                names=["doc_id", "n_tokens", "checksum", "ids"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, checksum long, ids array<int>")


def write_token_files(documents: DataFrame, path: str, definition, end_id: int = END_ID) -> None:
    """Encode documents and write their ids to ORC files at `path`, in ascending doc_id order (nulls first).

    Documents are dealt into ranges of doc_id before they are encoded, so each
    task encodes and writes its own range. Rows of equal doc_id are ordered by
    token count and checksum.
    """
    dealt = documents.select("doc_id", "text").repartitionByRange("doc_id")
    (
        encode_documents(dealt, definition, end_id)
        .sortWithinPartitions("doc_id", "n_tokens", "checksum")
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", str(ROWS_PER_INDEX_ENTRY))
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The rows (doc_id, n_tokens, checksum, ids) of the files; `wanted`, a condition on doc_id, prunes stripes."""
    rows = spark.read.orc(path)
    return rows if wanted is None else rows.where(wanted)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, one row per document: doc_id, start, n_tokens, ids_crc32.

    `start` is the number of ids of all documents before it in file order. Lengths
    and checksums are taken from the ids themselves.
    """

    def measure(batches):
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            offsets = offsets - offsets[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(_checksums(ids, offsets))],
                names=["file", "doc_id", "n_tokens", "ids_crc32"],
            )

    file_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    rows = spark.read.orc(path).select(file_number.alias("file"), "doc_id", "ids")
    measured = rows.mapInArrow(measure, "file long, doc_id long, n_tokens long, ids_crc32 long")
    started = prior_sum(measured, [], ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", F.col("file"), "start")
    return started.select("doc_id", F.col("start").cast("long").alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and report them as read back."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_definition(spark))
    return token_file_index(spark, path)
