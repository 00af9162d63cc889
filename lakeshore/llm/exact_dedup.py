"""Exact duplicates by chunk recipes.

A text without its white space is cut into chunks at places that depend on the
text alone, so equal stretches give equal chunks wherever they stand. Each chunk
gets a short identifier, and the text's recipe is the ordered list of its chunks'
identifiers. Long texts cross the network once, as distinct chunks, to verify
that no two different chunks share an identifier; after that, texts are equal
exactly when their recipes are, and only recipes are compared and moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import ROW, numbered, saved
from lakeshore.llm.words import text_slices

# A chunk ends where the hash of the 8 bytes before it starts with 10 zero bits,
# about every 1024 bytes, but is never shorter or (save at the end) longer than this.
WINDOW = 8
ZERO_BITS = 10
SHORTEST, LONGEST = 256, 16384

_MIX = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def identify(chunk: bytes, seed: int) -> bytes:
    """A chunk's 16-byte identifier; another seed gives unrelated identifiers."""
    return xxhash.xxh3_128_digest(chunk, seed)


def chunk_ends(text: np.ndarray) -> list[int]:
    """Where the chunks of a text, an array of bytes, end. An empty text has no chunk."""
    n = len(text)
    if n == 0:
        return []
    candidates = np.empty(0, dtype=np.int64)
    if n > SHORTEST:
        windows = np.ndarray(n - WINDOW + 1, dtype="<u8", buffer=text, strides=(1,))
        candidates = np.flatnonzero((windows * _MIX) >> np.uint64(64 - ZERO_BITS) == 0) + WINDOW
    ends, at = [], 0
    while n - at > SHORTEST:
        i = np.searchsorted(candidates, at + SHORTEST)
        end = min(int(candidates[i]) if i < len(candidates) else n, at + LONGEST, n)
        ends.append(end)
        at = end
    if at < n:
        ends.append(n)
    return ends


def _chunked(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list[bytes]]]:
    """Per text: its code points with white space, the bytes without it, and their chunks."""
    for text in batch.column("text"):
        raw = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        code_points = int(np.count_nonzero((raw & 0xC0) != 0x80))
        plain = np.ascontiguousarray(raw[~_IS_SPACE[raw]])
        data = plain.tobytes()
        ends = chunk_ends(plain)
        yield code_points, data, [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=False)]


def text_recipes(documents: DataFrame, seed: int = 0, identifier: Callable[[bytes, int], bytes] = identify) -> DataFrame:
    """One row per document: ROW, doc_id, n_code_points, text_sha256 and recipe, its chunk identifiers joined in order.

    The checksum is of the text without white space. A null text counts as empty and has an empty recipe.
    """

    def cook(batches):
        for batch in text_slices(batches):
            rows = [
                (points, hashlib.sha256(data).hexdigest(), b"".join(identifier(c, seed) for c in chunks))
                for points, data, chunks in _chunked(batch)
            ]
            points, digests, recipes = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW), batch.column("doc_id"), pa.array(points, pa.int64()), pa.array(digests, pa.string()), pa.array(recipes, pa.binary())],
                names=[ROW, "doc_id", "n_code_points", "text_sha256", "recipe"],
            )

    rows = F.col(ROW) if ROW in documents.columns else F.monotonically_increasing_id()
    return _texts(documents, rows.alias(ROW)).mapInArrow(cook, f"{ROW} long, doc_id long, n_code_points long, text_sha256 string, recipe binary")


def ambiguous_identifiers(documents: DataFrame, seed: int = 0, identifier: Callable[[bytes, int], bytes] = identify) -> DataFrame:
    """Identifiers that stand for more than one chunk, found by comparing the chunks themselves."""

    def cut(batches):
        for batch in text_slices(batches):
            chunks = list({c for _, _, chunks in _chunked(batch) for c in chunks})
            yield pa.RecordBatch.from_arrays(
                [pa.array([identifier(c, seed) for c in chunks], pa.binary()), pa.array(chunks, pa.binary())], names=["id", "chunk"]
            )

    distinct = _texts(documents).mapInArrow(cut, "id binary, chunk binary").distinct()
    return distinct.groupBy("id").count().where("count > 1").select("id")


def _texts(documents: DataFrame, *more: Column) -> DataFrame:
    return documents.select(*more, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _grouped(documents: DataFrame, identifier: Callable[[bytes, int], bytes]) -> DataFrame:
    """The rows of `equal_text_groups` with their ROW."""
    seed = 0
    while not ambiguous_identifiers(documents, seed, identifier).isEmpty():
        seed += 1
    recipes = saved(text_recipes(documents, seed, identifier), "text-recipes")
    best = F.struct((-F.col("n_code_points")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = recipes.groupBy("recipe").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        ROW,
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col("best")[ROW]).alias("kept"),
        "text_sha256",
    )


def equal_text_groups(documents: DataFrame, identifier: Callable[[bytes, int], bytes] = identify) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256.
    Of each group the row with the most code points stays, then the smallest
    doc_id (a null id last), then one of the repeated rows. Null and blank texts
    are equal. Other columns are ignored.
    """
    return _grouped(documents, identifier).drop(ROW)


def without_equal_texts(documents: DataFrame) -> DataFrame:
    """One document of each group of equal texts, see `equal_text_groups`. All columns are kept."""
    rows = numbered(documents)
    kept = saved(_grouped(rows, identify).where("kept").select(ROW), "distinct-texts")
    return rows.join(kept, ROW, "left_semi").select(documents.columns)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return equal_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
