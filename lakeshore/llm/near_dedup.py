"""Near duplicates by an inverted join of MinHash signature coordinates.

A document is the set of its five-word shingles. A signature has 32 coordinates,
and two documents agree in each with a chance equal to the similarity of their
sets. Documents are posted under their (coordinate, value) pairs, and pairs that
agree in at least 16 coordinates are compared on their full sets. Two documents
at the threshold of 0.85 agree in fewer with a chance below one in a million.

Only a prefix is posted: of two documents that agree in 16 of 32 coordinates, one
of the 17 rarest values of each is shared, so frequent values, such as those from
passages that many documents quote, are skipped.

Equal sets are one node of the link graph from the start. Shingles that no other
posted document has bound the overlap a document can reach, which rules out most
variants of a much copied text without comparing them. In a posting list, every
document is first compared with a few leaders, those with the fewest shingles of
their own, which joins large groups of copies in linear time; then only documents
that are still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.storage import ROW, numbered, saved
from lakeshore.llm.words import code_words, hash_words, text_slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85

# Smaller than elsewhere, as all shingles of a slice are held in several arrays.
SLICE_BYTES = 4 << 20

COORDINATES = 32
AGREEING = 16
LEADERS = 3

_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEYS = np.random.default_rng(20240101).integers(1, 2**63, size=(2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, one text after another, and the texts' offsets.

    A text with fewer than five words has its whole sequence as one shingle; one without words has none.
    """
    coded = code_words(texts, lower=True)
    lengths = np.diff(coded.offsets)
    words = _mixed(hash_words(coded.distinct) + np.uint64(1))[coded.codes]
    # Blanks after each text, so that a shingle of a short text covers just its words.
    padded = np.zeros(len(words) + SHINGLE_WORDS * len(lengths), dtype=np.uint64)
    starts = coded.offsets[:-1] + SHINGLE_WORDS * np.arange(len(lengths))
    padded[np.arange(len(words)) + SHINGLE_WORDS * np.repeat(np.arange(len(lengths)), lengths)] = words
    count = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    of_text = np.repeat(np.arange(len(lengths)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[of_text]
    shingles = np.zeros(len(at), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = shingles * _STEP + padded[at + i]
    shingles = _mixed(shingles)
    order = np.lexsort((shingles, of_text))
    shingles, of_text = shingles[order], of_text[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (of_text[1:] != of_text[:-1])
    return shingles[new], np.searchsorted(of_text[new], np.arange(len(lengths) + 1))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def signatures(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_digest (equal for equal sets) and signature (null for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            shingles, offsets = shingle_sets(batch.column("text"))
            filled = np.diff(offsets) > 0
            least = np.zeros((int(filled.sum()), COORDINATES), dtype=np.uint64)
            if len(least):
                for k, (add, times) in enumerate(_KEYS.T):
                    least[:, k] = np.minimum.reduceat(_mixed((shingles ^ add) * times), offsets[:-1][filled])
            signature = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(filled)]) * COORDINATES, pa.int32()), pa.array(least.ravel().view(np.int64))
            )
            digests = [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), signature],
                names=["doc_id", "n_shingles", "set_digest", "signature"],
            )

    return _ids_and_texts(documents).mapInArrow(sign, "doc_id long, n_shingles long, set_digest binary, signature array<long>")


def full_sets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and its shingles."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(*shingle_sets(batch.column("text")))], names=["doc_id", "shingles"])

    return _ids_and_texts(documents).mapInArrow(shingle, "doc_id long, shingles array<long>")


def posting_lists(signed: DataFrame) -> DataFrame:
    """Post rows (id, signature) under their rarest coordinate values: rows (coordinate, value, id, posted).

    `posted` holds the keys of all lists an id is posted in (see `_list_key`).
    Values that no other row has are counted as part of the prefix but not posted.
    """
    elements = signed.select("id", F.posexplode("signature").alias("coordinate", "value"))
    shared = elements.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = elements.join(shared, ["coordinate", "value"])
    ranked = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "coordinate", "value"))).alias("found"))
    # Of the prefix, the values this row has alone take the first places.
    places = F.size("found") - F.lit(AGREEING - 1)
    posts = ranked.where(places > 0).select("id", F.slice("found", F.lit(1), places).alias("posts"))
    keys = F.transform("posts", lambda x: _list_key(x["coordinate"], x["value"]))
    return posts.select(F.explode("posts").alias("post"), "id", keys.alias("posted")).select("post.coordinate", "post.value", "id", "posted")


def _list_key(coordinate: Column, value: Column) -> Column:
    return F.xxhash64(coordinate, value)


def _similar(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b), those whose signatures agree often enough and whose full sets are similar.

    `known` has (id, signature, shingles).
    """
    a, b = (known.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    similar = F.when(agree >= AGREEING, 100 * both >= SIMILAR_PERCENT * either)
    return pairs.join(a, "a").join(b, "b").where(similar).select("a", "b")


def _linkable_posts(posts: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to posts the size of their set and how many of its shingles others have; drop those that can have no link.

    Two similar sets overlap in at least 85 % of each, and only in shingles that both have.
    """
    owners = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = owners.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("id")).where("n = 1").groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    sizes = sets.select(F.col("doc_id").alias("id"), F.size("shingles").alias("size")).join(alone, "id", "left")
    sizes = sizes.select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"))
    return posts.join(sizes.where(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("size")), "id")


def _can_link(a: Column, b: Column) -> Column:
    """Whether two sets, given as (size, shared), can overlap enough."""
    return (100 + SIMILAR_PERCENT) * F.least(a["shared"], b["shared"]) >= SIMILAR_PERCENT * (a["size"] + b["size"])


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Link documents with similar shingle sets and return one row per document.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (whether that is its own). Null texts and
    texts without words are linked with nothing, as are rows without a doc_id.
    Of rows that repeat a doc_id each is linked by its own text. Other columns are ignored.
    """
    signed = saved(signatures(documents), "signatures")
    # One node for each distinct set: the smallest id that has it.
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(
        linkable.groupBy("set_digest").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "distinct-sets"
    )
    nodes = classes.select("id", "signature")
    posts = saved(posting_lists(nodes), "posting-lists")
    posted = posts.select(F.col("id").alias("doc_id")).distinct()
    sets = saved(full_sets(documents.join(posted, "doc_id", "left_semi")), "shingle-sets")

    posts = saved(_linkable_posts(posts, sets), "linkable-posts").withColumn("set", F.struct("size", "shared"))
    known = sets.withColumnRenamed("doc_id", "id").join(posts.select("id").distinct(), "id", "left_semi")
    known = saved(known.join(nodes, "id"), "linkable-sets")

    own = 1 - F.col("shared") / F.col("size")
    chosen = [F.min(F.struct(own.alias("own"), F.xxhash64("id", F.lit(i)).alias("order"), "id", "set")) for i in range(LEADERS)]
    leaders = posts.groupBy("coordinate", "value").agg(*[x.alias(f"l{i}") for i, x in enumerate(chosen)])
    leaders = leaders.select("coordinate", "value", F.array_distinct(F.array(*[F.struct(f"l{i}.id", f"l{i}.set") for i in range(LEADERS)])).alias("l"))
    led = posts.join(leaders, ["coordinate", "value"]).select("id", "set", F.explode("l").alias("l"))
    led = led.where((F.col("id") != F.col("l.id")) & _can_link(F.col("set"), F.col("l.set")))
    links = saved(_similar(led.select(_ordered(F.col("id"), F.col("l.id"))).distinct(), known), "links")

    reached = connected_components(links)
    grouped = posts.join(reached, "id", "left").select("coordinate", "value", "id", "set", "posted", F.coalesce("component", "id").alias("component"))
    open_lists = grouped.groupBy("coordinate", "value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    left = saved(grouped.join(open_lists.select("coordinate", "value"), ["coordinate", "value"], "left_semi"), "open-lists")
    other = left.toDF("coordinate", "value", "other", "other_set", "other_posted", "other_component")
    # Two documents that share several lists are paired in one of them only.
    first = F.array_min(F.array_intersect("posted", "other_posted")) == _list_key(F.col("coordinate"), F.col("value"))
    apart = F.col("component") < F.col("other_component")
    across = left.join(other, ["coordinate", "value"]).where(apart & _can_link(F.col("set"), F.col("other_set")) & first)
    more = _similar(across.select(_ordered(F.col("id"), F.col("other"))), known)
    reached = connected_components(saved(links.union(more), "links"))
    ids = classes.select("set_digest", "id").join(reached, "id", "left")
    components = ids.select(F.col("set_digest").alias("digest"), F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(components, signed["set_digest"] == components["digest"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest doc_id (null last). All columns are kept.

    Documents are told apart by row, so repeated ids and rows without one are compared like all others.
    """
    rows = numbered(documents)
    groups = near_duplicate_components(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    groups = saved(groups, "near-duplicates")
    several = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component_id")
    members = rows.select(ROW, "doc_id").join(groups.join(several, "component_id"), ROW)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    extra = saved(members.join(first, "component_id").where(F.col(ROW) != F.col("first")[ROW]).select(ROW), "extra-copies")
    return rows.join(extra, ROW, "left_anti").select(documents.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
