"""Find licence phrases and notices in texts by votes of word k-grams for diagonals.

Where a text holds a notice, every k-gram they share stands as far behind its place
in the notice as the others: on one diagonal. All k-grams of all texts are joined
with the few of the notices, and hits are counted for each diagonal. A word more
or less in a copy moves the rest of it to a neighbouring diagonal, so those are
merged. Spans with enough votes are then compared with the notice word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.license_notices import MORE_PHRASES, NOTICES, PHRASES
from lakeshore.llm.storage import saved
from lakeshore.llm.words import CodedWords, code_words, hash_words, mapped_bytes, text_slices

# Phrases are found by their pairs of words, notices by five words.
PHRASE_GRAM = 2
NOTICE_GRAM = 5

# The part of a notice's k-grams that a copy must hold.
LEAST_SIMILARITY = 0.8

# Diagonals of one copy are no further apart than this many words.
DRIFT = 16

SLICE_BYTES = 4 << 20

# Words are runs of letters, digits and all characters beyond ASCII; a table for their bytes in lower case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTES = np.full(256, 0x20, dtype=np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 0x20), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _BYTES[_first : _last + 1] = np.arange(_first, _last + 1) + _shift

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Notice:
    """A text to find. A phrase must stand in full; of a longer notice, most of it is enough."""

    label: str
    text: str
    phrase: bool

    @property
    def gram(self) -> int:
        return PHRASE_GRAM if self.phrase else NOTICE_GRAM


KNOWN_NOTICES = [
    *[Notice(label, text, True) for text, label in (PHRASES | MORE_PHRASES).items()],
    *[Notice(label, text, False) for label, text in NOTICES.items()],
]


def notice_words(texts: pa.Array) -> CodedWords:
    """The words of texts, A-Z in lower case."""
    return code_words(mapped_bytes(texts, _BYTES))


def word_grams(coded: CodedWords, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of k words within a text, with the number of the text and the first word's place in it."""
    lengths = np.diff(coded.offsets)
    of_text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(coded.codes)) - coded.offsets[of_text]
    first = np.flatnonzero(place + k <= lengths[of_text])
    words = hash_words(coded.distinct)[coded.codes]
    grams = np.full(len(first), k, dtype=np.uint64)
    for i in range(k):
        grams = (grams ^ words[first + i]) * _STEP
        grams ^= grams >> np.uint64(32)
    return grams, of_text[first], place[first]


def _notice_grams(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    rows = []
    for number, notice in enumerate(notices):
        grams, _, places = word_grams(notice_words(pa.array([notice.text])), notice.gram)
        if len(grams) == 0:
            raise ValueError(f"a notice needs at least {notice.gram} words: {notice.text!r}")
        least = len(grams) if notice.phrase else int(np.ceil(LEAST_SIMILARITY * len(grams)))
        rows += [(g, number, at, notice.phrase, notice.gram, least) for g, at in zip(grams.view(np.int64).tolist(), places.tolist(), strict=True)]
    return spark.createDataFrame(rows, "gram long, notice int, at int, phrase boolean, words int, least int")


def _candidates(texts: DataFrame, notices: list[Notice]) -> DataFrame:
    """Rows (row, notice, first, last): the words of a text that may be a notice."""

    def hash_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            coded, rows = notice_words(batch.column("text")), batch.column("row").to_numpy()
            for k in sorted({notice.gram for notice in notices}):
                grams, of_text, places = word_grams(coded, k)
                columns = [pa.array(rows[of_text]), pa.array(places, pa.int32()), pa.array(grams.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "place", "gram"])

    grams = texts.select("row", "text").mapInArrow(hash_grams, "row long, place int, gram long")
    # The notices are given by the caller and fit into every task.
    hits = grams.join(F.broadcast(_notice_grams(texts.sparkSession, notices)), "gram")
    diagonals = hits.groupBy("row", "notice", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.min("place").alias("first"),
        F.max(F.col("place") + F.col("words") - 1).alias("last"),
        *[F.max(c).alias(c) for c in ("phrase", "least")],
    )
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(in_order)
    spans = diagonals.withColumn("opens", (F.col("phrase") | F.coalesce(gap > DRIFT, F.lit(True))).cast("int"))
    spans = spans.withColumn("span", F.sum("opens").over(in_order))
    merged = spans.groupBy("row", "notice", "span").agg(
        F.sum("votes").alias("votes"), F.max("least").alias("least"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.where("votes >= least").select("row", "notice", "first", "last")


def _verified(candidates: DataFrame, texts: DataFrame, notices: list[Notice]) -> DataFrame:
    """Rows (row, spans) of the candidates that are as similar to their notice as they must be."""
    wanted = []
    for notice in notices:
        words = notice_words(pa.array([notice.text]))
        wanted.append(words.distinct.take(pa.array(words.codes)).to_pylist())
    span = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("similarity", pa.float64())])

    def runs(words: list[str], k: int) -> set[tuple[str, ...]]:
        return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            coded, found = notice_words(batch.column("text")), []
            for start, candidates in zip(coded.offsets, batch.column("candidates").to_pylist(), strict=False):
                spans = []
                for c in candidates:
                    notice, model = notices[c["notice"]], wanted[c["notice"]]
                    words = coded.distinct.take(pa.array(coded.codes[start + c["first"] : start + c["last"] + 1])).to_pylist()
                    all_runs = runs(model, notice.gram)
                    similarity = float(words == model) if notice.phrase else len(all_runs & runs(words, notice.gram)) / len(all_runs)
                    if similarity >= LEAST_SIMILARITY:
                        spans.append((notice.label, notice.text if notice.phrase else None, c["first"], len(words), similarity))
                found.append([dict(zip(span.names, s, strict=True)) for s in sorted(spans, key=lambda s: (s[2], s[0]))])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(span))], names=["row", "spans"])

    listed = candidates.groupBy("row").agg(F.collect_list(F.struct("notice", "first", "last")).alias("candidates"))
    schema = "row long, spans array<struct<label: string, phrase: string, first: long, words: long, similarity: double>>"
    return texts.select("row", "text").join(listed, "row").mapInArrow(verify, schema)


def license_spans(documents: DataFrame, notices: list[Notice] = KNOWN_NOTICES) -> DataFrame:
    """Where texts hold licence phrases and notices: one row (doc_id, n_words, spans) for each row of (doc_id, text).

    A span has the `label` of its notice, the `phrase` if it is one, its `first` word
    counted from 0, its number of `words`, and its `similarity`: the part of the
    notice's runs of five words that it holds, 1 for phrases. Spans are in the order
    of the text and may overlap. Null texts have no words. Repeated rows and null ids
    are kept, other columns ignored.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = saved(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", n_words, "text"), "numbered-texts")
    found = _verified(saved(_candidates(texts, notices), "license-candidates"), texts, notices)
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").select("doc_id", "n_words", spans)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often and where each document names one of the main licences, and all licences found in it."""
    found = license_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named = F.filter("spans", lambda s: s["phrase"].isin(*PHRASES))
    places = F.transform(named, lambda s: s["first"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
    )
