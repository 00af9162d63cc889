"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier on
letter n-grams tells whether a text belongs to the languages that have the bit
set. The text's language is the one whose codeword lies nearest to the
classifiers' answers, where a wrong answer costs more the surer it is and the
better that classifier knows the language. If a second codeword lies nearly as
near, the text is flagged as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeshore.llm.words import text_slices

UNKNOWN = "und"

# N-grams are counted by a 16-bit hash, so a model holds 65,536 weights a bit at any corpus size.
GRAM = 3
HASH_BITS = 16

# Exhaustive codes for up to this many languages; longer lists get random codewords.
EXHAUSTIVE_LANGUAGES = 5
RANDOM_BITS_PER_DOUBLING = 15

AMBIGUOUS_BELOW = 0.05

SLICE_BYTES = 4 << 20

# Letters A-Z in lower case; every other ASCII character separates words.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """`codes` and `trust` have a row per language and a column per bit, `weights` a row per bit and a column per n-gram."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Codewords of n languages as rows of -1 and 1: every split of the languages in two, or random ones for long lists."""
    if n < 2:
        return np.empty((n, 0))
    if n <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(n)
    bits = RANDOM_BITS_PER_DOUBLING * math.ceil(math.log2(n))
    columns = np.array([rng.permutation(np.arange(n) % 2) for _ in range(bits)])
    return np.where(columns.T == 1, 1.0, -1.0)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts one after another, and each text's offset. Every text has at least one."""
    before, after, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", "  ", ""))
    texts = pc.binary_join_element_wise(before, pc.fill_null(texts.cast(pa.large_string()), ""), after, nothing)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _FOLD[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    keys = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    hashed = (keys * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
    # N-grams that would reach into the next text are read as blanks.
    starts = offsets - offsets[0]
    hashed = np.append(hashed, [0, 0])
    hashed[(starts[1:, None] - [1, 2]).ravel()] = 0
    hashed[np.append(keys == 0x202020, [False, False])] = 0
    return hashed, starts


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang). Rows without a lang, or whose text has no letter, teach nothing.

    Tasks send n-gram counts per language, and the driver receives at most 65,536 of them a language.
    """

    def count(batches):
        for batch in text_slices(batches, limit=SLICE_BYTES):
            hashed, starts = _grams(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            of_text = langs.indices.to_numpy()
            counts = np.bincount(
                np.repeat(of_text, np.diff(starts)).astype(np.int64) << HASH_BITS | hashed, minlength=len(langs.dictionary) << HASH_BITS
            )
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(seen >> HASH_BITS)), pa.array(seen & (1 << HASH_BITS) - 1), pa.array(counts[seen])],
                names=["lang", "gram", "n"],
            )

    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = rows.mapInArrow(count, "lang string, gram long, n long").where("gram > 0").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return _fit(counts.toArrow())


def _fit(counts: pa.Table) -> LanguageModel:
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(languages), 1 << HASH_BITS), 0.5)
    rows = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    table[rows, counts["gram"].to_numpy()] += counts["n"].to_numpy()
    table[:, 0] = 0.5
    shares = table / table.sum(axis=1, keepdims=True)

    codes = codewords(len(languages))
    if not codes.size:
        return LanguageModel(languages, codes, codes, np.empty((0, 1 << HASH_BITS), dtype=np.float32))
    # Each bit's classifier: the log-odds of an n-gram, every language counting alike.
    inside, outside = np.maximum(codes.T, 0), np.maximum(-codes.T, 0)
    weights = np.log((inside / np.maximum(inside.sum(1, keepdims=True), 1)) @ shares)
    weights -= np.log((outside / np.maximum(outside.sum(1, keepdims=True), 1)) @ shares)
    weights[:, 0] = 0
    # The answer a typical text of each language gives: its sureness sets the scale and how far to trust the bit.
    typical = np.maximum(codes * (shares @ weights.T), 1e-6)
    weights /= typical.mean(axis=0)[:, None]
    return LanguageModel(languages, codes, typical / typical.sum(axis=1, keepdims=True), weights.astype(np.float32))


def _decode(model: LanguageModel, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row of answers, and how much nearer it is than the second, from 0 to 1."""
    if len(model.languages) == 1:
        return np.zeros(len(answers), dtype=np.int64), np.ones(len(answers))
    losses = np.stack([np.exp(-2 * np.clip(answers * code, -5, 5)) @ trust for code, trust in zip(model.codes, model.trust, strict=True)], axis=1)
    first, second = np.partition(losses, 1, axis=1)[:, :2].T
    return losses.argmin(axis=1), (second - first) / second


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predicted(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (row, lang_pred, score, ambiguous), where `row` is the whole row of `documents`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in text_slices(batches, limit=SLICE_BYTES):
            hashed, starts = _grams(batch.column("text"))
            known = np.add.reduceat((hashed > 0).astype(np.int64), starts[:-1])
            answers = [np.add.reduceat(w[hashed].astype(np.float64), starts[:-1]) / np.maximum(known, 1) for w in model.weights]
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            if lettered.any():
                answers = np.stack(answers, axis=1) if answers else np.empty((len(batch), 0))
                best[lettered], score[lettered] = _decode(model, answers[lettered])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), names.take(pa.array(best)), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                names=["row", "lang_pred", "score", "ambiguous"],
            )

    text = F.col("text").cast("string")
    rows = documents.select(F.struct("*").alias("row"), text.alias("text"), has_letter(text).alias("lettered"))
    schema = StructType([StructField("row", documents.schema)])
    return rows.mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean"))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict from the text alone: doc_id, lang_pred, score (0 to 1) and ambiguous.

    A text that is null or has no letter gets `und` with score 0, as does every
    text if nothing was learned. `ambiguous` marks texts whose second language is
    nearly as near as the first; it is true for `und`. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _predicted(rows, model).select("row.doc_id", "lang_pred", "score", "ambiguous")


def in_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, with the predicted one as `lang`. All other columns are kept.

    Dropped are texts that are null or have no letter, and ambiguous ones, such as texts in two languages.
    """
    found = _predicted(documents, model).where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    return found.select([F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in documents.columns])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    found = predict_languages(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
