"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted with an FM-index for each shard of the texts of a language. The
index holds, for every place of the sorted shard, the word before it, and for every
place of the shard sorted backwards, the word after it. A word is an interval of
the first. The words found there extend it to the left, and in sorted order they
give the intervals of the longer phrases in the second, where phrases are extended
to the right. Counts of all shards are added up for each length, and only phrases
that are frequent as a whole are extended further.

A shard's index lives in its task and is built anew for each length, so nothing but
phrases and counts is ever moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.sieve import passes, sieve_of
from lakeshore.llm.storage import saved
from lakeshore.llm.words import code_words, hash_words, mapped_bytes, text_slices

LONGEST_PHRASE = 3
LEAST_COUNT = 10

# A phrase is left out if a longer one makes up at least this part of its occurrences.
COVERED_PERCENT = 50

TOP_PHRASES = 2000

# Text in a shard; a longer single text is a shard of its own.
SHARD_BYTES = 2 << 20

# Phrases sent from a task at once.
BATCH_ROWS = 1 << 16

UNKNOWN_LANGUAGE = "und"

_SPACE, _BREAK = 0x20, 0x0A
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[0x41:0x5B] += 0x20
_BYTES[0x09] = _SPACE
_BYTES[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


@dataclass
class PhraseIndex:
    """Word i of `words` has the id i + 1; id 0 stands between pieces of text, which no phrase crosses.

    `starts` has the interval of each id, the same in both orders. `before` has the id
    before each place, places being sorted by what follows. `after` has the id after
    each place, places being sorted by what comes before. Ties beyond the longest
    phrase do not matter.
    """

    words: pa.Array
    starts: np.ndarray
    before: np.ndarray
    after: np.ndarray


def word_ids(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The ids of all words in order, with a 0 before each piece and at the end, and the distinct words."""
    plain = mapped_bytes(texts, _BYTES)
    coded = code_words(plain)
    _, offsets, data = plain.buffers()
    raw = np.frombuffer(data, dtype=np.uint8)
    in_word = np.zeros(len(raw) + 1, dtype=bool)
    in_word[1:] = (raw != _SPACE) & (raw != _BREAK)
    first = in_word[1:] & ~in_word[:-1]
    text_starts = np.frombuffer(offsets, dtype=np.int64)[:-1]
    text_starts = text_starts[text_starts < len(raw)]
    first[text_starts] = in_word[1:][text_starts]
    pieces = np.cumsum(raw == _BREAK, dtype=np.int32)[first]
    opens = np.ones(len(pieces), dtype=bool)
    opens[1:] = pieces[1:] != pieces[:-1]
    filled = coded.offsets[:-1]
    opens[filled[filled < len(opens)]] = True
    return np.append(np.insert(coded.codes + 1, np.flatnonzero(opens), 0), 0), coded.distinct.cast(pa.string())


def phrase_index(texts: pa.Array) -> PhraseIndex:
    ids, words = word_ids(texts)
    size = len(words) + 1
    before, after = np.roll(ids, 1), np.roll(ids, -1)
    starts = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=size))])
    return PhraseIndex(words, starts, before[np.argsort(ids * size + after)], after[np.argsort(ids * size + before)])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start in a sorted array."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def extended_left(index: PhraseIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of ids as (first, second), and where their intervals in the backward order start. These cover all places."""
    size = len(index.words) + 1
    found = np.sort(np.repeat(np.arange(size), np.diff(index.starts)) * size + index.before)
    starts = _runs(found)
    return found[starts] % size, found[starts] // size, starts


def extended_right(index: PhraseIndex, starts: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the `kept` phrases of those whose intervals start at `starts`: the phrase's number, the id after it, and how often."""
    size = len(index.words) + 1
    lengths = np.diff(np.append(starts, len(index.after)))
    places = np.repeat(kept, lengths)
    found = np.sort(np.repeat(np.flatnonzero(kept), lengths[kept]) * size + index.after[places])
    runs = _runs(found)
    return found[runs] // size, found[runs] % size, np.diff(np.append(runs, len(found)))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of (lang, text) in shards of one language each."""

    def split(parts: list[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
        table = pa.Table.from_batches(parts)
        for lang in pc.unique(table["lang"]).to_pylist():
            yield lang, table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()

    held, size = [], 0
    for part in text_slices(batches, limit=SHARD_BYTES):
        held.append(part)
        size += pc.sum(pc.binary_length(part["text"])).as_py() or 0
        if size >= SHARD_BYTES:
            yield from split(held)
            held, size = [], 0
    if held:
        yield from split(held)


def _keys(lang: str, *words: np.ndarray) -> np.ndarray:
    """64-bit keys of phrases of a language, given as hashes of their words."""
    keys = np.full(len(words[0]), hash_words(pa.array([lang]))[0])
    for word in words:
        keys = (keys ^ word) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def _sieve(phrases: DataFrame) -> np.ndarray:
    """The sieve of phrases (lang, phrase) that all have the same number of words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                words = pc.split_pattern(batch["phrase"].filter(pc.equal(batch["lang"], lang)), " ")
                hashes = hash_words(words.flatten()).reshape(len(words), -1)
                yield pa.RecordBatch.from_arrays([pa.array(_keys(lang, *hashes.T).view(np.int64))], names=["key"])

    return sieve_of(phrases.select("lang", "phrase").mapInArrow(hashed, "key long"))


def _counted(texts: DataFrame, count: Callable[[str, pa.Array], tuple[list[pa.Array], np.ndarray]]) -> DataFrame:
    """Add up the phrases, given as columns of words, and counts that `count` finds in each shard: rows (lang, phrase, n)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches):
            words, n = count(lang, shard)
            phrases = pc.binary_join_element_wise(*words, " ") if len(words) > 1 else words[0]
            langs = pa.array([lang]).take(pa.array(np.zeros(len(n), dtype=np.int64)))
            found = pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(n)], names=["lang", "phrase", "n"])
            yield from (found.slice(at, BATCH_ROWS) for at in range(0, len(n), BATCH_ROWS))

    return texts.mapInArrow(rows, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count the words, pairs and triples of (lang, text): three tables (lang, phrase, n).

    Pairs and triples are those found at least `least` times in their language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))
    context = documents.sparkSession.sparkContext

    def words(lang: str, shard: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        coded = code_words(mapped_bytes(shard, _BYTES))
        return [coded.distinct], np.bincount(coded.codes, minlength=len(coded.distinct))

    single = saved(_counted(texts, words), "word-counts")
    frequent_words = context.broadcast(_sieve(single.where(F.col("n") >= least)))

    def known_pairs(lang: str, index: PhraseIndex) -> tuple[np.ndarray, ...]:
        """The pairs of frequent words: first, second, start, count, and the hashes of all words by id."""
        hashes = np.append(np.zeros(1, dtype=np.uint64), hash_words(index.words))
        frequent = passes(frequent_words.value, _keys(lang, hashes))
        frequent[0] = False
        first, second, starts = extended_left(index)
        return first, second, starts, frequent[first] & frequent[second], hashes

    def pairs(lang: str, shard: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        index = phrase_index(shard)
        first, second, starts, kept, _ = known_pairs(lang, index)
        n = np.diff(np.append(starts, len(index.before)))
        return [index.words.take(pa.array(ids[kept] - 1)) for ids in (first, second)], n[kept]

    double = saved(_counted(texts, pairs).where(F.col("n") >= least), "pair-counts")
    frequent_pairs = context.broadcast(_sieve(double))

    def triples(lang: str, shard: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        index = phrase_index(shard)
        first, second, starts, kept, hashes = known_pairs(lang, index)
        kept &= passes(frequent_pairs.value, _keys(lang, hashes[first], hashes[second]))
        phrase, third, n = extended_right(index, starts, kept)
        both = (third > 0) & passes(frequent_pairs.value, _keys(lang, hashes[second[phrase]], hashes[third]))
        phrase, third, n = phrase[both], third[both], n[both]
        return [index.words.take(pa.array(ids - 1)) for ids in (first[phrase], second[phrase], third)], n

    return single, double, saved(_counted(texts, triples).where(F.col("n") >= least), "triple-counts")


def _part(words: int) -> Column:
    """The first words of a phrase, or the last ones if negative."""
    return F.substring_index("phrase", " ", words)


def collocations(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Score the phrases of two and three words in each language: rows (lang, phrase, a, l, r, n, score).

    `a` is how often the phrase is found within a piece of text between punctuation
    marks or line breaks, at least `least` times. It is cut in two where this makes it
    least remarkable, and its parts are found `l` and `r` times. The score is a
    million times a * a / (l * r), rounded down. `n` is the number of all words of the
    language. Phrases that mostly occur inside a longer one are left out. A-Z are
    lower-cased; null texts are empty, and a null lang is "und". Repeated rows count
    as often as they occur, other columns are ignored.
    """
    single, double, triple = phrase_counts(documents, least)
    sizes = single.groupBy("lang").agg(F.sum("n").alias("words"))
    known = single.where(F.col("n") >= least).unionByName(double)

    def cut(k: int, words: int) -> Column:
        return F.struct(F.lit(k).alias("k"), _part(k).alias("left"), _part(k - words).alias("right"))

    cuts = double.select("lang", "phrase", F.col("n").alias("a"), cut(1, 2).alias("cut")).unionByName(
        triple.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array(cut(1, 3), cut(2, 3))).alias("cut"))
    )
    left, right = (known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    parted = cuts.select("lang", "phrase", "a", "cut.*").join(left, ["lang", "left"]).join(right, ["lang", "right"])
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * 1000000 * a) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    scored = parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = triple.select("lang", F.explode(F.array(_part(2), _part(-2))).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= COVERED_PERCENT * F.col("a")
    found = scored.join(longer, ["lang", "phrase"], "left").where(~covered).join(sizes, "lang")
    return found.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most remarkable phrases of each language."""
    found = collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= TOP_PHRASES)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
