"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one to three words. A context is retained if the
words that follow it diverge from what its suffix predicts: predicting each
occurrence from all others must be clearly better with the context than without.
Nothing else limits the contexts, so they grow with the corpus. A word is scored
in the state of the longest retained suffix of the text before it.

In a state, a word seen n times of N has the probability (n - 1) / N plus its
probability in the state's suffix times the share of distinct followers, so
words seen once there say nothing of their own. The root gives known words their
share of the tokens, less the share of words seen once, which is kept for unknown
words. All unknown words are one symbol.

A text's score is a sum over the sequences of one to four words in it: a word seen
twice in a state adds what the state gives it beyond its suffix, and a retained
context adds its share of distinct followers to the word after it. All these terms
are one table that grows with the corpus and is joined once. Tasks only hold the
most common sequences, and a sieve of fixed size that tells most sequences that
are not in the table; it saves work and changes no result.

Nearly every sequence of a corpus is rare, so there are about as many to count and
to look up as there are tokens. They travel as packed arrays: a slice of texts
gives one row for each range of keys instead of one for each sequence.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.sieve import passes, sieve_of
from lakeshore.llm.storage import dropped, saved, unsorted_joins
from lakeshore.llm.words import hashed_texts, text_slices

LONGEST_CONTEXT = 3

# Sequences that make up this share of all training tokens are known to every task.
COMMON_SHARE = 1e-5

# Smaller than elsewhere, as every token of a slice is held in several arrays.
SLICE_BYTES = 8 << 20

# Sequences are dealt into ranges of keys, each with those of about so many tokens.
RANGE_TOKENS = 1 << 20

# The followers of a context seen as often as this are dealt by themselves, as they may be too many for one range.
SPREAD_COUNT = 1 << 17

# Texts are scored in so many portions, one after another, as what a portion looks up takes several times its size on disk.
PORTIONS = 4

# A context must save this many nats over all its occurrences, about what storing it costs.
LEAST_GAIN = 20.0

BASE_COUNT = 0.1

ROOT = 0
_END = np.uint64(0x5BD1E9955BD1E995)
_TURN = 21


@dataclass
class SuffixTree:
    """`sequences` has a row (key, seen, count, gain, backoff) for every sequence of words that adds to a score.

    `gain` is the log10 probability of a single word in the root, or by how much its
    last word is likelier in the state of the others than their suffix makes it.
    `backoff` is the log10 weight a retained context leaves to its suffix, else null.
    `count` is null for sequences of several words.
    """

    tokens: int
    distinct: int
    unknown_share: float
    sequences: DataFrame


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each text followed by its end, and the texts' offsets."""
    words, offsets = hashed_texts(texts, lower=True)
    return np.insert(words, offsets[1:], _END), offsets + np.arange(len(offsets))


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of sequences followed by one more word."""
    return (keys << np.uint64(_TURN) | keys >> np.uint64(64 - _TURN)) ^ words


def _longer_key(key: str, word: str) -> Column:
    """The same as `_longer` for columns."""
    return F.shiftleft(key, _TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - _TURN)).bitwiseXOR(F.col(word))


def _contexts(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The key of the `length` words before each token, ROOT where the text has fewer."""
    keys = np.zeros(len(words), dtype=np.uint64)
    for back in range(length, 0, -1):
        keys[back:] = _longer(keys[back:], words[:-back])
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys[place < length] = ROOT
    return keys


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would stand among sorted keys, and whether it is there."""
    if len(sorted_keys) == 0:
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(keys).view(np.int64))


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64).view(np.uint64)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(words), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _range_bits(tokens: int) -> int:
    """How many of the first bits of a key tell its range."""
    return max(1, math.ceil(math.log2(max(tokens, 1) / RANGE_TOKENS)))


def _packed(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Sorted `groups`, each once, and for each column the values of every group as bytes."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])[: len(groups)])
    bounds = np.append(starts, len(groups))
    packed = [
        pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((bounds * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))])
        for c in columns
    ]
    return groups[starts], packed


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _follower_counts(texts: DataFrame, length: int, contexts: DataFrame, tokens: int) -> DataFrame:
    """What follows the given contexts (state, n): rows (state, word, n) of words seen there more than once.

    Rows without a word have the number of words seen once. Contexts without a word
    seen more than twice may be left out, and a few other contexts are counted too.
    """
    bits = _range_bits(tokens)
    spread = np.sort(_unsigned(contexts.where(F.col("n") >= SPREAD_COUNT).select("state").toArrow()["state"]))
    shared = texts.sparkSession.sparkContext.broadcast((sieve_of(contexts.select(F.col("state").alias("key"))), spread))
    low = np.uint64((1 << 32) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve, spread = shared.value
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words, offsets = _tokens(batch.column("text"))
            states = _contexts(words, offsets, length)
            passed = (states != ROOT) & passes(sieve, states)
            states, words = states[passed], words[passed]
            keys = _longer(states, words)
            places = np.where(_find(spread, states)[1], keys, states)
            # Equal sequences come together, and those of one context, which compress well.
            order = np.argsort(places & ~low | keys & low)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            n = np.diff(np.append(first, len(keys))).astype(np.uint32)
            picks = order[first]
            ranges, columns = _packed(places[picks] >> np.uint64(64 - bits), states[picks], words[picks], n)
            yield pa.RecordBatch.from_arrays([_signed(ranges), *columns], names=["range", "states", "words", "n"])

    def merge(table: pa.Table) -> pa.Table:
        states, words, n = _unpacked(table["states"], np.uint64), _unpacked(table["words"], np.uint64), _unpacked(table["n"], np.uint32)
        order = np.lexsort((words, states))
        states, words = states[order], words[order]
        first = np.flatnonzero(np.concatenate([[True], (states[1:] != states[:-1]) | (words[1:] != words[:-1])]))
        n = np.add.reduceat(n[order].astype(np.int64), first)
        states, words = states[first], words[first]
        start = np.flatnonzero(np.concatenate([[True], states[1:] != states[:-1]]))
        once = np.add.reduceat((n == 1).astype(np.int64), start)
        # Only a context that is not spread has all its followers here.
        kept = (np.maximum.reduceat(n, start) > 2) | _find(shared.value[1], states[start])[1]
        again = (n > 1) & np.repeat(kept, np.diff(np.append(start, len(states))))
        rest = kept & (once > 0)
        found = [np.concatenate([states[again], states[start][rest]]), np.concatenate([n[again], once[rest]])]
        followers = pa.concat_arrays([_signed(words[again]), pa.nulls(int(rest.sum()), pa.int64())])
        return pa.table({"state": _signed(found[0]), "word": followers, "n": found[1]})

    counted = texts.mapInArrow(count, "range long, states binary, words binary, n binary")
    return counted.groupBy("range").applyInArrow(merge, "state long, word long, n long")


def _judged(counted: DataFrame, contexts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Followers seen more than once, with whether their context is `retained`.

    `contexts` has (state, suffix), and `shorter` has the probability `p` of words (word) in every suffix (state).
    The rows (state, suffix, word, n, size, backoff, p, retained) have it as `p`.
    """
    once = F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0))
    sizes = counted.groupBy("state").agg(
        F.sum("n").alias("size"), (F.count("word") + once).alias("distinct"), once.alias("once"), F.max(F.when(F.col("word").isNotNull(), F.col("n"))).alias("most")
    )
    # Words seen once or twice never speak for a context, as they are predicted from their other occurrences.
    sizes = sizes.where("most > 2").join(contexts, "state").withColumn("backoff", F.col("distinct") / F.col("size"))
    sizes = saved(sizes.select("state", "suffix", "size", "once", "backoff"), "contexts")
    again = counted.where(F.col("word").isNotNull()).join(sizes.drop("once"), "state")
    known = saved(again.join(shorter.withColumnRenamed("state", "suffix"), ["suffix", "word"]), "followers")
    # An occurrence predicted from the others finds its word once less.
    left_out = F.col("n") * F.log((F.col("n") - 2) / F.col("size") / F.col("p") + F.col("backoff"))
    gains = known.groupBy("state").agg(F.sum(left_out).alias("gain")).join(sizes.select("state", "once", "backoff"), "state")
    kept = gains.select("state", (F.col("gain") + F.col("once") * F.log("backoff") > LEAST_GAIN).alias("retained"))
    judged = saved(known.join(kept, "state"), "judged-followers")
    dropped(counted, sizes, known)
    return judged


def grow_suffix_tree(texts: DataFrame) -> SuffixTree:
    """Learn a tree from all rows of (text). Each context length takes one pass over the texts."""
    texts = texts.select(F.col("text").cast("string").alias("text"))
    words = saved(_word_counts(texts), "word-counts")
    total, distinct, once = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum((F.col("count") == 1).cast("long")), F.lit(0))
    ).first()
    unknown_share = (once + 1) / (total + 2)
    root = F.lit(ROOT).cast("long")
    nothing = F.lit(None).cast("double")
    p = F.col("count") * (1 - unknown_share) / max(total, 1)
    terms = words.select(F.col("word").alias("key"), F.col("count").alias("seen"), "count", F.log10(p).alias("gain"), nothing.alias("backoff"))
    shorter = words.select(root.alias("state"), "word", p.alias("p"))
    followers = words.select(root.alias("state"), root.alias("suffix"), "word", F.col("count").alias("n"))
    judged = []
    for length in range(1, LONGEST_CONTEXT + 1):
        # A word seen more than twice after a context implies that the context itself was seen as often.
        longer = followers.where((F.col("n") > 2) & (F.col("word") != int(_END.astype(np.int64))))
        suffix = F.lit(ROOT).cast("long") if length == 1 else _longer_key("suffix", "word")
        contexts = longer.select(_longer_key("state", "word").alias("state"), suffix.alias("suffix"), "n")
        counted = saved(_follower_counts(texts, length, contexts, total), "follower-counts")
        with unsorted_joins(texts.sparkSession):
            judged.append(_judged(counted, contexts, shorter))
        followers = judged[-1]
        own = (F.col("n") - 1) / F.col("size")
        below = F.col("backoff") * F.col("p")
        shorter = followers.select("state", "word", F.when(F.col("retained"), own + below).otherwise(F.col("p")).alias("p"))
        retained, no_count = followers.where("retained"), F.lit(None).cast("long").alias("count")
        terms = terms.union(retained.select(_longer_key("state", "word"), "n", no_count, F.log10(1 + own / below), nothing))
        terms = terms.union(retained.select("state", "size", "backoff").distinct().select("state", "size", no_count, F.lit(0.0), F.log10("backoff")))
    sequences = terms.groupBy("key").agg(
        F.max("seen").alias("seen"), F.max("count").alias("count"), F.sum("gain").alias("gain"), F.max("backoff").alias("backoff")
    )
    tree = SuffixTree(total, distinct, unknown_share, saved(sequences, "sequences"))
    dropped(words, *judged)
    return tree


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score rows of (doc_id, text): doc_id, n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of the whole text and its end; `base_score` is
    that of single words with 0.1 added to every count. A null or blank text is
    its end alone. Every row gives one row, whatever its doc_id. Rows are told apart
    by their place in the table, so it should be one read from files.
    """
    base_total = tree.tokens + BASE_COUNT * (tree.distinct + 1)
    terms = tree.sequences.select(
        "key",
        "seen",
        "count",
        F.log10((F.col("count") + BASE_COUNT) / base_total).alias("word_base"),
        (F.col("gain") + F.coalesce("backoff", F.lit(0.0))).alias("term"),
    )
    common = terms.where(F.col("seen") >= COMMON_SHARE * tree.tokens).select("key", "word_base", "term").toArrow()
    order = np.argsort(_unsigned(common["key"]))
    shared = documents.sparkSession.sparkContext.broadcast(
        (
            _unsigned(common["key"])[order],
            common["word_base"].to_numpy()[order].astype(float),
            common["term"].to_numpy()[order],
            sieve_of(terms.where(F.col("count").isNull()).select("key")),
        )
    )
    bits = _range_bits(tree.tokens)
    unknown_word = math.log10(BASE_COUNT / base_total), math.log10(tree.unknown_share)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_base, common_term, sieve = shared.value
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words, offsets = _tokens(batch.column("text"))
            texts = np.repeat(np.arange(len(batch), dtype=np.uint32), np.diff(offsets))
            n_known, base, score = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch)), np.zeros(len(batch))
            # The row of its first text names a slice.
            name = batch.column("row")[0].as_py()
            for length in range(LONGEST_CONTEXT + 1):
                keys, of_text = words, texts
                if length:
                    contexts = _contexts(words, offsets, length)
                    keys = _longer(contexts, words)
                    passed = (contexts != ROOT) & (keys != ROOT) & passes(sieve, keys)
                    keys, of_text = keys[passed], texts[passed]
                order = np.argsort(keys)
                keys, of_text = keys[order], of_text[order]
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
                times = np.diff(np.append(first, len(keys))).astype(np.uint32)
                keys = keys[first]
                at, found = _find(common, keys)
                known = np.repeat(found, times)
                at, known_texts = np.repeat(at[found], times[found]), of_text[known]
                score += np.bincount(known_texts, common_term[at], len(batch))
                if not length:
                    n_known += np.bincount(known_texts, minlength=len(batch))
                    base += np.bincount(known_texts, common_base[at], len(batch))
                # What is still open is asked for once in a slice, with the texts that it stands in.
                keys, times, of_text = keys[~found], times[~found], of_text[~known]
                ranges = keys >> np.uint64(64 - bits)
                # The high halves are nearly always zeros, which take no room once compressed.
                _, (low, high) = _packed(np.repeat(ranges, times), of_text.astype(np.uint16), (of_text >> 16).astype(np.uint16))
                ranges, (keys, times) = _packed(ranges, keys, times)
                count = len(ranges)
                asked = {"keys": keys, "times": times, "low": low, "high": high}
                yield _rows(_ASKED, count, range=_signed(ranges), slice=pa.repeat(name, count), is_word=pa.repeat(not length, count), **asked)
            # What is known already goes the same way, in any range.
            _, sums = _packed(np.zeros(len(batch)), np.arange(len(batch), dtype=np.uint32), n_known, base, score)
            whole = pa.array([0, len(batch)], pa.int32())
            doc_ids, n_tokens = (pa.ListArray.from_arrays(whole, x) for x in (pa.concat_arrays([batch.column("doc_id")]), pa.array(np.diff(offsets))))
            sums = dict(zip(_SUMS, sums, strict=True))
            yield _rows(_ASKED, 1, range=pa.array([name % (1 << bits)]), slice=pa.array([name]), doc_ids=doc_ids, n_tokens=n_tokens, **sums)

    def pack(known: pa.Table) -> pa.Table:
        order = np.argsort(_unsigned(known["key"]))
        columns = _unsigned(known["key"]), known["word_base"].to_numpy().astype(float), known["term"].to_numpy()
        _, packed = _packed(np.zeros(len(order)), *(x[order] for x in columns))
        return pa.table([known["range"][:1], *packed], names=["range", "keys", "word_bases", "terms"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not len(asked):
            return _ANSWERS.empty_table()
        done, asked = asked.filter(asked["keys"].is_null()), asked.filter(asked["keys"].is_valid())
        done = done.select(_ANSWERS.names).cast(_ANSWERS)
        if not len(asked):
            return done
        at, found = _find(_unpacked(known["keys"], np.uint64), _unpacked(asked["keys"], np.uint64))
        base, term, is_count = np.zeros(len(at)), np.zeros(len(at)), np.zeros(len(at), dtype=bool)
        places = at[found]
        lengths = np.array([len(x) // 8 for x in asked["keys"].to_pylist()])
        is_word = np.repeat(asked["is_word"].to_numpy(), lengths).astype(bool)
        base[is_word], term[is_word] = unknown_word
        word_base = _unpacked(known["word_bases"], float)[places]
        is_count[found] = ~np.isnan(word_base)
        base[found] = np.where(np.isnan(word_base), unknown_word[0], word_base)
        term[found] = _unpacked(known["terms"], float)[places]
        texts = _unpacked(asked["high"], np.uint16).astype(np.int64) << 16 | _unpacked(asked["low"], np.uint16)
        times = _unpacked(asked["times"], np.uint32)
        names, slices = np.unique(asked["slice"].to_numpy(), return_inverse=True)
        # One sum for each text of a slice.
        texts, of = np.unique(np.repeat(np.repeat(slices, lengths), times) << 32 | texts, return_inverse=True)
        sums = [np.bincount(of, np.repeat(x, times), len(texts)) for x in (is_word & is_count, is_word * base, term)]
        slices, columns = _packed(texts >> 32, (texts & (1 << 32) - 1).astype(np.uint32), sums[0].astype(np.int64), *sums[1:])
        answers = _rows(_ANSWERS, len(slices), slice=pa.array(names[slices]), **dict(zip(_SUMS, columns, strict=True)))
        return pa.concat_tables([done, pa.Table.from_batches([answers])])

    def add_up(parts: pa.Table) -> pa.Table:
        own = parts.filter(parts["doc_ids"].is_valid())
        texts = _unpacked(parts["texts"], np.uint32)
        doc_ids = own["doc_ids"].combine_chunks().flatten()
        sums = [np.bincount(texts, _unpacked(parts[x], kind), len(doc_ids)) for x, kind in (("n_known", np.int64), ("base", float), ("score", float))]
        n_tokens = own["n_tokens"].combine_chunks().flatten()
        return pa.table({"doc_id": doc_ids, "n_tokens": n_tokens, "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})

    # Every range of known sequences is packed into one row, which is sorted once and moved fast for each portion.
    ranged = terms.select(F.shiftrightunsigned("key", 64 - bits).alias("range"), "key", "word_base", "term")
    known = saved(ranged.groupBy("range").applyInArrow(pack, "range long, keys binary, word_bases binary, terms binary"), "packed-sequences")
    answers = "slice long, texts binary, n_known binary, base binary, score binary, doc_ids array<long>, n_tokens array<long>"
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = []
    for portion in range(PORTIONS):
        texts = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(PORTIONS)) == portion)
        texts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        asked = texts.mapInArrow(look, f"range long, is_word boolean, keys binary, times binary, low binary, high binary, {answers}")
        answered = asked.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(answer, answers)
        scores = answered.groupBy("slice").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        scored.append(saved(scores, "text-scores"))
    dropped(known)
    return functools.reduce(DataFrame.union, scored)


_SUMS = ("texts", "n_known", "base", "score")
_ANSWERS = pa.schema(
    [("slice", pa.int64()), *[(x, pa.binary()) for x in _SUMS], ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64()))]
)
_ASKS = ("keys", "times", "low", "high")
_ASKED = pa.schema([("range", pa.int64()), ("is_word", pa.bool_()), *[(x, pa.binary()) for x in _ASKS], *_ANSWERS])


def _rows(schema: pa.Schema, count: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows with the given columns; all others are null."""
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(count, f.type) for f in schema], schema=schema)


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of the ids, kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a tree learned from nine tenths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tree = grow_suffix_tree(documents.where(~held_out(F.col("doc_id"))))
    found = score_texts(documents, tree)
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
