"""SentencePiece ids of texts, and the n likeliest other ways to cut them into pieces.

The ids are those of the model's own encoder. For training with varied
segmentations, all pieces that match somewhere in a text form a lattice, and a
segmentation is a path through it. The model merges pieces by rank and has no
probabilities, so pieces are scored by how often its encoder uses them. A forward
Viterbi pass finds the best score up to every place. Used as the heuristic of an A*
search from the end backwards, these scores are exact, so the search completes the
best path first, then the second best, and so on.

No piece reaches from a word into the space after it or over a line break. The
lattice of a text is therefore a chain of small lattices, one for each word with
the spaces before it, and the encoder works on words one by one. The best
segmentations of a text differ from the first in the few words whose alternatives
cost least, and only those are searched.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeshore.llm.words import WordMemory, spread, text_slices

SLICE_BYTES = 4 << 20

# Words remembered by a worker; when it knows more, it forgets all but those it has just met.
REMEMBERED_WORDS = 1 << 18

# Words searched side by side; each takes several kilobytes meanwhile.
SEARCHED_WORDS = 1 << 13

# A character that no piece covers is spelled in bytes and costs this much more than the worst piece.
SPELLING_COST = 10.0

# Longer words, and those with characters to spell, are searched one by one.
LONGEST_WORD = 64

SCORE_STEPS = 1 << 16

_SPACE = "▁"
_GAP, _BREAK = b" \n"
_EDITS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("put", pa.list_(pa.int32()))])))]))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


class _PieceTable:
    """Pieces of one length, found by hashes of their characters."""

    def __init__(self, pieces: list[tuple[str, int, float]]):
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        for column in np.array([_letters(piece) for piece, _, _ in pieces], dtype=np.uint64).T:
            hashes = hashes * _STEP + column
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i, _ in pieces], dtype=np.int32)[order]
        self.scores = np.array([score for _, _, score in pieces])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self._slots(hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _FILTER_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and which pieces."""
        maybe = np.flatnonzero(self.filter[self._slots(hashes)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        found = self.hashes[at] == hashes[maybe]
        return maybe[found], at[found]


class PieceLattice:
    """Encodes and segments words with a SentencePiece model (the bytes of its file) and a score for each of its pieces."""

    def __init__(self, model: bytes, scores: np.ndarray):
        sp = self.encoder = SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        plain = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        # In the pieces, a mark stands for the space; texts are matched as they are.
        self.pieces = {sp.id_to_piece(i).replace(_SPACE, " "): (i, float(scores[i])) for i in plain}
        self.starts = {piece[:n] for piece in self.pieces for n in range(1, len(piece))}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in every if sp.is_byte(i)}
        self.spelled_score = min(score for _, score in self.pieces.values()) - SPELLING_COST
        self.spellings = [b""] * len(every)
        for piece, (i, _) in self.pieces.items():
            self.spellings[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.spellings[i] = bytes([byte])
        self.spelled_bytes = np.frombuffer(b"".join(self.spellings), dtype=np.uint8)
        self.spelled_sizes = np.array([len(x) for x in self.spellings], dtype=np.int64)
        self.encodings, self.best_ways = _encodings(model), WordMemory(columns=2)
        by_length: dict[int, list[tuple[str, int, float]]] = {}
        for piece, (i, score) in self.pieces.items():
            by_length.setdefault(len(piece), []).append((piece, i, score))
        self.tables = {length: _PieceTable(pieces) for length, pieces in sorted(by_length.items())}

    def _lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, float, tuple[int, ...]]]]]:
        """The best score up to every place of the word, and the pieces that end there as (start, score, ids)."""
        n = len(word)
        best, ending = [0.0] + [-np.inf] * n, [[] for _ in range(n + 1)]
        for i in range(n):
            for j in range(i + 1, n + 1):
                part = word[i:j]
                if part in self.pieces:
                    piece, score = self.pieces[part]
                    ending[j].append((i, score, (piece,)))
                elif j == i + 1:
                    score = self.spelled_score
                    ending[j].append((i, score, tuple(self.bytes[b] for b in part.encode("utf-8", "surrogatepass"))))
                else:
                    score = -np.inf
                best[j] = max(best[j], best[i] + score)
                if part not in self.starts:
                    break
        return best, ending

    def segmentations(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to n best segmentations of a word as (score, ids), the best first."""
        best, ending = self._lattice(word)
        found, made = [], 0
        # Of equal scores the one nearest to the start goes first, so a search never spreads over ties.
        heap = [(-best[-1], len(word), 0, 0.0, None)]
        while heap and len(found) < n:
            _, at, _, score, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((score, tuple(ids)))
                continue
            for start, piece_score, ids in ending[at]:
                made += 1
                heapq.heappush(heap, (-(best[start] + piece_score + score), start, made, piece_score + score, (ids, path)))
        return found

    def best(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        """The best segmentation of a word: its score, how much the second best loses, and its ids.

        Any other path has a piece that is not on the best one, so the best path
        through one of those pieces is the second best.
        """
        best, ending = self._lattice(word)
        after = [-np.inf] * len(word) + [0.0]
        path, second, on_path = [], -np.inf, len(word)
        for j in range(len(word), 0, -1):
            rest, chosen = after[j], None
            if rest == -np.inf:
                continue
            for piece in ending[j]:
                i, score, _ = piece
                if rest + score > after[i]:
                    after[i] = rest + score
                if j == on_path and chosen is None and best[i] + score == best[j]:
                    chosen = piece
                elif best[i] + score + rest > second:
                    second = best[i] + score + rest
            if chosen:
                path.append(chosen[2])
                on_path = chosen[0]
        return best[-1], best[-1] - second, tuple(i for ids in reversed(path) for i in ids)

    def encoded(self, words: pa.Array) -> tuple[WordMemory, np.ndarray]:
        """The encoder's ids of distinct words with the spaces before them: a memory, and where the words stand in it.

        The encoder puts a space before every text, so each word follows a line break, and the ids of both are taken away again.
        """

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = self.encoder.encode(["\n" + word for word in words], num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(lengths.sum()))
            added = (np.cumsum(lengths) - lengths)[:, None] + np.arange(2)
            return lengths - 2, np.delete(flat, added.ravel())

        return self.encodings, self.encodings.look_up(words, encode, REMEMBERED_WORDS)

    def words(self, words: pa.Array) -> tuple[WordMemory, np.ndarray]:
        """The ids, score and loss of the best segmentation of distinct words (see `best`), in the same form."""

        def search(words: list[str]) -> tuple[np.ndarray, ...]:
            parts = [self.ways(words[start : start + SEARCHED_WORDS]) for start in range(0, len(words), SEARCHED_WORDS)]
            scores, losses, lengths, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
            return lengths, ids, scores, losses

        return self.best_ways, self.best_ways.look_up(words, search, REMEMBERED_WORDS)

    def ways(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """`best` of many words at once: their scores, losses and numbers of ids, and all ids in order."""
        short = np.array([len(word) <= LONGEST_WORD for word in words], dtype=bool)
        chosen = np.flatnonzero(short)
        scores, losses, lengths, ids, whole = self._short_ways([words[i] for i in chosen])
        rest = np.concatenate([np.flatnonzero(~short), chosen[~whole]])
        found = [self.best(words[i]) for i in rest]
        scores = np.concatenate([scores, [score for score, _, _ in found]])
        losses = np.concatenate([losses, [loss for _, loss, _ in found]])
        lengths = np.concatenate([lengths, np.array([len(x) for _, _, x in found], dtype=np.int64)])
        ids = np.concatenate([ids, np.array([i for _, _, x in found for i in x], dtype=np.int64)])
        # Words found one by one stand last and count.
        at = np.empty(len(words), dtype=np.int64)
        at[chosen] = np.arange(len(chosen))
        at[rest] = len(chosen) + np.arange(len(rest))
        return scores[at], losses[at], lengths[at], spread(ids, lengths, at)[0].astype(np.int32)

    def _short_ways(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """`ways` of words, and whether pieces cover all of a word; if not, its ids are wrong.

        All words are searched side by side, one place after another. A word has one
        more place than characters, so places have numbers of their own.
        """
        size = np.array([len(word) for word in words], dtype=np.int64)
        letters = _letters("".join(words))
        start, word = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
        column = np.arange(len(letters)) - start[word]

        # Every piece found, by the character it ends with.
        hashes, found, inside = np.zeros(len(letters), dtype=np.uint64), [], np.arange(len(letters))
        for k in range(1, max(self.tables) + 1):
            hashes = np.append(np.zeros(1, dtype=np.uint64), hashes[:-1])[: len(letters)] * _STEP + letters
            # Only these places have k characters of their word up to them.
            inside = inside[column[inside] >= k - 1]
            if k in self.tables:
                ends, at = self.tables[k].find(hashes[inside])
                ends = inside[ends]
                found.append((ends, np.full(len(ends), k), self.tables[k].scores[at], self.tables[k].ids[at].astype(np.int64)))
        spelled = np.ones(len(letters), dtype=bool)
        spelled[found[0][0]] = False
        ends = np.flatnonzero(spelled)
        found.append((ends, np.ones_like(ends), np.full(len(ends), self.spelled_score), np.full(len(ends), -1)))
        end, length, score, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        # Groups of pieces that end in the same column and are equally long: no two of a group share a place.
        group = (column[end] * (max(self.tables) + 1) + length).astype(np.int16)
        in_order = np.argsort(group, kind="stable")
        end, length, score, piece = end[in_order], length[in_order], score[in_order], piece[in_order]
        bounds = [0, *(np.flatnonzero(np.diff(group[in_order])) + 1).tolist(), len(end)]
        groups = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if a < b]

        ends_at = end + word[end] + 1
        starts_at = ends_at - length
        first = start + np.arange(len(size))
        best, after = np.full((2, len(letters) + len(size)), -np.inf)
        back = np.zeros(len(best), dtype=np.int64)
        best[first] = after[first + size] = 0.0
        for some in groups:
            to, way = ends_at[some], best[starts_at[some]] + score[some]
            better = np.flatnonzero(way > best[to])
            best[to[better]], back[to[better]] = way[better], some.start + better
        for some in reversed(groups):
            to = starts_at[some]
            after[to] = np.maximum(after[to], after[ends_at[some]] + score[some])

        on_path = np.zeros(len(end), dtype=bool)
        at, stop = first + size, first
        while len(at):
            on_path[back[at]] = True
            at = starts_at[back[at]]
            at, stop = at[at > stop], stop[at > stop]

        # Any other path has a piece that is not on the best one.
        second, others = np.full(len(size), -np.inf), ~on_path
        np.maximum.at(second, word[end[others]], (best[starts_at] + score + after[ends_at])[others])
        path = np.flatnonzero(on_path)
        path = path[np.argsort(end[path])]
        total = best[first + size]
        covered = np.bincount(word[spelled], minlength=len(size)) == 0
        return total, total - second, np.bincount(word[end[path]], minlength=len(size)), piece[path], covered

    def texts(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that runs of ids spell, without the space that was added before them."""
        raw, ends = spread(self.spelled_bytes, self.spelled_sizes, ids)
        raw, ends = raw.tobytes(), ends[offsets]
        return [raw[start + 1 : end].decode("utf-8", "surrogatepass") for start, end in zip(ends[:-1], ends[1:], strict=True)]


@functools.lru_cache(maxsize=2)
def _encodings(model: bytes) -> WordMemory:
    """Encoded words, the same for all scores."""
    return WordMemory()


@functools.lru_cache(maxsize=2)
def _lattice_of(model: bytes, scores: bytes) -> PieceLattice:
    return PieceLattice(model, np.frombuffer(scores))


def piece_lattice(model: bytes, scores: np.ndarray | None = None) -> PieceLattice:
    """The worker's lattice for a model, kept between tasks. Without scores, it serves to encode and decode."""
    if scores is None:
        scores = np.zeros(SentencePieceProcessor(model_proto=model).get_piece_size())
    return _lattice_of(model, scores.tobytes())


def piece_model(spark: SparkSession, folder: str | None = None, name: str = "piece_bpe_32k.model"):
    """Read a model file on the driver and hand it to the executors as a broadcast of its bytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _links(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of texts, coded as numbers into an array of distinct ones, and the texts' offsets.

    A word has the spaces before it, and a line break is a word. A space is put before every text that is not empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[: ends[-1]]
    gap, line_break = raw == _GAP, raw == _BREAK
    starts = line_break.copy()
    starts[1:] |= line_break[:-1] | gap[1:] & ~gap[:-1]
    starts[ends[:-1][np.diff(ends) > 0]] = True
    at = np.flatnonzero(starts)
    bounds = np.append(at, len(raw))
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(raw)).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), np.searchsorted(at, ends), words.dictionary


def learn_piece_scores(documents: DataFrame, model) -> np.ndarray:
    """The log probability of each piece, by how often the encoder uses it in all texts (text); unused ones count as half a use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model.value)
        used = np.zeros(len(lattice.spellings), dtype=np.int64)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            codes, _, distinct = _links(batch.column("text"))
            known, at = lattice.encoded(distinct)
            ids, _ = spread(known.ids, known.lengths, at)
            times = np.repeat(np.bincount(codes, minlength=len(distinct)), known.lengths[at])
            used += np.bincount(ids, times, len(used)).astype(np.int64)
        pieces = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array(used[pieces])], names=["piece", "n"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    used = np.full(SentencePieceProcessor(model_proto=model.value).get_piece_size(), 0.5)
    used[counts["piece"].to_numpy()] = counts["n"].to_numpy()
    # In steps of a binary fraction, sums are exact, and the search sees which segmentations are equally good.
    return np.round(np.log(used / used.sum()) * SCORE_STEPS) / SCORE_STEPS


def _cheapest(losses: np.ndarray, codes: np.ndarray, search, n: int) -> list[tuple[float, tuple[tuple[int, tuple[int, ...]], ...]]]:
    """The n cheapest ways to segment a chain of words, as (loss, ((place, ids), ...)), the best one first.

    A way among the n cheapest changes only words among the n - 1 with the smallest first loss.
    """
    first = losses[codes]
    places = np.arange(len(codes)) if len(codes) < n else np.argpartition(first, n - 2)[: n - 1]
    ways: list = [(0.0, ())]
    for place in sorted(places.tolist()):
        options = search(codes[place])
        ways = heapq.nsmallest(
            n,
            (
                (loss + options[0][0] - score, changes + ((place, ids),) if k else changes)
                for loss, changes in ways
                for k, (score, ids) in enumerate(options)
            ),
        )
    return ways


def segment_texts(documents: DataFrame, model, scores: np.ndarray, n: int = 3) -> DataFrame:
    """Encode rows of (doc_id, text): doc_id, n_pieces, exact, ids, score, likeliest and alternatives.

    `ids` is the model's own encoding, and `exact` tells whether it gives the text
    again. `likeliest` is the segmentation with the best `score`, the sum of the
    `scores` of its pieces (see `learn_piece_scores`). `alternatives` holds the next
    best ones, n - 1 at most, each with its score and its edits of `likeliest`: at
    place `at`, `drop` ids are replaced by `put`. Null and empty texts have no pieces
    and score 0.
    """
    if n < 2:
        raise ValueError("ask for at least two segmentations")

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model.value, scores)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            codes, offsets, distinct = _links(batch.column("text"))
            known, at = lattice.encoded(distinct)
            ids, id_ends = spread(known.ids, known.lengths, at[codes])
            known, at = lattice.words(distinct)
            lengths, (best, losses) = known.lengths[at], known.numbers[:, at]
            flat, starts = spread(known.ids, known.lengths, at)
            likeliest, ends = spread(flat, lengths, codes)

            @functools.cache
            def search(code: int, words=distinct, best=best, flat=flat, starts=starts) -> list[tuple[float, tuple[int, ...]]]:
                ids = tuple(flat[starts[code] : starts[code + 1]].tolist())
                # Of equally good segmentations, the one already chosen stays the first.
                others = [way for way in lattice.segmentations(words[code].as_py(), n) if way[1] != ids]
                return [(float(best[code]), ids), *others[: n - 1]]

            totals = np.concatenate([[0.0], np.cumsum(best[codes])])
            found = totals[offsets[1:]] - totals[offsets[:-1]]
            alternatives = []
            for start, end, score in zip(offsets[:-1], offsets[1:], found.tolist(), strict=True):
                chain = codes[start:end]
                ways = _cheapest(losses, chain, search, n)[1:]
                place = ends[start : end + 1] - ends[start]
                alternatives.append(
                    [
                        {
                            "score": score - loss,
                            "edits": [{"at": place[p], "drop": lengths[chain[p]], "put": put} for p, put in changes],
                        }
                        for loss, changes in ways
                    ]
                )
            exact = [a == b for a, b in zip(lattice.texts(ids, id_ends[offsets]), texts, strict=True)]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_pieces": pa.array(np.diff(id_ends[offsets])),
                "exact": pa.array(exact, pa.bool_()),
                "ids": pa.ListArray.from_arrays(pa.array(id_ends[offsets], pa.int32()), pa.array(ids)),
                "score": pa.array(found),
                "likeliest": pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(likeliest)),
                "alternatives": pa.array(alternatives, _EDITS),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    edits = "array<struct<score: double, edits: array<struct<at: int, drop: int, put: array<int>>>>>"
    return rows.mapInArrow(
        segment, f"doc_id long, n_pieces long, exact boolean, ids array<int>, score double, likeliest array<int>, alternatives {edits}"
    )


def edited(ids: list[int], edits: list) -> list[int]:
    """An alternative segmentation in full: `ids` with its edits, which are in ascending order, made."""
    ids = list(ids)
    for edit in reversed(edits):
        ids[edit["at"] : edit["at"] + edit["drop"]] = edit["put"]
    return ids


def restore_texts(encoded: DataFrame, model) -> DataFrame:
    """Add `restored`, the text that `ids` spell, to a table. Null ids give null."""

    @F.pandas_udf("string")
    def restore(column: pd.Series) -> pd.Series:
        lattice = piece_lattice(model.value)
        return column.map(lambda ids: lattice.texts(np.asarray(ids), np.array([0, len(ids)]))[0], na_action="ignore")

    return encoded.withColumn("restored", restore("ids"))


def encoded_documents(documents: DataFrame, model) -> DataFrame:
    """`segment_texts` with the scores learned from the same documents."""
    return segment_texts(documents, model, learn_piece_scores(documents, model))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document, whether they spell its text exactly, and its three likeliest segmentations."""
    return encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), piece_model(spark))
