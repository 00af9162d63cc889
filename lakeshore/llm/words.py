"""Texts of an Arrow batch as coded words, so that work on a word is done once per batch.

Natural text repeats its words. The operators that look at every word of a
corpus first code a batch of texts as numbers into a list of distinct words,
do the costly work (hashing, encoding) on the distinct words only, and spread
the results over the texts with array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts worked on at once inside a task; a longer single text is worked on alone.
SLICE_BYTES = 16 << 20

# Words of up to so many bytes are hashed side by side, eight bytes at a time.
SHORT_WORD = 64

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_AS_IS >= ord("A")) & (_AS_IS <= ord("Z")), _AS_IS + 32, _AS_IS).astype(np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class CodedWords:
    """`codes` number the words of all texts in order; text i has codes[offsets[i]:offsets[i + 1]]."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices that hold about `limit` bytes of text each, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
            yield batch.slice(start, end - start)


def mapped_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Texts with every byte replaced by its entry in `table`, which must leave bytes of 0x80 and more as they are. Null gives an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, dtype=np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(table[raw]))


def code_words(texts: pa.Array, lower: bool = False) -> CodedWords:
    """Split texts at ASCII white space; null and blank texts have no words. `lower` lower-cases A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = words.filter(filled).dictionary_encode()
    codes, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    if lower:
        lowered = pc.ascii_lower(distinct).dictionary_encode()
        codes, distinct = lowered.indices.to_numpy().astype(np.int64)[codes], lowered.dictionary
    return CodedWords(codes, kept[starts - starts[0]], distinct)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array as `mapped_bytes` returns it, and the texts' offsets."""
    _, offsets, data = texts.buffers()
    return np.frombuffer(data, dtype=np.uint8), np.frombuffer(offsets, dtype=np.int64)[: len(texts) + 1]


def _hash_runs(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes."""
    eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=np.append(raw, np.zeros(8, dtype=np.uint8)), strides=(1,))
    hashes = (lengths.astype(np.uint64) + np.uint64(1)) * _MIX
    at = np.flatnonzero(lengths <= SHORT_WORD)
    for done in range(0, SHORT_WORD, 8):
        at = at[lengths[at] > done]
        mixed = (hashes[at] ^ eights[starts[at] + done] & _FIRST_BYTES[np.minimum(lengths[at] - done, 8)]) * _MIX
        hashes[at] = mixed ^ mixed >> np.uint64(32)
    for i in np.flatnonzero(lengths > SHORT_WORD):
        digest = hashlib.blake2b(raw[starts[i] : starts[i] + lengths[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    hashes *= _MIX
    return hashes ^ hashes >> np.uint64(29)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    if len(distinct) == 0:
        return np.empty(0, dtype=np.uint64)
    raw, offsets = _bytes_of(mapped_bytes(distinct, _AS_IS))
    return _hash_runs(raw, offsets[:-1], np.diff(offsets))


def hashed_texts(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts in order, and the texts' offsets in them; words are those of `code_words`."""
    raw, ends = _bytes_of(mapped_bytes(texts, _LOWER if lower else _AS_IS))
    filled = ends[:-1] < ends[1:]
    inside = ~_BLANK[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A word never reaches from one text into the next.
    for marks, edges in ((first, ends[:-1][filled]), (last, ends[1:][filled] - 1)):
        marks[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return _hash_runs(raw, starts, np.flatnonzero(last) + 1 - starts), np.searchsorted(starts, ends)


def spread(values: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs of `values`: run k holds lengths[k] values, and `picks` names the runs in output order.

    Returns the concatenation and the offsets of its runs.
    """
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    ends = np.concatenate([[0], np.cumsum(lengths[picks], dtype=np.int64)])
    index = np.repeat(starts[picks] - ends[:-1], lengths[picks]) + np.arange(ends[-1])
    return values[index], ends


class WordMemory:
    """What a worker knows of words, in arrays: a run of ids for each, and `columns` numbers."""

    def __init__(self, columns: int = 0):
        self.columns = columns
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.lengths, self.ids, self.numbers = np.empty(0, np.int64), np.empty(0, np.int32), np.empty((self.columns, 0))

    def look_up(self, words: pa.Array, learn: Callable[[list[str]], tuple[np.ndarray, ...]], limit: int) -> np.ndarray:
        """Where each of the distinct `words` stands here; `learn` gives the lengths and ids, and the numbers, of new ones.

        With more than `limit` words, all but those just met are forgotten.
        """
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        at = found.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            at[at < 0] = len(self.words) + np.arange(len(new))
            lengths, ids, *numbers = learn(new.to_pylist())
            self.words = pa.concat_arrays([self.words, new])
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids.astype(np.int32)])
            self.numbers = np.concatenate([self.numbers, np.array(numbers).reshape(self.columns, len(new))], axis=1)
        if len(self.words) > limit:
            self.words, self.numbers = words, self.numbers[:, at]
            self.ids, self.lengths = spread(self.ids, self.lengths, at)[0], self.lengths[at]
            at = np.arange(len(words))
        return at
