"""Encode whole texts with a word-level tokenizer, each distinct word once per worker.

The tokenizers used here split a text at white space before they encode, so the
ids of a text are the ids of its words one after another. Encoding the distinct
words of a batch, and remembering them for later batches, gives the same ids as
encoding the texts and saves most of the work.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeshore.llm.words import WordMemory, code_words, spread

# Words remembered by a worker; when it knows more, it forgets all but those it has just met.
REMEMBERED_WORDS = 1 << 20

# Words encoded together.
TOGETHER = 200

# Stands between words encoded together whose ids do not tell where they end. It
# is a token of its own, and a word that contains it is encoded alone.
SEPARATOR = "\x01"

_LETTERS = r"^\pL+$"
_LETTERS_AND_MARKS = r"^\pL+[!-&(-/:-?]+$"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class WordEncoder:
    """Token ids of words and texts under one tokenizer definition (the JSON text of its file)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known = WordMemory()
        (self.separator,) = self._ids([SEPARATOR])[0]
        upper, lower = self._ids([_ALPHABET, _ALPHABET.lower()])
        self.ignores_case = upper.tolist() == lower.tolist()
        # Pieces that end a run of letters or of punctuation marks.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        # Only if letters and marks never share a piece do these ends tell the words apart.
        if suffix and len(self._ids(["a,"])[0]) == 2:
            self.ends[[i for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if piece.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids in order."""
        column = pa.array(words, pa.large_string())
        runs = np.zeros(len(words), dtype=np.int64)
        for n, pattern in enumerate((_LETTERS, _LETTERS_AND_MARKS), 1):
            runs[pc.match_substring_regex(column, pattern).to_numpy(zero_copy_only=False)] = n
        lengths, found, order = np.zeros(len(words), dtype=np.int64), [], []
        plain = np.flatnonzero(runs)
        parts = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)] if self.ends.any() else []
        rest = [np.flatnonzero(runs == 0)] if parts else [np.arange(len(words))]
        for part in parts:
            (ids,) = self._ids([" ".join([words[i] for i in part])])
            ends = np.flatnonzero(self.ends[ids])
            # Every run has one end at least, so if there are as many ends as runs, each has exactly one.
            if len(ends) == runs[part].sum():
                lengths[part] = np.diff(ends[np.cumsum(runs[part]) - 1], prepend=-1)
                found.append(ids)
                order.append(part)
            else:
                rest.append(part)
        rest = np.concatenate(rest)
        alone = np.array([SEPARATOR in words[i] for i in rest], dtype=bool)
        together = rest[~alone]
        for part in (together[i : i + TOGETHER] for i in range(0, len(together), TOGETHER)):
            (ids,) = self._ids([f" {SEPARATOR} ".join([words[i] for i in part])])
            cuts = ids == self.separator
            lengths[part] = np.diff(np.append(np.flatnonzero(cuts), len(ids)), prepend=-1) - 1
            found.append(ids[~cuts])
            order.append(part)
        for i in rest[alone]:
            (ids,) = self._ids([words[i]])
            lengths[i] = len(ids)
            found.append(ids)
            order.append([i])
        order = np.concatenate(order).astype(np.int64)
        back = np.empty(len(words), dtype=np.int64)
        back[order] = np.arange(len(words))
        return lengths, spread(np.concatenate(found), lengths[order], back)[0]

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of the texts stands in the memory, and the texts' offsets."""
        coded = code_words(texts)
        words, codes = coded.distinct, coded.codes
        if self.ignores_case:
            # Only words of ASCII letters: others may be composed in another way in lower case.
            lowered = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words).dictionary_encode()
            words, codes = lowered.dictionary, lowered.indices.to_numpy().astype(np.int64)[codes]
        return self.known.look_up(words, self._learn, REMEMBERED_WORDS)[codes], coded.offsets

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the offsets of the texts in them. A null text is empty."""
        at, offsets = self._encoded(texts)
        flat, ends = spread(self.known.ids, self.known.lengths, at)
        return flat, ends[offsets]

    def text_lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        at, offsets = self._encoded(texts)
        ends = np.concatenate([[0], np.cumsum(self.known.lengths[at], dtype=np.int64)])
        return np.diff(ends[offsets])


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    return WordEncoder(definition)


def tokenizer_definition(spark: SparkSession, folder: str | None = None, name: str = "word_bpe_49k.json"):
    """Read a tokenizer file on the driver and hand it to the executors as a broadcast of its text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
