"""Coded words against splitting every text, also for parts of larger batches."""

import re

import pyarrow as pa

from lakeshore.llm.words import code_words, hash_words, hashed_texts, text_slices


def test_slices_of_a_batch():
    texts = [None, "", " A b\tA ", *[f"Word{i} É\x0bword{i} " * (i % 40) for i in range(3000)], "z" * 40000, " \n"]
    batch = pa.record_batch({"text": pa.array(texts)})
    for lower in (False, True):
        got, sizes = [], []
        for part in text_slices([batch], limit=20000):
            sizes.append(sum(len(t.encode()) for t in part["text"].to_pylist() if t))
            coded = code_words(part["text"], lower)
            words = coded.distinct.to_pylist()
            got += [[words[c] for c in coded.codes[a:b]] for a, b in zip(coded.offsets[:-1], coded.offsets[1:], strict=True)]
        plain = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") if lower else t or "" for t in texts]
        assert got == [re.findall(r"[^\x20\x09-\x0D]+", t) for t in plain]
        assert len(sizes) > 10 and sorted(sizes)[-2] < 40000


def test_hashes_of_texts_are_those_of_their_words():
    texts = pa.array(["left out", None, "", " A b\tA ", "b", "É\x0bword " * 3, "z" * 200, "a" + "z" * 199, "eight888 eight8889"])[1:]
    for lower in (False, True):
        hashes, offsets = hashed_texts(texts, lower)
        coded = code_words(texts, lower)
        assert hashes.tolist() == hash_words(coded.distinct)[coded.codes].tolist()
        assert offsets.tolist() == coded.offsets.tolist()
        assert len(set(hashes.tolist())) == len(coded.distinct)
