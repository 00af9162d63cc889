"""Ids against the model's own encoder, n-best segmentations against an exhaustive search, and exact round trips."""

import functools
import heapq
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lakeshore.llm.piece_lattice import document_pieces, edited, encoded_documents, learn_piece_scores, piece_lattice, piece_model, restore_texts, segment_texts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoder(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def scores(encoder):
    """Made-up scores of all pieces, many of them equal."""
    return -np.random.default_rng(1).integers(1, 40, encoder.get_piece_size()).astype(float)


@pytest.fixture(scope="module")
def lattice(model, scores):
    return piece_lattice(model, scores)


def _all_scores(lattice, text, n):
    """The n best scores over the lattice of the whole text, without cutting it into words."""
    text = " " + text

    @functools.cache
    def best(i):
        if i == len(text):
            return [0.0]
        out = []
        for j in range(i + 1, min(i + 17, len(text) + 1)):
            if text[i:j] in lattice.pieces:
                out += [lattice.pieces[text[i:j]][1] + s for s in best(j)]
            elif j == i + 1:
                out += [lattice.spelled_score + s for s in best(j)]
        return heapq.nlargest(n, out)

    return best(0)


def test_n_best_of_whole_texts(spark, make_documents, lattice, scores):
    texts = ["the n best ways", "  a  b ", "x", "in\n\nthe  end", "▁marks ▁", "naïve 水は \U0001f600", "aaaaaaaaaaaaaaaaaaaa", "seen seen seen", "\t", "a" * 7, "\x02\x02", "long" * 20]
    rows = {r.doc_id: r for r in segment_texts(make_documents(texts), piece_model(spark), scores, n=6).collect()}
    for i, text in enumerate(texts):
        row = rows[i]
        assert [row.score, *[a.score for a in row.alternatives]] == pytest.approx(_all_scores(lattice, text, 6))
        ways = [row.likeliest, *[edited(row.likeliest, a.edits) for a in row.alternatives]]
        assert len({tuple(w) for w in ways}) == len(ways)
        assert all(b"".join(lattice.spellings[p] for p in w).decode() == " " + text for w in ways)


def _check_encoding(rows, documents, encoder):
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted((r.doc_id, r.ids) for r in rows) == sorted((i, encoder.encode(t) if t else []) for i, t in texts)
    assert all(r.exact and r.n_pieces == len(r.ids) for r in rows)


def test_odd_and_sample_documents(spark, odd_documents, write_documents, sf, encoder):
    rows = document_pieces(spark, write_documents(odd_documents.selectExpr("*", "1 AS ids"))).collect()
    _check_encoding(rows, odd_documents, encoder)
    assert {r.doc_id: (r.n_pieces, r.score) for r in rows}[0] == (0, 0.0)
    rows = document_pieces(spark, sf).collect()
    _check_encoding(rows, spark.read.parquet(f"{sf}/documents.parquet"), encoder)
    assert all(r.score >= r.alternatives[0].score >= r.alternatives[1].score for r in rows)


def test_learned_scores_are_shares_of_use(spark, make_documents, encoder):
    texts = ["the end of the line", "the the\nthe", None]
    scores = np.exp(learn_piece_scores(make_documents(texts), piece_model(spark)))
    used = [i for t in texts if t for i in encoder.encode(t)]
    the = encoder.piece_to_id("▁the")
    assert scores.sum() == pytest.approx(1, rel=1e-4)
    assert scores[the] / scores[encoder.piece_to_id("▁line")] == pytest.approx(used.count(the), rel=1e-4)


def test_decoding(spark, odd_documents):
    model = piece_model(spark)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    encoded = encoded_documents(odd_documents, model).selectExpr("doc_id", "if(doc_id = 3, null, ids) AS ids")
    got = {r.doc_id: r.restored for r in restore_texts(encoded, model).collect()}
    assert got == {i: None if i == 3 else t or "" for i, t in texts.items()}


def test_no_documents(spark, make_documents):
    assert encoded_documents(make_documents([]), piece_model(spark)).collect() == []


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr("lakeshore.llm.piece_lattice.REMEMBERED_WORDS", 4)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    lattice, encoder = piece_lattice(model), SentencePieceProcessor(model_proto=model)
    lattice.encodings.forget()
    for words in ([" one", " two", "\n"], [" two", " three", " four"], [" one", "  Σ水"], [" four", " one"]):
        known, at = lattice.encoded(pa.array(words, pa.large_string()))
        ends = np.cumsum(known.lengths)
        found = [known.ids[ends[i] - known.lengths[i] : ends[i]].tolist() for i in at]
        assert found == [encoder.encode("\n" + word)[2:] for word in words]
        assert len(known.words) <= 4


def test_pieces_are_searched_only_inside_words(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        lattice = piece_lattice(file.read())
    asked = []
    for length, table in lattice.tables.items():
        monkeypatch.setattr(table, "find", lambda hashes, n=length, find=table.find: asked.append((n, len(hashes))) or find(hashes))
    words = [" a", " seven", "\n", " longer"]
    lattice.ways(words)
    assert dict(asked) == {n: sum(max(len(word) - n + 1, 0) for word in words) for n in lattice.tables}


def test_many_new_words_are_searched_in_little_memory(lattice):
    # Made-up words, all different.
    words = [f" word{i}of{i * 7919}" for i in range(40_000)]
    lattice.best_ways.forget()
    tracemalloc.start()
    try:
        known, at = lattice.words(pa.array(words, pa.large_string()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 << 20
    for i in range(0, len(words), 997):
        assert known.numbers[:, at[i]].tolist() == list(lattice.best(words[i])[:2])
    spelled = lattice.texts(known.ids, np.concatenate([[0], np.cumsum(known.lengths)]))
    assert [spelled[i] for i in at] == [word[1:] for word in words]
