"""Token files and length totals against the tokenizer applied to every text."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm.token_encoding import WordEncoder, tokenizer_definition
from lakeshore.llm.token_files import read_token_files, token_file_index, token_files, write_token_files
from lakeshore.llm.token_lengths import length_curve, length_histogram, token_length_totals, totals_at_limits


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _expected(rows, encode):
    out, start = [], 0
    for doc_id, text in sorted(rows):
        ids = encode(text) + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_every_text_in_id_order(spark, odd_documents, encode, write_documents):
    shuffled = odd_documents.withColumn("extra", F.lit(1)).orderBy(F.rand(1))
    got = token_files(spark, write_documents(shuffled))
    assert sorted(map(tuple, got.collect())) == _expected([(r.doc_id, r.text) for r in odd_documents.collect()], encode)


def test_sample_documents(spark, sf, encode):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    assert sorted(map(tuple, token_files(spark, sf).collect())) == _expected(rows, encode)


def test_lookup_by_id_and_repeated_ids(spark, make_documents, encode, tmp_dir):
    documents = make_documents(["b b b", "a", "c d", None], ids=[7, 7, 3, None])
    write_token_files(documents, f"{tmp_dir}/ids", tokenizer_definition(spark))
    found = read_token_files(spark, f"{tmp_dir}/ids", F.col("doc_id") == 7)
    assert sorted(r.ids for r in found.collect()) == sorted([encode("b b b") + [2], encode("a") + [2]])
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,7)]" in found._jdf.queryExecution().toString()
    starts = [(r.doc_id, r.start, r.n_tokens) for r in token_file_index(spark, f"{tmp_dir}/ids").orderBy("start").collect()]
    assert starts == [(None, 0, 1), (3, 1, 3), (7, 4, 2), (7, 6, 4)]


def test_no_documents(spark, make_documents, write_documents):
    folder = write_documents(make_documents([]))
    assert token_files(spark, folder).collect() == []
    assert token_length_totals(spark, folder).collect() == []


def test_length_totals_for_every_limit(spark, odd_documents, encode):
    lengths = [len(encode(r.text)) for r in odd_documents.collect()]
    histogram = length_histogram(odd_documents, tokenizer_definition(spark))
    for row in length_curve(histogram).collect():
        limit = row.context_limit
        assert row.n_documents == lengths.count(limit)
        assert row.documents_within == sum(n <= limit for n in lengths)
        assert row.share_within == pytest.approx(row.documents_within / len(lengths))
        assert row.documents_over == sum(n > limit for n in lengths)
        assert row.total_tokens == sum(lengths)
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
    limits = [0, 1, 17, 5000, 10**9]
    got = {r.context_limit: (r.documents_over, r.truncated_tokens) for r in totals_at_limits(histogram, limits).collect()}
    assert got == {x: (sum(n > x for n in lengths), sum(min(n, x) for n in lengths)) for x in limits}


def test_a_word_is_encoded_once_in_any_case_and_remembered(spark, encode, monkeypatch):
    encoder = WordEncoder(tokenizer_definition(spark).value)
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.extend(words) or learn(words))
    # Made-up texts; J with a caron has a composed form in lower case only.
    texts = ["Word word, WORD, don't", "word J̌ ǰ a\x01b end.", "Don't İx, x,y, 12ab ½ end."]
    for text in texts * 2:
        ids, offsets = encoder.encode_texts(pa.array([text, None]))
        assert (ids.tolist(), offsets.tolist()) == (encode(text), [0, len(ids), len(ids)])
    assert len(learned) == len(set(learned)) and {"word", "word,", "don't"} <= set(learned) and "Word" not in learned
    monkeypatch.setattr("lakeshore.llm.token_encoding.REMEMBERED_WORDS", 2)
    for text in texts:
        assert encoder.encode_texts(pa.array([text]))[0].tolist() == encode(text)
