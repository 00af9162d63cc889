"""Shared by the corpus operator tests: small document tables and the tokenizer folder."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Invented texts: null, empty, blank, one word, odd white space, other scripts, long and repeated ones.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b ",
    "word",
    "It's  two words,\n\nthen\x1fMORE é İstanbul ΣΣ J̌.",
    "水は流れる \U0001f600\U0001f600 end",
    "a separator \x01 and a\x01b inside",
    "<|endoftext|> as plain text",
    "lorem " * 5000,
    "x" * 60000,
    "word",
]


@pytest.fixture(scope="session")
def make_documents(spark):
    """Rows of documents from texts or (text, lang, source) tuples, with ids from 0."""

    def make(rows, ids=None):
        full = [row if isinstance(row, tuple) else (row, None, None) for row in rows]
        ids = range(len(full)) if ids is None else ids
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t)) for i, (t, lang, source) in zip(ids, full, strict=True)],
            DOCUMENT_SCHEMA,
        )

    return make


@pytest.fixture(scope="session")
def odd_documents(make_documents):
    return make_documents(ODD_TEXTS)


@pytest.fixture()
def write_documents(tmp_dir):
    """Save documents as the `documents` table of a fresh data folder and return the folder."""

    def write(df):
        df.write.parquet(f"{tmp_dir}/documents.parquet")
        return tmp_dir

    return write
