"""The whole pipeline on sample and odd documents."""

import pytest

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, sf):
    docs = documents = spark.read.parquet(f"{sf}/documents.parquet")
    counts = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf)
        assert docs.columns == documents.columns
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[1] == counts[0] > counts[2] > counts[3] >= counts[4] > 0
    assert counts[3] > 0.8 * counts[0]


def test_copies_and_rows_without_an_id(spark, make_documents):
    # Made-up texts: three equal rows, equal and similar texts without an id, and others of their own.
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words)] * 3 + [" ".join(words[::-1])] * 2 + [" ".join([*words[::-1], "more"]), "a text of its own", "and one more"]
    docs = make_documents([(text, "en", "a") for text in texts], ids=[1, 1, 1, None, None, None, None, 2])
    for _, stage in STAGES[1:3]:
        docs = stage(spark, docs, "")
    left = sorted((str(r.doc_id), r.text.split()[0]) for r in docs.collect())
    assert left == [("1", "word0"), ("2", "and"), ("None", "a"), ("None", "word59")]
    mixed = STAGES[3][1](spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(r.doc_id, r.text) for r in docs.collect()}


@pytest.mark.parametrize("rows", [[], [None, "", "12"], [("ein Wort", "de", "a"), ("ein Wort ", "de", None), (None, None, None)]])
def test_odd_tables(spark, make_documents, write_documents, rows):
    encoded = run(spark, write_documents(make_documents(rows))).collect()
    assert all(r.exact for r in encoded)
    assert {r.doc_id for r in encoded} <= {0, 1}
