"""Licence scans against a plain search, and copies of notices that were changed."""

import re

from lakeshore.llm.license_notices import NOTICES, PHRASES
from lakeshore.llm.license_scan import Notice, document_licenses, license_spans


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text):
    words, found = _words(text), []
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def _check(rows, texts):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_sample_documents(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = document_licenses(spark, sf).collect()
    _check(rows, texts)
    assert sum(r.n_base for r in rows) > 0


def test_odd_texts(spark, make_documents, odd_documents, write_documents):
    texts = ["mit license " * 3000, "The MIT\nLicense, apache-license; GENERAL public LICENSE", "permit license", "mit licenseé", None, "license mit"]
    documents = odd_documents.union(make_documents(texts, ids=range(100, 106)))
    want = {r.doc_id: r.text for r in documents.collect()}
    _check(document_licenses(spark, write_documents(documents.selectExpr("*", "1 AS row", "2 AS spans"))).collect(), want)
    assert license_spans(make_documents([])).collect() == []
    assert len(license_spans(make_documents(["mit license", "mit license", None], ids=[1, 1, None])).collect()) == 3


def test_changed_copies_of_notices(spark, make_documents):
    words = NOTICES["mit"].split()
    longer = [*words[:20], "really", "truly", *words[20:60], "indeed", *words[60:]]
    texts = [
        "Some words before. " + " ".join(longer) + " And after.",
        " ".join(words[: len(words) // 2]),
        " ".join(reversed(words)),
        " ".join(words) + " -- " + " ".join(words).upper(),
    ]
    found = {r.doc_id: [(s.label, s.first, round(s.similarity, 2)) for s in r.spans if not s.phrase] for r in license_spans(make_documents(texts)).collect()}
    assert [x[:2] for x in found[0]] == [("mit", 3)] and 0.8 <= found[0][0][2] < 1
    assert found[1] == found[2] == []
    assert found[3] == [("mit", 0, 1.0), ("mit", len(_words(texts[3])) // 2, 1.0)]


def test_own_notices(spark, make_documents):
    notices = [Notice("greeting", "good morning to", True)]
    (row,) = license_spans(make_documents(["Good morning, good MORNING to you"]), notices).collect()
    assert [(s.label, s.first, s.words) for s in row.spans] == [("greeting", 2, 3)]
