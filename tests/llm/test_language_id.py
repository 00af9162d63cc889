"""Language identification on held-out sample documents and odd texts."""

import numpy as np
import pytest

from lakeshore.llm.language_id import codewords, in_known_languages, language_predictions, learn_languages, predict_languages


def test_codewords_stay_apart():
    for n in (2, 3, 4, 5, 8, 60):
        codes = codewords(n)
        apart = [int((codes[i] != codes[j]).sum()) for i in range(n) for j in range(i)]
        assert min(apart) >= max(1, codes.shape[1] // 4)
        assert all(len(set(column)) == 2 for column in codes.T)


def test_held_out_accuracy(spark, sf):
    rows = language_predictions(spark, sf).collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").collect()}
    judged = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out]
    assert len(rows) == len(lang) and 0.2 < len(judged) / len(rows) < 0.3
    assert np.mean(judged) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def labelled(make_documents):
    # Invented words in four made-up languages, one of them in another script.
    words = {"aa": "bok lom tik", "bb": "schel ürg wenn", "cc": "ño que las", "dd": "вода река"}
    return make_documents([(text, lang, None) for lang, text in words.items()] * 5 + [("bok", None, None), (None, "zz", None)])


def test_odd_texts(make_documents, labelled):
    model = learn_languages(labelled)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    texts = [None, "", " 12 !? ", "b", "TIK, bok; lom!", "река " * 100000, "水は流れる", "las que ño"]
    documents = make_documents(texts).selectExpr("'x' AS lang_pred", "*", "1 AS lettered")
    got = {r.doc_id: r for r in predict_languages(documents, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 4, 5, 7)] == ["und", "und", "und", "aa", "dd", "cc"]
    assert got[0].score == 0 and got[0].ambiguous
    assert got[3].lang_pred in model.languages and got[6].lang_pred in model.languages
    assert got[6].ambiguous


def test_documents_in_known_languages_stay(make_documents, labelled):
    documents = make_documents([("tik bok", None, "s"), ("вода", "aa", None), ("123", "aa", "s"), (None, "aa", "s")]).selectExpr("*", "1 AS row")
    kept = in_known_languages(documents, learn_languages(labelled))
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == [(0, "tik bok", "aa", "s", 7, 1), (1, "вода", "dd", None, 4, 1)]


def test_ambiguous_documents_are_dropped(make_documents, labelled):
    documents = make_documents([("水は流れる", "aa", "s"), ("tik bok", "aa", "s")])
    assert [r.doc_id for r in in_known_languages(documents, learn_languages(labelled)).collect()] == [1]


def test_few_or_no_languages(make_documents, labelled):
    texts = make_documents(["bok", "1", None])
    alone = predict_languages(texts, learn_languages(labelled.where("lang = 'aa'"))).collect()
    assert [(r.lang_pred, r.score) for r in sorted(alone)] == [("aa", 1.0), ("und", 0.0), ("und", 0.0)]
    nothing = predict_languages(texts, learn_languages(labelled.where("false"))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    assert predict_languages(texts.where("false"), learn_languages(labelled)).collect() == []
