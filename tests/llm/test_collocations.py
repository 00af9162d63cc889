"""Collocations against plain counts."""

import re
from collections import Counter, defaultdict

import pytest

from lakeshore.llm import collocations as phrases
from lakeshore.llm.collocations import collocations, top_collocations


def _plain(rows, least):
    """All scored phrases of (lang, text) as {(lang, phrase): (a, l, r, n, score)}."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = {}
    for lang, f in counts.items():
        inside = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    inside[part] = max(inside[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * inside[phrase] < 50 * a:
                cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found[lang, " ".join(phrase)] = (a, f[phrase[:k]], f[phrase[k:]], sizes[lang], score)
    return found


def _found(rows):
    return {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in rows}


@pytest.mark.parametrize("shard_bytes", [phrases.SHARD_BYTES, 50_000])
def test_sample_documents(spark, sf, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    want = _plain([(r.lang, r.text) for r in documents.collect()], 10)
    rows = top_collocations(spark, sf).collect()
    for lang in {k[0] for k in want}:
        best = sorted((x for x in want.items() if x[0][0] == lang), key=lambda x: (-x[1][4], -x[1][0], x[0][1].encode()))[:2000]
        ranked = sorted((r for r in rows if r.lang == lang), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(best) + 1))
        assert list(_found(ranked).items()) == best


def test_odd_texts(spark, make_documents, odd_documents):
    texts = ["a b", "a b. a\tb\x0bA  B", ".a b,c.", "c", "", "a b c", "a b c\x00 d", ("x é x é x", "de", None), "a a a a"]
    documents = odd_documents.union(make_documents([*texts, *texts]))
    rows = [(r.lang, r.text) for r in documents.collect()]
    assert _found(collocations(documents.selectExpr("*", "1 AS phrase", "2 AS n"), least=2).collect()) == _plain(rows, 2)
    assert collocations(make_documents([])).collect() == []
    assert collocations(make_documents([None, ""])).collect() == []
