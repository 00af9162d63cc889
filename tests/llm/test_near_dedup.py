"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from lakeshore.llm.components import connected_components
from lakeshore.llm.near_dedup import near_duplicate_components, near_duplicates, shingle_sets, without_near_duplicates


def _sets(texts):
    out = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        out.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))})
    return out


def _expected(rows):
    """Components by comparing every pair of sets that share a shingle."""
    rows = sorted(rows)
    sets, root = _sets([t for _, t in rows]), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for i, s in enumerate(sets):
        for j in {j for x in s for j in seen.get(x, ())}:
            both = len(s & sets[j])
            if 100 * both >= 85 * (len(s) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
        for x in s:
            seen.setdefault(x, []).append(i)
    return [(d, len(s), rows[find(i)][0], find(i) == i) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))]


def test_shingle_sets():
    texts = ["a b c d e f a b c d e", None, "", "A b", "a B", "a", "b a", "a b c d e", "É x", "é x"]
    flat, offsets = shingle_sets(pa.array(texts))
    got = [set(flat[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    want = _sets(texts)
    assert [len(s) for s in got] == [len(s) for s in want]
    for i in range(len(texts)):
        for j in range(len(texts)):
            assert len(got[i] & got[j]) == len(want[i] & want[j])
    assert np.all(np.diff(offsets) >= 0)


def test_sample_documents(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    assert sorted(map(tuple, near_duplicates(spark, sf).collect())) == _expected(rows)


def test_large_groups_chains_and_shared_passages(make_documents):
    rng = random.Random(1)

    def prose(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    def edited(words, n):
        words = list(words)
        for _ in range(n):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
        return words

    base, passage = prose(400), prose(120)
    texts = [edited(base, rng.randrange(8)) for _ in range(250)]
    link = prose(200)
    for _ in range(25):  # Each is close to the one before it, the ends are far apart.
        link = edited(link, 2)
        texts.append(link)
    texts += [passage + prose(rng.randrange(20, 200)) for _ in range(200)]
    texts += [base] * 60 + [["Word"], ["word"], []]
    rng.shuffle(texts)
    rows = list(enumerate(" ".join(t) for t in texts))
    got = near_duplicate_components(make_documents([t for _, t in rows])).collect()
    assert sorted(map(tuple, got)) == _expected(rows)


def test_odd_rows_and_remaining_columns(odd_documents, make_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, near_duplicate_components(odd_documents).collect())) == _expected(rows)
    documents = make_documents(["a b", "a b", "a b", None], ids=[None, 3, 8, 9]).selectExpr("1 AS component_id", "*", "2 AS id")
    left = without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["3", "9"]
    assert near_duplicate_components(make_documents([])).collect() == []


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (1001, 1001), (500, 400)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 500: 400, 400: 400}
    assert len(got) == 305
