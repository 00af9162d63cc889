"""Chunk recipes against plain comparison of whole texts."""

import hashlib
import re

import numpy as np

from lakeshore.llm.exact_dedup import LONGEST, SHORTEST, chunk_ends, equal_text_groups, exact_duplicates, identify, without_equal_texts


def _expected(rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    groups = {}
    for i, t in rows:
        groups.setdefault(plain[i], []).append((-len(t or ""), i))
    return sorted(
        (i, min(groups[plain[i]])[1], len(groups[plain[i]]), min(groups[plain[i]])[1] == i, hashlib.sha256(plain[i].encode()).hexdigest())
        for i, _ in rows
    )


def test_chunks_follow_the_text_not_its_place():
    text = np.random.default_rng(3).integers(33, 120, 200_000, dtype=np.uint8)
    ends = chunk_ends(text)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(text) and sizes[:-1].min() >= SHORTEST and sizes.max() <= LONGEST
    moved = chunk_ends(np.concatenate([text[5000:5777], text]))
    assert len({e - 777 for e in moved} & set(ends)) > 0.9 * len(ends)
    run = chunk_ends(np.full(100_000, 120, dtype=np.uint8))
    assert run[-1] == 100_000 and len(run) <= 100_000 // SHORTEST + 1


def test_odd_and_sample_documents(spark, odd_documents, make_documents, write_documents, sf):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    rows += [(100 + i, " " + (t or "") + "\n" * (i % 3)) for i, t in rows] + [(200, "ab c"), (201, "a bc"), (202, "abc ")]
    documents = make_documents([t for _, t in rows], ids=[i for i, _ in rows])
    assert sorted(map(tuple, exact_duplicates(spark, write_documents(documents)).collect())) == _expected(rows)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    assert sorted(map(tuple, exact_duplicates(spark, sf).collect())) == _expected(rows)


def test_identifiers_that_clash_are_replaced(make_documents):
    # One byte names a chunk under the first seeds, so different chunks clash until the third.
    texts = [f"text number {i}" for i in range(600)]
    got = equal_text_groups(make_documents(texts), lambda c, seed: identify(c, seed)[: 1 if seed < 2 else 16]).collect()
    assert len(got) == 600 and all(r.kept and r.group_size == 1 for r in got)


def test_repeated_rows_null_ids_and_remaining_columns(make_documents):
    documents = make_documents(["a b", "ab", "ab", "c", None], ids=[4, 4, None, 9, 2]).selectExpr("source AS recipe", "*", "1 AS kept")
    got = sorted(equal_text_groups(documents).collect(), key=str)
    assert [(r.doc_id, r.keep_id, r.group_size) for r in got if r.kept] == [(2, 2, 1), (4, 4, 3), (9, 9, 1)]
    left = without_equal_texts(documents)
    assert left.columns == documents.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "4", "9"]


def test_no_documents(make_documents):
    assert equal_text_groups(make_documents([])).collect() == []
