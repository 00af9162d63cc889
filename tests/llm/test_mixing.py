"""Mixing: targets against repeated resharing, exact quotas, and how near the mix comes."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lakeshore.llm.mixing import mix_plan, mixed_documents, sized_documents, source_mix, source_targets, split_quotas, taken_words


def _targets(sizes):
    """Share by weight again and again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, stopped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in stopped)
        weights = sum(weight[s] for s in sizes if s not in stopped)
        target = {s: 3 * sizes[s] if s in stopped else left * weight[s] / weights for s in sizes}
        above = {s for s in sizes if s not in stopped and target[s] > 3 * sizes[s]}
        if not above:
            return target
        stopped |= above


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 5, "b": 1000, "c": 7, "é": 300, "z": 0, None: 40},
        {"only": 12},
        {"a": 0, None: 0},
        {f"s{i}": random.Random(i).randint(0, 3000) ** 2 for i in range(40)},
    ],
)
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(_targets(sizes))


def test_quotas_split_exactly_and_fairly(spark):
    quotas, shards = [400, 0, 1, 3000, 250], 7
    root = spark.createDataFrame([(quotas,)], "quotas array<long>")
    rows = sorted(split_quotas(root, shards, seed=5).collect())
    assert [r.shard for r in rows] == list(range(shards))
    assert [sum(q) for q in zip(*(r.quotas for r in rows), strict=True)] == quotas
    sizes = [sum(r.quotas) for r in rows]
    assert max(sizes) - min(sizes) <= 3
    # 3000 of 3651 draws: about 429 in each shard, with a deviation of about 8.
    assert all(380 < r.quotas[3] < 475 for r in rows) and len({r.quotas[3] for r in rows}) > 1


def test_mix_of_sample_documents(spark, sf):
    rows = source_mix(spark, sf).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix(spark, sf).collect()))
    documents = {r.doc_id: r for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = documents[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", documents[r.doc_id].text or ""))
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert len(rows) == len(documents) and target == pytest.approx(_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)


def test_shards_draw_each_document_once_a_pass(spark, sf):
    plan, _ = mix_plan(sized_documents(spark.read.parquet(f"{sf}/documents.parquet")), shards=4)
    drawn = defaultdict(int)
    for r in plan.collect():
        drawn[r.row, r["pass"]] += 1
    assert set(drawn.values()) == {1}


def test_odd_rows_and_the_mixed_documents(make_documents):
    rows = [(None, "en", "a"), ("", "en", None), ("one two", "en", "a"), ("x " * 900, "de", "b"), ("y z", None, None), ("y z", None, None)]
    documents = make_documents(rows, ids=[1, 2, 3, 4, 5, 5]).selectExpr("*", "1 AS target", "'k' AS shard")
    got = {(r.doc_id, r.size): (r.source_size, r.taken) for r in taken_words(documents).collect()}
    assert got == {(1, 0): (2, 0), (2, 0): (4, 0), (3, 2): (2, 6), (4, 900): (900, 900), (5, 2): (4, 6)}
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect())[3] == 3


def test_no_documents(make_documents):
    assert taken_words(make_documents([])).collect() == []
    assert mixed_documents(make_documents([("", None, "a")])).collect() == []
