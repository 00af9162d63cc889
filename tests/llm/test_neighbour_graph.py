"""Graph search against brute force over all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import neighbour_graph
from lakeshore.llm.neighbour_graph import build_graph, embedding_neighbours, nearest_neighbours
from lakeshore.llm.storage import saved

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(vectors, query, k=10):
    """Vectors by id: the k nearest to one of them, with ties to the smaller id."""
    near = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])]
    return [(rank, i, d) for rank, (d, i) in enumerate(sorted(near)[:k], 1)]


def _by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def test_recall_on_sample_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    vectors = {r.vec_id: np.array(r.embedding, dtype=np.float64) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = _by_query(embedding_neighbours(spark, folder).collect())
    assert set(found) == {i for i in vectors if i % 100 == 0}
    hits = []
    for query, rows in found.items():
        want = _expected(vectors, query)
        assert [r[0] for r in rows] == [r[0] for r in want]
        assert all(score == float(np.sqrt(((vectors[i] - vectors[query]) ** 2).sum())) or score == pytest.approx(want[rank - 1][2], rel=1e-12) or i != want[rank - 1][1] for rank, i, score in rows)
        hits.append(len({r[1] for r in rows} & {r[1] for r in want}) / len(want))
    assert np.mean(hits) >= 0.95


def test_graph_settles_on_a_table_much_larger_than_a_cell(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CELL_NODES", 16)
    vectors = np.random.default_rng(3).normal(size=(6000, 12)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>")
    near = {r.node: [n.id for n in r.near[:10]] for r in build_graph(nodes).where("node % 20 = 0").collect()}
    hits = []
    for i in range(0, len(vectors), 20):
        distances = ((vectors - vectors[i]) ** 2).sum(axis=1)
        distances[i] = np.inf
        hits.append(len({*np.argsort(distances)[:10].tolist()} & {*near[i]}) / 10)
    assert np.mean(hits) >= 0.998


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist(), 0) for i in range(40)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0], 0) for i in range(100, 400)]  # A large group of copies.
    rows += [(500, [3.0, 4.0], 0), (501, [3.0, 5.0], 0), (502, [1.0], 0)]
    odd = [(600, None, 0), (601, [0.0] * 4, 0), (602, [1.0, None, 0.0, 0.0], 0), (603, [float("nan"), 1.0, 0.0, 0.0], 0), (604, [], 0)]
    odd += [(605, [float("inf"), 0.0, 0.0, 0.0], 0), (None, [1.0, 1.0, 1.0, 1.0], 0), rows[3]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS node", "'x' AS id")
    found = _by_query(nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect())
    vectors = {i: np.array(v, dtype=np.float64) for i, v, _ in rows}
    for query in (0, 10, 20, 30, 100, 250, 390, 500):
        want = _expected(vectors, query)
        assert [(r, i) for r, i, _ in found.pop(query)] == [(r, i) for r, i, _ in want]
    assert all(100 < q < 400 for q in found)


def test_vectors_of_a_rare_length_find_each_other(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CELL_NODES", 64)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist(), 0) for i in range(3000)]
    rows += [(i, rng.normal(size=2).astype(np.float32).tolist(), 0) for i in range(5000, 5003)]
    found = _by_query(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 5000).collect())
    vectors = {i: np.array(v, dtype=np.float64) for i, v, _ in rows[3000:]}
    for query in vectors:
        assert [(r, i) for r, i, _ in found[query]] == [(r, i) for r, i, _ in _expected(vectors, query)]


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 0)], SCHEMA)
    assert nearest_neighbours(one, F.lit(True)).collect() == []
    assert nearest_neighbours(one.where("false"), F.lit(True)).collect() == []
    two = one.union(spark.createDataFrame([(1, [1.0, 3.0], 0)], SCHEMA))
    assert sorted(map(tuple, nearest_neighbours(two, F.lit(True)).collect())) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]


def test_steps_of_a_small_table_of_walks_are_not_broadcast(spark):
    # One file of a few kilobytes stands for two million steps, each with a vector.
    walk = spark.range(1000).selectExpr("id AS query", "cast(repeat('x', 400) AS binary) AS query_point", "sequence(1L, 2000L) AS ahead")
    stops = spark.range(5000).selectExpr("id", "cast('x' AS binary) AS point", "array(id) AS near")
    plan = neighbour_graph._steps(saved(walk, "walks"), saved(stops, "stops"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
