"""Approximate nearest neighbours with a graph built by NN-descent.

Every distinct vector is a node that knows its nearest other nodes found so far.
First neighbours come from random cells of the space. Then the graph improves
itself: whoever is near my neighbour is likely near me, so in each pass every
node introduces its neighbours, in both directions, to each other, and all keep
the nearest they have met, until hardly any list changes. A query starts at a node and walks the graph, always
to the nearest nodes not yet visited, until none of those it holds leads on.

All passes and steps are joins. Rows with equal vectors share one node, so a
large group of copies neither fills neighbour lists nor meets in one task. The
graph keeps each node's vector, as bytes, beside its neighbours: a pass or a step
finds both with one join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import dropped, saved

# Neighbours a node keeps.
DEGREE = 32

# Neighbours a node introduces to each other in a pass, its own and those that chose it;
# who is both counts twice.
INTRODUCED = 96

# The graph is done when a pass changes at most this share of all neighbours.
SETTLED = 0.001

# Cells for the first neighbours: how many random divisions, and nodes in a cell.
DIVISIONS = 4
CELL_NODES = 512

# So many vector lengths, the most frequent ones, have cells of near vectors; cells of others are random.
DIVIDED_LENGTHS = 16

# Nodes a query holds on its walk.
HELD = 150

# Distances and vector components that a task handles at once.
AT_ONCE = 2_000_000

_NEAR = "array<struct<distance: double, id: bigint, fresh: boolean>>"
_GRAPH = f"node long, point binary, near {_NEAR}"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can take part: with an id, no null or non-finite component, and not all zero."""
    vector = F.col("embedding").cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    return rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """One node for each distinct vector: node (its smallest vec_id), vector, and its `copies` smallest vec_ids."""
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.distinct().withColumn("n", first).where(F.col("n") <= copies)
    found = few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("copies"))
    return found.select(F.col("copies")[0].alias("node"), "vector", "copies")


def _components(points: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The components of all vectors of a binary column in one array, and the place where each vector starts, with the end."""
    if not len(points):
        return np.empty(0, np.float32), np.zeros(1, np.int64)
    _, bounds, data = points.buffers()
    starts = np.frombuffer(bounds, np.int32)[points.offset : points.offset + len(points) + 1].astype(np.int64) // 4
    return np.frombuffer(data, np.float32, count=starts[-1])[starts[0] :], starts - starts[0]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of a to the same row of b."""
    return np.sqrt(((a.astype(np.float64) - b) ** 2).sum(axis=1))


def _near_lists(counts: np.ndarray, distances: np.ndarray, ids: np.ndarray, fresh: np.ndarray) -> pa.ListArray:
    entries = pa.StructArray.from_arrays([pa.array(distances), pa.array(ids), pa.array(fresh)], names=["distance", "id", "fresh"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), entries)


def _news(vectors: np.ndarray, ids: np.ndarray, reach: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the members of groups of one size: who (by place) is news to whom, and how far away.

    Arrays have one row per group; places beyond a group's members have a reach of -1.
    An id is news to a member if one of both is fresh and it is nearer than the member's reach.
    """
    groups, size, length = vectors.shape
    squares = (vectors**2).sum(axis=2)
    # Products are quick but round a little, so distances that are kept are taken again from differences.
    found = squares[:, :, None] + squares[:, None, :] - 2 * (vectors @ vectors.transpose(0, 2, 1))
    news = (fresh[:, :, None] | fresh[:, None, :]) & (reach[:, None, :] >= 0) & (found < reach[:, :, None] ** 2) & (reach[:, :, None] >= 0)
    news[:, np.arange(size), np.arange(size)] = False
    if size > 2 * DEGREE:
        found[~news] = np.inf
        nearest = np.argpartition(found, DEGREE - 1, axis=2)[:, :, :DEGREE]
        few = np.zeros_like(news)
        np.put_along_axis(few, nearest, True, axis=2)
        news &= few
    group, member, other = np.nonzero(news)
    flat, member, other = vectors.reshape(groups * size, length), group * size + member, group * size + other
    step = max(1, AT_ONCE // length)
    parts = [_distances(flat[member[i : i + step]], flat[other[i : i + step]]) for i in range(0, len(member), step)]
    return member, other, np.concatenate([np.empty(0), *parts])


def _introduced(groups: DataFrame) -> DataFrame:
    """Compare the members of each group: rows (node, point, near) with each member's news, point being null.

    Members are structs (id, point, reach, fresh), with vectors of one length in a group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            members = lists.flatten()
            ids, reach = (members.field(x).to_numpy() for x in ("id", "reach"))
            fresh = members.field("fresh").to_numpy(zero_copy_only=False)
            values, starts = _components(members.field("point"))
            first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sizes, lengths = np.diff(first), np.diff(starts)[first[:-1]]
            order = np.lexsort((-sizes, lengths))
            while len(order):
                size, length = sizes[order[0]], lengths[order[0]]
                some = order[: max(1, AT_ONCE // (size * max(size, length)))]
                some = some[lengths[some] == length]
                order = order[len(some) :]
                inside = np.arange(size) < sizes[some][:, None]
                at = np.where(inside, first[some][:, None] + np.arange(size), first[some][:, None])
                vectors = values[starts[at][:, :, None] + np.arange(length)].astype(np.float64)
                member, other, distances = _news(vectors, ids[at], np.where(inside, reach[at], -1.0), fresh[at])
                if len(member):
                    nodes, counts = np.unique(member, return_counts=True)
                    near = _near_lists(counts, distances, ids[at].ravel()[other], np.ones(len(other), bool))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at].ravel()[nodes]), pa.nulls(len(nodes), pa.binary()), near], names=["node", "point", "near"])

    return groups.select("members").mapInArrow(compare, _GRAPH)


def _improved(graph: DataFrame, news: DataFrame) -> DataFrame:
    """Add news to the graph: each node keeps its nearest, and only those that are new to it are fresh."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outer = batch.column("lists")
            inner = outer.flatten()
            entries = inner.flatten()
            bounds = inner.offsets.to_numpy()[outer.offsets.to_numpy() - outer.offsets[0].as_py()]
            rows = np.repeat(np.arange(len(outer)), np.diff(bounds))
            distances, ids = (entries.field(x).to_numpy() for x in ("distance", "id"))
            fresh = entries.field("fresh").to_numpy(zero_copy_only=False)
            order = np.lexsort((fresh, ids, rows))
            again = (np.diff(rows[order]) == 0) & (np.diff(ids[order]) == 0)
            order = order[np.concatenate([[True], ~again])[: len(order)]]
            order = order[np.lexsort((ids[order], distances[order], rows[order]))]
            place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            order = order[place < DEGREE]
            near = _near_lists(np.bincount(rows[order], minlength=len(outer)), distances[order], ids[order], fresh[order])
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("point"), near], names=["node", "point", "near"])

    known = graph.withColumn("near", F.transform("near", lambda n: n.withField("fresh", F.lit(False))).cast(_NEAR))
    lists = known.unionByName(news).groupBy("node").agg(F.first("point", ignorenulls=True).alias("point"), F.collect_list("near").alias("lists"))
    return lists.mapInArrow(keep, _GRAPH)


def _cells(points: DataFrame, count: int, seed: int) -> DataFrame:
    """Deal every node into one cell of each random division: rows (division, length, cell, part, id, point).

    A cell is the side of several random planes, each through the middle of all
    vectors of one length; one that is still too large is cut at random.
    """
    most = max(0, math.ceil(math.log2(max(count, 1) / CELL_NODES)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            values, starts = _components(batch.column("point"))
            lengths = np.diff(starts)
            places = np.empty((len(lengths), DIVISIONS * most))
            for length in np.unique(lengths).tolist():
                if length not in planes:
                    planes = {length: np.random.default_rng([seed, length]).normal(size=(length, DIVISIONS * most))}
                rows = np.flatnonzero(lengths == length)
                places[rows] = values[starts[rows][:, None] + np.arange(length)] @ planes[length]
            bounds = pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * (DIVISIONS * most))
            columns = [batch.column("node"), batch.column("point"), pa.array(lengths), pa.ListArray.from_arrays(bounds, pa.array(places.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "point", "length", "places"])

    placed = points.select("node", "point").mapInArrow(project, "id long, point binary, length long, places array<double>")
    middles = F.array(*[F.percentile_approx(F.col("places")[i], 0.5) for i in range(DIVISIONS * most)]).cast("array<double>")
    lengths = placed.groupBy("length").agg(F.count(F.lit(1)).alias("nodes"), middles.alias("middles")).orderBy(F.desc("nodes"), "length").limit(DIVIDED_LENGTHS)
    planes = F.ceil(F.log2(F.col("nodes") / CELL_NODES))
    divided = []
    for d in range(DIVISIONS):
        beyond = [(i < planes) & (F.col("places")[d * most + i] > F.col("middles")[d * most + i]) for i in range(most)]
        sides = [F.when(b, F.lit(1 << i)).otherwise(0).cast("long") for i, b in enumerate(beyond)]
        divided.append(F.struct(F.lit(d).alias("division"), sum(sides, F.lit(0).cast("long")).alias("cell")))
    dealt = placed.join(F.broadcast(lengths), "length", "left").select("id", "point", "length", F.explode(F.array(*divided)).alias("c"))
    dealt = dealt.select("c.division", "length", "c.cell", "id", "point")
    sizes = dealt.groupBy("division", "length", "cell").count()
    part = F.pmod(F.xxhash64("id", "division"), F.ceil(F.col("count") / (2 * CELL_NODES)))
    return dealt.join(sizes, ["division", "length", "cell"]).select("division", "length", "cell", part.alias("part"), "id", "point")


def _members(fresh: Column, reach: Column) -> Column:
    return F.collect_list(F.struct("id", "point", reach.alias("reach"), fresh.alias("fresh"))).alias("members")


def _points(nodes: DataFrame) -> DataFrame:
    """A graph without neighbours: the nodes with their vectors as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            bounds = (vectors.offsets.to_numpy() - vectors.offsets[0].as_py()) * 4
            data = np.ascontiguousarray(vectors.flatten().to_numpy(), dtype=np.float32)
            points = pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("node"), points], names=["node", "point"])

    return nodes.select("node", "vector").mapInArrow(pack, "node long, point binary").withColumn("near", F.array().cast(_NEAR))


def build_graph(nodes: DataFrame, seed: int = 0) -> DataFrame:
    """Build the neighbour graph of rows (node, vector): rows (node, point, near), nearest first; point is the vector as bytes."""
    points = saved(_points(nodes), "points")
    everywhere = _members(F.lit(True), F.lit(float("inf")))
    cells = _cells(points, points.count(), seed).groupBy("division", "length", "cell", "part").agg(everywhere)
    graph = saved(_improved(points, _introduced(cells)), "neighbours")
    dropped(points)
    while True:
        fresh = F.size(F.filter("near", lambda n: n["fresh"]))
        held, changed = graph.agg(F.coalesce(F.sum(F.size("near")), F.lit(0)), F.coalesce(F.sum(fresh), F.lit(0))).first()
        if changed <= SETTLED * held:
            return graph
        own = graph.select(F.col("node").alias("host"), F.explode("near").alias("n")).select("host", "n.distance", "n.id", "n.fresh")
        both = own.union(own.select(F.col("id").alias("host"), "distance", F.col("host").alias("id"), "fresh"))
        nearest = F.row_number().over(Window.partitionBy("host").orderBy("distance", "id"))
        chosen = both.withColumn("n", nearest).where(F.col("n") <= INTRODUCED).groupBy("host", "id").agg(F.max("fresh").alias("fresh"))
        # Neighbours that have all met before need no introduction.
        chosen = chosen.withColumn("news", F.max("fresh").over(Window.partitionBy("host"))).where("news")
        reach = F.when(F.size("near") == DEGREE, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
        guests = graph.select(F.col("node").alias("id"), "point", reach.alias("reach"))
        groups = chosen.join(guests, "id").groupBy("host").agg(_members(F.col("fresh"), F.col("reach")))
        before, graph = graph, saved(_improved(graph, _introduced(groups)), "neighbours")
        dropped(before)


def _measured(steps: DataFrame) -> DataFrame:
    """Rows (query, distance, id, near) for steps (query, query_point, id, point, near) between vectors of one length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, starts), (b, _) = (_components(batch.column(x)) for x in ("point", "query_point"))
            squares = np.add.reduceat((a.astype(np.float64) - b) ** 2, starts[:-1]) if len(batch) else np.empty(0)
            columns = [batch.column("query"), pa.array(np.sqrt(squares)), batch.column("id"), batch.column("near")]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "distance", "id", "near"])

    return steps.mapInArrow(measure, "query long, distance double, id long, near array<bigint>")


def _steps(walk: DataFrame, stops: DataFrame) -> DataFrame:
    """Rows (query, query_point, id, point, near) for all nodes (id, point, near) ahead of each query."""
    # A small file of walks may hold a great many steps, each with its query's vector: too much to broadcast.
    steps = walk.select("query", "query_point", F.explode("ahead").alias("id")).hint("merge")
    return steps.join(stops, "id").select("query", "query_point", "id", "point", "near")


def search_graph(graph: DataFrame, queries: DataFrame) -> DataFrame:
    """Walk the graph from each of the given nodes (query): rows (query, near), the nearest nodes found, itself first."""
    itself = F.array(F.struct(F.lit(0.0).alias("distance"), F.col("node").alias("id")))
    start = queries.join(graph, queries["query"] == graph["node"])
    walk = start.select("query", F.col("point").alias("query_point"), itself.alias("near"), F.array("node").alias("seen"), F.col("near.id").alias("ahead"))
    walk = saved(walk, "walks")
    stops = graph.select(F.col("node").alias("id"), "point", F.col("near.id").alias("near"))
    while not walk.where(F.size("ahead") > 0).isEmpty():
        met = _measured(_steps(walk, stops))
        met = met.groupBy("query").agg(F.collect_list(F.struct("distance", "id", "near")).alias("met"))
        arrived = F.transform(F.coalesce("met", F.array()), lambda m: F.struct(m["distance"].alias("distance"), m["id"].alias("id")))
        held = F.slice(F.array_sort(F.concat("near", arrived)), 1, HELD)
        walked = walk.join(met, "query", "left").select("query", "query_point", held.alias("near"), F.concat("seen", "ahead").alias("seen"), "met")
        # Only nodes that the query holds lead on.
        leading = F.filter("met", lambda m: m["distance"] <= F.element_at("near", -1)["distance"])
        ahead = F.array_except(F.flatten(F.transform(leading, lambda m: m["near"])), "seen")
        ahead = F.coalesce(ahead, F.array().cast("array<bigint>"))
        before, walk = walk, saved(walked.select("query", "query_point", "near", "seen", ahead.alias("ahead")), "walks")
        dropped(before)
    return walk.select("query", "near")


def nearest_neighbours(rows: DataFrame, wanted: Column, k: int = 10) -> DataFrame:
    """The k nearest rows found for each row that `wanted` selects, by Euclidean distance.

    `rows` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score (the distance), nearest first, ties to the smaller vec_id, without the
    query itself. Rows without an id and vectors that are null, zero or hold null
    or non-finite components take no part; vectors of different length are no
    neighbours. Repeated rows count once. Fewer than k rows are returned only if
    there are no more.
    """
    vectors = usable_vectors(rows)
    nodes = saved(distinct_vectors(vectors, k + 1), "vectors")
    graph = build_graph(nodes)
    asked = vectors.where(wanted).distinct().join(nodes.select("node", "vector"), "vector").select(F.col("vec_id").alias("query_id"), "node")
    asked = saved(asked, "queries")
    found = search_graph(graph, asked.select(F.col("node").alias("query")).distinct())
    found = found.select("query", F.explode("near").alias("n")).select(F.col("query").alias("node"), "n.distance", "n.id")
    copies = nodes.select(F.col("node").alias("id"), F.explode("copies").alias("vec_id"))
    pairs = asked.join(found, "node").join(copies, "id").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "node").orderBy("distance", "vec_id"))
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("distance").alias("score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
