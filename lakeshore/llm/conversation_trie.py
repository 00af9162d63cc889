"""The prefix trie of many conversations, to find how much text they share from the start.

A node is a distinct sequence of first turns. Every conversation is cut into blocks
of a few turns, one column for each turn of a block. A single ROLLUP over these
columns aggregates the nodes of all depths together: a block is grouped with the
blocks of the same number that have the same turns before them, so long
conversations only add blocks, never passes over the data.

Turns are known by checksums of role and text, and texts are not moved. What a node
needs from its whole subtree is a sum over the conversations in it, as every node
and every leaf is counted with its smallest conversation only. Hence no pass goes
from leaf to root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import saved
from lakeshore.operators.windows import prior_sums

# Turns in a block, each a column of the ROLLUP.
BLOCK_TURNS = 8

# Very long conversations are numbered in ranges of so many turns, each by a task of its own.
RANGE_TURNS = 4096

# Ids of conversations are joined to text in ranges of so many ids.
RANGE_IDS = 4096

_COLUMNS = [f"t{i}" for i in range(BLOCK_TURNS)]
_KEYS = ("key_a", "key_b")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Add `place`, the number of turns before each in its conversation (conv_id), ordered by turn (null first), role and text."""
    # A null range would not match itself when the ranges are joined.
    turn_range = F.coalesce(F.floor(F.col("turn") / RANGE_TURNS), F.lit(-(1 << 62))).cast("long")
    return prior_sums(turns, ["conv_id"], ["turn", "role", "text"], {"place": F.lit(1).cast("long")}, turn_range)


def _sums(place: Column, turn: Column) -> list[Column]:
    """Two numbers for a turn at its place. Their sums over a sequence of turns tell sequences apart."""
    return [F.when(turn.isNull(), 0).otherwise(F.xxhash64(F.lit(seed), place, turn)).cast("decimal(20,0)") for seed in range(len(_KEYS))]


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each block of a conversation, with its turns, their sizes, and size and keys of all turns before it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.substring(F.unhex(F.sha2(said, 256)), 1, 16).alias("role"),
        F.char_length(text).cast("long").alias("text"),
    )
    placed = numbered_turns(known).select("conv_id", "place", F.col("role").alias("said"), F.col("text").alias("size"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        placed = placed.unionByName(ids.select("conv_id", F.lit(0).cast("long").alias("place")), allowMissingColumns=True)
    here = F.pmod("place", F.lit(BLOCK_TURNS))
    sums = _sums(F.col("place"), F.col("said"))
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        *[F.max(F.when(here == i, F.col("said"))).alias(c) for i, c in enumerate(_COLUMNS)],
        *[F.coalesce(F.max(F.when(here == i, F.col("size"))), F.lit(0)).alias(f"size{i}") for i in range(BLOCK_TURNS)],
        F.count("said").alias("turns"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("size"),
        *[F.sum(s).alias(k) for s, k in zip(sums, _KEYS, strict=True)],
    )
    before = {f"before_{c}": c for c in ("size", *_KEYS)}
    blocks = saved(prior_sums(blocks, ["conv_id"], ["block"], before, F.floor(F.col("block") / RANGE_TURNS)), "conversation-blocks")
    whole = [F.sum(c).alias(f"whole_{c}") for c in ("turns", "size", *_KEYS)]
    return saved(blocks.join(blocks.groupBy("conv_id").agg(*whole), "conv_id"), "conversation-blocks")


def _rolled_up(blocks: DataFrame, values: str) -> DataFrame:
    """Aggregate the SQL expressions `values` for every node, and give its depth, its key and its parent's.

    `before` is the number of code points in the texts before the node's own.
    """
    sizes = ", ".join(f"min(size{i}) AS size{i}" for i in range(BLOCK_TURNS))
    groups = ", ".join(f"before_{c}" for c in _KEYS)
    columns = ", ".join(_COLUMNS)
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, {groups}, {columns}, grouping_id() AS rolled, min(before_size) AS before_size, {sizes}, struct({values}) AS values
            FROM {{blocks}} GROUP BY block, {groups}, ROLLUP({columns})""",
        blocks=blocks,
    )
    # grouping_id has a bit for each column that is rolled up, the last ones first.
    nodes = rolled.withColumn("level", (F.lit(BLOCK_TURNS) - F.bit_count("rolled")).cast("int"))
    # Where a conversation ends within a block, its empty columns form no nodes. The root has no turn at all.
    said = F.array(*_COLUMNS)
    nodes = nodes.where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get(said, F.col("level") - 1).isNotNull()))

    level, above = F.col("level"), F.greatest(F.col("level") - 1, F.lit(0))
    places = F.transform(said, lambda turn, i: F.struct((F.col("block") * BLOCK_TURNS + i).alias("place"), turn.alias("turn")))

    def key(number: int, until: Column) -> Column:
        parts = F.transform(F.slice(places, F.lit(1), until), lambda x: _sums(x["place"], x["turn"])[number])
        return F.aggregate(parts, F.col(f"before_{_KEYS[number]}").cast("decimal(38,0)"), lambda a, x: (a + x).cast("decimal(38,0)"))

    sizes = F.slice(F.array(*[f"size{i}" for i in range(BLOCK_TURNS)]), F.lit(1), above)
    return nodes.select(
        (F.col("block") * BLOCK_TURNS + level).cast("long").alias("depth"),
        *[key(n, level).alias(k) for n, k in enumerate(_KEYS)],
        *[key(n, above).alias(f"parent_{k}") for n, k in enumerate(_KEYS)],
        F.aggregate(sizes, F.col("before_size"), lambda a, x: a + x).alias("before"),
        "values.*",
    )


def id_list_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per `keys`, the SHA-256 checksum of the distinct ids (conv_id) in ascending order, written in decimal and joined by commas.

    Ranges of ids are joined to text first, so that only texts of bounded size are
    sorted and read in order for a checksum, which has to be computed in one go.
    """
    in_range = F.array_join(F.array_sort(F.collect_set("conv_id")), ",")
    parts = rows.groupBy(*keys, F.floor(F.col("conv_id") / RANGE_IDS).alias("id_range")).agg(in_range.alias("ids"))
    schema = ", ".join(f"{name} {kind}" for name, kind in parts.select(*keys).dtypes)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, checksum = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*keys, "ids")], strict=True):
                if key == current:
                    checksum.update(b",")
                else:
                    if current is not None:
                        done.append([*current, checksum.hexdigest()])
                    current, checksum = key, hashlib.sha256()
                checksum.update(ids.encode())
            yield table(done)
        if current is not None:
            yield table([[*current, checksum.hexdigest()]])

    known = {"bigint": pa.int64(), "decimal(38,0)": pa.decimal128(38, 0), "string": pa.string()}
    types = [*[known[kind] for _, kind in parts.select(*keys).dtypes], pa.string()]

    def table(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[] for _ in range(len(keys) + 1)]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=[*keys, "digest"])

    in_order = parts.repartition(*keys).sortWithinPartitions(*keys, "id_range").select(*keys, "ids")
    return in_order.mapInArrow(digest, f"{schema}, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of all conversations, from rows (conv_id, turn, role, text).

    A node is named by its depth and the smallest conversation in it (conv_id):

    - parent_conv_id: the same of the node above it, null for the root
    - n_convs: conversations that begin with the node's turns
    - n_children and n_leaves: nodes right below it, and nodes without children in its subtree, itself included
    - saved_tokens: code points of text in its subtree that are stored once instead of for every conversation
    - ends_sha256: checksum of the conversations that end at the node (see `id_list_digests`)

    Turns are ordered by `turn`, null first; equal ones in a fixed order. Null roles
    and texts count as empty ones, repeated rows as further turns. `conversations`
    may name conversations (conv_id) without turns, which are in the root only. Rows
    without a conv_id are left out, other columns ignored. No conversation, no node.
    """
    blocks = _blocks(turns, conversations)
    first = _rolled_up(blocks, "min(conv_id) AS conv_id, max(whole_turns) AS longest")
    # From the depth where a conversation is the smallest one of its node, its text is its own.
    own = first.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before")).alias("first"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("leaf")
    )
    own = own.select("conv_id", F.col("first.depth").alias("own_depth"), F.col("first.before").alias("shared"), "leaf")
    owned = blocks.join(saved(own, "own-branches"), "conv_id", "left").withColumn("own", F.coalesce(F.col("whole_size") - F.col("shared"), F.lit(0)))
    values = """min(struct(conv_id, own_depth, own, whole_size, whole_turns)) AS least, count(*) AS n_convs,
                sum(whole_size) AS all_sizes, sum(own) AS own_sizes, sum(coalesce(leaf, 0)) AS n_leaves"""
    nodes = _rolled_up(owned, values)
    # All texts below the parent, less one copy of each node's text. The smallest conversation also owns, or shares, what lies above the node.
    single = F.col("own_sizes") - F.col("least.own") + F.col("least.whole_size") - F.col("before")
    nodes = nodes.select(
        "least.conv_id",
        "depth",
        *_KEYS,
        *[f"parent_{k}" for k in _KEYS],
        (F.col("least.own_depth") == F.col("depth")).alias("branches"),
        (F.col("least.whole_turns") > F.col("depth")).cast("long").alias("goes_on"),
        "n_convs",
        "n_leaves",
        (F.col("all_sizes") - F.col("n_convs") * F.col("before") - single).cast("long").alias("saved_tokens"),
    )
    nodes = saved(nodes, "trie-nodes")

    # Where a node has another smallest conversation than its parent, the parent is found by its turns.
    above = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(k).alias(f"parent_{k}") for k in _KEYS], F.col("conv_id").alias("above"))
    branches = nodes.where("branches AND depth > 0").select("conv_id", "depth", *[f"parent_{k}" for k in _KEYS])
    branches = saved(branches.join(above, ["depth", *[f"parent_{k}" for k in _KEYS]]).select("conv_id", "depth", "above"), "trie-branches")
    children = branches.groupBy(F.col("above").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("branching"))

    ends = blocks.where("block = 0").select("conv_id", F.col("whole_turns").alias("depth"), *[F.col(f"whole_{k}").cast("decimal(38,0)").alias(k) for k in _KEYS])
    ends = id_list_digests(ends, ["depth", *_KEYS])
    found = nodes.join(branches, ["conv_id", "depth"], "left").join(children, ["conv_id", "depth"], "left").join(ends, ["depth", *_KEYS], "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branching", F.lit(0)) + F.col("goes_on")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
