"""Mix sources to target weights by dealing exact block quotas down a splitting tree.

Every source's documents are dealt into blocks in a random but repeatable order,
and a source's target fixes how many block draws it gives: all its blocks once
for every full pass, then the first blocks of one more pass. A binary tree splits
these quotas among the output shards. At each node the left half receives a
random sample, without replacement, of the node's draws, so its quotas follow a
multivariate hypergeometric distribution: every shard is a fair sample of the
mix, and the quotas of all shards add up exactly to those of the mix. Shards draw
disjoint blocks and shuffle only what they drew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import ROW, numbered, saved

# No document is taken more often than this, so no source gives more than this times its size.
MOST_PASSES = 3

# A block has about so many words, and documents, at most.
WORDS_PER_BLOCK = 1 << 20
DOCUMENTS_PER_BLOCK = 1 << 13

SHARDS = 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add `target` to rows (source, source_size): the words the mix should take from each source.

    Sources, ordered by code point with null last, have weights 1, 2, 3, 1, 2, 3
    and so on, and share the sum of all sizes by weight. A target stops at
    MOST_PASSES times its source's size; what it leaves is shared by weight among
    the others, until none is above.

    The stopped sources are those with the least room per unit of weight. Taking
    sources in that order, one is stopped when its even share of what is left
    exceeds its room.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    room = MOST_PASSES * F.col("source_size")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(onward)
    first_open = F.min(F.when(F.col("room") > F.col("weight") * F.col("share"), F.struct("order", "share"))).over(everything)
    return (
        sources.select("source", "source_size", ((position - 1) % 3 + 1).alias("weight"), room.alias("room"))
        .select("*", F.row_number().over(by_room).alias("order"), share.alias("share"))
        .select("source", "source_size", "room", "weight", first_open["share"].alias("open_share"))
        .select(
            "source",
            "source_size",
            F.least(F.col("room").cast("double"), F.coalesce(F.col("weight") * F.col("open_share"), F.col("room"))).alias("target"),
        )
    )


def _chance(*parts: Column) -> Column:
    """A repeatable random number in [0, 1) for the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _left_quotas(node: Column, seed: int) -> Column:
    """Of a node's draws, the quotas that go left: every draw is taken with the chance (still needed / still there)."""
    total = F.aggregate(node["quotas"], F.lit(0).cast("long"), lambda a, q: a + q)
    shards = node["until"] - node["first"]
    needed = F.floor(total * F.floor(shards / 2) / shards).cast("long")

    def source(state: Column, quota: Column) -> Column:
        number = F.size(state["taken"])

        def draw(s: Column, i: Column) -> Column:
            takes = (i > 0) & (_chance(F.lit(seed), node["first"], node["until"], number, i) * s["there"] < s["needed"])
            took = takes.cast("long")
            return F.struct((s["needed"] - took).alias("needed"), (s["there"] - (i > 0).cast("long")).alias("there"))

        left = F.aggregate(F.sequence(F.lit(0).cast("long"), quota), F.struct(state["needed"].alias("needed"), state["there"].alias("there")), draw)
        return F.struct(
            left["needed"].alias("needed"),
            left["there"].alias("there"),
            F.concat(state["taken"], F.array(state["needed"] - left["needed"])).alias("taken"),
        )

    start = F.struct(needed.alias("needed"), total.alias("there"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(node["quotas"], start, source)["taken"]


def split_quotas(root: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split the one row's `quotas`, an array of draws per source, among shards: rows (shard, quotas)."""
    nodes = root.select(F.struct(F.lit(0).alias("first"), F.lit(shards).alias("until"), "quotas").alias("node"))
    for _ in range((shards - 1).bit_length()):
        node = F.col("node")
        middle = (node["first"] + F.floor((node["until"] - node["first"]) / 2)).cast("int")
        halves = F.array(
            F.struct(node["first"].alias("first"), middle.alias("until"), F.col("left").alias("quotas")),
            F.struct(
                middle.alias("first"), node["until"].alias("until"), F.zip_with(node["quotas"], "left", lambda a, b: a - b).alias("quotas")
            ),
        )
        splits = node["until"] - node["first"] > 1
        # The draw stands in a generator of its own, so that it is made once.
        drawn = nodes.select("node", F.explode(F.array(F.when(splits, _left_quotas(node, seed)))).alias("left"))
        nodes = drawn.select(F.explode(F.when(splits, halves).otherwise(F.array(node))).alias("node"))
    return nodes.select(F.col("node.first").alias("shard"), "node.quotas")


def _filled(rows: Column, room: Column) -> Column:
    """Of `rows` in order, those that still fit into `room` words: an array of row numbers.

    The smallest row that did not fit is taken too if that comes nearer to filling the room.
    """
    none = F.lit(None).cast("struct<size:bigint,row:bigint>")
    start = F.struct(room.cast("double").alias("room"), F.array().cast("array<bigint>").alias("rows"), none.alias("over"))

    def fill(state: Column, row: Column) -> Column:
        fits = row["size"] <= state["room"]
        over = F.struct(row["size"].alias("size"), row["row"].alias("row"))
        return F.struct(
            F.when(fits, state["room"] - row["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.concat(state["rows"], F.array(row["row"]))).otherwise(state["rows"]).alias("rows"),
            F.when(fits, state["over"]).otherwise(F.least(state["over"], over)).alias("over"),
        )

    def finish(state: Column) -> Column:
        nearer = state["over"]["size"] < 2 * state["room"]
        return F.when(nearer, F.concat(state["rows"], F.array(state["over"]["row"]))).otherwise(state["rows"])

    return F.aggregate(F.array_sort(rows), start, fill, finish)


def sized_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Save one row per document without its text: row, doc_id, source, size, chance.

    `row` numbers the rows of the saved table, so repeated ids stay apart; `chance` orders a source's documents.
    """
    row = (F.col(ROW) if ROW in documents.columns else F.monotonically_increasing_id()).alias("row")
    text, source = F.col("text").cast("string"), F.col("source").cast("string")
    sized = documents.select(row, F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), word_count(text).alias("size"))
    # Rows without an id would all stand at the same place of their source.
    chance = _chance(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("row")))
    return saved(sized.select("*", chance.alias("chance")), "sized-documents")


def mix_plan(sized: DataFrame, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: rows (shard, place, row, pass), and the sources with their size and target.

    A document appears once for each time it is taken. Sorting a shard by `place`
    shuffles it. Documents without words are never taken. Of the last block a
    source gives, documents are taken in random order as long as they fit into the
    target, so a source misses it by less than one small document.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    blocks_of = F.greatest(F.lit(1), F.ceil(F.col("source_size") / WORDS_PER_BLOCK), F.ceil(F.col("n") / DOCUMENTS_PER_BLOCK))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    targets = source_targets(sizes)
    numbered = sizes.select(F.col("source").alias("of"), number.alias("number"), blocks_of.cast("long").alias("blocks"))
    sources = saved(targets.join(numbered, targets["source"].eqNullSafe(numbered["of"])).drop("of"), "mix-sources")

    known = sources.select(F.col("source").alias("of"), "number", "blocks")
    dealt = sized.where("size > 0").join(known, sized["source"].eqNullSafe(known["of"]))
    dealt = dealt.select("row", "size", "chance", "number", F.floor(F.col("chance") * F.col("blocks")).alias("block"))

    passes = F.floor(F.col("target") / F.col("source_size"))
    ordered = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_sizes = dealt.groupBy("number", "block").agg(F.sum("size").alias("block_size"))
    after_passes = (
        block_sizes.join(sources.where("source_size > 0").select("number", "target", "source_size", passes.alias("passes")), "number")
        .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("room", F.col("room") - F.coalesce(F.sum("block_size").over(ordered), F.lit(0)))
        .select("number", "block", "block_size", "passes", F.greatest("room", F.lit(0.0)).alias("room"))
    )
    # A source's draws in order: all its blocks for every full pass, then those with room in the last one.
    draws = after_passes.select(
        "number", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("pass"), "passes", "room", "block_size"
    ).where("pass < passes OR room > 0")
    draws = saved(
        draws.withColumn("draw", F.row_number().over(Window.partitionBy("number").orderBy("pass", "block")).cast("long") - 1), "mix-draws"
    )

    quotas = sources.select("number").join(draws.groupBy("number").count(), "number", "left")
    in_order = F.array_sort(F.collect_list(F.struct("number", F.coalesce("count", F.lit(0)).cast("long").alias("quota"))))
    shares = split_quotas(quotas.agg(F.transform(in_order, lambda x: x["quota"]).alias("quotas")), shards, seed)
    shares = shares.select("shard", F.posexplode("quotas").alias("number", "quota"))
    first = F.coalesce(F.sum("quota").over(Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = shares.withColumn("first", first).where("quota > 0")
    taken = taken.select("number", "shard", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("draw"))
    shard_draws = saved(draws.join(taken, ["number", "draw"]), "mix-shards")

    whole = (F.col("pass") < F.col("passes")) | (F.col("room") >= F.col("block_size"))
    full = dealt.join(shard_draws.where(whole), ["number", "block"]).select("shard", "row", "pass")
    partly = dealt.join(shard_draws.where(~whole), ["number", "block"]).groupBy("shard", "pass", "number", "block")
    partly = partly.agg(F.collect_list(F.struct("chance", "row", "size")).alias("rows"), F.first("room").alias("room"))
    partly = partly.select("shard", F.explode(_filled(F.col("rows"), F.col("room"))).alias("row"), "pass")
    place = _chance(F.lit(seed), F.lit("place"), F.col("row"), F.col("pass"))
    return full.unionByName(partly).select("shard", place.alias("place"), "row", "pass"), sources


def taken_words(documents: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken, the words the mix takes, repeats counted.

    Null texts have size 0; a null source is a source of its own. Other columns are ignored.
    """
    sized = sized_documents(documents, seed)
    plan, sources = mix_plan(sized, shards, seed)
    times = plan.groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    known = sources.select(F.col("source").alias("of"), "source_size", "target")
    return (
        sized.join(known, sized["source"].eqNullSafe(known["of"]))
        .join(times, "row", "left")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"))
    )


def mixed_documents(documents: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix itself: the taken documents with all their columns, once for each time they are taken.

    Rows are laid out shard by shard, shuffled within each. Documents are told
    apart by row, so repeated ids and rows without one are mixed like all others.
    """
    rows = numbered(documents)
    plan, _ = mix_plan(sized_documents(rows, seed), shards, seed)
    wanted = saved(plan.select(F.col("row").alias(ROW), F.col("shard").alias("__shard"), F.col("place").alias("__place")), "mix-documents")
    laid_out = rows.join(wanted, ROW).repartitionByRange("__shard", "__place").sortWithinPartitions("__shard", "__place")
    return laid_out.select(documents.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return taken_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
