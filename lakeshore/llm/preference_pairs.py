"""Format pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a turn is written: its role between these marks on a line, the text, and the mark that ends it.
ROLE_MARKS = ("<|", "|>\n")
TURN_END = "<|end|>\n"

# The only role whose texts a model learns to write.
TRAINED_ROLE = "assistant"


def _plain(text: Column) -> Column:
    """A text that cannot be taken for the marks of a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(ROLE_MARKS[0]), _plain(turn["role"]), F.lit(ROLE_MARKS[1]))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(TURN_END))


def _segments(turns: Column) -> Column:
    """Each turn as its head, never trained, and its text with the end mark, trained if the model would write it."""

    def segments(turn: Column) -> Column:
        trained = turn["role"].eqNullSafe(F.lit(TRAINED_ROLE))
        head = F.struct(_head(turn).alias("text"), F.lit(False).alias("trained"))
        return F.array(head, F.struct(_body(turn).alias("text"), trained.alias("trained")))

    return F.flatten(F.transform(turns, segments))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations, from rows (pair_id, preferred, turn, role, text).

    Returns pair_id, shared_turns, prompt, chosen and rejected. The turns that both
    conversations begin with are written once, as `prompt`. What follows in the
    preferred conversation is `chosen`, and in the other `rejected`: arrays of
    segments (text, trained), to be joined in order, where only trained segments
    count in training.

    - A null role or text is written as an empty one, but differs from it in the comparison.
    - Repeated rows count once. Turns of equal number are ordered by role and text, null first.
    - If one conversation is missing or is the beginning of the other, its segments are empty;
      equal conversations are all prompt.
    - Rows without a pair_id or preferred are left out, as are other columns.

    Each pair is put together in one row with one shuffle.
    """
    said = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    pairs = (
        turns.where(F.col("pair_id").isNotNull())
        .groupBy("pair_id")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("preferred"), said))).alias("a"),
            F.array_sort(F.collect_set(F.when(~F.col("preferred"), said))).alias("b"),
        )
        .where((F.size("a") > 0) | (F.size("b") > 0))
    )
    both = F.least(F.size("a"), F.size("b"))

    def differ(i: Column) -> Column:
        a, b = F.get("a", i), F.get("b", i)
        return ~(a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))

    # One place beyond the shorter conversation stands for its end, where they part at the latest.
    places = F.sequence(F.lit(0), both)
    parted = F.array_min(F.filter(places, lambda i: (i == both) | differ(i)))
    pairs = pairs.withColumn("shared_turns", parted)

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("shared_turns") + 1, F.greatest(F.size(turns) - F.col("shared_turns"), F.lit(0)))

    prompt = F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_head(t), _body(t)))
    return pairs.select(
        "pair_id",
        "shared_turns",
        F.array_join(prompt, "").alias("prompt"),
        _segments(rest("a")).alias("chosen"),
        _segments(rest("b")).alias("rejected"),
    )
