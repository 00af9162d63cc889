"""Time windows, sessions and running maxima that stay distributed under skew.

Windows over raw rows partitioned by a hot key put that key's rows into one task.
The operators here avoid that: counts and sessions reduce rows to per-bucket
summaries with partial aggregation first, and running maxima split each group
into ordered buckets whose earlier maxima are carried in from a small table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import add_micros, duration_micros, floor_time


def tumbling_counts(df: DataFrame, time_col: str, width: str | int | dt.timedelta = "30 minutes") -> DataFrame:
    """Row count per epoch-aligned window [start, start + width); empty windows give no row.

    Works on batch and streaming frames alike. Null times are dropped.
    """
    w = duration_micros(width)
    start = floor_time(F.col(time_col), w)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("window_start", add_micros(F.col("window_start"), w).alias("window_end"), "n")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: str | int | dt.timedelta = "30 minutes",
) -> DataFrame:
    """Activity sessions per key: a new session starts where the time since the previous row is >= gap.

    Returns keys, session_start, session_end (last time + gap) and n (rows).

    Rows are first reduced to buckets of width `gap` per key (min, max and count,
    with map-side partial aggregation). Inside a bucket no two rows are a gap
    apart, so only a bucket's first row can open a session, and it does exactly
    when the previous bucket is empty or ended at least a gap earlier. Sessions
    are then runs of buckets, found with one window over the bucket table, whose
    size per key is bounded by the time span, not by the key's row count.
    """
    g = duration_micros(gap)
    keys = list(keys)
    t = F.unix_micros(F.col(time_col))
    rows = df.where(F.col(time_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    buckets = (
        rows.select(*keys, t.alias("__t"))
        .groupBy(*keys, F.floor(F.col("__t") / F.lit(g)).cast("long").alias("__b"))
        .agg(F.min("__t").alias("__tmin"), F.max("__t").alias("__tmax"), F.count(F.lit(1)).alias("__n"))
    )
    by_bucket = Window.partitionBy(*keys).orderBy("__b")
    prev_b = F.lag("__b").over(by_bucket)
    prev_max = F.lag("__tmax").over(by_bucket)
    # Opens a session: first bucket of the key, a gap of empty buckets before it,
    # or the previous bucket ended at least a gap before this bucket's first row.
    opens = prev_b.isNull() | (prev_b < F.col("__b") - 1) | ((F.col("__tmin") - prev_max) >= F.lit(g))
    flagged = buckets.withColumn("__start", F.when(opens, F.col("__tmin")))
    upto = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = flagged.withColumn("__session", F.max("__start").over(upto))
    return (
        labelled.groupBy(*keys, "__session")
        .agg(F.max("__tmax").alias("__last"), F.sum("__n").alias("n"))
        .select(
            *keys,
            F.timestamp_micros(F.col("__session")).alias("session_start"),
            F.timestamp_micros(F.col("__last") + F.lit(g)).alias("session_end"),
            F.col("n").cast("long").alias("n"),
        )
    )


def prior_max(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    bucket: Column,
    out: str,
    strictly_smaller: bool = False,
) -> DataFrame:
    """Add `out`: the greatest `value` among earlier rows of the same group in `order`.

    `bucket` must not decrease along `order` within a group (e.g. an offset range or
    a time slot). Each (group, bucket) is scanned by its own window, and the maxima
    of all earlier buckets come from a per-group table of bucket maxima, so no task
    ever holds a whole group. The first row of a group gets null.

    With `strictly_smaller`, `order` must be one numeric column and only rows with
    a strictly smaller value count (a range frame), so exact copies of a row never
    see each other and need no deduplication beforehand.

    The rows are shuffled once, by (group, bucket); the bucket maxima are taken from
    the scanned rows without another shuffle of them.
    """
    groups = list(groups)
    val = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("__b", bucket).withColumn("__v", val)
    within = Window.partitionBy(*groups, "__b").orderBy(*[F.col(o) for o in order])
    if strictly_smaller:
        if len(order) != 1:
            raise ValueError("strictly_smaller needs a single numeric order column")
        frame = within.rangeBetween(Window.unboundedPreceding, -1)
    else:
        frame = within.rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("__local", F.max("__v").over(frame))
    per_bucket = scanned.groupBy(*groups, "__b").agg(F.max("__v").alias("__bmax"))
    before_bucket = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*groups, "__b", F.max("__bmax").over(before_bucket).alias("__carry"))
    return (
        scanned.join(carried, groups + ["__b"], "left")
        .withColumn(out, F.greatest(F.col("__local"), F.col("__carry")))
        .drop("__b", "__v", "__local", "__carry")
    )


def prior_sum(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column | str, bucket: Column, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over earlier rows of the same group in `order` (0 for the first row).

    `bucket` must not decrease along `order` within a group. As in `prior_max`,
    each (group, bucket) is scanned by its own window and the totals of all
    earlier buckets are carried in from a per-group table of bucket totals, so a
    group holding a third of all rows is still summed by many tasks. Null values
    count as 0.
    """
    return prior_sums(df, groups, order, {out: value}, bucket)


def prior_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], values: dict[str, Column | str], bucket: Column) -> DataFrame:
    """`prior_sum` for several values at once: one output column per entry of `values`, in one scan and one join."""
    groups = list(groups)
    outs = list(values)
    rows = df.withColumn("__b", bucket)
    for i, out in enumerate(outs):
        val = values[out]
        rows = rows.withColumn(f"__v{i}", F.coalesce(F.col(val) if isinstance(val, str) else val, F.lit(0)))
    within = Window.partitionBy(*groups, "__b").orderBy(*[F.col(o) for o in order])
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.select(
        "*", *[F.coalesce(F.sum(f"__v{i}").over(earlier), F.lit(0)).alias(f"__local{i}") for i in range(len(outs))]
    )
    per_bucket = scanned.groupBy(*groups, "__b").agg(*[F.sum(f"__v{i}").alias(f"__bsum{i}") for i in range(len(outs))])
    before_bucket = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *groups, "__b",
        *[F.coalesce(F.sum(f"__bsum{i}").over(before_bucket), F.lit(0)).alias(f"__carry{i}") for i in range(len(outs))],
    )
    joined = scanned.join(carried, groups + ["__b"], "left")
    for i, out in enumerate(outs):
        joined = joined.withColumn(out, F.col(f"__local{i}") + F.col(f"__carry{i}"))
    tmp = ["__b"] + [f"__{k}{i}" for i in range(len(outs)) for k in ("v", "local", "carry")]
    return joined.drop(*tmp)
