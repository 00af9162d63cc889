"""How many devices are active, from mergeable sketches stored for every hour.

A sketch of an hour's message keys is at most about 16 KB, however many messages it
stands for, and sketches of several hours add up to that of the whole span. So the
messages are read once, and every later question about whole hours is answered from
the small table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import floor_time, utc_date
from lakeshore.plans.messages import read_messages
from lakeshore.session import work_dir
from lakeshore.sources.tables import read_table, write_table

# A sketch has 2 ** 14 registers, for a standard error of 0.8 %.
SKETCH_REGISTERS = 14


def hourly_key_sketches(messages: DataFrame) -> DataFrame:
    """One row per topic and UTC hour with messages: topic, hour_start and keys, the sketch of its distinct non-null keys."""
    return messages.groupBy("topic", floor_time("timestamp", "1 hour").alias("hour_start")).agg(
        F.hll_sketch_agg("key", SKETCH_REGISTERS).alias("keys")
    )


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def active_between(sketches: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct keys per topic in the whole hours from `start` to before `end`. Topics without messages then are left out."""
    wanted = sketches.where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end)))
    return wanted.groupBy("topic").agg(_estimate(F.hll_union_agg("keys")).alias("active"))


def active_by_day(sketches: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per topic and UTC day, the distinct keys of the last so many days, that day included: active_1d and so on.

    Every day between a topic's first and last message has a row. Hours are merged
    into days first, and a day's sketch is then sent to all days it counts for.
    """
    days = sketches.groupBy("topic", utc_date("hour_start").alias("day")).agg(F.hll_union_agg("keys").alias("keys"))
    last = days.groupBy("topic").agg(F.max("day").alias("last"))
    first = days.groupBy("topic").agg(F.min("day").alias("first"))
    calendar = first.join(last, "topic").select("topic", F.explode(F.sequence("first", "last")).alias("day"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    served = days.select("topic", F.col("day").alias("of"), "keys", ages).select("topic", F.date_add("of", F.col("age")).alias("day"), "age", "keys")
    merged = served.groupBy("topic", "day").agg(
        *[_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("keys")))).alias(f"active_{n}d") for n in spans]
    )
    counts = [F.coalesce(f"active_{n}d", F.lit(0.0)).alias(f"active_{n}d") for n in spans]
    return calendar.join(merged, ["topic", "day"], "left").select("topic", "day", *counts)


def active_devices_approx(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store hourly sketches of each topic's device keys and report how many were active in the last 1, 7 and 28 days."""
    target = path or work_dir(spark, "hourly_key_sketches")
    write_table(hourly_key_sketches(read_messages(spark, data_dir)), target)
    return active_by_day(read_table(spark, target))
