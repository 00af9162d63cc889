"""Jobs over the read positions that consumer groups commit to the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import floor_time
from lakeshore.plans.messages import read_messages
from lakeshore.sources.files import load

MESSAGE_CONSUMER_LAG_SQL = """
WITH c AS (SELECT *, date_trunc('hour', committed_at AT TIME ZONE 'UTC') AS h FROM consumer_offsets),
m AS (SELECT topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS h, max("offset") + 1 AS e FROM messages GROUP BY 1, 2, 3),
f AS (SELECT group_id, topic, "partition", min(h) AS since FROM c GROUP BY 1, 2, 3),
hours AS (SELECT group_id, topic, "partition", h FROM c UNION
          SELECT group_id, topic, "partition", h FROM f JOIN m USING (topic, "partition") WHERE h >= since),
commits AS (SELECT h.group_id, h.topic, h."partition", h.h, count(*) FILTER (c.h = h.h) AS commits,
                   first(committed_offset ORDER BY committed_at DESC, commit_id DESC) AS committed_offset
            FROM hours h JOIN c ON c.group_id = h.group_id AND c.topic = h.topic AND c."partition" = h."partition" AND c.h <= h.h GROUP BY 1, 2, 3, 4),
ends AS (SELECT h.topic, h."partition", h.h, max(e) AS end_offset
         FROM (SELECT DISTINCT topic, "partition", h FROM hours) h
         JOIN m ON m.topic = h.topic AND m."partition" = h."partition" AND m.h <= h.h GROUP BY 1, 2, 3)
SELECT group_id, topic, "partition", h AS hour_start, committed_offset, end_offset,
       CASE WHEN end_offset > committed_offset THEN end_offset - committed_offset WHEN end_offset <= committed_offset THEN 0 END AS lag, commits
FROM commits LEFT JOIN ends USING (topic, "partition", h)
"""


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """State of each consumer group, topic and partition at the end of every hour with a commit of it or a message for it.

    Hours count from the group's first commit on. `committed_offset` is the next
    offset to read as last committed, null from a commit without one until the next,
    `end_offset` the offset after the greatest one so far, and `lag` their distance.

    Commits and messages are first reduced to one row an hour, so carrying the last
    of each forward only ever sorts hours, however busy a partition is.
    """
    at = ["group_id", "topic", "partition"]
    committed = F.struct("committed_at", "commit_id", "committed_offset")
    by_hour = commits.groupBy(*at, floor_time("committed_at", "1 hour").alias("hour_start")).agg(
        F.max(committed).alias("last"), F.count(F.lit(1)).alias("commits")
    )
    ends = messages.groupBy("topic", "partition", floor_time("timestamp", "1 hour").alias("hour_start")).agg((F.max("offset") + 1).alias("end"))
    arrivals = by_hour.select(*at).distinct().join(ends, ["topic", "partition"])
    hours = by_hour.unionByName(arrivals, allowMissingColumns=True).groupBy(*at, "hour_start")
    hours = hours.agg(F.max("last").alias("last"), F.max("end").alias("end"), F.coalesce(F.sum("commits"), F.lit(0)).alias("commits"))
    so_far = Window.partitionBy(*at).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    carried = hours.select(*at, "hour_start", "commits", F.last("last", ignorenulls=True).over(so_far).alias("last"), F.max("end").over(so_far).alias("end_offset"))
    behind = F.col("end_offset") - F.col("last.committed_offset")
    return carried.where(F.col("last").isNotNull()).select(
        *at, "hour_start", "last.committed_offset", "end_offset", F.when(behind > 0, behind).when(behind <= 0, 0).alias("lag"), "commits"
    )


def message_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group trails the archived messages, hour by hour and per partition, stalled groups included."""
    return consumer_lag(load(spark, data_dir, "consumer_offsets"), read_messages(spark, data_dir))
