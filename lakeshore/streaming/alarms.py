"""Alarms for what does not happen: streams that react when no row arrives."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeshore.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from lakeshore.plans.notebooks import settles
from lakeshore.streaming.jobs import POLL_SCHEMA, use_disk_state
from lakeshore.streaming.sinks import to_table
from lakeshore.streaming.sources import file_stream

ALARM_SCHEMA = "wait_id long, instance_name string, target_status string, last_polled_at timestamp, alarm_at timestamp"

SILENCE = 3600 * MICROS_PER_SECOND

# A wait that has ended or raised its alarm is forgotten when it had no poll for so long.
FORGOTTEN = 7 * MICROS_PER_DAY

_STATE = "closed boolean, instance_name string, target_status string, at long"
_FOUND = "wait_id long, instance_name string, target_status string, at long"


def watch_wait(key: tuple, polls: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow one wait: give its last poll once an hour has passed without another, unless the wait has ended.

    The state holds the last poll and whether the wait is closed, as it has ended or
    raised its alarm. Its timer goes off when polls of other waits show that the
    time has passed.
    """
    closed, *last = state.get if state.exists else (False, None, None, None)
    if state.hasTimedOut:
        if closed:
            state.remove()
            return
        rows, alarm = [], last
    else:
        rows, alarm = sorted(pd.concat(polls)[["at", "poll_id", "instance_name", "target_status", "ends"]].itertuples(index=False, name=None)), None
    for at, _, instance, target, ends in rows:
        if not closed and last[2] is not None and at - last[2] > SILENCE:
            alarm = last
        closed = bool(closed or alarm or ends)
        last = [instance, target, at]
    closed = bool(closed or alarm)
    state.update((closed, *last))
    due = (last[2] + (FORGOTTEN if closed else SILENCE)) // 1000 + 1
    state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
    if alarm:
        yield pd.DataFrame([(key[0], *alarm)], columns=["wait_id", "instance_name", "target_status", "at"])


def start_silent_wait_alarms(
    spark: SparkSession, polls_path: str, table_path: str, checkpoint: str, files_per_trigger: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Append an alarm for every wait that gets no poll for an hour though it has not ended, as its watcher has probably died.

    Polls must arrive in the order of their times, save within a trigger; by default,
    a trigger takes one file. A wait raises one alarm at most. Its state is a single
    row, removed a week after its last poll.
    """
    use_disk_state(spark)
    polls = file_stream(spark, polls_path, POLL_SCHEMA, files_per_trigger=files_per_trigger)
    # Polls of the last trigger's very last moment may still come.
    polls = polls.withWatermark("polled_at", "1 millisecond").select(
        "wait_id",
        "poll_id",
        "instance_name",
        "target_status",
        "polled_at",
        F.unix_micros("polled_at").alias("at"),
        F.coalesce(settles(F.col("status"), F.col("target_status")), F.lit(True)).alias("ends"),
    )
    silent = polls.groupBy("wait_id").applyInPandasWithState(watch_wait, _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    alarms = silent.select(
        "wait_id",
        "instance_name",
        "target_status",
        F.timestamp_micros("at").alias("last_polled_at"),
        F.timestamp_micros(F.col("at") + SILENCE).alias("alarm_at"),
    )
    return to_table(alarms, table_path, checkpoint, available_now=available_now)
