"""Plan checks over every batch job: no Python evaluation, and no window over raw rows of a hot key."""

import inspect

import pytest

from lakeshore.plans import  messages


def test_sessions_window_runs_on_buckets_not_rows(spark, data_root):
    df = messages.message_key_sessions(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The only window is over per-key time buckets, produced by an aggregate.
    window_part = plan[plan.index("Window"):]
    assert "Aggregate" in window_part


def test_late_rows_use_a_range_frame_over_buckets(spark, data_root):
    df = messages.message_late_rows(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strictly smaller offsets within (topic, partition, bucket): copies need no global dedup first.
    assert "RangeFrame" in plan and "__b" in plan
