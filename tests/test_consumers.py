"""Consumer lag: DuckDB checks, and carried, expired and rewound positions on made-up rows."""

import datetime as dt

import pytest

from lakeshore.plans.consumers import MESSAGE_CONSUMER_LAG_SQL, consumer_lag, message_consumer_lag
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(message_consumer_lag(spark, data_dir), data_dir, MESSAGE_CONSUMER_LAG_SQL)


def test_positions_are_carried_forward(spark):
    # Made-up commits and messages; times are hours of one day.
    def at(hour):
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)

    commits = [(1, "g", "t", 0, 5, at(2.1)), (2, "g", "t", 0, 8, at(2.1)), (3, "g", "t", 0, None, at(4.5)), (4, "g", "t", 0, 30, at(6))]
    messages = [("t", 0, 6, at(1)), ("t", 0, 19, at(3.9)), ("t", 0, 19, at(3.9)), ("t", 0, 12, at(5)), ("t", 1, 99, at(3)), ("t", 0, 20, at(7))]
    rows = consumer_lag(
        spark.createDataFrame(commits, "commit_id long, group_id string, topic string, partition int, committed_offset long, committed_at timestamp"),
        spark.createDataFrame(messages, "topic string, partition int, offset long, timestamp timestamp"),
    ).orderBy("hour_start")
    got = [(r.committed_offset, r.end_offset, r.lag, r.commits) for r in rows.collect()]
    assert got == [(8, 7, 0, 2), (8, 20, 12, 0), (None, 20, None, 1), (None, 20, None, 0), (30, 20, 0, 1), (30, 21, 0, 0)]
