"""Device activity from stored sketches against exact counts."""

import datetime as dt

import pytest

from lakeshore.plans.device_activity import active_between, active_devices_approx
from lakeshore.sources.tables import read_table


def _close(got, want):
    return abs(got - want) <= max(0.05 * want, 2) and (want > 0 or got == 0)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_days_and_other_spans(spark, request, tmp_dir, which):
    data_dir = request.getfixturevalue(which)
    rows = active_devices_approx(spark, data_dir, f"{tmp_dir}/sketches").collect()
    found = spark.read.parquet(f"{data_dir}/messages.parquet").select("topic", "key", "timestamp").collect()
    seen = [(r.topic, r.key and bytes(r.key), r.timestamp.astimezone(dt.timezone.utc)) for r in found]
    days = {t: [at.date() for topic, _, at in seen if topic == t] for t in {x[0] for x in seen}}
    assert sorted((r.topic, r.day) for r in rows) == sorted(
        (t, min(d) + dt.timedelta(days=i)) for t, d in days.items() for i in range((max(d) - min(d)).days + 1)
    )
    for r in rows[::7]:
        for n, got in ((1, r.active_1d), (7, r.active_7d), (28, r.active_28d)):
            first = r.day - dt.timedelta(days=n - 1)
            assert _close(got, len({k for t, k, at in seen if t == r.topic and k is not None and first <= at.date() <= r.day}))
    start, end = dt.datetime(2024, 2, 3, 5, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 17, 22, tzinfo=dt.timezone.utc)
    for r in active_between(read_table(spark, f"{tmp_dir}/sketches"), start, end).collect():
        assert _close(r.active, len({k for t, k, at in seen if t == r.topic and k is not None and start <= at < end}))
