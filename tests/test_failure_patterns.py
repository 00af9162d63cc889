"""Failure patterns against a level-by-level count of all item sets."""

import math

import pytest

from lakeshore.plans.failure_patterns import failure_patterns, job_failure_patterns, run_items
from lakeshore.plans.job_runs import latest_runs
from lakeshore.sources.job_runs import read_job_run_pages

RUNS = "items array<string>, failed boolean"


def _expected(runs):
    """Grow item sets by one item at a time, as long as enough failed runs hold them."""
    failed = [set(items) for items, is_failed in runs if is_failed]
    needed = max(3, math.ceil(len(failed) * 5 / 100))
    frequent = sorted(i for i in set().union(*failed) if sum(i in f for f in failed) >= needed)
    found, level = {}, [((i,), [f for f in failed if i in f]) for i in frequent]
    while level:
        found |= {items: len(holders) for items, holders in level}
        grown = [((*items, i), [f for f in holders if i in f]) for items, holders in level for i in frequent if i > items[-1]]
        level = [(items, holders) for items, holders in grown if len(holders) >= needed]
    sets = [set(items) for items, _ in runs]
    result = {}
    for items, n in found.items():
        held = sum(s.issuperset(items) for s in sets)
        result[items] = (n, held, pytest.approx(n / held), pytest.approx(n / held / (len(failed) / len(runs))))
    return result


def _found(df):
    rows = df.collect()
    found = {tuple(r["items"]): (r.failed, r.runs, r.failure_rate, r.lift) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sample_runs(spark, data_root, folder):
    latest = latest_runs(read_job_run_pages(spark, f"{data_root}/{folder}"))
    latest = latest.where("JobRunState IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'ERROR')")
    runs = []
    for r in latest.collect():
        items = {f"{k}={v or ''}" for k, v in (r.Arguments or {}).items()}
        items |= {f"{k}={r[k]}" for k in ("WorkerType", "NumberOfWorkers", "GlueVersion", "ExecutionClass") if r[k] is not None}
        runs.append((items, r.JobRunState != "SUCCEEDED"))
    assert _found(job_failure_patterns(spark, f"{data_root}/{folder}")) == _expected(runs)


def test_planted_pair_has_its_support_and_lift(spark):
    # Made-up runs: a small worker with the large data set fails, each alone does not.
    runs = [(["data=large", "worker=small"], True)] * 6 + [(["data=large", "worker=big"], False)] * 12
    runs += [(["data=tiny", "worker=small"], False)] * 12 + [([], False)] * 6 + [(["data=tiny"], True)] * 2
    found = _found(failure_patterns(spark.createDataFrame(runs, RUNS)))
    assert found == _expected(runs)
    assert found["data=large", "worker=small"] == (6, 6, 1.0, pytest.approx(38 / 8))
    assert ("data=tiny",) not in found


def test_too_few_failed_runs_or_none(spark):
    for runs in ([], [(["a=1"], False)] * 5, [(["a=1"], True)] * 2):
        assert failure_patterns(spark.createDataFrame(runs, RUNS)).collect() == []


def test_null_values_and_settings(spark):
    schema = "JobRunState string, Arguments map<string,string>, WorkerType string, NumberOfWorkers int, GlueVersion string, ExecutionClass string"
    runs = spark.createDataFrame([("FAILED", {"--b": None, "--a": "x=y"}, "G.1X", 2, None, None), ("SUCCEEDED", None, None, None, None, None)], schema)
    rows = [tuple(r) for r in run_items(runs).collect()]
    assert rows == [(["--a=x=y", "--b=", "NumberOfWorkers=2", "WorkerType=G.1X"], True), ([], False)]
