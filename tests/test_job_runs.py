"""Job-run jobs checked against DuckDB, plus the rules that need made-up pages."""

import datetime as dt

import pytest
from lakeshore.plans import job_runs as J
from lakeshore.sources.job_runs import JOB_RUN_PAGE_SCHEMA, read_job_run_pages
from tests.compare import assert_same, duckdb_frame

CASES = [
    (J.job_run_latest_state, J.JOB_RUN_LATEST_STATE_SQL),
    (J.job_run_arguments_wide, J.JOB_RUN_ARGUMENTS_WIDE_SQL),
    (J.job_error_counts, J.JOB_ERROR_COUNTS_SQL),
    (J.job_run_daily_summary, J.JOB_RUN_DAILY_SUMMARY_SQL),
    (J.job_run_retry_chains, J.JOB_RUN_RETRY_CHAINS_SQL),
    (J.job_run_page_validation, J.JOB_RUN_PAGE_VALIDATION_SQL),
    (J.job_run_etl, J.JOB_RUN_ETL_SQL),
    (J.job_run_sla_breaches, J.JOB_RUN_SLA_BREACHES_SQL),
    (J.job_run_peak_concurrency, J.JOB_RUN_PEAK_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_percentiles_within_rank_bound(spark, sf):
    got = J.job_duration_percentiles_approx(spark, sf).toPandas().set_index("job_name")
    runs = duckdb_frame(
        sf,
        J._LATEST_SQL
        + "SELECT JobName AS job_name, ExecutionTime AS x FROM lat "
        "WHERE JobRunState = 'SUCCEEDED' AND ExecutionTime IS NOT NULL",
    )
    for job, grp in runs.groupby("job_name"):
        xs = sorted(grp.x)
        n = len(xs)
        assert got.loc[job, "n"] == n
        for q, col in [(0.5, "p50_seconds"), (0.95, "p95_seconds")]:
            v = got.loc[job, col]
            ranks = [(i + 1) / n for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - q) for r in ranks) <= 0.01 + 1 / n


def test_etl_day_bounds(spark, tmp_dir):
    # Made-up runs around the Seoul day 2024-01-15 (UTC 01-14 15:00 to 01-15 15:00).
    starts = [dt.datetime(2024, 1, 14, 15, 0, 0), dt.datetime(2024, 1, 14, 14, 59, 59), dt.datetime(2024, 1, 15, 15, 0, 0)]
    runs = [
        {"Id": f"r{i}", "JobName": "j", "StartedOn": s.replace(tzinfo=dt.timezone.utc), "Arguments": args,
         "JobRunState": "SUCCEEDED", "DPUSeconds": 1.0}
        for i, (s, args) in enumerate(zip(starts, [{"--S3Path": "x", "a": "b"}, None, {}]))
    ]
    late = [dict(runs[0], Id="on_page_10")]
    pages = spark.createDataFrame(
        [(1, "j", p, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), None, runs if p == 0 else late if p == 10 else [])
         for p in range(11)],
        JOB_RUN_PAGE_SCHEMA,
    )
    out = J.job_run_etl_frame(pages, dt.date(2024, 1, 15))
    rows = out.collect()
    assert {r.id for r in rows} == {"r0"}  # the eleventh page is left out
    assert {(r.argument_key, r.argument_value) for r in rows} == {("--S3Path", "x"), ("a", "b")}
    assert "dpu_seconds" in out.columns and "job_run_state" in out.columns
    assert rows[0].started_on == dt.datetime(2024, 1, 15, 0, 0, 0)


def test_etl_keeps_runs_without_arguments(spark):
    runs = [{"Id": "r", "JobName": "j", "StartedOn": dt.datetime(2024, 1, 15, 1, tzinfo=dt.timezone.utc), "Arguments": None}]
    pages = spark.createDataFrame(
        [(1, "j", 0, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), None, runs)],
        JOB_RUN_PAGE_SCHEMA,
    )
    rows = J.job_run_etl_frame(pages, dt.date(2024, 1, 15)).collect()
    assert len(rows) == 1 and rows[0].argument_key is None


def test_etl_page_filter_reaches_scan(spark, sf):
    plan = J.job_run_etl_frame(read_job_run_pages(spark, sf))._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(page_no,10)" in plan.replace(" ", "")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_state_changes_match_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(J.job_run_state_changes(spark, d), d, J.JOB_RUN_STATE_CHANGES_SQL)


def test_etl_writes_snappy_parquet(spark, sf, tmp_dir):
    import os

    path = f"{tmp_dir}/etl"
    out = J.job_run_etl(spark, sf, path=path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert files and all(f.endswith(".snappy.parquet") for f in files)
    assert out.count() == spark.read.parquet(path).count()


def test_sla_breaches_rules(spark):
    # Made-up runs of one job. Days are Seoul days; 16:00 UTC is already the next day in Seoul.
    utc = dt.timezone.utc
    rows = [(i, "a", dt.datetime(2024, 1, d, 3, tzinfo=utc), "SUCCEEDED", x) for i, (d, x) in enumerate(
        [(1, 10), (2, 20), (3, 30), (4, 40), (5, 50)], start=1)]
    rows += [
        (6, "a", dt.datetime(2024, 1, 5, 16, tzinfo=utc), "SUCCEEDED", 1),  # Seoul 6 Jan: not in its own baseline
        (7, "a", dt.datetime(2024, 1, 6, 3, tzinfo=utc), "SUCCEEDED", 49),  # above p95 = 48
        (8, "a", dt.datetime(2024, 1, 6, 4, tzinfo=utc), "SUCCEEDED", 48),  # equal: no breach
        (9, "a", dt.datetime(2024, 1, 6, 5, tzinfo=utc), "FAILED", 60),
        (10, "a", dt.datetime(2024, 1, 5, 5, tzinfo=utc), "FAILED", 1000),  # four earlier runs only
        (11, "a", dt.datetime(2024, 2, 10, 3, tzinfo=utc), "SUCCEEDED", 1000),  # window over by then
        (12, "a", dt.datetime(2024, 1, 7, 3, tzinfo=utc), "RUNNING", None),
    ]
    latest = spark.createDataFrame(rows, "Id long, JobName string, StartedOn timestamp, JobRunState string, ExecutionTime int")
    got = {r.id: r for r in J.sla_breaches(latest).collect()}
    assert sorted(got) == [7, 9]
    assert got[7].baseline_runs == 5 and got[7].baseline_p95_seconds == pytest.approx(48.0)
    assert got[9].run_date == dt.date(2024, 1, 6) and got[9].excess_ratio == pytest.approx(60 / 48)
    assert not J.sla_breaches(latest, min_history=6).collect()


@pytest.mark.parametrize("bucket", ["1 minute", "1 hour", "1 day"])
def test_peak_concurrency_rules(spark, bucket):
    # Made-up runs of one job on one Seoul day (UTC morning).
    def t(h, m=0):
        return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)

    rows = [
        (1, "a", t(0), t(2)),
        (2, "a", t(1), t(1, 30)),
        (3, "a", t(1, 30), t(3)),  # starts as run 2 ends: 2 is no longer running
        (4, "a", t(1, 30), t(1, 45)),  # starts with run 3: three running
        (5, "a", t(5), t(5)),  # zero length: not counted
        (6, "a", t(6), None),
    ]
    latest = spark.createDataFrame(rows, "Id long, JobName string, StartedOn timestamp, CompletedOn timestamp")
    got = J.peak_concurrency(latest, bucket).collect()
    assert [(r.job_name, r.run_date, r.runs_started, r.peak_concurrency) for r in got] == [("a", dt.date(2024, 1, 1), 4, 3)]
