"""Held-out quality of the failure and run-time models on the sample tables."""

import math

import pytest

from lakeshore.plans import job_models as M
from lakeshore.plans.job_runs import _LATEST_SQL
from tests.compare import duckdb_frame


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l]
    neg = [s for l, s in zip(labels, scores) if not l]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_failure_model_auc(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = M.job_run_failure_model(spark, d).toPandas()
    truth = duckdb_frame(
        d,
        _LATEST_SQL
        + """SELECT Id AS id, JobRunState IN ('FAILED','TIMEOUT','ERROR') AS failed FROM lat
             WHERE JobRunState IN ('SUCCEEDED','FAILED','TIMEOUT','ERROR','STOPPED')
               AND StartedOn >= TIMESTAMPTZ '2024-03-01 00:00:00+00'""",
    )
    m = truth.merge(got, on="id", how="left")
    assert len(got) == len(truth) and m.p_failed.notna().all()
    assert ((m.p_failed >= 0) & (m.p_failed <= 1)).all()
    if m.failed.sum() >= 30:
        assert _auc(list(m.failed), list(m.p_failed)) >= 0.65


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_runtime_forecast_rmse(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = M.job_runtime_forecast(spark, d).toPandas()
    truth = duckdb_frame(
        d,
        _LATEST_SQL
        + """SELECT Id AS id, ExecutionTime AS x FROM lat
             WHERE JobRunState = 'SUCCEEDED' AND ExecutionTime >= 1
               AND StartedOn >= TIMESTAMPTZ '2024-03-01 00:00:00+00'""",
    )
    m = truth.merge(got, on="id", how="left")
    assert len(got) == len(truth) and (m.predicted_seconds > 0).all()
    if len(m) >= 100:
        rmse = math.sqrt(((m.predicted_seconds.map(math.log) - m.x.map(math.log)) ** 2).mean())
        assert rmse <= 0.6, rmse


def test_forecast_with_thousands_of_job_names(spark):
    # Runs made up for the test: 5,000 jobs, before and after the cut-off.
    runs = spark.range(10_000).selectExpr(
        "concat('r', id) AS Id", "concat('job', id % 5000) AS JobName", "'SUCCEEDED' AS JobRunState", "60 + cast(id % 7 AS int) AS ExecutionTime",
        "0 AS Attempt", "cast(null AS string) AS PreviousRunId", "2 AS NumberOfWorkers", "cast(null AS double) AS MaxCapacity",
        "'G.1X' AS WorkerType", "'STANDARD' AS ExecutionClass", "'4.0' AS GlueVersion", "cast(null AS map<string,string>) AS Arguments",
        "if(id < 5000, timestamp'2024-02-01', timestamp'2024-03-05') AS StartedOn",
    )
    scored = M.runtime_forecasts(runs).collect()
    assert len(scored) == 5000 and all(40 < r.predicted_seconds < 90 for r in scored)
