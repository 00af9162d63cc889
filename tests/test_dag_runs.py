"""Workflow-run jobs checked against DuckDB, plus the date and configuration rules on made-up runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import dag_runs as D
from tests.compare import assert_same

CASES = [
    (D.dag_run_target_dates, D.DAG_RUN_TARGET_DATES_SQL),
    (D.dag_conf_validation, D.DAG_CONF_VALIDATION_SQL),
    (D.dag_conf_routing, D.DAG_CONF_ROUTING_SQL),
    (D.dag_run_fan_out, D.DAG_RUN_FAN_OUT_SQL),
    (D.dag_run_daily_health, D.DAG_RUN_DAILY_HEALTH_SQL),
    (D.dag_schedule_gaps, D.DAG_SCHEDULE_GAPS_SQL),
    (D.dag_conf_target_tables, D.DAG_CONF_TARGET_TABLES_SQL),
    (D.dag_run_start_delay, D.DAG_RUN_START_DELAY_SQL),
    (D.dag_run_backfill_plan, D.DAG_RUN_BACKFILL_PLAN_SQL),
    (D.dag_run_stuck_runs, D.DAG_RUN_STUCK_RUNS_SQL),
    (D.dag_run_sla_misses, D.DAG_RUN_SLA_MISSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_target_date_rules(spark):
    rows = [
        ("scheduled", _utc(2024, 3, 31, 14, 59, 59), None, "20240201"),
        ("scheduled", _utc(2024, 3, 31, 15, 0, 0), "{}", "20240301"),
        ("scheduled", _utc(2024, 1, 15), None, "20231201"),
        ("manual", None, '{"target_date": "20240505"}', "20240505"),
        ("manual", None, "{}", "20241211"),
        ("manual", None, '{"target_date": null}', None),
        ("manual", None, "not json", "20241211"),
        ("manual", None, '{"target_date": 20240505}', "20240505"),
        ("backfill", _utc(2024, 1, 15), '{"target_date": "20240505"}', None),
    ]
    df = spark.createDataFrame(rows, "run_type string, e timestamp, conf string, want string")
    got = df.select(D.target_date(F.col("run_type"), F.col("e"), F.col("conf")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_required_keys(spark):
    rows = [
        ('{"layer": null, "base_date": "x", "target_tables": [], "Layer": 1, "target_date": 2}',),
        ('{"base_date": "x"}',),
        (None,),
        ("[1, 2]",),
    ]
    out = D.check_required_keys(spark.createDataFrame(rows, "conf string")).collect()
    assert out[0].missing_keys == [] and out[0].unknown_keys == ["Layer", "target_date"] and out[0].is_valid
    assert out[1].missing_keys == ["layer", "target_tables"] and not out[1].is_valid
    assert out[2].missing_keys == ["layer", "base_date", "target_tables"] and out[2].unknown_keys == []
    assert out[3].missing_keys == ["layer", "base_date", "target_tables"]


def test_routing_writes_one_folder_per_route(spark, sf, tmp_dir):
    import os

    path = f"{tmp_dir}/routes"
    D.dag_conf_routing(spark, sf, path)
    folders = {d for d in os.listdir(path) if d.startswith("route=")}
    assert folders <= {"route=task_1", "route=task_2", "route=__HIVE_DEFAULT_PARTITION__"}
    assert "route=__HIVE_DEFAULT_PARTITION__" in folders


def test_fan_out_nine_rows(spark):
    df = spark.createDataFrame([(1, _utc(2024, 1, 1)), (2, None)], "id long, t timestamp")
    out = D.fan_out(df, "t").collect()
    assert len(out) == 9 and {r.table_name for r in out} == {"ea01", "eb01", "ec01"}
    assert {r.execution_date.microsecond for r in out} == {0, 1, 2}


def test_stuck_runs_rules(spark):
    # Made-up runs; the reference time is 2 Jan 2024 00:00 UTC.
    day = _utc(2024, 1, 1)
    rows = [
        (1, "running", day - dt.timedelta(hours=1), None, None),  # 25 hours: stuck
        (2, "running", day, None, None),  # exactly 24 hours: not stuck
        (3, "queued", None, day - dt.timedelta(hours=2), None),  # queued since its interval end
        (4, "queued", None, None, day - dt.timedelta(hours=3)),  # no interval: logical date
        (5, "success", day - dt.timedelta(days=9), None, None),
        (6, "running", None, None, None),
    ]
    runs = spark.createDataFrame(
        [(i, "d", f"r{i}", "manual", s, st, e, lg) for i, s, st, e, lg in rows],
        "id long, dag_id string, run_id string, run_type string, state string, start_date timestamp, "
        "data_interval_end timestamp, logical_date timestamp",
    )
    as_of = int(_utc(2024, 1, 2).timestamp() * 1_000_000)
    got = {r.id: r.hours_waiting for r in D.stuck_runs(runs, as_of).collect()}
    assert got == {1: 25.0, 3: 26.0, 4: 27.0}
    assert not D.stuck_runs(runs, None).collect()


def test_backfill_of_a_workflow_with_empty_intervals(spark, tmp_dir):
    # Two runs made up for the test, each over a moment: the time between them is one gap without a usual length.
    spark.sql(
        """SELECT id, 'w' AS dag_id, concat('r', id) AS run_id, 'scheduled' AS run_type, t AS logical_date, t AS data_interval_start,
           t AS data_interval_end, t AS start_date, t AS end_date, 'success' AS state, false AS external_trigger, '{}' AS conf
           FROM VALUES (1L, timestamp'2024-01-01 00:00:00'), (2L, timestamp'2024-01-03 00:00:00') AS v(id, t)"""
    ).write.parquet(f"{tmp_dir}/dag_runs.parquet")
    (row,) = D.dag_run_backfill_plan(spark, tmp_dir).collect()
    assert (row.interval_start.day, row.interval_end.day) == (1, 3)
