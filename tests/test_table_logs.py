"""Commit-log jobs checked against DuckDB, plus hand-made logs for the tricky rules."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import table_logs as L
from lakeshore.sources.commit_log import parse_actions, read_log_folders
from tests.compare import assert_same

CASES = [
    (L.commit_history, L.COMMIT_HISTORY_SQL),
    (L.file_statistics, L.FILE_STATISTICS_SQL),
    (L.table_live_files, L.TABLE_LIVE_FILES_SQL),
    (L.table_snapshot_summary, L.TABLE_SNAPSHOT_SUMMARY_SQL),
    (L.table_small_files, L.TABLE_SMALL_FILES_SQL),
    (L.table_optimize_effect, L.TABLE_OPTIMIZE_EFFECT_SQL),
    (L.table_version_as_of_time, L.TABLE_VERSION_AS_OF_TIME_SQL),
    (L.table_schema_history, L.TABLE_SCHEMA_HISTORY_SQL),
    (L.table_write_volume_daily, L.TABLE_WRITE_VOLUME_DAILY_SQL),
    (L.table_partition_stats, L.TABLE_PARTITION_STATS_SQL),
    (L.table_vacuum_candidates, L.TABLE_VACUUM_CANDIDATES_SQL),
    (L.table_version_file_counts, L.TABLE_VERSION_FILE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _log(spark, versions):
    """Build commit_log rows from {version: [action dict, ...]} for one made-up table."""
    rows = []
    for v, actions in versions.items():
        for i, a in enumerate(actions):
            rows.append(("t1", f"{v:020d}.json", i, json.dumps(a)))
    return spark.createDataFrame(rows, "table_path string, file_name string, line_no int, line string")


def test_live_files_replay(spark):
    log = _log(
        spark,
        {
            0: [{"commitInfo": {"timestamp": 1}}, {"add": {"path": "a", "size": 1}}, {"add": {"path": "b", "size": 2}}],
            1: [{"commitInfo": {"timestamp": 2}}, {"remove": {"path": "a"}}, {"add": {"path": "c", "size": 3}}],
            2: [{"commitInfo": {"timestamp": 3}}, {"add": {"path": "a", "size": 9, "stats": "{\"numRecords\": 4}"}}],
        },
    )
    live = {r.path: r for r in L.live_files_from(parse_actions(log)).collect()}
    assert set(live) == {"a", "b", "c"}
    assert live["a"].added_version == 2 and live["a"].size == 9 and live["a"].num_records == 4


def _adjusted_brute_force(times, as_of_ms):
    best = None
    prev = None
    for v, t in enumerate(times):
        a = t if prev is None else max(t, prev + 1)
        prev = a
        if a <= as_of_ms:
            best = (v, a)
    return best


@pytest.mark.parametrize(
    "times",
    [[10, 5, 5, 20, 30], [50, 60], [5, 4, 3, 2, 1], [1, 2, 3, 100, 4, 5], [30, 31]],
)
def test_version_as_of_time_matches_recurrence(spark, times, monkeypatch):
    as_of = dt.datetime.fromtimestamp(0.030, dt.timezone.utc)
    log = _log(spark, {v: [{"commitInfo": {"timestamp": t}}] for v, t in enumerate(times)})
    monkeypatch.setattr(L, "read_log", lambda s, d: log)
    got = L.table_version_as_of_time(spark, "unused", as_of).collect()
    want = _adjusted_brute_force(times, 30)
    if want is None:
        assert got == []
    else:
        assert len(got) == 1 and got[0].version == want[0]
        us = F.unix_micros(F.lit(got[0].commit_time))
        assert spark.range(1).select(us).first()[0] == want[1] * 1000


def test_log_folders_feed_the_same_jobs(spark, tmp_dir):
    import os

    # A log made up for the test: gauge readings written in three files, then two of them merged into one.
    log = os.path.join(tmp_dir, "gauges", "_delta_log")
    os.makedirs(log)
    fields = [("station", "string"), ("level", "double"), ("read_on", "date")]
    schema = {"type": "struct", "fields": [{"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in fields]}
    add = lambda path, size, n: {"add": {"path": path, "partitionValues": {}, "size": size, "stats": json.dumps({"numRecords": n})}}
    commits = [
        [{"commitInfo": {"timestamp": 1711111111000, "operation": "WRITE", "operationParameters": {"mode": "Append"},
                         "operationMetrics": {"numFiles": "3", "numOutputRows": "60"}}},
         {"metaData": {"id": "gauges", "schemaString": json.dumps(schema), "partitionColumns": []}},
         add("north", 4100, 10), add("south", 5200, 20), add("delta", 6300, 30)],
        [{"commitInfo": {"timestamp": 1711111222000, "operation": "OPTIMIZE"}},
         {"remove": {"path": "north"}}, {"remove": {"path": "south"}}, add("merged", 9000, 30)],
    ]
    for version, actions in enumerate(commits):
        with open(os.path.join(log, f"{version:020d}.json"), "w") as fh:
            fh.write("\n".join(json.dumps(a) for a in actions) + "\n")
    lines = read_log_folders(spark, [os.path.join(tmp_dir, "gauges")])
    assert lines.count() == 9
    live = L.table_live_files_from(lines).orderBy("path").collect()
    assert [(r.path, r.num_records, r.added_version) for r in live] == [("delta", 30, 0), ("merged", 30, 1)]
    assert live[0].table_path.endswith("/gauges")
    history = {r.version: (r.operation, r.mode, r.num_files) for r in L.commit_history_from(lines).collect()}
    assert history == {0: ("WRITE", "Append", 3), 1: ("OPTIMIZE", None, None)}
    assert [(r.column_name, r.column_type) for r in L.table_schema_history_from(lines).orderBy("position").collect()] == fields


def test_statistics_text_is_not_shuffled(spark, sf):
    live = L.table_live_files_from(L.read_log(spark, sf))
    (shuffled,) = [x for x in live._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x]
    assert "num_records" in shuffled and "stats," not in shuffled.replace("has_stats,", "")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_compaction_plan_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    small, target = 8_388_608, 10_000_000
    lines = L.read_log(spark, data_dir)
    got = L.table_compaction_plan_from(lines, small_bytes=small, target_bytes=target).toPandas()
    live = (
        L.table_live_files_from(lines)
        .where(F.col("size") < small)
        .select("table_path", "partition_values", "path", "size", L.compaction_order_bucket(F.col("path")).alias("slice"))
        .toPandas()
    )
    live["pv"] = live.partition_values.map(lambda m: tuple(sorted((m or {}).items())))
    want = []
    for (table, pv), grp in live.groupby(["table_path", "pv"]):
        grp = grp.sort_values(["slice", "path"])
        bins = ((grp["size"].cumsum() - grp["size"]) // target).tolist()
        for b in set(bins):
            members = grp[[x == b for x in bins]]
            if len(members) >= 2:
                want += [(table, pv, b, p, int(z), len(members), int(members["size"].sum()))
                         for p, z in zip(members.path, members["size"])]
    have = [(r.table_path, tuple(sorted((r.partition_values or {}).items())), r.bin, r.path, r.size, r.bin_files, r.bin_bytes)
            for r in got.itertuples()]
    assert sorted(have) == sorted(want)
    assert want, "the sample tables should give at least one bin"
    assert (got.bin_bytes < target + small).all()


def test_vacuum_candidates_rules(spark):
    # A made-up log: times in milliseconds, the newest commit at day 10.
    day = 86_400_000

    def remove(path, ts=None):
        r = {"path": path, "size": 7}
        if ts is not None:
            r["deletionTimestamp"] = ts
        return {"remove": r}

    log = _log(spark, {
        0: [{"commitInfo": {"timestamp": 1 * day}}, {"add": {"path": "a", "size": 1}}, {"add": {"path": "b", "size": 2}},
         {"add": {"path": "c", "size": 3}}, {"add": {"path": "d", "size": 4}}],
        1: [{"commitInfo": {"timestamp": 2 * day}}, remove("a", 2 * day), remove("b", 2 * day), remove("c"),
         remove("d", 3 * day)],
        2: [{"commitInfo": {"timestamp": 10 * day}}, {"add": {"path": "b", "size": 5}}],
    })
    got = {r.path: r for r in L.table_vacuum_candidates_from(log).collect()}
    assert sorted(got) == ["a", "c"]  # b was added again; d is exactly at the retention edge
    assert got["a"].removed_version == 1 and got["a"].size == 7
    assert got["c"].deleted_at == dt.datetime(1970, 1, 1)
    assert sorted(r.path for r in L.table_vacuum_candidates_from(log, retention_hours=0).collect()) == ["a", "c", "d"]


def test_version_file_counts_end_at_live_files(spark, sf):
    counts = L.table_version_file_counts(spark, sf)
    last = counts.groupBy("table_path").agg(F.max_by(F.struct("live_files", "live_bytes"), "version").alias("x"))
    got = {r.table_path: (r.x.live_files, r.x.live_bytes) for r in last.collect()}
    live = L.table_live_files(spark, sf).groupBy("table_path").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    want = {r.table_path: (r.n, r.b) for r in live.collect()}
    assert {t: v for t, v in got.items() if v != (0, 0)} == want
