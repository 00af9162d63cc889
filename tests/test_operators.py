"""Operators checked against brute-force Python on small made-up rows, including ties and copies."""

import datetime as dt
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.functions.text import snake_case
from lakeshore.operators.basic import filter_local_date, flatten_nested, snake_case_columns
from lakeshore.operators.windows import prior_max, prior_sum, sessionize, tumbling_counts
from lakeshore.sources import tables
from lakeshore.sources.tables import VersionNotFoundError, overwrite_table, read_table, read_version, versions, write_table

GAP = 30 * 60 * 1_000_000


def _sessions_brute(rows):
    out = []
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= GAP:
                out.append((key, start, last + GAP, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((key, start, last + GAP, n))
    return sorted(out)


times = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 12 * 3600) .map(lambda s: s * 1_000_000)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(rows=times)
def test_sessionize_matches_brute_force(spark, rows):
    # Exact gap multiples and repeated times are likely with whole seconds in a 12-hour span.
    rows = rows + [(k, t + GAP) for k, t in rows[:3]] + rows[:2]
    df = spark.createDataFrame(rows, "k string, us long").withColumn("ts", F.timestamp_micros("us"))
    got = sorted(
        (r.k, r.s, r.e, r.n)
        for r in sessionize(df, ["k"], "ts", "30 minutes")
        .select("k", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "n")
        .collect()
    )
    assert got == _sessions_brute(rows)


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 60), st.integers(0, 1000)), min_size=1, max_size=50),
    width=st.sampled_from([1, 3, 7, 100]),
)
def test_prior_max_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = prior_max(df, ["g"], ["o"], "v", F.floor(F.col("o") / width).cast("long"), "m", strictly_smaller=True)
    want = sorted((g, o, v, max((v2 for g2, o2, v2 in rows if g2 == g and o2 < o), default=None)) for g, o, v in rows)
    assert sorted(tuple(r) for r in got.select("g", "o", "v", "m").collect()) == want


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "q"]), st.integers(0, 1000), st.one_of(st.none(), st.integers(0, 50))),
                  min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
    width=st.sampled_from([1, 7, 100, 5000]),
)
def test_prior_sum_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = prior_sum(df, ["g"], ["o"], "v", F.floor(F.col("o") / width).cast("long"), "s")
    want = sorted((g, o, v, sum(v2 or 0 for g2, o2, v2 in rows if g2 == g and o2 < o)) for g, o, v in rows)
    assert sorted(tuple(r) for r in got.select("g", "o", "v", "s").collect()) == want


def test_prior_max_rows_frame_with_ties(spark):
    rows = [("g", 1, 1, 5), ("g", 1, 2, 7), ("g", 2, 0, 1), ("g", 9, 9, 3)]
    df = spark.createDataFrame(rows, "g string, a long, b long, v long")
    got = {(r.a, r.b): r.m for r in prior_max(df, ["g"], ["a", "b"], "v", F.col("a"), "m").collect()}
    assert got == {(1, 1): None, (1, 2): 5, (2, 0): 7, (9, 9): 7}


def test_tumbling_counts_bounds(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ts = [base, base + dt.timedelta(minutes=29, seconds=59, microseconds=999999), base + dt.timedelta(minutes=30), None]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = sorted((r.window_start.minute, r.window_end.minute, r.n) for r in tumbling_counts(df, "ts").collect())
    assert got == [(0, 30, 2), (30, 0, 1)]


@pytest.mark.parametrize(
    "name,want",
    [("JobRunState", "job_run_state"), ("DPUSeconds", "dpu_seconds"), ("PreviousRunId", "previous_run_id"),
     ("S3Path", "s3_path"), ("Id", "id"), ("export_id", "export_id"), ("MaxCapacity", "max_capacity")],
)
def test_snake_case(name, want):
    assert snake_case(name) == want


def test_snake_case_collision_raises(spark):
    with pytest.raises(ValueError):
        snake_case_columns(spark.createDataFrame([(1, 2)], "JobName long, job_name long"))


def test_local_day_filter_is_a_pushed_range(spark, tmp_dir):
    utc = dt.timezone.utc
    ts = [dt.datetime(2024, 1, 14, 15, tzinfo=utc), dt.datetime(2024, 1, 14, 14, 59, 59, tzinfo=utc), dt.datetime(2024, 1, 15, 15, tzinfo=utc)]
    spark.createDataFrame([(t,) for t in ts], "ts timestamp").write.parquet(f"{tmp_dir}/t")
    df = filter_local_date(spark.read.parquet(f"{tmp_dir}/t"), "ts", "2024-01-15", "Asia/Seoul")
    assert df.count() == 1
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_flatten_nested_rows_and_columns(spark):
    df = spark.createDataFrame([(1, {"--S3Path": "x"}), (2, {}), (3, None)], "id long, Arguments map<string,string>")
    rows = sorted((r.id, r.Arguments_key) for r in flatten_nested(df, "Arguments").collect())
    assert rows == [(1, "--S3Path"), (2, None), (3, None)]
    wide = {r.id: r.s3_path for r in flatten_nested(df, "Arguments", keys=["--S3Path"]).collect()}
    assert wide == {1: "x", 2: None, 3: None}


def test_versioned_table_rules(spark, tmp_dir):
    path = f"{tmp_dir}/tbl"
    assert versions(spark, path) == []
    write_table(spark.createDataFrame([("a", "01"), ("b", "")], "name string, part string"), path, partition_by=["part"])
    overwrite_table(spark.createDataFrame([("c", "01")], "name string, part string"), path)
    assert versions(spark, path) == [0, 1]
    v0 = read_version(spark, path, 0)
    assert v0.columns == ["name", "part"]
    assert sorted((r.name, r.part) for r in v0.collect()) == [("a", "01"), ("b", None)]
    assert [r.name for r in read_table(spark, path).collect()] == ["c"]
    with pytest.raises(VersionNotFoundError):
        read_version(spark, path, 2)


def test_write_partitioned_catalog_table(spark, tmp_dir):
    from lakeshore.sources.tables import write_partitioned

    df = spark.createDataFrame([(1, "M"), (2, None), (3, "F")], "id long, gender string")
    write_partitioned(df, "part_by_gender_test", ["gender"], path=f"{tmp_dir}/pbg")
    back = spark.table("part_by_gender_test")
    assert sorted((r.id, r.gender) for r in back.collect()) == [(1, "M"), (2, None), (3, "F")]
    assert [c.name for c in spark.catalog.listColumns("part_by_gender_test") if c.isPartition] == ["gender"]


def test_version_write_recovers_from_a_dead_attempt(spark, tmp_dir):
    import os

    path = f"{tmp_dir}/t2"
    write_table(spark.range(3), path)
    os.makedirs(f"{path}/v1/part-dead")  # made-up leftover of a write that died before committing
    assert versions(spark, path) == [0]
    assert overwrite_table(spark.range(5), path) == 1
    assert read_table(spark, path).count() == 5 and versions(spark, path) == [0, 1]


def test_read_csv_in_euc_kr(spark, tmp_dir):
    from lakeshore.operators.basic import distinct_values
    from lakeshore.sources.files import read_csv

    # Made-up regional file with a Hangul header, saved in EUC-KR.
    with open(f"{tmp_dir}/r.csv", "wb") as fh:
        fh.write("시도,값\n서울,1\n부산,2\n서울,3\n".encode("euc-kr"))
    df = read_csv(spark, f"{tmp_dir}/r.csv", encoding="EUC-KR")
    assert df.columns == ["시도", "값"] and dict(df.dtypes)["값"] == "string"
    assert sorted(r[0] for r in distinct_values(df, "시도").collect()) == ["부산", "서울"]
    assert df.where("`시도` = '서울'").count() == 2


def test_hot_key_sessions_and_prior_max_against_pandas(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(11)
    # One hot key with 30000 rows over two days, plus small keys; gaps around the 30-minute edge.
    hot = np.cumsum(rng.choice([0, 1, 60, 1799, 1800, 1801, 7200], size=30000, p=[.05, .3, .4, .1, .05, .05, .05]))
    cold = rng.integers(0, 2 * 86400, size=3000)
    pdf = pd.DataFrame({
        "k": ["hot"] * len(hot) + [f"c{i % 50}" for i in range(len(cold))],
        "s": np.concatenate([hot, cold]).astype("int64"),
    })
    pdf["us"] = pdf.s * 1_000_000
    df = spark.createDataFrame(pdf[["k", "us"]]).withColumn("ts", F.timestamp_micros("us"))
    got = sessionize(df, ["k"], "ts", "30 minutes").select(
        "k", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "n"
    ).toPandas().sort_values(["k", "s"]).reset_index(drop=True)
    want = []
    for k, grp in pdf.sort_values("us").groupby("k"):
        t = grp.us.to_numpy()
        starts = np.r_[True, np.diff(t) >= GAP]
        sid = np.cumsum(starts)
        for i in np.unique(sid):
            part = t[sid == i]
            want.append((k, part[0], part[-1] + GAP, len(part)))
    want = pd.DataFrame(want, columns=["k", "s", "e", "n"]).sort_values(["k", "s"]).reset_index(drop=True)
    assert got.astype(str).equals(want.astype(str))

    off = spark.createDataFrame(pd.DataFrame({"g": ["hot"] * 20000, "o": np.arange(20000), "v": rng.integers(0, 10**9, 20000)}))
    pm = prior_max(off, ["g"], ["o"], "v", F.floor(F.col("o") / 333).cast("long"), "m", strictly_smaller=True)
    res = pm.orderBy("o").toPandas()
    expect = pd.Series(res.v).cummax().shift(1)
    assert (res.m.iloc[1:].astype("int64").to_numpy() == expect.iloc[1:].astype("int64").to_numpy()).all()
    assert pd.isna(res.m.iloc[0])


def test_literal_rows_infer_types(spark):
    from lakeshore.sources.files import from_rows

    # Stations and water levels made up for the test: non-ASCII, a blank at the end, nulls.
    levels = [(7.25, "Søndre kai", True), (None, "mouth ", False), (-0.5, None, None)]
    df = from_rows(spark, levels, ["metres", "station", "tidal"])
    assert dict(df.dtypes) == {"metres": "double", "station": "string", "tidal": "boolean"}
    assert [tuple(r) for r in df.collect()] == levels
    assert all(f.nullable for f in df.schema.fields)


def test_id_range_is_half_open(spark):
    from lakeshore.sources.files import id_range

    df = id_range(spark, 5, 10)
    assert df.columns == ["id"] and [r.id for r in df.collect()] == [5, 6, 7, 8, 9]


def test_read_job_runs_page_cap_and_job(spark, tmp_dir):
    from lakeshore.sources.job_runs import JOB_RUN_PAGE_SCHEMA, read_job_runs

    t = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    pages = [(1, "a", p, t, None, [{"Id": f"a{p}", "JobName": "a"}]) for p in range(11)]
    pages += [(2, "b", 0, t, None, [{"Id": "b0", "JobName": "b"}])]
    spark.createDataFrame(pages, JOB_RUN_PAGE_SCHEMA).write.parquet(f"{tmp_dir}/job_run_pages.parquet")
    ids = sorted(r.Id for r in read_job_runs(spark, tmp_dir, job_name="a").collect())
    assert ids == sorted(f"a{p}" for p in range(10))
    assert read_job_runs(spark, tmp_dir, max_pages=None).count() == 12


def test_filter_rows_keeps_only_true(spark):
    from lakeshore.operators.basic import filter_rows

    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert [r.k for r in filter_rows(df, "k > 1").collect()] == [2]
    assert [r.k for r in filter_rows(df, F.col("k") < 2).collect()] == [1]


def test_work_dirs_can_be_removed(spark):
    from lakeshore.session import remove_work_dirs, work_dir

    path = work_dir(spark, "scratch")
    spark.range(1).write.parquet(path)
    assert remove_work_dirs(spark) >= 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
    assert remove_work_dirs(spark) == 0


def test_finding_the_latest_version_takes_the_same_calls_for_every_table(spark, tmp_dir, monkeypatch):
    looked = []
    exists = tables._exists
    monkeypatch.setattr(tables, "_exists", lambda spark, path: looked.append(path) or exists(spark, path))
    counts = []
    for version in range(9):
        overwrite_table(spark.range(1), f"{tmp_dir}/t")
        looked.clear()
        assert tables.latest_version(spark, f"{tmp_dir}/t") == version
        counts.append(len(looked))
    assert len(set(counts)) == 1
    # Without its note, or with an outdated one, the version is still found.
    for note in ("", "3", "77"):
        with open(f"{tmp_dir}/t/{tables.LATEST_NOTE}", "w") as file:
            file.write(note)
        os.remove(f"{tmp_dir}/t/.{tables.LATEST_NOTE}.crc") if os.path.exists(f"{tmp_dir}/t/.{tables.LATEST_NOTE}.crc") else None
        assert tables.latest_version(spark, f"{tmp_dir}/t") == 8
