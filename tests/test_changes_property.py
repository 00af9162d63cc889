"""Row changes against DuckDB's own UPDATE, DELETE and MERGE INTO on random tables with nulls and repeats."""

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.operators.changes import delete_where, merge_upsert, rows_to_delete, update_where

keys = st.one_of(st.none(), st.integers(0, 6))
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, vals), max_size=12)


def _duck(target, source, statement):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k BIGINT, v VARCHAR)")
    con.execute("CREATE TABLE s (k BIGINT, v VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?)", source)
    con.execute(statement)
    out = con.execute("SELECT k, v FROM t").fetchall()
    con.close()
    return sorted(out, key=repr)


def _spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _frame(spark, data):
    return spark.createDataFrame(pd.DataFrame(data, columns=["k", "v"]).astype({"k": "Int64"}), "k long, v string") if data else spark.createDataFrame([], "k long, v string")


@settings(max_examples=15, deadline=None)
@given(target=rows, source=rows)
def test_merge_matches_duckdb(spark, target, source):
    # Keep one source row per non-null key, so no target row can match twice.
    seen, src = set(), []
    for k, v in source:
        if k is None or k not in seen:
            src.append((k, v))
            if k is not None:
                seen.add(k)
    want = _duck(
        target, src,
        "MERGE INTO t USING s ON t.k = s.k WHEN MATCHED THEN UPDATE SET v = s.v "
        "WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.v)",
    )
    assert _spark_rows(merge_upsert(_frame(spark, target), _frame(spark, src), ["k"])) == want


@settings(max_examples=15, deadline=None)
@given(target=rows)
def test_update_and_delete_match_duckdb(spark, target):
    df = _frame(spark, target)
    assert _spark_rows(update_where(df, "k % 2 = 0", {"k": "k + 100", "v": "'z'"})) == _duck(
        target, [], "UPDATE t SET k = k + 100, v = 'z' WHERE k % 2 = 0"
    )
    assert _spark_rows(delete_where(df, "v = 'a'")) == _duck(target, [], "DELETE FROM t WHERE v = 'a'")


@settings(max_examples=15, deadline=None)
@given(target=rows, source=rows)
def test_anti_join_matches_not_exists(spark, target, source):
    want = _duck(target, source, "DELETE FROM t WHERE EXISTS (SELECT 1 FROM s WHERE s.k = t.k)")
    got = rows_to_delete(_frame(spark, target), _frame(spark, source), "k").select("k", "v")
    assert _spark_rows(got) == want


@settings(max_examples=10, deadline=None)
@given(watched=st.lists(st.tuples(st.sampled_from(["b1", "b2"]), st.sampled_from(["k", "K", "k ", "x/y"])), max_size=8),
       listing=st.lists(st.tuples(st.sampled_from(["b1", "b2"]), st.sampled_from(["k", "K", "x/y", "z"])), max_size=8))
def test_removed_objects(spark, watched, listing):
    from lakeshore.operators.changes import removed_objects

    w = spark.createDataFrame([(i, b, k) for i, (b, k) in enumerate(watched)], "watch_id long, bucket string, key string")
    lst = spark.createDataFrame(listing, "bucket string, key string")
    want = sorted(i for i, (b, k) in enumerate(watched) if (b, k) not in set(listing))
    assert sorted(r.watch_id for r in removed_objects(w, lst).collect()) == want
