"""Versioned people tables: DuckDB checks, merge edge cases, version rules and catalog tables."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.changes import merge_upsert, rows_to_delete
from lakeshore.plans import people as P
from lakeshore.sources.tables import TableExistsError, VersionNotFoundError, read_table, read_version, versions, write_table
from tests.compare import assert_same

CASES = [
    (P.people_create_table, P.PEOPLE_CREATE_TABLE_SQL),
    (P.people_update_where, P.PEOPLE_UPDATE_WHERE_SQL),
    (P.people_delete_where, P.PEOPLE_DELETE_WHERE_SQL),
    (P.people_upsert, P.PEOPLE_UPSERT_SQL),
    (P.people_apply_changes, P.PEOPLE_APPLY_CHANGES_SQL),
    (P.people_version_as_of, P.PEOPLE_VERSION_AS_OF_SQL),
    (P.people_change_audit, P.PEOPLE_CHANGE_AUDIT_SQL),
    (P.people_history, P.PEOPLE_HISTORY_SQL),
    (P.people_rows_to_delete, P.PEOPLE_ROWS_TO_DELETE_SQL),
    (P.people_preview, P.PEOPLE_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_partitioned_table(spark, sf):
    name = "people_part_test"
    got = P.people_partitioned_table(spark, sf, name)
    src = P.read_people(spark, sf)
    norm = lambda df: df.withColumn("gender", F.when(F.col("gender") == "", None).otherwise(F.col("gender")))
    assert norm(got).exceptAll(norm(src)).count() == 0 and norm(src).exceptAll(norm(got)).count() == 0
    comment = [c for c in spark.catalog.listColumns(name) if c.name == "lastName"][0].description
    assert comment == "surname"
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["gender"]
    plan = spark.table(name).where(F.col("gender") == "F")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(gender" in plan
    empty = "people_part_empty"
    P.create_people_table(spark, empty, f"{spark.sparkContext.getCheckpointDir()}/{empty}")
    assert spark.table(empty).select(*P.PEOPLE_COLUMNS).schema == spark.table(name).select(*P.PEOPLE_COLUMNS).schema
    assert spark.table(empty).count() == 0


def test_create_twice_fails_and_keeps_first(spark, sf, tmp_dir):
    path = f"{tmp_dir}/people"
    first = P.people_create_table(spark, sf, path).count()
    with pytest.raises(TableExistsError):
        write_table(P.read_people(spark, sf), path)
    assert read_table(spark, path).count() == first and versions(spark, path) == [0]


def test_versions_bear_batch_numbers(spark, sf, tmp_dir):
    people, changes = P.read_people(spark, sf), P.read_changes(spark, sf)
    P.write_change_history(people, changes, f"{tmp_dir}/all")
    P.write_change_history(people, changes.where("batch_id <> 3"), f"{tmp_dir}/gap")
    assert versions(spark, f"{tmp_dir}/all/people") == [0]
    for bad in (11, -1):
        with pytest.raises(VersionNotFoundError):
            P.people_at_version(spark, f"{tmp_dir}/all", bad)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(P.people_at_version(spark, f"{tmp_dir}/all", 0)) == rows(people)
    # Without batch 3, version 3 is version 2, and version 4 holds batch 4.
    two, three, four = (rows(P.people_at_version(spark, f"{tmp_dir}/gap", v)) for v in (2, 3, 4))
    assert two == three != four
    step = P.apply_changes(P.people_at_version(spark, f"{tmp_dir}/gap", 3), P.last_change_per_id(changes.where("batch_id = 4")))
    assert four == rows(step)


def test_creation_can_be_repeated_after_a_failed_write(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    with pytest.raises(Exception, match="broken"):
        write_table(spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS id"), path)
    assert versions(spark, path) == []
    assert write_table(spark.range(3), path) == 0
    with pytest.raises(TableExistsError):
        write_table(spark.range(3), path)


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


MERGE_CASES = [
    ([(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")]),
    ([(1, "a")], [(1, None)], [(1, None)]),
    ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
    ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
]


@pytest.mark.parametrize("target,source,want", MERGE_CASES)
def test_merge_cases(spark, target, source, want):
    got = merge_upsert(_kv(spark, target), _kv(spark, source), ["k"]).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def test_merge_duplicate_match_raises(spark):
    with pytest.raises(Exception, match="more than one source row"):
        merge_upsert(_kv(spark, [(1, "a")]), _kv(spark, [(1, "x"), (1, "y")]), ["k"]).collect()


def test_anti_join_nulls(spark):
    t = spark.createDataFrame([(1,), (None,), (2,), (2,)], "k long")
    s = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted((r.k for r in rows_to_delete(t, s, "k").collect()), key=lambda x: (x is None, x or 0)) == [2, 2, None]
    assert sorted(r.k for r in rows_to_delete(t, s, "k", null_safe=True).collect()) == [2, 2]


def test_change_sequence(spark, tmp_dir):
    ids = spark.range(0, 25)
    got = {}
    for r in P.change_sequence(ids, f"{tmp_dir}/seq").collect():
        got.setdefault(r.version, []).append(r.id)
    assert sorted(got[0]) == [5, 6, 7, 8, 9]
    assert sorted(got[1]) == [5, 7, 9, 106, 108]
    assert sorted(got[2]) == [5, 7, 9]
    assert sorted(got[3]) == list(range(20))
    with pytest.raises(VersionNotFoundError):
        read_version(spark, f"{tmp_dir}/seq", 4)
