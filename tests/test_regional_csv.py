"""Regional CSV jobs against a brute-force Python reading of the same bytes, and inventory jobs against DuckDB."""

import collections
import csv
import datetime as dt
import io
import re

import pyarrow.parquet as pq
import pytest

from lakeshore.plans import inventory as I
from lakeshore.plans import regional_csv as R
from tests.compare import assert_same


def _python_rows(data_dir):
    """Every CSV record of every drop, parsed with Python's csv module: (file_name, 5 fields)."""
    out = []
    t = pq.read_table(f"{data_dir}/csv_drops.parquet").to_pylist()
    for row in t:
        text = row["content"].decode("euc-kr")
        lines = re.split(r"\r?\n", text)[1:]
        for line in lines:
            if line == "":
                continue
            rec = next(csv.reader(io.StringIO(line)))
            rec = [None if v == "" else v for v in rec] + [None] * (5 - len(rec))
            out.append((row["file_name"], *rec[:5]))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rows_filter_and_distinct(spark, request, which):
    d = request.getfixturevalue(which)
    want = _python_rows(d)
    key = lambda r: tuple(str(x) for x in r)
    got = sorted((tuple(r) for r in R.province_rows_filter(spark, d).collect()), key=key)
    assert got == sorted((r for r in want if r[1] == R.PROVINCE), key=key)
    assert got
    distinct = {r.province for r in R.province_distinct(spark, d).collect()}
    assert distinct == {r[1] for r in want}


def _date(s):
    if s is None:
        return None
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d")):
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_population_totals(spark, request, which):
    d = request.getfixturevalue(which)
    want = collections.defaultdict(lambda: [0, None])
    for _, prov, _, base, pop, _ in _python_rows(d):
        p = prov.strip() if prov is not None else None
        day = _date(base)
        if not p or day is None:
            continue
        acc = want[(p, day)]
        acc[0] += 1
        if pop is not None:
            try:
                v = int(pop.replace(",", ""))
            except ValueError:
                v = None
            if v is not None:
                acc[1] = (acc[1] or 0) + v
    got = {(r.province, r.base_date): [r.rows, r.population] for r in R.province_population_totals(spark, d).collect()}
    assert got == dict(want)


def test_quoted_fields_and_blank_lines(spark):
    # Made-up file: quoted commas, an empty field, a blank line and \n endings.
    text = '시도,시군구,기준일자,인구수,비고\r\n가람도,가,2024-01-01,"1,000","a, b"\r\n\r\n 가람도,,20240102,,\n'
    df = spark.createDataFrame([("f.csv", bytearray(text.encode("euc-kr")))], "file_name string, content binary")
    rows = R.regional_rows(df).collect()
    assert [tuple(r) for r in rows] == [
        ("f.csv", "가람도", "가", "2024-01-01", "1,000", "a, b"),
        ("f.csv", " 가람도", None, "20240102", None, None),
    ]


INV_CASES = [
    (I.removed_watched_objects, I.REMOVED_WATCHED_OBJECTS_SQL),
    (I.inventory_daily_changes, I.INVENTORY_DAILY_CHANGES_SQL),
    (I.inventory_prefix_usage, I.INVENTORY_PREFIX_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", INV_CASES, ids=[c[0].__name__ for c in INV_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_inventory_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_latest_snapshot_filter_reaches_scan(spark, sf):
    plan = I.removed_watched_objects(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(snapshot_date," in plan.replace(" ", "")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_object_drift_matches_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(I.inventory_object_drift(spark, d), d, I.INVENTORY_OBJECT_DRIFT_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_storage_class_daily_matches_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(I.inventory_storage_class_daily(spark, d), d, I.INVENTORY_STORAGE_CLASS_DAILY_SQL)


def test_storage_class_daily_rules(spark, tmp_dir):
    # A made-up inventory over three days: one object moves to GLACIER, one is listed twice, one vanishes.
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    rows = [
        (d1, "b", "a.txt", 10, "STANDARD"),
        (d1, "b", "c.txt", 5, "STANDARD"),
        (d2, "b", "a.txt", 10, "GLACIER"),
        (d2, "b", "c.txt", 5, "STANDARD"),
        (d2, "b", "c.txt", 5, "STANDARD"),
        (d3, "b", "a.txt", 10, "GLACIER"),
    ]
    spark.createDataFrame(rows, "snapshot_date date, bucket string, key string, size long, storage_class string").write.parquet(
        f"{tmp_dir}/object_inventory.parquet"
    )
    got = {
        (r.snapshot_date, r.storage_class): (r.objects, r.bytes, r.objects_change, r.bytes_change)
        for r in I.inventory_storage_class_daily(spark, tmp_dir).collect()
    }
    assert got == {
        (d1, "STANDARD"): (2, 15, None, None),
        (d2, "STANDARD"): (1, 5, -1, -10),
        (d2, "GLACIER"): (1, 10, 1, 10),
        (d3, "GLACIER"): (1, 10, 0, 0),
        (d3, "STANDARD"): (0, 0, -1, -5),
    }
