"""Message jobs checked against DuckDB over the sample tables and the odd tables."""

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import messages as M
from tests.compare import assert_same, duckdb_frame

CASES = [
    (M.message_window_counts, M.MESSAGE_WINDOW_COUNTS_SQL),
    (M.message_topic_hourly_volume, M.MESSAGE_TOPIC_HOURLY_VOLUME_SQL),
    (M.message_offset_gaps, M.MESSAGE_OFFSET_GAPS_SQL),
    (M.message_dedup, M.MESSAGE_DEDUP_SQL),
    (M.message_late_rows, M.MESSAGE_LATE_ROWS_SQL),
    (M.message_key_topk, M.MESSAGE_KEY_TOPK_SQL),
    (M.message_key_sessions, M.MESSAGE_KEY_SESSIONS_SQL),
    (M.message_payload_parse, M.MESSAGE_PAYLOAD_PARSE_SQL),
    (M.message_partition_skew, M.MESSAGE_PARTITION_SKEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_late_rows_small_buckets_agree(spark, sf):
    """Tiny offset blocks force the carry between blocks to matter."""
    assert_same(M.message_late_rows(spark, sf, offsets_per_bucket=7), sf, M.MESSAGE_LATE_ROWS_SQL)


def test_heavy_keys_bounds(spark, sf):
    got = {(r.topic, r.key): r.est_n for r in M.message_heavy_keys_approx(spark, sf).collect()}
    exact = duckdb_frame(
        sf,
        """SELECT topic, decode(key) AS key, count(*) AS n,
                  count(*) / (SELECT count(*) FROM messages m2 WHERE m2.topic = m.topic) AS share
           FROM messages m WHERE key IS NOT NULL GROUP BY topic, key""",
    )
    totals = duckdb_frame(sf, "SELECT topic, count(*) AS n FROM messages GROUP BY topic").set_index("topic")["n"]
    for row in exact.itertuples():
        if row.share >= 0.01:
            assert abs(got[(row.topic, row.key)] - row.n) <= 0.001 * totals[row.topic]
        if row.share < 0.005:
            assert (row.topic, row.key) not in got


def test_hourly_distinct_keys_within_five_percent(spark, sf):
    got = M.message_hourly_distinct_keys_approx(spark, sf).toPandas()
    exact = duckdb_frame(
        sf,
        """SELECT topic, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour_start,
                  count(DISTINCT key) AS k FROM messages GROUP BY 1, 2""",
    )
    merged = got.merge(exact, on=["topic", "hour_start"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.approx_keys - merged.k).abs() <= 0.05 * merged.k).all()


def test_payload_parse_accounts_for_every_row(spark, odd, tmp_dir):
    q = f"{tmp_dir}/payloads"
    parsed = M.message_payload_parse(spark, odd, path=q)
    n_in = M.read_messages(spark, odd).count()
    quarantine = M.read_quarantine(spark, q)
    assert parsed.count() + quarantine.count() == n_in
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "status" in plan
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "invalid_utf8", "leading_bytes", "not_a_json_object"}


def test_payload_parse_fields(spark):
    # Payloads made up for the test: valid, JSON null fields, truncated, bad bytes, BOM, array.
    rows = [
        (b'{"id":"a","src":null,"at":"2024-01-02T03:04:05Z","kind":"k","reading":{"v":1,"unit":"C"},"note":""}',),
        (b'{"id":"b"}',),
        (b'{"id":"c",',),
        (b"\xff\xfe{}",),
        (b"\xef\xbb\xbf{}",),
        (b"[1]",),
        (None,),
    ]
    df = spark.createDataFrame(
        [(bytearray(v) if v is not None else None, "t", 0, i) for i, (v,) in enumerate(rows)],
        "value binary, topic string, partition int, offset long",
    ).withColumn("timestamp", F.current_timestamp())
    out = {r.offset: r for r in M.parse_payloads(M.classify_payloads(df)).collect()}
    assert set(out) == {0, 1}
    assert out[0].v == 1.0 and out[0].note == "" and out[0].src is None
    at = spark.createDataFrame([(out[0].at,)], "t timestamp").select(F.unix_micros("t")).first()[0]
    assert at == 1704164645 * 1_000_000  # 2024-01-02T03:04:05Z
    assert out[1].kind is None and out[1].v is None


def test_archive_round_trip_and_pruning(spark, odd, tmp_dir):
    path = f"{tmp_dir}/archive"
    back = M.message_archive_partitioned(spark, odd, path)
    src = M.read_messages(spark, odd)
    text = lambda raw: None if raw is None else bytes(raw).decode("utf-8", "replace")
    wanted = [(r.topic, r.partition, r.offset, r.timestamp, text(r.key), text(r.value)) for r in src.collect()]
    kept = [(r.topic, r.partition, r.offset, r.timestamp, r.key_text, r.value_text) for r in back.collect()]
    assert sorted(kept, key=str) == sorted(wanted, key=str)
    one = back.where((F.col("topic") == "billing.ledger") & (F.col("day") == F.lit("2024-01-02").cast("date")))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "topic" in plan
    with pytest.raises(Exception):
        M.archive_messages(src, path)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quarantine_summary_matches_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(M.message_payload_quarantine_summary(spark, d), d, M.MESSAGE_PAYLOAD_QUARANTINE_SUMMARY_SQL)


def test_trailing_text_is_not_an_object(spark):
    # Payloads made up for the test: one object with white space around it, and texts that are not one JSON object.
    good = ['{"id":"b"}\n', ' {"id":"a","reading":{"v":1}} ']
    bad = ['{"id":"a"} tail', '{"id":"a"} {"id":"b"}', '{"id":"a"}}', "{'id':'a'}", '{"id":NaN}', '[{"id":"a"}]', '{"id":"a"}] }']
    df = spark.createDataFrame([(bytearray(x.encode()),) for x in good + bad], "value binary").coalesce(1)
    reasons = [r.reason for r in M.classify_payloads(df).collect()]
    assert reasons == [None] * len(good) + ["not_a_json_object"] * len(bad)


def test_value_quantiles_within_rank_bound(spark, sf):
    got = M.message_value_quantiles_approx(spark, sf).toPandas()
    vals = duckdb_frame(
        sf,
        """SELECT DISTINCT topic, "partition", "offset", json_extract_string(decode(value), '$.kind') AS kind,
                  TRY_CAST(json_extract(decode(value), '$.reading.v') AS DOUBLE) AS v
           FROM messages WHERE value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
             AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'""",
    )
    vals = vals[vals.v.notna()]
    assert len(got) == vals.groupby(["topic", "kind"], dropna=False).ngroups
    for row in got.itertuples():
        xs = sorted(vals[(vals.topic == row.topic) & ((vals.kind == row.kind) if row.kind is not None else vals.kind.isna())].v)
        assert row.n == len(xs)
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [(i + 1) / len(xs) for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - q) for r in ranks) <= 0.01 + 1 / len(xs)
