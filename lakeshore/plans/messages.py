"""Batch jobs over archived broker messages.

The messages table has the broker source's own columns: ``key, value (bytes),
topic, partition, offset, timestamp, timestampType``. A record is identified by
(topic, partition, offset); about one percent of records were delivered twice as
exact copies, and one device key can carry a large share of all rows, so every
job here aggregates with map-side partial aggregation or bucketed scans rather
than windows over a whole key or partition.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the table and
is used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.json import STRICT, is_one_json_value, json_object
from lakeshore.functions.text import utf8_text
from lakeshore.functions.time import floor_time, seconds_between, utc_date
from lakeshore.operators.windows import prior_max, sessionize, tumbling_counts
from lakeshore.session import work_dir
from lakeshore.sources.files import load

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "messages")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies of a record are equal in every column, so a plain distinct
    over all columns keeps exactly one per record. Unlike ``dropDuplicates`` on
    the key, whose ``first()`` buffers force a sort-based aggregation, it runs as a
    hash aggregation. Where copies may differ, use ``dropDuplicates(RECORD_KEY)``.
    """
    return messages.distinct()


# ---------------------------------------------------------------- window counts

MESSAGE_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((epoch_us("timestamp") // 1800000000) * 1800000000) AS window_start,
       make_timestamp((epoch_us("timestamp") // 1800000000) * 1800000000 + 1800000000) AS window_end,
       count(*) AS n
FROM messages
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def message_window_counts(spark: SparkSession, data_dir: str, width: str = "30 minutes") -> DataFrame:
    """Messages per epoch-aligned tumbling window of the record timestamp (all rows count)."""
    return tumbling_counts(read_messages(spark, data_dir), "timestamp", width)


# ---------------------------------------------------------------- hourly volume

MESSAGE_TOPIC_HOURLY_VOLUME_SQL = """
SELECT topic, "partition",
       make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour_start,
       count(*) AS n,
       coalesce(sum(octet_length(value)), 0) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE octet_length(value) > 4096) AS large_values
FROM messages
GROUP BY 1, 2, 3
"""


def message_topic_hourly_volume(spark: SparkSession, data_dir: str, large_bytes: int = 4096) -> DataFrame:
    """Hourly rows, payload bytes, null payloads, null keys and oversized payloads per topic partition."""
    m = read_messages(spark, data_dir)
    size = F.length("value")
    return m.groupBy("topic", "partition", floor_time("timestamp", "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(size > F.lit(large_bytes)).alias("large_values"),
    )


# ---------------------------------------------------------------- offsets

MESSAGE_OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS n_rows, count(DISTINCT "offset") AS n_distinct,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated
FROM messages
GROUP BY 1, 2
"""


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, rows, distinct offsets, offsets missing inside the range, repeats."""
    m = read_messages(spark, data_dir)
    # Count per offset first (spread over all offsets), then reduce per partition.
    per_offset = m.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "n_rows",
        "n_distinct",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_missing"),
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
    )


MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset",
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM messages
"""


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker record (topic, partition, offset), dropping redelivered copies."""
    return distinct_records(read_messages(spark, data_dir)).select(*MESSAGE_COLUMNS)


MESSAGE_LATE_ROWS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
h AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM r)
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       high_water AT TIME ZONE 'UTC' AS high_water,
       (epoch_us(high_water) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM h
WHERE high_water IS NOT NULL AND epoch_us(high_water) - epoch_us("timestamp") > 600000000
"""


def message_late_rows(
    spark: SparkSession, data_dir: str, threshold_seconds: float = 600.0, offsets_per_bucket: int = 1 << 16
) -> DataFrame:
    """Records whose timestamp lags the greatest timestamp of earlier offsets in the partition by more than the threshold.

    The running maximum is computed per block of `offsets_per_bucket` offsets and
    carried across blocks, so a partition holding a large share of the topic is
    scanned by many tasks. Only strictly smaller offsets count, so redelivered
    copies need no deduplication over the whole table; only the late rows are
    deduplicated.
    """
    rows = read_messages(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    scanned = prior_max(
        rows,
        ["topic", "partition"],
        ["offset"],
        F.unix_micros("timestamp"),
        F.floor(F.col("offset") / F.lit(offsets_per_bucket)).cast("long"),
        "__high_us",
        strictly_smaller=True,
    )
    late = scanned.where(
        F.col("__high_us").isNotNull()
        & ((F.col("__high_us") - F.unix_micros("timestamp")) > F.lit(int(threshold_seconds * 1_000_000)))
    )
    high = F.timestamp_micros(F.col("__high_us"))
    # Copies of a record share offset and time, so they are late together; keep one.
    return late.dropDuplicates(RECORD_KEY).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        high.alias("high_water"),
        seconds_between(F.col("timestamp"), high).alias("lateness_seconds"),
    )


# ---------------------------------------------------------------- keys

MESSAGE_KEY_TOPK_SQL = """
WITH c AS (SELECT topic, key, count(*) AS n FROM messages WHERE key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key, n FROM r WHERE rank <= 10
"""


def message_key_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest keys of each topic by row count (ties by key bytes), ranked 1..k.

    Counting uses partial aggregation; the rank filter lets Spark keep only the
    k best keys of each task before the topic-wise shuffle (a window group limit).
    """
    m = read_messages(spark, data_dir).where(F.col("key").isNotNull())
    counts = m.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("key").asc()))
    ).where(F.col("rank") <= F.lit(k))
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), utf8_text("key").alias("key"), "n")


def message_heavy_keys_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least `share` of their topic's rows, with their counts.

    Counts are exact: partial aggregation already bounds the shuffle to one row
    per key and task, and exact counts meet any error bound a sketch would. The
    per-topic totals are a tiny table that adaptive execution broadcasts.
    """
    m = read_messages(spark, data_dir)
    totals = m.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    counts = m.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(totals, "topic")
        .where(F.col("n") >= F.lit(share) * F.col("total"))
        .select("topic", utf8_text("key").alias("key"), F.col("n").cast("double").alias("est_n"))
    )


def message_hourly_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null keys per topic and UTC hour.

    The count is exact, which meets any relative error bound. A HyperLogLog sketch
    can merge two of a handful of keys into one register, which breaks a 5% bound
    on small hours, so the keys are deduplicated per (topic, hour, key) first,
    spread over all keys, and the distinct rows are then counted per hour.
    """
    m = read_messages(spark, data_dir).withColumn("hour_start", floor_time("timestamp", "1 hour"))
    hours = m.select("topic", "hour_start").distinct()
    keys = (
        m.where(F.col("key").isNotNull())
        .select("topic", "hour_start", "key")
        .distinct()
        .groupBy("topic", "hour_start")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return hours.join(keys, ["topic", "hour_start"], "left").select(
        "topic", "hour_start", F.coalesce(F.col("k"), F.lit(0)).cast("double").alias("approx_keys")
    )


MESSAGE_KEY_SESSIONS_SQL = """
WITH r AS (SELECT key, epoch_us("timestamp") AS t FROM messages WHERE key IS NOT NULL),
f AS (SELECT key, t, CASE WHEN lag(t) OVER (PARTITION BY key ORDER BY t) IS NULL
                            OR t - lag(t) OVER (PARTITION BY key ORDER BY t) >= 1800000000 THEN 1 ELSE 0 END AS s
      FROM r),
g AS (SELECT key, t, sum(s) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT decode(key) AS key, make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t) + 1800000000) AS session_end, count(*) AS n
FROM g GROUP BY key, sid
"""


def message_key_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per device key, sessions of activity separated by at least `gap` of silence, across topics."""
    m = read_messages(spark, data_dir).select("key", "timestamp")
    s = sessionize(m, ["key"], "timestamp", gap)
    return s.select(utf8_text("key").alias("key"), "session_start", "session_end", "n")


# ---------------------------------------------------------------- payloads

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("src", T.StringType()),
        T.StructField("at", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField(
            "reading", T.StructType([T.StructField("v", T.DoubleType()), T.StructField("unit", T.StringType())])
        ),
        T.StructField("note", T.StringType()),
    ]
)


_PARSE_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])


def classify_payloads(messages: DataFrame) -> DataFrame:
    """Add `payload` (the parsed fields, null when unreadable) and `reason` (null when readable, else why not).

    Readable means: present, valid UTF-8 with no byte-order mark or other bytes
    before the JSON, and one JSON object. Each payload is parsed once; only the
    rare payloads the parser flags are checked again, to tell a malformed or
    non-object text from an object whose field has an unexpected type (which is
    readable, with that field null). Spark's JSON reader stops after the first
    complete value, so the text is also checked to hold nothing after it.
    """
    raw = F.col("value").cast("string")
    parsed = F.from_json(raw, _PARSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"} | STRICT)
    # The parse sits in a one-row generator: filters on its fields then stay above
    # it instead of being pushed below with a second copy of the parse.
    with_parse = messages.withColumn("__raw", raw).select("*", F.explode(F.array(parsed)).alias("__p"))
    is_object = F.when(F.col("__p._corrupt_record").isNull(), F.lit(True)).otherwise(json_object("__raw").isNotNull())
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(F.col("__raw")), F.lit("invalid_utf8"))
        .when(F.startswith(F.col("__raw"), F.lit("\ufeff")), F.lit("leading_bytes"))
        .when(~is_object | ~is_one_json_value("__raw"), F.lit("not_a_json_object"))
    )
    return (
        with_parse.withColumn("reason", reason)
        .withColumn("payload", F.when(F.col("reason").isNull(), F.col("__p")))
        .drop("__raw", "__p")
    )


def parse_payloads(classified: DataFrame) -> DataFrame:
    """Typed payload columns of readable rows."""
    p = F.col("payload")
    return classified.where(F.col("reason").isNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        p["id"].alias("event_id"),
        p["src"].alias("src"),
        F.try_to_timestamp(p["at"]).alias("at"),
        p["kind"].alias("kind"),
        p["reading"]["v"].alias("v"),
        p["reading"]["unit"].alias("unit"),
        p["note"].alias("note"),
    )


MESSAGE_PAYLOAD_PARSE_SQL = """
WITH d AS (SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM messages WHERE value IS NOT NULL),
ok AS (SELECT * FROM d WHERE t IS NOT NULL AND NOT starts_with(t, chr(65279)) AND json_valid(t) AND json_type(t) = 'OBJECT')
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       json_extract_string(t, '$.id') AS event_id, json_extract_string(t, '$.src') AS src,
       TRY_CAST(json_extract_string(t, '$.at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS at,
       json_extract_string(t, '$.kind') AS kind, TRY_CAST(json_extract(t, '$.reading.v') AS DOUBLE) AS v,
       json_extract_string(t, '$.reading.unit') AS unit, json_extract_string(t, '$.note') AS note
FROM ok
"""


PARSED_COLUMNS = ["topic", "partition", "offset", "timestamp", "event_id", "src", "at", "kind", "v", "unit", "note"]


def write_parsed_payloads(messages: DataFrame, path: str) -> str:
    """Classify and parse every payload once and write one table partitioned by status.

    ``status=parsed`` holds the typed payload columns of readable rows;
    ``status=quarantine`` holds unreadable rows with their reason. Together they
    account for every input row, and each payload is read and parsed in one pass.
    """
    classified = classify_payloads(messages)
    p = F.col("payload")
    out = classified.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        p["id"].alias("event_id"),
        p["src"].alias("src"),
        F.try_to_timestamp(p["at"]).alias("at"),
        p["kind"].alias("kind"),
        p["reading"]["v"].alias("v"),
        p["reading"]["unit"].alias("unit"),
        p["note"].alias("note"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine")).alias("status"),
    )
    out.write.mode("errorifexists").option("compression", "snappy").partitionBy("status").parquet(path)
    return path


_PARSED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("src", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """Readable payloads of a table written by `write_parsed_payloads` (reads only the parsed partition)."""
    df = spark.read.schema(_PARSED_TABLE_SCHEMA).parquet(path)
    return df.where(F.col("status") == "parsed").select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Unreadable payloads of a table written by `write_parsed_payloads`: topic, partition, offset, reason."""
    df = spark.read.schema(_PARSED_TABLE_SCHEMA).parquet(path)
    return df.where(F.col("status") == "quarantine").select("topic", "partition", "offset", "reason")


def message_payload_parse(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Readable payloads as typed columns; unreadable rows go with a reason to the quarantine partition.

    Returns the parsed rows; `read_quarantine` on the same path returns the rest.
    """
    target = path or work_dir(spark, "message_payloads")
    write_parsed_payloads(read_messages(spark, data_dir), target)
    return read_parsed(spark, target)


DEVICE_STATE_SQL = f"""
WITH parsed AS ({MESSAGE_PAYLOAD_PARSE_SQL})
SELECT src AS device, unit, v, kind, "timestamp" AS read_at, topic, "partition", "offset" FROM parsed WHERE src IS NOT NULL AND v IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src, unit ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""


def device_readings(messages: DataFrame) -> DataFrame:
    """The reading in each readable payload that has a device and a value. Works on batch and streaming frames."""
    parsed = parse_payloads(classify_payloads(messages)).where("src IS NOT NULL AND v IS NOT NULL")
    return parsed.select(F.col("src").alias("device"), "unit", "v", "kind", F.col("timestamp").alias("read_at"), "topic", "partition", "offset")


def message_value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of reading values per topic and event kind.

    Uses one readable payload per distinct record. Payloads are parsed where they
    are read (no shuffle), and only the narrow (record, kind, value) rows are
    deduplicated, never the payload bytes. The percentile sketch merges across
    tasks, so a hot topic is summarised by many tasks (rank error 1/accuracy).
    """
    parsed = parse_payloads(classify_payloads(read_messages(spark, data_dir)))
    values = parsed.where(F.col("v").isNotNull()).select(*RECORD_KEY, "kind", "v").distinct()
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return (
        values.groupBy("topic", "kind")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("topic", "kind", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


# ---------------------------------------------------------------- archive

def archive_messages(messages: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> str:
    """Write messages partitioned by topic and UTC day with decoded key and payload text.

    Rows are rebalanced on (topic, day): adaptive execution merges small
    partitions and splits hot ones, so each partition folder gets a few large
    files rather than one file per task, and a hot topic-day is written by many tasks.
    """
    out = messages.select(
        "topic",
        utc_date("timestamp").alias("day"),
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )
    (
        out.hint("rebalance", "topic", "day")
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("topic", "day")
        .parquet(path)
    )
    return path


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its declared schema; filters on topic and day prune partition folders."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return df.select("topic", "day", "partition", "offset", "timestamp", "timestampType", "key_text", "value_text")


def message_archive_partitioned(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive the messages as a topic/day partitioned table and read it back."""
    target = path or work_dir(spark, "message_archive")
    archive_messages(read_messages(spark, data_dir), target)
    return read_archive(spark, target)


MESSAGE_PAYLOAD_QUARANTINE_SUMMARY_SQL = """
WITH c AS (
  SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN TRY(decode(value)) IS NULL THEN 'invalid_utf8'
         WHEN starts_with(decode(value), chr(65279)) THEN 'leading_bytes'
         WHEN NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT' THEN 'not_a_json_object'
    END AS reason
  FROM messages),
t AS (SELECT topic, day, count(*) AS rows FROM c GROUP BY 1, 2)
SELECT c.topic, c.day, c.reason, count(*) AS n, t.rows, count(*) / t.rows AS share
FROM c JOIN t USING (topic, day) WHERE c.reason IS NOT NULL GROUP BY c.topic, c.day, c.reason, t.rows
"""


def message_payload_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable payloads per topic, UTC day and reason, with the day's row count and their share.

    A producer-health report over every row (copies included): a rising share of
    truncated or mis-encoded payloads points at a broken producer. One pass counts
    rows per (topic, day, reason), readable rows included; the day totals then
    come from that small table.
    """
    classified = classify_payloads(read_messages(spark, data_dir)).withColumn("day", utc_date("timestamp"))
    counts = classified.groupBy("topic", "day", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_day = Window.partitionBy("topic", "day")
    return (
        counts.withColumn("rows", F.sum("n").over(per_day))
        .where(F.col("reason").isNotNull())
        .select("topic", "day", "reason", "n", F.col("rows").cast("long").alias("rows"), (F.col("n") / F.col("rows")).alias("share"))
    )


MESSAGE_PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(*) AS n FROM messages GROUP BY 1, 2)
SELECT topic, count(*) AS partitions, sum(n) AS rows, arg_max("partition", (n, -"partition")) AS busiest_partition,
       max(n) AS busiest_rows, max(n) / sum(n) AS busiest_share, max(n) / avg(n) AS skew_ratio
FROM p GROUP BY topic
"""


def message_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: partitions seen, rows, the busiest partition (ties: lowest number), its share and its ratio to the mean.

    A partition far above the mean usually carries a hot key and limits consumer
    parallelism. Rows are counted per partition with partial aggregation; the
    per-topic step works on one row per partition.
    """
    per_partition = read_messages(spark, data_dir).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_topic = per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("rows"),
        F.max_by("partition", F.struct(F.col("n"), -F.col("partition"))).alias("busiest_partition"),
        F.max("n").alias("busiest_rows"),
        F.avg("n").alias("mean_rows"),
    )
    return per_topic.select(
        "topic",
        "partitions",
        F.col("rows").cast("long").alias("rows"),
        "busiest_partition",
        "busiest_rows",
        (F.col("busiest_rows") / F.col("rows")).alias("busiest_share"),
        (F.col("busiest_rows") / F.col("mean_rows")).alias("skew_ratio"),
    )
