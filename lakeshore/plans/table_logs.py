"""Jobs over table transaction logs (commit history, file statistics, live files, schemas).

The input holds one row per log line: ``table_path, file_name, line_no, line``,
where ``line`` is one JSON action and the file name carries the version. Replaying
add and remove actions is an aggregation: the last action per (table, path),
ordered by (version, line_no), decides whether a file is live. That is a
``max_by`` with map-side partial aggregation, so a table with very many files is
still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.time import utc_date
from lakeshore.operators.windows import prior_sum, prior_sums
from lakeshore.sources.commit_log import FILE_STATS, parse_actions, version_of
from lakeshore.sources.files import load


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "commit_log")


def log_versions(lines: DataFrame) -> DataFrame:
    """Every (table_path, version) with a log file, read from file names without parsing any line."""
    return lines.select("table_path", version_of().alias("version")).distinct()


def _metric(name: str) -> F.Column:
    return F.try_element_at(F.col("ci.operationMetrics"), F.lit(name)).try_cast("long")


# The log lines of the version file, with the version parsed from the file name.
_LINES_SQL = """
WITH l AS (SELECT table_path, CAST(substr(file_name, 1, 20) AS BIGINT) AS version, line_no, line FROM commit_log)
"""

# ---------------------------------------------------------------- commit history

COMMIT_HISTORY_SQL = (
    _LINES_SQL
    + """,
c AS (SELECT table_path, version, line, row_number() OVER (PARTITION BY table_path, version ORDER BY line_no) AS rn
      FROM l WHERE json_type(line, '$.commitInfo') = 'OBJECT'),
v AS (SELECT DISTINCT table_path, version FROM l)
SELECT v.table_path, v.version,
       make_timestamp(CAST(json_extract(c.line, '$.commitInfo.timestamp') AS BIGINT) * 1000) AS commit_time,
       json_extract_string(c.line, '$.commitInfo.operation') AS operation,
       json_extract_string(c.line, '$.commitInfo.operationParameters.mode') AS mode,
       TRY_CAST(json_extract_string(c.line, '$.commitInfo.operationMetrics.numFiles') AS BIGINT) AS num_files,
       TRY_CAST(json_extract_string(c.line, '$.commitInfo.operationMetrics.numOutputRows') AS BIGINT) AS num_output_rows,
       TRY_CAST(json_extract_string(c.line, '$.commitInfo.operationMetrics.numOutputBytes') AS BIGINT) AS num_output_bytes,
       TRY_CAST(json_extract_string(c.line, '$.commitInfo.operationMetrics.numRemovedFiles') AS BIGINT) AS num_removed_files,
       CAST(json_extract(c.line, '$.commitInfo.isBlindAppend') AS BOOLEAN) AS is_blind_append,
       json_extract_string(c.line, '$.commitInfo.isolationLevel') AS isolation_level,
       json_extract_string(c.line, '$.commitInfo.engineInfo') AS engine_info
FROM v LEFT JOIN c ON c.table_path = v.table_path AND c.version = v.version AND c.rn = 1
"""
)


def commit_history_from(lines: DataFrame) -> DataFrame:
    """One row per (table, version) from its commitInfo action: time, operation, mode and reported metrics.

    Metrics are reported as written in the log, never recomputed. A version file
    without commitInfo still gives a row, with nulls.
    """
    commits = parse_actions(lines, ("commitInfo",)).where(F.col("commitInfo").isNotNull())
    first = commits.groupBy("table_path", "version").agg(F.min_by("commitInfo", "line_no").alias("ci"))
    per_version = log_versions(lines).join(first, ["table_path", "version"], "left")
    return per_version.select(
        "table_path",
        "version",
        F.timestamp_millis(F.col("ci.timestamp")).alias("commit_time"),
        F.col("ci.operation").alias("operation"),
        F.try_element_at(F.col("ci.operationParameters"), F.lit("mode")).alias("mode"),
        _metric("numFiles").alias("num_files"),
        _metric("numOutputRows").alias("num_output_rows"),
        _metric("numOutputBytes").alias("num_output_bytes"),
        _metric("numRemovedFiles").alias("num_removed_files"),
        F.col("ci.isBlindAppend").alias("is_blind_append"),
        F.col("ci.isolationLevel").alias("isolation_level"),
        F.col("ci.engineInfo").alias("engine_info"),
    )


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit history of the ``commit_log`` table in `data_dir` (see `commit_history_from`)."""
    return commit_history_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- file statistics

FILE_STATISTICS_SQL = (
    _LINES_SQL
    + """,
a AS (SELECT table_path, version, json_extract_string(line, '$.add.path') AS path,
             CAST(json_extract(line, '$.add.size') AS BIGINT) AS size,
             json_extract_string(line, '$.add.stats') AS stats
      FROM l WHERE json_type(line, '$.add') = 'OBJECT'),
k AS (SELECT *, CASE WHEN stats IS NULL THEN [NULL::VARCHAR]
                     ELSE list_distinct(list_concat(coalesce(json_keys(stats, '$.minValues'), []),
                                                    coalesce(json_keys(stats, '$.maxValues'), []),
                                                    coalesce(json_keys(stats, '$.nullCount'), []))) END AS cols
      FROM a),
e AS (SELECT table_path, version, path, size, stats, unnest(cols) AS column_name FROM k)
SELECT table_path, version, path, size,
       CAST(json_extract(stats, '$.numRecords') AS BIGINT) AS num_records,
       column_name,
       json_extract_string(stats, '$.minValues."' || column_name || '"') AS min_value,
       json_extract_string(stats, '$.maxValues."' || column_name || '"') AS max_value,
       TRY_CAST(json_extract_string(stats, '$.nullCount."' || column_name || '"') AS BIGINT) AS null_count
FROM e
"""
)


def file_statistics_from(lines: DataFrame) -> DataFrame:
    """One row per added file and column: record count, min, max and null count from the add's stats.

    Strings come without quotes and other values as their JSON text. An add
    without stats gives one row with nulls. Adds of files removed later count too.
    """
    a = parse_actions(lines, ("add",)).where(F.col("add").isNotNull())
    st = F.from_json(F.col("add.stats"), FILE_STATS)
    adds = a.select(
        "table_path",
        "version",
        F.col("add.path").alias("path"),
        F.col("add.size").alias("size"),
        st.alias("st"),
    )
    names = F.array_distinct(
        F.concat(
            F.coalesce(F.map_keys("st.minValues"), F.array().cast("array<string>")),
            F.coalesce(F.map_keys("st.maxValues"), F.array().cast("array<string>")),
            F.coalesce(F.map_keys("st.nullCount"), F.array().cast("array<string>")),
        )
    )
    cols = F.when(F.col("st").isNull(), F.array(F.lit(None).cast("string"))).otherwise(names)
    exploded = adds.select("*", F.explode(cols).alias("column_name"))
    return exploded.select(
        "table_path",
        "version",
        "path",
        "size",
        F.col("st.numRecords").alias("num_records"),
        "column_name",
        F.try_element_at(F.col("st.minValues"), F.col("column_name")).alias("min_value"),
        F.try_element_at(F.col("st.maxValues"), F.col("column_name")).alias("max_value"),
        F.try_element_at(F.col("st.nullCount"), F.col("column_name")).try_cast("long").alias("null_count"),
    )


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """File statistics of the ``commit_log`` table in `data_dir` (see `file_statistics_from`)."""
    return file_statistics_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- live files

def file_events(actions: DataFrame) -> DataFrame:
    """Add and remove actions as rows: table_path, path, version, line_no, is_add and the add's details.

    Of an add's statistics, often the longest text of the log, only the record count
    and whether there are any go on.
    """
    return actions.where(F.col("add").isNotNull() | F.col("remove").isNotNull()).select(
        "table_path",
        F.coalesce(F.col("add.path"), F.col("remove.path")).alias("path"),
        "version",
        "line_no",
        F.col("add").isNotNull().alias("is_add"),
        F.col("add.size").alias("size"),
        F.col("remove.size").alias("removed_size"),
        F.col("add.partitionValues").alias("partition_values"),
        F.from_json(F.col("add.stats"), "numRecords long")["numRecords"].alias("num_records"),
        F.col("add.stats").isNotNull().alias("has_stats"),
    )


def live_files_from(actions: DataFrame) -> DataFrame:
    """Files live at each table's latest version, with the add that made each live.

    The last action per (table, path), in (version, line_no) order, decides; a
    path removed and added again is live with the later add.
    """
    return live_columns(last_file_actions(file_events(actions)))


def last_file_actions(events: DataFrame) -> DataFrame:
    """Per (table_path, path), the last add or remove by (version, line_no) as struct `last`.

    One order-independent aggregation, so a stream of log versions can keep it current.
    """
    return events.groupBy("table_path", "path").agg(
        F.max_by(
            F.struct("is_add", "size", "partition_values", "num_records", "has_stats", "version"),
            F.struct("version", "line_no"),
        ).alias("last")
    )


def live_columns(last: DataFrame) -> DataFrame:
    """Live files from last actions: the paths whose last action is an add, with that add's details."""
    return last.where(F.col("last.is_add")).select(
        "table_path",
        "path",
        F.col("last.size").alias("size"),
        F.col("last.num_records").alias("num_records"),
        F.col("last.partition_values").alias("partition_values"),
        F.col("last.version").alias("added_version"),
        F.col("last.has_stats").alias("has_stats"),
    )


_LIVE_SQL = (
    _LINES_SQL
    + """,
e AS (SELECT table_path, version, line_no, line,
             coalesce(json_extract_string(line, '$.add.path'), json_extract_string(line, '$.remove.path')) AS path,
             json_type(line, '$.add') = 'OBJECT' AS is_add
      FROM l WHERE json_type(line, '$.add') = 'OBJECT' OR json_type(line, '$.remove') = 'OBJECT'),
r AS (SELECT *, row_number() OVER (PARTITION BY table_path, path ORDER BY version DESC, line_no DESC) AS rn FROM e),
live AS (
  SELECT table_path, path, CAST(json_extract(line, '$.add.size') AS BIGINT) AS size,
         CAST(json_extract(json_extract_string(line, '$.add.stats'), '$.numRecords') AS BIGINT) AS num_records,
         CAST(json_extract(line, '$.add.partitionValues') AS MAP(VARCHAR, VARCHAR)) AS partition_values,
         json_extract(line, '$.add.partitionValues') AS pv_json,
         json_extract_string(line, '$.add.stats') IS NOT NULL AS has_stats,
         version AS added_version
  FROM r WHERE rn = 1 AND is_add)
"""
)

TABLE_LIVE_FILES_SQL = _LIVE_SQL + "SELECT table_path, path, size, num_records, partition_values, added_version FROM live"


def table_live_files_from(lines: DataFrame) -> DataFrame:
    """The data files making up each table's latest version."""
    return live_files_from(parse_actions(lines, ("add", "remove"))).drop("has_stats")


def table_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live files of each table in the ``commit_log`` table in `data_dir` (see `table_live_files_from`)."""
    return table_live_files_from(read_log(spark, data_dir))


TABLE_SNAPSHOT_SUMMARY_SQL = (
    _LIVE_SQL
    + """,
t AS (SELECT table_path, max(version) AS latest_version FROM l GROUP BY 1),
m AS (SELECT table_path, CAST(json_extract(line, '$.metaData.partitionColumns') AS VARCHAR[]) AS pc,
             row_number() OVER (PARTITION BY table_path ORDER BY version DESC, line_no DESC) AS rn
      FROM l WHERE json_type(line, '$.metaData') = 'OBJECT'),
s AS (SELECT table_path, count(*) AS num_files, sum(size) AS total_bytes,
             coalesce(sum(num_records) FILTER (WHERE has_stats), 0) AS records,
             count(*) FILTER (WHERE NOT has_stats) AS files_without_stats
      FROM live GROUP BY 1)
SELECT t.table_path, t.latest_version, coalesce(s.num_files, 0) AS num_files,
       coalesce(s.total_bytes, 0) AS total_bytes, coalesce(s.records, 0) AS records,
       coalesce(s.files_without_stats, 0) AS files_without_stats, m.pc AS partition_columns
FROM t LEFT JOIN s USING (table_path) LEFT JOIN m ON m.table_path = t.table_path AND m.rn = 1
"""
)


def table_snapshot_summary_from(lines: DataFrame) -> DataFrame:
    """Per table: latest version, live file count and bytes, known records, files without stats, partition columns."""
    a = parse_actions(lines, ("add", "remove", "metaData"))
    live = live_files_from(a)
    latest = log_versions(lines).groupBy("table_path").agg(F.max("version").alias("latest_version"))
    schemas = (
        a.where(F.col("metaData").isNotNull())
        .groupBy("table_path")
        .agg(F.max_by(F.col("metaData.partitionColumns"), F.struct("version", "line_no")).alias("partition_columns"))
    )
    per_table = latest.join(schemas, "table_path", "left")
    sizes = live.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("size").alias("total_bytes"),
        F.sum(F.when(F.col("has_stats"), F.col("num_records"))).alias("records"),
        F.count_if(~F.col("has_stats")).alias("files_without_stats"),
    )
    return per_table.join(sizes, "table_path", "left").select(
        "table_path",
        "latest_version",
        F.coalesce("num_files", F.lit(0)).cast("long").alias("num_files"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("files_without_stats", F.lit(0)).cast("long").alias("files_without_stats"),
        "partition_columns",
    )


def table_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version summary of each table in the ``commit_log`` table in `data_dir` (see `table_snapshot_summary_from`)."""
    return table_snapshot_summary_from(read_log(spark, data_dir))


TABLE_SMALL_FILES_SQL = (
    _LIVE_SQL
    + """,
t AS (SELECT DISTINCT table_path FROM l),
s AS (SELECT table_path, count(*) AS live_files,
             count(*) FILTER (WHERE size < 8388608) AS small_files,
             coalesce(sum(size) FILTER (WHERE size < 8388608), 0) AS small_bytes,
             count(DISTINCT CAST(map_entries(coalesce(partition_values, MAP {})) AS VARCHAR))
                 FILTER (WHERE size < 8388608) AS partitions_with_small
      FROM live GROUP BY 1)
SELECT t.table_path, coalesce(live_files, 0) AS live_files, coalesce(small_files, 0) AS small_files,
       coalesce(small_bytes, 0) AS small_bytes, coalesce(partitions_with_small, 0) AS partitions_with_small
FROM t LEFT JOIN s USING (table_path)
"""
)


def table_small_files_from(lines: DataFrame, limit_bytes: int = 8_388_608) -> DataFrame:
    """Per table: live files, how many are below `limit_bytes`, their bytes, and how many partitions hold them."""
    a = parse_actions(lines, ("add", "remove"))
    live = live_files_from(a)
    small = F.col("size") < F.lit(limit_bytes)
    part_key = F.array_sort(F.map_entries(F.coalesce(F.col("partition_values"), F.create_map().cast("map<string,string>"))))
    counts = live.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.count_if(small).alias("small_files"),
        F.sum(F.when(small, F.col("size"))).alias("small_bytes"),
    )
    parts = (
        live.where(small)
        .select("table_path", part_key.alias("pk"))
        .distinct()
        .groupBy("table_path")
        .agg(F.count(F.lit(1)).alias("partitions_with_small"))
    )
    tables = lines.select("table_path").distinct()
    return (
        tables.join(counts, "table_path", "left")
        .join(parts, "table_path", "left")
        .select(
            "table_path",
            F.coalesce("live_files", F.lit(0)).cast("long").alias("live_files"),
            F.coalesce("small_files", F.lit(0)).cast("long").alias("small_files"),
            F.coalesce("small_bytes", F.lit(0)).cast("long").alias("small_bytes"),
            F.coalesce("partitions_with_small", F.lit(0)).cast("long").alias("partitions_with_small"),
        )
    )


def table_small_files(spark: SparkSession, data_dir: str, limit_bytes: int = 8_388_608) -> DataFrame:
    """Small live files of each table in the ``commit_log`` table in `data_dir` (see `table_small_files_from`)."""
    return table_small_files_from(read_log(spark, data_dir), limit_bytes=limit_bytes)


# ---------------------------------------------------------------- time travel

AS_OF_DEFAULT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

TABLE_VERSION_AS_OF_TIME_SQL = (
    _LINES_SQL
    + """,
c AS (SELECT table_path, version AS v, CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT) AS t
      FROM l WHERE json_type(line, '$.commitInfo') = 'OBJECT'),
a AS (SELECT table_path, v, v + max(t - v) OVER (PARTITION BY table_path ORDER BY v ROWS UNBOUNDED PRECEDING) AS adj
      FROM c)
SELECT table_path, max(v) AS version, make_timestamp(max(adj) * 1000) AS commit_time
FROM a WHERE adj <= 1709251200000 GROUP BY table_path
"""
)


def table_version_as_of_time_from(lines: DataFrame, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The version of each table current at `as_of`, with commit clocks forced to increase.

    Adjusted times are a(0) = t(0) and a(v) = max(t(v), a(v-1) + 1 ms), which equals
    v + max over u <= v of (t(u) - u). So version u rules out every v >= u + max(0,
    T - t(u) + 1), and the answer is the smallest such bound minus one, capped at
    the latest version: two aggregations per table instead of a running scan.
    """
    T_ms = int(as_of.timestamp() * 1000)
    a = parse_actions(lines, ("commitInfo",))
    commits = a.where(F.col("commitInfo").isNotNull()).select(
        "table_path", "version", F.col("commitInfo.timestamp").alias("t")
    )
    latest = log_versions(lines).groupBy("table_path").agg(F.max("version").alias("latest"))
    bound = commits.groupBy("table_path").agg(
        F.min(F.col("version") + F.greatest(F.lit(0), F.lit(T_ms) - F.col("t") + 1)).alias("first_after"),
        F.max(F.when(F.col("version") == 0, F.col("t"))).alias("t0"),
    )
    chosen = (
        bound.join(latest, "table_path")
        .select("table_path", F.least(F.col("latest"), F.col("first_after") - 1).alias("as_of_version"), "t0")
        .where((F.col("as_of_version") >= 0) & F.col("t0").isNotNull())
    )
    adjusted = (
        commits.join(chosen, "table_path")
        .where(F.col("version") <= F.col("as_of_version"))
        .groupBy("table_path", "as_of_version")
        .agg(F.max(F.col("t") - F.col("version")).alias("shift"))
    )
    return adjusted.select(
        "table_path",
        F.col("as_of_version").alias("version"),
        F.timestamp_millis(F.col("shift") + F.col("as_of_version")).alias("commit_time"),
    )


def table_version_as_of_time(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Version current at `as_of` of each table in the ``commit_log`` table in `data_dir` (see `table_version_as_of_time_from`)."""
    return table_version_as_of_time_from(read_log(spark, data_dir), as_of=as_of)


# ---------------------------------------------------------------- schemas

_SCHEMA_FIELDS = T.StructType(
    [
        T.StructField(
            "fields",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("nullable", T.BooleanType()),
                    ]
                )
            ),
        )
    ]
)

TABLE_SCHEMA_HISTORY_SQL = (
    _LINES_SQL
    + """,
m AS (SELECT table_path, version, json_extract_string(line, '$.metaData.schemaString') AS s,
             CAST(json_extract(line, '$.metaData.partitionColumns') AS VARCHAR[]) AS pc
      FROM l WHERE json_type(line, '$.metaData') = 'OBJECT'),
f AS (SELECT table_path, version, pc, s, unnest(range(CAST(json_array_length(s, '$.fields') AS BIGINT))) AS i FROM m)
SELECT table_path, version, CAST(i AS INTEGER) AS position,
       json_extract_string(s, '$.fields[' || i || '].name') AS column_name,
       json_extract_string(s, '$.fields[' || i || '].type') AS column_type,
       CAST(json_extract(s, '$.fields[' || i || '].nullable') AS BOOLEAN) AS nullable,
       coalesce(list_contains(pc, json_extract_string(s, '$.fields[' || i || '].name')), false) AS is_partition
FROM f
"""
)


def table_schema_history_from(lines: DataFrame) -> DataFrame:
    """Each table's top-level columns, types and partition flags at every version recording a schema."""
    a = parse_actions(lines, ("metaData",)).where(F.col("metaData").isNotNull())
    fields = F.from_json(F.col("metaData.schemaString"), _SCHEMA_FIELDS)["fields"]
    exploded = a.select(
        "table_path",
        "version",
        F.col("metaData.partitionColumns").alias("pc"),
        F.posexplode(fields).alias("position", "f"),
    )
    return exploded.select(
        "table_path",
        "version",
        F.col("position").cast("int").alias("position"),
        F.col("f.name").alias("column_name"),
        F.col("f.type").alias("column_type"),
        F.col("f.nullable").alias("nullable"),
        F.coalesce(F.array_contains(F.col("pc"), F.col("f.name")), F.lit(False)).alias("is_partition"),
    )


def table_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema history of each table in the ``commit_log`` table in `data_dir` (see `table_schema_history_from`)."""
    return table_schema_history_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- write volume

TABLE_WRITE_VOLUME_DAILY_SQL = (
    _LINES_SQL
    + """,
v AS (SELECT table_path, version,
             max(CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT)) AS t,
             max(TRY_CAST(json_extract_string(line, '$.commitInfo.operationMetrics.numOutputRows') AS BIGINT)) AS r,
             max(TRY_CAST(json_extract_string(line, '$.commitInfo.operationMetrics.numOutputBytes') AS BIGINT)) AS b,
             count(*) FILTER (WHERE json_type(line, '$.add') = 'OBJECT') AS fa,
             count(*) FILTER (WHERE json_type(line, '$.remove') = 'OBJECT') AS fr
      FROM l GROUP BY 1, 2)
SELECT table_path, CAST(make_timestamp(t * 1000) AS DATE) AS day, count(*) AS commits,
       coalesce(sum(r), 0) AS rows_written, coalesce(sum(b), 0) AS bytes_written,
       sum(fa) AS files_added, sum(fr) AS files_removed
FROM v WHERE t IS NOT NULL GROUP BY 1, 2
"""
)


def table_write_volume_daily_from(lines: DataFrame) -> DataFrame:
    """Per table and UTC day of the commit time: commits, reported rows and bytes written, files added and removed."""
    a = parse_actions(lines, ("commitInfo", "add", "remove"))
    per_version = a.groupBy("table_path", "version").agg(
        F.max("commitInfo.timestamp").alias("t"),
        F.max(F.try_element_at("commitInfo.operationMetrics", F.lit("numOutputRows")).try_cast("long")).alias("r"),
        F.max(F.try_element_at("commitInfo.operationMetrics", F.lit("numOutputBytes")).try_cast("long")).alias("b"),
        F.count("add").alias("fa"),
        F.count("remove").alias("fr"),
    )
    return (
        per_version.where(F.col("t").isNotNull())
        .groupBy("table_path", utc_date(F.timestamp_millis("t")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rows_written"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes_written"),
            F.sum("fa").cast("long").alias("files_added"),
            F.sum("fr").cast("long").alias("files_removed"),
        )
    )

def table_write_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily write volume of each table in the ``commit_log`` table in `data_dir` (see `table_write_volume_daily_from`)."""
    return table_write_volume_daily_from(read_log(spark, data_dir))




# ---------------------------------------------------------------- partitions

TABLE_PARTITION_STATS_SQL = (
    _LIVE_SQL
    + """
SELECT table_path, map_from_entries(list_sort(map_entries(coalesce(partition_values, MAP {})))) AS partition_values,
       count(*) AS live_files, sum(size) AS bytes,
       coalesce(sum(num_records) FILTER (WHERE has_stats), 0) AS records,
       count(*) FILTER (WHERE NOT has_stats) AS files_without_stats
FROM live GROUP BY table_path, list_sort(map_entries(coalesce(partition_values, MAP {})))
"""
)


def table_partition_stats_from(lines: DataFrame) -> DataFrame:
    """Per table and partition of its latest version: live files, bytes, known records, files without stats.

    Partitions are compared as sets of (column, value) pairs, so key order in
    the log does not split a partition; an unpartitioned table has one row with
    an empty map. Shows skewed partitions and partitions made of tiny files.
    """
    live = live_files_from(parse_actions(lines, ("add", "remove")))
    entries = F.array_sort(
        F.map_entries(F.coalesce(F.col("partition_values"), F.create_map().cast("map<string,string>")))
    )
    return (
        live.groupBy("table_path", entries.alias("pv"))
        .agg(
            F.count(F.lit(1)).alias("live_files"),
            F.sum("size").cast("long").alias("bytes"),
            F.coalesce(F.sum(F.when(F.col("has_stats"), F.col("num_records"))), F.lit(0)).cast("long").alias("records"),
            F.count_if(~F.col("has_stats")).alias("files_without_stats"),
        )
        .select("table_path", F.map_from_entries("pv").alias("partition_values"), "live_files", "bytes", "records",
                "files_without_stats")
    )


def table_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition stats of each table in the ``commit_log`` table in `data_dir` (see `table_partition_stats_from`)."""
    return table_partition_stats_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- compaction

COMPACTION_SMALL_BYTES = 8_388_608
COMPACTION_TARGET_BYTES = 134_217_728
COMPACTION_BUCKETS = 64


def compaction_order_bucket(path: F.Column, buckets: int = COMPACTION_BUCKETS) -> F.Column:
    """The slice of a partition's small files that a file falls in; files are binned in (slice, path) order."""
    return F.pmod(F.xxhash64(path), F.lit(buckets))


def table_compaction_plan_from(
    lines: DataFrame,
    small_bytes: int = COMPACTION_SMALL_BYTES,
    target_bytes: int = COMPACTION_TARGET_BYTES,
    buckets: int = COMPACTION_BUCKETS,
) -> DataFrame:
    """Which small live files of each table partition to rewrite together, in bins of about `target_bytes`.

    Live files under `small_bytes` are laid end to end per (table, partition) in
    (slice, path) order, where the slice is a hash of the path into `buckets`
    values; a file goes to bin floor(start offset / target_bytes), so a bin holds
    at least `target_bytes` of input unless it is the partition's last, and at
    most `target_bytes` plus one small file. The offsets are running sums split
    by slice (see `prior_sum`), so a partition holding a third of all files is
    still binned by many tasks. Only bins of two or more files are returned: one
    row per file with its bin's file count and bytes; rewriting a bin replaces
    bin_files files with one.
    """
    live = live_files_from(parse_actions(lines, ("add", "remove")))
    entries = F.array_sort(
        F.map_entries(F.coalesce(F.col("partition_values"), F.create_map().cast("map<string,string>")))
    )
    small = live.where(F.col("size").isNotNull() & (F.col("size") < F.lit(small_bytes))).select(
        "table_path", entries.alias("pv"), "path", F.col("size").cast("long").alias("size"),
        compaction_order_bucket(F.col("path"), buckets).alias("slice"),
    )
    placed = prior_sum(small, ["table_path", "pv"], ["slice", "path"], "size", F.col("slice"), "offset").withColumn(
        "bin", F.floor(F.col("offset") / F.lit(target_bytes)).cast("long")
    )
    bins = placed.groupBy("table_path", "pv", "bin").agg(
        F.count(F.lit(1)).alias("bin_files"), F.sum("size").cast("long").alias("bin_bytes")
    )
    return (
        placed.join(bins.where(F.col("bin_files") >= 2), ["table_path", "pv", "bin"])
        .select(
            "table_path", F.map_from_entries("pv").alias("partition_values"), "bin", "path", "size", "bin_files",
            "bin_bytes",
        )
    )


def table_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compaction bins of small live files per table partition in the ``commit_log`` table in `data_dir`."""
    return table_compaction_plan_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- vacuum

VACUUM_RETENTION_HOURS = 168

TABLE_VACUUM_CANDIDATES_SQL = (
    _LINES_SQL
    + """,
e AS (SELECT table_path, version, line_no, coalesce(json_type(line, '$.add') = 'OBJECT', false) AS is_add,
             coalesce(json_extract_string(line, '$.add.path'), json_extract_string(line, '$.remove.path')) AS path,
             CAST(json_extract(line, '$.remove.deletionTimestamp') AS BIGINT) AS del_ts,
             CAST(json_extract(line, '$.remove.size') AS BIGINT) AS size
      FROM l WHERE json_type(line, '$.add') = 'OBJECT' OR json_type(line, '$.remove') = 'OBJECT'),
r AS (SELECT *, row_number() OVER (PARTITION BY table_path, path ORDER BY version DESC, line_no DESC) AS rn FROM e),
n AS (SELECT table_path, max(CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT)) AS now_ms
      FROM l WHERE json_type(line, '$.commitInfo') = 'OBJECT' GROUP BY 1)
SELECT r.table_path, r.path, r.version AS removed_version,
       make_timestamp(coalesce(r.del_ts, 0) * 1000) AS deleted_at, r.size
FROM r JOIN n USING (table_path)
WHERE r.rn = 1 AND NOT r.is_add AND coalesce(r.del_ts, 0) < n.now_ms - 604800000
"""
)


def table_vacuum_candidates_from(lines: DataFrame, retention_hours: int = VACUUM_RETENTION_HOURS) -> DataFrame:
    """Removed files a vacuum may delete: tombstones older than the retention before the table's newest commit.

    A file qualifies when its last action, in (version, line_no) order, is a
    remove whose deletion time lies more than `retention_hours` before the
    greatest commit timestamp of its table; a remove without a deletion time
    counts as removed at time 0. A path added again after its removal is live and
    never listed. Tables without commit timestamps have no reference time and
    give no rows. The last action per file is one aggregation with map-side
    partial aggregation; the reference times are one row per table.
    """
    a = parse_actions(lines, ("commitInfo", "add", "remove"))
    events = a.where(F.col("add").isNotNull() | F.col("remove").isNotNull()).select(
        "table_path",
        F.coalesce(F.col("add.path"), F.col("remove.path")).alias("path"),
        "version",
        "line_no",
        F.col("add").isNotNull().alias("is_add"),
        F.coalesce(F.col("remove.deletionTimestamp"), F.lit(0)).alias("del_ts"),
        F.col("remove.size").alias("size"),
    )
    last = events.groupBy("table_path", "path").agg(
        F.max_by(F.struct("is_add", "version", "del_ts", "size"), F.struct("version", "line_no")).alias("last")
    )
    now = (
        a.where(F.col("commitInfo.timestamp").isNotNull())
        .groupBy("table_path")
        .agg(F.max("commitInfo.timestamp").alias("now_ms"))
    )
    retention_ms = retention_hours * 3_600_000
    return (
        last.where(~F.col("last.is_add"))
        .join(now, "table_path")
        .where(F.col("last.del_ts") < F.col("now_ms") - F.lit(retention_ms))
        .select(
            "table_path",
            "path",
            F.col("last.version").alias("removed_version"),
            F.timestamp_millis(F.col("last.del_ts")).alias("deleted_at"),
            F.col("last.size").alias("size"),
        )
    )


def table_vacuum_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum dry run over the ``commit_log`` table in `data_dir` (see `table_vacuum_candidates_from`)."""
    return table_vacuum_candidates_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- file counts per version

TABLE_VERSION_FILE_COUNTS_SQL = (
    _LINES_SQL
    + """,
e AS (SELECT table_path, version, line_no, coalesce(json_type(line, '$.add') = 'OBJECT', false) AS is_add,
             coalesce(json_extract_string(line, '$.add.path'), json_extract_string(line, '$.remove.path')) AS path,
             coalesce(CAST(json_extract(line, '$.add.size') AS BIGINT), 0) AS add_size
      FROM l WHERE json_type(line, '$.add') = 'OBJECT' OR json_type(line, '$.remove') = 'OBJECT'),
s AS (SELECT *, coalesce(lag(is_add) OVER w, false) AS was_live, coalesce(lag(add_size) OVER w, 0) AS was_size
      FROM e WINDOW w AS (PARTITION BY table_path, path ORDER BY version, line_no)),
per AS (SELECT table_path, version,
               count(*) FILTER (WHERE is_add) AS files_added,
               count(*) FILTER (WHERE NOT is_add) AS files_removed,
               sum(CASE WHEN is_add THEN 1 ELSE 0 END - CASE WHEN was_live THEN 1 ELSE 0 END) AS d_files,
               sum(CASE WHEN is_add THEN add_size ELSE 0 END - CASE WHEN was_live THEN was_size ELSE 0 END) AS d_bytes,
               sum(CASE WHEN is_add THEN add_size ELSE 0 END) AS bytes_added
        FROM s GROUP BY 1, 2),
v AS (SELECT DISTINCT table_path, version FROM l)
SELECT v.table_path, v.version, coalesce(files_added, 0) AS files_added, coalesce(files_removed, 0) AS files_removed,
       coalesce(bytes_added, 0) AS bytes_added,
       sum(coalesce(d_files, 0)) OVER (PARTITION BY v.table_path ORDER BY v.version) AS live_files,
       sum(coalesce(d_bytes, 0)) OVER (PARTITION BY v.table_path ORDER BY v.version) AS live_bytes
FROM v LEFT JOIN per USING (table_path, version)
"""
)


def version_totals(lines: DataFrame, bucket_versions: int = 1000) -> DataFrame:
    """Per table and log version: its add and remove actions with their bytes, and live files and bytes before and after.

    Counts come from the actions themselves, not from what the commit reports.
    A file's action changes the live count only when it changes that file's
    state (an add of a live path replaces it; a remove of a path not live does
    nothing), found with a window over each path's own actions. The live totals
    are running sums over versions, computed per range of `bucket_versions`
    versions with earlier ranges carried in (see `prior_sums`), so a table with a
    very long log is still summed by many tasks.
    """
    zero = F.lit(0)
    ev = file_events(parse_actions(lines, ("add", "remove"))).select(
        "table_path", "path", "version", "line_no", "is_add",
        F.coalesce("size", zero).alias("add_size"), F.coalesce("removed_size", zero).alias("removed_size"),
    )
    w = Window.partitionBy("table_path", "path").orderBy("version", "line_no")
    was_live = F.coalesce(F.lag("is_add").over(w), F.lit(False))
    was_size = F.coalesce(F.lag("add_size").over(w), zero)
    added = F.when(F.col("is_add"), F.col("add_size")).otherwise(zero)
    steps = ev.select(
        "table_path", "version", "is_add", added.alias("added"), F.when(~F.col("is_add"), F.col("removed_size")).alias("removed"),
        (F.col("is_add").cast("int") - was_live.cast("int")).alias("d_files"),
        (added - F.when(was_live, was_size).otherwise(zero)).alias("d_bytes"),
    )
    per = steps.groupBy("table_path", "version").agg(
        F.count_if(F.col("is_add")).alias("files_added"),
        F.count_if(~F.col("is_add")).alias("files_removed"),
        F.sum("added").alias("bytes_added"),
        F.sum("removed").alias("bytes_removed"),
        F.sum("d_files").alias("d_files"),
        F.sum("d_bytes").alias("d_bytes"),
    )
    versions = lines.select("table_path", version_of().alias("version")).distinct()
    totals = ("files_added", "files_removed", "bytes_added", "bytes_removed", "d_files", "d_bytes")
    rows = versions.join(per, ["table_path", "version"], "left").select(
        "table_path", "version", *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in totals]
    )
    bucket = F.floor(F.col("version") / F.lit(bucket_versions)).cast("long")
    rows = prior_sums(rows, ["table_path"], ["version"], {"files_before": "d_files", "bytes_before": "d_bytes"}, bucket)
    after = {"files_after": F.col("files_before") + F.col("d_files"), "bytes_after": F.col("bytes_before") + F.col("d_bytes")}
    return rows.withColumns(after).drop("d_files", "d_bytes")


def table_version_file_counts_from(lines: DataFrame) -> DataFrame:
    """Per table and log version: add and remove actions, bytes added, and live files and bytes after it."""
    return version_totals(lines).select(
        "table_path", "version", "files_added", "files_removed", "bytes_added",
        F.col("files_after").alias("live_files"), F.col("bytes_after").alias("live_bytes"),
    )


def table_version_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """File actions and live totals per version of each table in the ``commit_log`` table in `data_dir`."""
    return table_version_file_counts_from(read_log(spark, data_dir))


# ---------------------------------------------------------------- effect of optimising

TABLE_OPTIMIZE_EFFECT_SQL = (
    _LINES_SQL
    + """,
e AS (SELECT table_path, version, line_no, coalesce(json_type(line, '$.add') = 'OBJECT', false) AS is_add,
             coalesce(json_extract_string(line, '$.add.path'), json_extract_string(line, '$.remove.path')) AS path,
             coalesce(CAST(coalesce(json_extract(line, '$.add.size'), json_extract(line, '$.remove.size')) AS BIGINT), 0) AS size
      FROM l WHERE json_type(line, '$.add') = 'OBJECT' OR json_type(line, '$.remove') = 'OBJECT'),
o AS (SELECT table_path, version, make_timestamp(1000 * CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT)) AS commit_time
      FROM l WHERE json_extract_string(line, '$.commitInfo.operation') = 'OPTIMIZE'),
own AS (SELECT table_path, version, count(*) FILTER (WHERE NOT is_add) AS files_removed,
               coalesce(sum(size) FILTER (WHERE NOT is_add), 0) AS bytes_removed,
               count(*) FILTER (WHERE is_add) AS files_added, coalesce(sum(size) FILTER (WHERE is_add), 0) AS bytes_added
        FROM e GROUP BY 1, 2),
upto AS (SELECT o.table_path, o.version, s.before, arg_max(e.is_add, (e.version, e.line_no)) AS live,
                arg_max(e.size, (e.version, e.line_no)) AS size
         FROM o, (VALUES (true), (false)) s(before), e
         WHERE e.table_path = o.table_path AND e.version <= o.version AND NOT (s.before AND e.version = o.version)
         GROUP BY o.table_path, o.version, s.before, e.path),
n AS (SELECT table_path, version, count(*) FILTER (WHERE before AND live) AS files_before,
             coalesce(sum(size) FILTER (WHERE before AND live), 0) AS bytes_before,
             count(*) FILTER (WHERE NOT before AND live) AS files_after,
             coalesce(sum(size) FILTER (WHERE NOT before AND live), 0) AS bytes_after
      FROM upto GROUP BY 1, 2)
SELECT o.table_path, o.version, o.commit_time, coalesce(files_removed, 0) AS files_removed, coalesce(bytes_removed, 0) AS bytes_removed,
       coalesce(files_added, 0) AS files_added, coalesce(bytes_added, 0) AS bytes_added, coalesce(files_before, 0) AS files_before,
       coalesce(bytes_before, 0) AS bytes_before, coalesce(files_after, 0) AS files_after, coalesce(bytes_after, 0) AS bytes_after,
       bytes_before / nullif(files_before, 0) AS mean_size_before, bytes_after / nullif(files_after, 0) AS mean_size_after
FROM o LEFT JOIN own USING (table_path, version) LEFT JOIN n USING (table_path, version)
"""
)


def table_optimize_effect_from(lines: DataFrame) -> DataFrame:
    """What each OPTIMIZE commit did: files replaced, and live files, bytes and mean file size before and after.

    One row per OPTIMIZE commit, even one that changed no file. Everything is
    counted from the file actions; the commit's own metrics are not used.
    """
    commits = parse_actions(lines, ("commitInfo",)).where(F.col("commitInfo.operation") == "OPTIMIZE")
    commits = commits.select("table_path", "version", F.timestamp_millis("commitInfo.timestamp").alias("commit_time"))
    found = commits.join(version_totals(lines), ["table_path", "version"])
    means = [F.try_divide(f"bytes_{x}", f"files_{x}").alias(f"mean_size_{x}") for x in ("before", "after")]
    return found.select(
        "table_path", "version", "commit_time", "files_removed", "bytes_removed", "files_added", "bytes_added",
        "files_before", "bytes_before", "files_after", "bytes_after", *means,
    )


def table_optimize_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of every OPTIMIZE commit in the ``commit_log`` table in `data_dir` (see `table_optimize_effect_from`)."""
    return table_optimize_effect_from(read_log(spark, data_dir))
