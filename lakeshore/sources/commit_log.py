"""Table transaction logs: one JSON action per line of a version file.

The log lines arrive as rows ``table_path, file_name, line_no, line``; the file
name is the version padded to 20 digits plus ``.json``. `parse_actions` turns
each line into one row with a nullable struct per action kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STR_MAP = T.MapType(T.StringType(), T.StringType())

COMMIT_INFO = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("operationParameters", _STR_MAP),
        T.StructField("isolationLevel", T.StringType()),
        T.StructField("isBlindAppend", T.BooleanType()),
        T.StructField("operationMetrics", _STR_MAP),
        T.StructField("engineInfo", T.StringType()),
        T.StructField("txnId", T.StringType()),
    ]
)

META_DATA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "format",
            T.StructType([T.StructField("provider", T.StringType()), T.StructField("options", _STR_MAP)]),
        ),
        T.StructField("schemaString", T.StringType()),
        T.StructField("partitionColumns", T.ArrayType(T.StringType())),
        T.StructField("configuration", _STR_MAP),
        T.StructField("createdTime", T.LongType()),
    ]
)

PROTOCOL = T.StructType(
    [T.StructField("minReaderVersion", T.IntegerType()), T.StructField("minWriterVersion", T.IntegerType())]
)

ADD = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("partitionValues", _STR_MAP),
        T.StructField("size", T.LongType()),
        T.StructField("modificationTime", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
        T.StructField("stats", T.StringType()),
    ]
)

REMOVE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("partitionValues", _STR_MAP),
        T.StructField("size", T.LongType()),
        T.StructField("deletionTimestamp", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
    ]
)

ACTION = T.StructType(
    [
        T.StructField("commitInfo", COMMIT_INFO),
        T.StructField("metaData", META_DATA),
        T.StructField("protocol", PROTOCOL),
        T.StructField("add", ADD),
        T.StructField("remove", REMOVE),
    ]
)

# File statistics JSON of an add action. Values stay JSON text: strings unquoted,
# numbers and nested values as their JSON text.
FILE_STATS = T.StructType(
    [
        T.StructField("numRecords", T.LongType()),
        T.StructField("minValues", _STR_MAP),
        T.StructField("maxValues", _STR_MAP),
        T.StructField("nullCount", _STR_MAP),
    ]
)


def version_of(file_name_col: str = "file_name") -> F.Column:
    """The version number in a log file name (its leading 20 digits)."""
    return F.substring(F.col(file_name_col), 1, 20).cast("long")


def read_log_folders(spark: SparkSession, table_paths: Sequence[str]) -> DataFrame:
    """Log lines of tables that keep their log in ``<table>/_delta_log/<version>.json``.

    One row per non-empty line: table_path (the table folder as a qualified URI),
    file_name, line_no (0-based within the file) and line, the same shape as a
    ``commit_log`` table. All folders are read in one scan; each log file is read
    whole, so the line order within a version is kept.
    """
    globs = [f"{p.rstrip('/')}/_delta_log/*.json" for p in table_paths]
    files = spark.read.option("wholetext", "true").text(globs)
    lines = files.select(
        F.regexp_replace(F.col("_metadata.file_path"), "/_delta_log/[^/]*$", "").alias("table_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\r?\n")).alias("line_no", "line"),
    )
    return lines.where(F.col("line") != "").select(
        "table_path", "file_name", F.col("line_no").cast("int").alias("line_no"), "line"
    )


ACTION_KINDS = tuple(f.name for f in ACTION.fields)


def parse_actions(log: DataFrame, kinds: tuple[str, ...] = ACTION_KINDS) -> DataFrame:
    """One row per log line: table_path, version, line_no and one struct per requested action kind.

    Only lines that mention one of the requested kinds (as a quoted JSON key) are
    parsed, and only with those kinds' fields, so a job reading commit metadata
    skips the long file-statistics lines entirely. Other lines keep null structs.
    """
    unknown = set(kinds) - set(ACTION_KINDS)
    if unknown:
        raise ValueError(f"unknown action kinds: {sorted(unknown)}")
    schema = T.StructType([f for f in ACTION.fields if f.name in kinds])
    mentions = F.lit(False)
    for k in kinds:
        mentions = mentions | F.col("line").contains(f'"{k}"')
    parsed = F.when(mentions, F.from_json(F.col("line"), schema))
    return log.select(
        "table_path",
        version_of().alias("version"),
        "line_no",
        parsed.alias("a"),
    ).select("table_path", "version", "line_no", *[F.col("a")[k].alias(k) for k in kinds])
