"""Versioned tables on plain Parquet.

A table is a folder. Version N is an ordinary Spark Parquet write to
``<path>/v<N>/``; its schema and partition columns are saved beforehand to
``<path>/_schema/<N>.json``. A version exists once Spark's ``_SUCCESS`` marker
is in its folder, and the latest version is the highest such N. Every change is
written as a new snapshot, so older versions stay readable and no job ever
overwrites the folder it reads from.

Each version is first written to a hidden attempt folder and then renamed to
``v<N>`` in one step, so a write that dies half-way leaves only an ignored
attempt folder and the same version can be written again. Renaming a folder is
atomic on HDFS and local disks; object stores copy instead.

This is a naming convention, not a transaction log: one writer at a time is safe,
and a change rewrites the whole table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# A file with the number of the latest version, or of an earlier one if a writer died before updating it.
LATEST_NOTE = "_latest"


class TableExistsError(RuntimeError):
    """Raised when creating a table at a location that already holds one."""


class VersionNotFoundError(LookupError):
    """Raised when reading a version a table does not have."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def _exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    _, fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm, fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the table at `path`, ascending; empty when there is none."""
    if not _exists(spark, path):
        return []
    _, fs, jpath = _jvm_fs(spark, path)
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if _exists(spark, f"{path}/{name}/_SUCCESS"):
                found.append(int(name[1:]))
    return sorted(found)


def _committed(spark: SparkSession, path: str, version: int) -> bool:
    return _exists(spark, f"{path}/v{version}/_SUCCESS")


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest committed version, None when there is no table.

    Writers note the version they commit. The search starts there and goes on as
    long as there is a next one, so it takes as many calls for old tables as for
    new ones, and a lost or outdated note only makes it longer.
    """
    note = f"{path}/{LATEST_NOTE}"
    text = _read_text(spark, note) if _exists(spark, note) else ""
    version = int(text) if text.isdigit() and _committed(spark, path, int(text)) else -1
    while _committed(spark, path, version + 1):
        version += 1
    return version if version >= 0 else None


def _write_version(df: DataFrame, path: str, version: int, partition_by: tuple[str, ...]) -> int:
    spark = df.sparkSession
    meta = {"schema": json.loads(df.schema.json()), "partition_by": list(partition_by)}
    _write_text(spark, f"{path}/_schema/{version}.json", json.dumps(meta))
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        # Rebalance by the partition columns: one writer per value, with hot values
        # split by adaptive execution, so there are neither tiny files nor one huge task.
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").option("compression", "snappy").partitionBy(*partition_by)
    attempt = f"{path}/_attempts/{uuid.uuid4().hex}"
    writer.parquet(attempt)
    jvm, fs, _ = _jvm_fs(spark, path)
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/v{version}")
    if _committed(spark, path, version):
        raise TableExistsError(f"version {version} of {path} was written by another writer")
    if fs.exists(target):
        # A folder left by an attempt that died before committing: keep it aside, unread.
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path}/_attempts/failed-v{version}-{uuid.uuid4().hex}"))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise TableExistsError(f"could not commit version {version} of {path}")
    _write_text(spark, f"{path}/{LATEST_NOTE}", str(version))
    return version


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> int:
    """Create the table as version 0. Fails if `path` has a committed version; a failed creation can be repeated."""
    spark = df.sparkSession
    if latest_version(spark, path) is not None:
        raise TableExistsError(f"a table already exists at {path}")
    return _write_version(df, path, 0, tuple(partition_by))


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] | None = None) -> int:
    """Write `df` as the table's next version (version 0 when there is no table). Returns the version."""
    spark = df.sparkSession
    latest = latest_version(spark, path)
    if partition_by is None:
        partition_by = _load_meta(spark, path, latest)["partition_by"] if latest is not None else ()
    return _write_version(df, path, 0 if latest is None else latest + 1, tuple(partition_by))


def _load_meta(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(_read_text(spark, f"{path}/_schema/{version}.json"))


def table_schema(spark: SparkSession, path: str, version: int | None = None) -> StructType:
    if version is None:
        version = latest_version(spark, path)
        if version is None:
            raise VersionNotFoundError(f"no table at {path}")
    return StructType.fromJson(_load_meta(spark, path, version)["schema"])


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The table as of `version`. An unknown version raises VersionNotFoundError."""
    if not _committed(spark, path, version):
        raise VersionNotFoundError(f"table at {path} has no version {version}")
    schema = table_schema(spark, path, version)
    df = spark.read.schema(schema).parquet(f"{path}/v{version}")
    # Partition columns come back last; restore the saved column order.
    return df.select(*[f"`{f.name}`" for f in schema.fields])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of the table."""
    latest = latest_version(spark, path)
    if latest is None:
        raise VersionNotFoundError(f"no table at {path}")
    return read_version(spark, path, latest)


def export_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "errorifexists") -> str:
    """Save a result as compressed Parquet files at `path`."""
    df.write.mode(mode).option("compression", compression).parquet(path)
    return path


def save_as_table(df: DataFrame, name: str, path: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Create a catalog table from the frame's schema and fill it (fails if the name exists)."""
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.format("parquet").mode("errorifexists").partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def write_partitioned(df: DataFrame, name: str, by: tuple[str, ...] | list[str], path: str | None = None) -> str:
    """Create and fill a catalog table laid out in one folder per value of the `by` columns."""
    return save_as_table(df, name, path=path, partition_by=tuple(by))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: tuple[str, ...] | list[str] = (),
    location: str | None = None,
) -> str:
    """Create an empty catalog table with typed, commented columns and partitioning.

    Column comments come from each field's ``comment`` metadata.
    """
    cols = []
    for f in schema.fields:
        comment = f.metadata.get("comment")
        col = f"{_quote(f.name)} {f.dataType.simpleString()}"
        if comment:
            col += " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
        cols.append(col)
    ddl = f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(_quote(c) for c in partition_by) + ")"
    if location:
        ddl += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(ddl)
    return name


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name and rebalancing by its partitions."""
    spark = df.sparkSession
    table_cols = spark.table(name).columns
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    out = df.select(*[_quote(c) for c in table_cols])
    if parts:
        out = out.hint("rebalance", *parts)
    out.write.insertInto(name)
