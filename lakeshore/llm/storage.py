"""Intermediate tables of long jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import remove_work_dir, work_dir


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOINS = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of every query made and run inside as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage.
    """
    return _setting(spark, _CLEANUP, "true")


def unsorted_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let queries run inside join by hash tables where all partitions of a side are small, instead of sorting both sides."""
    return _setting(spark, _HASH_JOINS, "16m")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the session's shared folder and return the written table.

    Later steps then read files instead of repeating the work, also when executors
    are lost, and Spark knows the table's real size when it plans joins.
    """
    path = work_dir(df.sparkSession, name)
    with short_lived_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW = "__row"


def numbered(documents: DataFrame) -> DataFrame:
    """The documents with a number for each row, ROW, saved so that it stays the same in all later steps.

    Documents that have numbers already, see `numbered_in_place`, are returned as they are.
    """
    if ROW in documents.columns:
        return documents
    return saved(documents.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def numbered_in_place(table: DataFrame) -> DataFrame:
    """The rows of a table as it was read from files, with their place in these files as ROW.

    Files do not change, so the rows need no second copy on disk. A table that
    does not come from files is saved by `numbered`.
    """
    try:
        located = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    except AnalysisException:
        return numbered(table)
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    lengths = located.groupBy("__file").agg((F.max("__at") + 1).alias("length"))
    starts = saved(lengths.select("__file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("__start")), "file-starts")
    return located.join(F.broadcast(starts), "__file").select(*table.columns, (F.col("__start") + F.col("__at")).alias(ROW))


def dropped(*tables: DataFrame) -> None:
    """Delete tables that `saved` returned, once nothing reads them any more."""
    for table in tables:
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            remove_work_dir(table.sparkSession, folder)
