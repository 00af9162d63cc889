"""A table with one row per key that a stream keeps current.

Keys are dealt into buckets, and a trigger writes only the buckets with keys of
its batch, each to a new folder. Which folder holds a bucket now is a small
versioned table of its own: its next version makes all of a trigger's changes
visible at once, and a trigger that dies half-way changes nothing. Readers of an
earlier version keep their files.

Of all rows of a key, the one that ranks highest stays. It does not matter when
rows arrive, or how often, so a trigger repeated after a restart changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import latest_version, overwrite_table, read_table

BUCKETS = 16

_BUCKET = "__bucket"


def _folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every bucket that has rows."""
    if latest_version(spark, f"{path}/buckets") is None:
        return {}
    return {r.bucket: r.folder for r in read_table(spark, f"{path}/buckets").collect()}


def newest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, null being a value of its own, the row that is greatest by the `order` columns."""
    rest = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order))
    return rows.groupBy(*keys).agg(best.alias("__row")).select(*keys, "__row.*").select(rows.columns)


def keep_newest(path: str, keys: Sequence[str], order: Sequence[str], buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that puts rows into the table at `path` where they are newer than those of the same key.

    Choose `buckets` so that one fits well into a task, and keep it for all of the table's life.
    """
    keys = list(keys)

    def bucket() -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = newest_rows(batch, keys, order).withColumn(_BUCKET, bucket()).persist()
        try:
            touched = [r[0] for r in changes.select(_BUCKET).distinct().collect()]
            if not touched:
                return
            folders = _folders(spark, path)
            held = [f"{path}/rows/{folders[b]}/{_BUCKET}={b}" for b in touched if b in folders]
            rows = changes.drop(_BUCKET)
            if held:
                rows = newest_rows(rows.unionByName(spark.read.schema(rows.schema).parquet(*held)), keys, order)
            folder = uuid.uuid4().hex
            rows.withColumn(_BUCKET, bucket()).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/rows/{folder}")
            now = folders | dict.fromkeys(touched, folder)
            overwrite_table(spark.createDataFrame(list(now.items()), "bucket int, folder string").coalesce(1), f"{path}/buckets")
        finally:
            changes.unpersist()

    return write


def read_keyed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows. A table that no row has reached is empty."""
    held = [f"{path}/rows/{folder}/{_BUCKET}={bucket}" for bucket, folder in _folders(spark, path).items()]
    return spark.read.schema(schema).parquet(*held) if held else spark.createDataFrame([], schema)
