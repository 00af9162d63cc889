"""Jobs over daily object-store inventories and watched object keys.

An object is a (bucket, key) pair compared exactly. Rows listed twice on a day
are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.changes import removed_objects
from lakeshore.sources.files import load

OBJECT = ["bucket", "key"]


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "object_inventory")


def daily_objects(inventory: DataFrame) -> DataFrame:
    """One row per (snapshot_date, bucket, key) with its size."""
    return inventory.select("snapshot_date", "bucket", "key", "size").dropDuplicates(["snapshot_date", *OBJECT])


REMOVED_WATCHED_OBJECTS_SQL = """
SELECT w.watch_id, w.bucket, w.key FROM watched_keys w
WHERE NOT EXISTS (
  SELECT 1 FROM object_inventory o
  WHERE o.snapshot_date = (SELECT max(snapshot_date) FROM object_inventory) AND o.bucket = w.bucket AND o.key = w.key)
"""


def removed_watched_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched objects missing from the latest inventory snapshot; every watch row counts.

    The latest date is read first as one value, so the snapshot filter is a
    literal that reaches the Parquet scan.
    """
    inventory = read_inventory(spark, data_dir)
    watched = load(spark, data_dir, "watched_keys").select("watch_id", *OBJECT)
    latest = inventory.agg(F.max("snapshot_date")).first()[0]
    current = inventory.where(F.col("snapshot_date") == F.lit(latest)).select(*OBJECT)
    if latest is None:
        return watched
    return removed_objects(watched, current, OBJECT).select("watch_id", *OBJECT)


INVENTORY_DAILY_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT ON (snapshot_date, bucket, key) snapshot_date, bucket, key, size FROM object_inventory),
d AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
      FROM (SELECT DISTINCT snapshot_date FROM object_inventory)),
cur AS (SELECT d.d, o.bucket, o.key, o.size FROM o JOIN d ON o.snapshot_date = d.d WHERE d.p IS NOT NULL),
prv AS (SELECT d.d, o.bucket, o.key, o.size FROM o JOIN d ON o.snapshot_date = d.p)
SELECT c.d AS snapshot_date, c.bucket, c.key, 'added' AS change, c.size FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM prv p WHERE p.d = c.d AND p.bucket = c.bucket AND p.key = c.key)
UNION ALL
SELECT p.d AS snapshot_date, p.bucket, p.key, 'removed' AS change, p.size FROM prv p
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE p.d = c.d AND p.bucket = c.bucket AND p.key = c.key)
"""


def inventory_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects added and removed between each snapshot date and the previous present date.

    The dates form a tiny table (one row per day) that is broadcast; each day's
    objects are compared with the previous day's in one full outer join on
    (date, bucket, key), spread over all objects.
    """
    objs = daily_objects(read_inventory(spark, data_dir))
    dates = objs.select("snapshot_date").distinct()
    pairs = dates.select(
        F.col("snapshot_date").alias("p"), F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("d")
    ).where(F.col("d").isNotNull())
    cur = objs.join(F.broadcast(pairs.select(F.col("d").alias("snapshot_date"))), "snapshot_date").select(
        F.col("snapshot_date").alias("d"), *OBJECT, F.col("size").alias("size_now")
    )
    prev = objs.join(F.broadcast(pairs.withColumnRenamed("p", "snapshot_date")), "snapshot_date").select(
        "d", *OBJECT, F.col("size").alias("size_before")
    )
    both = cur.join(prev, ["d", *OBJECT], "full")
    return both.where(F.col("size_now").isNull() | F.col("size_before").isNull()).select(
        F.col("d").alias("snapshot_date"),
        *OBJECT,
        F.when(F.col("size_before").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.coalesce(F.col("size_now"), F.col("size_before")).alias("size"),
    )


INVENTORY_PREFIX_USAGE_SQL = """
WITH o AS (SELECT DISTINCT ON (snapshot_date, bucket, key) snapshot_date, bucket, key, size FROM object_inventory)
SELECT snapshot_date, bucket, split_part(key, '/', 1) AS prefix, count(*) AS objects, sum(size) AS bytes
FROM o GROUP BY 1, 2, 3
"""


def inventory_prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, bucket and top-level key prefix: distinct objects and their bytes."""
    objs = daily_objects(read_inventory(spark, data_dir))
    return objs.groupBy("snapshot_date", "bucket", F.substring_index("key", "/", 1).alias("prefix")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes")
    )


INVENTORY_OBJECT_DRIFT_SQL = """
WITH o AS (SELECT DISTINCT ON (snapshot_date, bucket, key) snapshot_date, bucket, key, size, e_tag, storage_class
           FROM object_inventory),
d AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
      FROM (SELECT DISTINCT snapshot_date FROM object_inventory))
SELECT d.d AS snapshot_date, c.bucket, c.key, b.size AS size_before, c.size AS size_after,
       b.storage_class AS storage_class_before, c.storage_class AS storage_class_after,
       b.e_tag <> c.e_tag AS content_changed
FROM d JOIN o c ON c.snapshot_date = d.d JOIN o b ON b.snapshot_date = d.p AND b.bucket = c.bucket AND b.key = c.key
WHERE b.size <> c.size OR b.e_tag <> c.e_tag OR b.storage_class <> c.storage_class
"""


def inventory_object_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects present on consecutive snapshot dates whose size, ETag or storage class changed.

    One row per object and later date: sizes and storage classes before and after,
    and whether the content (ETag) changed; a class change with the same ETag is a
    lifecycle transition, a new ETag a rewrite. As in `inventory_daily_changes`,
    only the table of distinct dates is ordered in one partition and broadcast.
    """
    inv = read_inventory(spark, data_dir)
    objs = inv.select("snapshot_date", "bucket", "key", "size", "e_tag", "storage_class").dropDuplicates(
        ["snapshot_date", *OBJECT]
    )
    dates = objs.select("snapshot_date").distinct()
    pairs = dates.select(
        F.col("snapshot_date").alias("p"), F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("d")
    ).where(F.col("d").isNotNull())
    cur = objs.join(F.broadcast(pairs.select(F.col("d").alias("snapshot_date"))), "snapshot_date").select(
        F.col("snapshot_date").alias("d"), *OBJECT, F.col("size").alias("size_after"), F.col("e_tag").alias("etag_after"),
        F.col("storage_class").alias("storage_class_after"),
    )
    prev = objs.join(F.broadcast(pairs.withColumnRenamed("p", "snapshot_date")), "snapshot_date").select(
        "d", *OBJECT, F.col("size").alias("size_before"), F.col("e_tag").alias("etag_before"),
        F.col("storage_class").alias("storage_class_before"),
    )
    both = cur.join(prev, ["d", *OBJECT])
    changed = (
        (F.col("size_before") != F.col("size_after"))
        | (F.col("etag_before") != F.col("etag_after"))
        | (F.col("storage_class_before") != F.col("storage_class_after"))
    )
    return both.where(changed).select(
        F.col("d").alias("snapshot_date"), *OBJECT, "size_before", "size_after", "storage_class_before",
        "storage_class_after", (F.col("etag_before") != F.col("etag_after")).alias("content_changed"),
    )


INVENTORY_STORAGE_CLASS_DAILY_SQL = """
WITH o AS (SELECT DISTINCT ON (snapshot_date, bucket, key) snapshot_date, bucket, key, size, storage_class
           FROM object_inventory),
a AS (SELECT snapshot_date AS d, bucket, storage_class, count(*) AS objects, coalesce(sum(size), 0) AS bytes
      FROM o GROUP BY 1, 2, 3),
dd AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
       FROM (SELECT DISTINCT snapshot_date FROM object_inventory)),
cur AS (SELECT a.*, dd.p FROM a JOIN dd USING (d)),
prv AS (SELECT dd.d, a.bucket, a.storage_class, a.objects, a.bytes FROM a JOIN dd ON a.d = dd.p)
SELECT coalesce(c.d, v.d) AS snapshot_date, coalesce(c.bucket, v.bucket) AS bucket,
       coalesce(c.storage_class, v.storage_class) AS storage_class,
       coalesce(c.objects, 0) AS objects, coalesce(c.bytes, 0) AS bytes,
       CASE WHEN v.d IS NOT NULL OR c.p IS NOT NULL THEN coalesce(c.objects, 0) - coalesce(v.objects, 0) END
           AS objects_change,
       CASE WHEN v.d IS NOT NULL OR c.p IS NOT NULL THEN coalesce(c.bytes, 0) - coalesce(v.bytes, 0) END AS bytes_change
FROM cur c FULL JOIN prv v
  ON c.d = v.d AND c.bucket IS NOT DISTINCT FROM v.bucket AND c.storage_class IS NOT DISTINCT FROM v.storage_class
"""


def inventory_storage_class_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes per snapshot date, bucket and storage class, with the change from the previous date.

    Shows lifecycle transitions and growth per class. A class present the day
    before but gone has a row with 0 objects; on the first date the changes are
    null. Objects are counted once per day and then reduced to one row per
    (date, bucket, class) with partial aggregation; only that small table is
    joined with itself, shifted by one snapshot date (null-safe on its keys).
    """
    inv = read_inventory(spark, data_dir)
    objs = inv.select("snapshot_date", "bucket", "key", "size", "storage_class").dropDuplicates(["snapshot_date", *OBJECT])
    per_day = objs.groupBy(F.col("snapshot_date").alias("d"), "bucket", "storage_class").agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")
    )
    dates = objs.select("snapshot_date").distinct()
    days = dates.select(
        F.col("snapshot_date").alias("d"), F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("p")
    )
    cur = per_day.join(F.broadcast(days), "d").alias("c")
    prev = (
        per_day.withColumnRenamed("d", "p")
        .join(F.broadcast(days.where(F.col("p").isNotNull())), "p")
        .select("d", "bucket", "storage_class", "objects", "bytes")
        .alias("v")
    )
    on = (
        (F.col("c.d") == F.col("v.d"))
        & F.col("c.bucket").eqNullSafe(F.col("v.bucket"))
        & F.col("c.storage_class").eqNullSafe(F.col("v.storage_class"))
    )
    both = cur.join(prev, on, "full")
    day = F.coalesce(F.col("c.d"), F.col("v.d"))
    has_prev = F.col("v.d").isNotNull() | F.col("c.p").isNotNull()
    objects = F.coalesce(F.col("c.objects"), F.lit(0))
    size = F.coalesce(F.col("c.bytes"), F.lit(0))
    return both.select(
        day.alias("snapshot_date"),
        F.coalesce(F.col("c.bucket"), F.col("v.bucket")).alias("bucket"),
        F.coalesce(F.col("c.storage_class"), F.col("v.storage_class")).alias("storage_class"),
        objects.cast("long").alias("objects"),
        size.alias("bytes"),
        F.when(has_prev, objects - F.coalesce(F.col("v.objects"), F.lit(0))).cast("long").alias("objects_change"),
        F.when(has_prev, size - F.coalesce(F.col("v.bytes"), F.lit(0))).cast("long").alias("bytes_change"),
    )
