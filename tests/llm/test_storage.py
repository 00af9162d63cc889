"""Intermediate tables leave nothing else behind."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from lakeshore.llm.storage import ROW, numbered_in_place, saved, unsorted_joins
from lakeshore.session import checkpoint_root


def test_shuffle_files_are_deleted_once_a_table_is_saved(spark):
    # Shuffles that have blocks on the executors' disks.
    def shuffled():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.endswith(".data")}

    before = shuffled()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    kept = spark.conf.get(setting)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    counts = saved(rows, "counts")
    # Spark deletes them in the background.
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
    assert spark.conf.get(setting) == kept
    assert counts.count() == rows.count() == 7


def test_rows_are_numbered_by_their_place_in_files(spark, tmp_dir):
    spark.range(1000).selectExpr("id % 10 AS k").repartition(7).write.parquet(f"{tmp_dir}/rows")
    rows = numbered_in_place(spark.read.parquet(f"{tmp_dir}/rows"))
    first = {r[ROW]: r.k for r in rows.collect()}
    assert sorted(first) == list(range(1000))
    # Other plans and another way to split the files find the same numbers.
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "600")
    try:
        again = numbered_in_place(spark.read.parquet(f"{tmp_dir}/rows")).where("k > 4").collect()
    finally:
        spark.conf.set(setting, before)
    assert {r[ROW]: r.k for r in again} == {row: k for row, k in first.items() if k > 4}


def test_stages_keep_no_copy_of_the_texts(spark, make_documents, write_documents):
    # Made-up texts of words that do not compress.
    texts = [" ".join(f"{hash((i, j)) & (1 << 60) - 1:x}" for j in range(2000)) for i in range(40)]
    docs = spark.read.parquet(f"{write_documents(make_documents([(t, 'en', 'a') for t in texts]))}/documents.parquet")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))

    def tables_with_texts():
        return {p.parent for p in folder.rglob("*.parquet") if "text" in spark.read.parquet(str(p)).columns}

    before = tables_with_texts()
    for name, stage in STAGES[1:4]:
        assert stage(spark, docs, "").count() == 40, name
    assert tables_with_texts() == before


def test_small_sides_are_joined_without_sorting(spark):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = dict(spark.conf.getAll)
    spark.conf.set(advisory, "8m")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with unsorted_joins(spark):
            joined = spark.range(1000).join(spark.range(500, 1500), "id")
            assert joined.count() == 500
            joined.collect()
            plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in (advisory, "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.set(key, before[key]) if key in before else spark.conf.unset(key)
    assert "ShuffledHashJoin" in plan.split("Initial Plan")[0]
    assert dict(spark.conf.getAll) == before
