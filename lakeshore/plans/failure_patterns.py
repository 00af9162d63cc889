"""Combinations of arguments and worker settings that are frequent among failed job runs.

A single argument seldom explains failures; a data set together with a small
worker type may. Frequent item sets of the failed runs are mined with FP-growth,
which deals the runs out by item and never lists rare combinations. All runs are
then counted against the patterns found, to tell those that go with failures from
those that every run has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.job_runs import FAILED_STATES, latest_runs
from lakeshore.session import checkpoint_root
from lakeshore.sources.job_runs import read_job_run_pages

# A pattern is held by this share of all failed runs, and by so many of them, at least.
FAILED_SHARE_PERCENT = 5
LEAST_FAILED = 3

_SETTINGS = ("WorkerType", "NumberOfWorkers", "GlueVersion", "ExecutionClass")


def run_items(runs: DataFrame) -> DataFrame:
    """Each run's distinct NAME=VALUE texts and whether it failed: rows (items, failed).

    A null argument value counts as empty; a setting that is null gives no item.
    """
    arguments = F.map_entries(F.coalesce("Arguments", F.create_map().cast("map<string,string>")))
    given = F.transform(arguments, lambda a: F.concat(a["key"], F.lit("="), F.coalesce(a["value"], F.lit(""))))
    settings = F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in _SETTINGS]))
    items = F.array_sort(F.array_distinct(F.concat(given, settings)))
    return runs.select(items.alias("items"), F.col("JobRunState").isin(*FAILED_STATES).alias("failed"))


def failure_patterns(runs: DataFrame, percent: int = FAILED_SHARE_PERCENT, least: int = LEAST_FAILED) -> DataFrame:
    """Frequent item sets of the failed runs among rows (items, failed).

    Returns items in order, failed and runs (how many hold all of them), failure_rate
    and lift, the rate divided by that of all runs. Without enough failed runs there
    are no patterns.
    """
    checkpoint_root(runs.sparkSession)
    # Runs of one job mostly have the same items, so they are counted together.
    alike = runs.groupBy("items").agg(F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed")).checkpoint()
    total, failed = alike.agg(F.coalesce(F.sum("runs"), F.lit(0)), F.coalesce(F.sum("failed"), F.lit(0))).first()
    needed = max(least, -(-failed * percent // 100))
    enough = failed >= needed
    # Half a run less keeps rounding of the share from asking for one more.
    miner = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / failed if enough else 1.0)
    mined = miner.fit(runs.where(F.col("failed") & F.lit(enough)).select("items")).freqItemsets
    patterns = mined.select(F.array_sort("items").alias("items"), F.col("freq").alias("failed")).checkpoint()

    # A run can only hold patterns whose rarest item it has.
    single = patterns.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("failed").alias("held"))
    rarest = patterns.select("items", F.explode("items").alias("item")).join(single, "item")
    rarest = rarest.groupBy("items").agg(F.min_by("item", F.struct("held", "item")).alias("item"))
    holders = alike.select(F.col("items").alias("of_run"), "runs", F.explode("items").alias("item")).join(rarest, "item")
    counted = holders.where(F.size(F.array_except("items", "of_run")) == 0).groupBy("items").agg(F.sum("runs").alias("runs"))
    rate = F.col("failed") / F.col("runs")
    return patterns.join(counted, "items").select(
        "items", "failed", "runs", rate.alias("failure_rate"), (rate / F.lit(failed / total if total else 1.0)).alias("lift")
    )


def job_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which arguments and worker settings, alone or together, are frequent among failed runs, and how much likelier such runs fail."""
    latest = latest_runs(read_job_run_pages(spark, data_dir), ["JobRunState", "Arguments", *_SETTINGS])
    return failure_patterns(run_items(latest.where(F.col("JobRunState").isin("SUCCEEDED", *FAILED_STATES))))
