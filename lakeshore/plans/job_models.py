"""Learned models over job runs: failure risk and run-time forecasts.

Both use only what is known when a run starts: job name, attempt, whether it is
a retry, worker type and count, capacity, execution class, version, argument
names with the word tokens of their values. The start time only splits the
runs: earlier ones train the model, later ones are scored. Training and
scoring are Spark ML pipelines (distributed feature encoding and optimisation),
so they scale with the number of runs. Categories and argument words are hashed
into vectors of fixed width, so any number of job names gives the same number of
features. The latest-run records are checkpointed once, and the regressions cache
their own training instances for the optimiser iterations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.job_runs import FAILED_STATES, FINAL_STATES, latest_runs
from lakeshore.session import checkpoint_root
from lakeshore.sources.job_runs import read_job_run_pages

CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
_CATEGORIES = ["JobName", "WorkerType", "ExecutionClass", "GlueVersion"]

# Widths of the hashed features; with the five numbers they stay below the 4,096
# features that solving the normal equations allows.
CATEGORY_FEATURES = 1 << 11
ARGUMENT_FEATURES = 1 << 10


def start_features(runs: DataFrame) -> DataFrame:
    """Add model inputs that are known at start time.

    `arg_tokens` holds each argument name, and name=word for every digit-free word
    of its value (e.g. ``--S3Path=accounts``), so data-set names and flags count
    while dates and ids do not.
    """
    tokens = F.flatten(
        F.transform(
            F.map_entries(F.coalesce(F.col("Arguments"), F.create_map().cast("map<string,string>"))),
            lambda e: F.concat(
                F.array(e["key"]),
                F.transform(
                    F.filter(
                        F.split(F.coalesce(e["value"], F.lit("")), "[^A-Za-z0-9_]+"),
                        lambda w: (F.length(w) > 0) & ~w.rlike("[0-9]"),
                    ),
                    lambda w: F.concat(e["key"], F.lit("="), w),
                ),
            ),
        )
    )
    return runs.select(
        "*",
        F.coalesce(F.col("Attempt"), F.lit(0)).cast("double").alias("attempt_f"),
        F.col("PreviousRunId").isNotNull().cast("double").alias("is_retry"),
        F.log1p(F.coalesce(F.col("NumberOfWorkers"), F.lit(0))).cast("double").alias("log_workers"),
        F.coalesce(F.col("MaxCapacity"), F.lit(0.0)).cast("double").alias("capacity"),
        F.col("MaxCapacity").isNull().cast("double").alias("no_capacity"),
        tokens.alias("arg_tokens"),
        F.array(*[F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))) for c in _CATEGORIES]).alias("categories"),
    )


def _encoders() -> list:
    return [
        HashingTF(inputCol="categories", outputCol="category_hash", numFeatures=CATEGORY_FEATURES, binary=True),
        HashingTF(inputCol="arg_tokens", outputCol="arg_hash", numFeatures=ARGUMENT_FEATURES, binary=True),
        VectorAssembler(
            inputCols=["category_hash", "arg_hash", "attempt_f", "is_retry", "log_workers", "capacity", "no_capacity"],
            outputCol="features",
        ),
    ]


def _split(runs: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    started = runs.where(F.col("StartedOn").isNotNull())
    c = F.lit(cutoff)
    return started.where(F.col("StartedOn") < c), started.where(F.col("StartedOn") >= c)


def failure_scores(runs: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Train a regularised logistic regression on runs before `cutoff`; score later runs: (id, p_failed)."""
    final = start_features(runs.where(F.col("JobRunState").isin(*FINAL_STATES))).withColumn(
        "label", F.col("JobRunState").isin(*FAILED_STATES).cast("double")
    )
    train, test = _split(final, cutoff)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100
    )
    model = Pipeline(stages=_encoders() + [lr]).fit(train)
    scored = model.transform(test)
    return scored.select(F.col("Id").alias("id"), vector_to_array("probability")[1].alias("p_failed"))


def runtime_forecasts(runs: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Fit log run time of successful runs before `cutoff` by ridge regression; forecast later runs: (id, predicted_seconds)."""
    ok = start_features(
        runs.where((F.col("JobRunState") == "SUCCEEDED") & (F.col("ExecutionTime") >= 1))
    ).withColumn("label", F.log(F.col("ExecutionTime").cast("double")))
    train, test = _split(ok, cutoff)
    # Ridge regression by the normal equations: one distributed pass over the runs.
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, solver="normal")
    model = Pipeline(stages=_encoders() + [reg]).fit(train)
    return model.transform(test).select(F.col("Id").alias("id"), F.exp("prediction").alias("predicted_seconds"))


def _prepared_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run records, computed once and checkpointed to the session's checkpoint folder.

    Fitting reads the runs several times (encoders, then the optimiser's own
    cache, then scoring); the checkpoint keeps the page aggregation from being
    recomputed for each of those reads.
    """
    checkpoint_root(spark)
    return latest_runs(read_job_run_pages(spark, data_dir)).checkpoint()


def job_run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of each run started on or after the cut-off, learned from earlier runs."""
    return failure_scores(_prepared_runs(spark, data_dir))


def job_runtime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast run time in seconds of successful runs started on or after the cut-off."""
    return runtime_forecasts(_prepared_runs(spark, data_dir))
