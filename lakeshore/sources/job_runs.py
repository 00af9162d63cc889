"""Exported pages of a job-runs listing API.

Each row is one page of one export: ``export_id, job_name, page_no, exported_at,
next_token`` and the page's ``JobRuns`` list. The nested schema is declared here
so that a read never depends on inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.sources.files import load

JOB_RUN_FIELDS = [
    T.StructField("Id", T.StringType()),
    T.StructField("Attempt", T.IntegerType()),
    T.StructField("PreviousRunId", T.StringType()),
    T.StructField("TriggerName", T.StringType()),
    T.StructField("JobName", T.StringType()),
    T.StructField("StartedOn", T.TimestampType()),
    T.StructField("LastModifiedOn", T.TimestampType()),
    T.StructField("CompletedOn", T.TimestampType()),
    T.StructField("JobRunState", T.StringType()),
    T.StructField("Arguments", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ErrorMessage", T.StringType()),
    T.StructField("ExecutionTime", T.IntegerType()),
    T.StructField("Timeout", T.IntegerType()),
    T.StructField("MaxCapacity", T.DoubleType()),
    T.StructField("WorkerType", T.StringType()),
    T.StructField("NumberOfWorkers", T.IntegerType()),
    T.StructField("GlueVersion", T.StringType()),
    T.StructField("DPUSeconds", T.DoubleType()),
    T.StructField("ExecutionClass", T.StringType()),
]

JOB_RUN_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("next_token", T.StringType()),
        T.StructField("JobRuns", T.ArrayType(T.StructType(JOB_RUN_FIELDS))),
    ]
)


def read_job_run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported pages with the declared nested schema."""
    return load(spark, data_dir, "job_run_pages", JOB_RUN_PAGE_SCHEMA)


def job_run_entries(pages: DataFrame, max_pages: int | None = None, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per JobRuns entry, with its page's export_id, page_no and exported_at.

    With `max_pages`, only pages numbered below it in each export count (the
    listing's first pages); the filter sits on the page column so it reaches the scan.
    With `fields`, only those entry fields are taken, as per-field arrays zipped
    back together, so the Parquet scan reads just those nested columns instead of
    every field of every run (argument maps and error texts included).
    """
    if max_pages is not None:
        pages = pages.where(F.col("page_no") < F.lit(max_pages))
    runs = F.col("JobRuns") if fields is None else F.arrays_zip(*[F.col("JobRuns")[f].alias(f) for f in fields])
    return pages.select("export_id", "job_name", "page_no", "exported_at", F.inline(runs))


def read_job_runs(spark: SparkSession, data_dir: str, job_name: str | None = None, max_pages: int | None = 10) -> DataFrame:
    """Concatenated JobRuns entries of each export's first `max_pages` pages, optionally for one job."""
    pages = read_job_run_pages(spark, data_dir)
    if job_name is not None:
        pages = pages.where(F.col("job_name") == F.lit(job_name))
    return job_run_entries(pages, max_pages)
