"""Jobs over exported job-run pages.

An export is one listing of one job, newest runs first, split into pages. Runs
repeat across overlapping exports and change state between them, so most jobs
start from `latest_runs`: one record per run Id, the copy modified last. That is
a single ``max_by`` aggregation keyed by run Id, so a job holding a third of all
runs is still spread over every task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import duration_micros, local_date
from lakeshore.operators.basic import filter_local_date, snake_case_columns, to_local_time
from lakeshore.operators.grouping import chain_roots, trailing_percentile
from lakeshore.operators.windows import prior_sum
from lakeshore.session import work_dir
from lakeshore.sources.job_runs import JOB_RUN_FIELDS, job_run_entries, read_job_run_pages
from lakeshore.sources.tables import export_parquet

SEOUL = "Asia/Seoul"
FAILED_STATES = ("FAILED", "TIMEOUT", "ERROR")
FINAL_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "ERROR", "STOPPED")

_ENTRY_FIELDS = [f.name for f in JOB_RUN_FIELDS]


def latest_runs(pages: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct run Id from the copy with the greatest LastModifiedOn.

    Ties go to the later export time, then the greater export id; a null
    LastModifiedOn loses to any other. All pages count. Columns are the entry's
    fields (CamelCase; only `fields` when given) plus export_id and exported_at
    of the winning copy. Naming the fields a job needs keeps the scan narrow.
    """
    keep = list(_ENTRY_FIELDS if fields is None else dict.fromkeys(["Id", *fields]))
    read = None if fields is None else list(dict.fromkeys([*keep, "LastModifiedOn"]))
    entries = job_run_entries(pages, fields=read).where(F.col("Id").isNotNull())
    rank = F.struct(
        F.col("LastModifiedOn").isNotNull(), F.col("LastModifiedOn"), F.col("exported_at"), F.col("export_id")
    )
    copy = F.struct(*[F.col(c) for c in keep], F.col("export_id"), F.col("exported_at"))
    return entries.groupBy("Id").agg(F.max_by(copy, rank).alias("w")).select("w.*")


def _latest(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return latest_runs(read_job_run_pages(spark, data_dir), fields or None)


_LATEST_SQL = """
WITH e AS (SELECT export_id, exported_at, unnest(JobRuns) AS r FROM job_run_pages),
f AS (SELECT export_id, exported_at, r.*,
             row_number() OVER (PARTITION BY r.Id ORDER BY (r.LastModifiedOn IS NOT NULL) DESC,
                                r.LastModifiedOn DESC, exported_at DESC, export_id DESC) AS rn
      FROM e WHERE r.Id IS NOT NULL),
lat AS (SELECT * EXCLUDE (rn) FROM f WHERE rn = 1)
"""

JOB_RUN_LATEST_STATE_SQL = (
    _LATEST_SQL
    + """
SELECT Id AS id, JobName AS job_name, Attempt AS attempt, PreviousRunId AS previous_run_id,
       StartedOn AT TIME ZONE 'UTC' AS started_on, CompletedOn AT TIME ZONE 'UTC' AS completed_on,
       LastModifiedOn AT TIME ZONE 'UTC' AS last_modified_on, JobRunState AS job_run_state,
       ExecutionTime AS execution_time, DPUSeconds AS dpu_seconds, ErrorMessage AS error_message,
       exported_at AT TIME ZONE 'UTC' AS exported_at
FROM lat
"""
)


def job_run_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every run: the most recently modified copy across exports, times in UTC."""
    fields = ("JobName", "Attempt", "PreviousRunId", "StartedOn", "CompletedOn", "LastModifiedOn", "JobRunState",
              "ExecutionTime", "DPUSeconds", "ErrorMessage")
    return _latest(spark, data_dir, *fields).select(
        F.col("Id").alias("id"),
        F.col("JobName").alias("job_name"),
        F.col("Attempt").alias("attempt"),
        F.col("PreviousRunId").alias("previous_run_id"),
        F.col("StartedOn").alias("started_on"),
        F.col("CompletedOn").alias("completed_on"),
        F.col("LastModifiedOn").alias("last_modified_on"),
        F.col("JobRunState").alias("job_run_state"),
        F.col("ExecutionTime").alias("execution_time"),
        F.col("DPUSeconds").alias("dpu_seconds"),
        F.col("ErrorMessage").alias("error_message"),
        "exported_at",
    )


# Argument names spread into columns, with their output column names.
WIDE_ARGUMENTS = {
    "--target_date": "target_date",
    "--S3Path": "s3_path",
    "--job-bookmark-option": "job_bookmark_option",
    "--enable-metrics": "enable_metrics",
}

JOB_RUN_ARGUMENTS_WIDE_SQL = (
    _LATEST_SQL
    + """
SELECT Id AS id, JobName AS job_name,
       Arguments['--target_date'] AS target_date, Arguments['--S3Path'] AS s3_path,
       Arguments['--job-bookmark-option'] AS job_bookmark_option, Arguments['--enable-metrics'] AS enable_metrics,
       CAST(cardinality(Arguments) AS INTEGER) AS n_arguments
FROM lat
"""
)


def job_run_arguments_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected arguments of each run's winning copy as their own columns, plus the argument count."""
    lat = _latest(spark, data_dir, "JobName", "Arguments")
    args = F.col("Arguments")
    return lat.select(
        F.col("Id").alias("id"),
        F.col("JobName").alias("job_name"),
        *[F.try_element_at(args, F.lit(k)).alias(v) for k, v in WIDE_ARGUMENTS.items()],
        F.when(args.isNotNull(), F.size(args)).cast("int").alias("n_arguments"),
    )


JOB_ERROR_COUNTS_SQL = (
    _LATEST_SQL
    + """
SELECT JobName AS job_name, JobRunState AS job_run_state, ErrorMessage AS error_message, count(*) AS n
FROM lat WHERE JobRunState IN ('FAILED', 'TIMEOUT', 'ERROR') GROUP BY 1, 2, 3
"""
)


def job_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs per job, failure state and exact error message (null messages grouped together)."""
    lat = _latest(spark, data_dir, "JobName", "JobRunState", "ErrorMessage").where(F.col("JobRunState").isin(*FAILED_STATES))
    return lat.groupBy(
        F.col("JobName").alias("job_name"), F.col("JobRunState").alias("job_run_state"), F.col("ErrorMessage").alias("error_message")
    ).agg(F.count(F.lit(1)).alias("n"))


def job_duration_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile run time of each job's successful runs.

    The percentile sketch is merged across tasks (rank error about 1/accuracy),
    so a job with a third of all runs is still summarised in parallel.
    """
    lat = _latest(spark, data_dir, "JobName", "JobRunState", "ExecutionTime").where(
        (F.col("JobRunState") == "SUCCEEDED") & F.col("ExecutionTime").isNotNull()
    )
    q = F.percentile_approx(F.col("ExecutionTime"), [0.5, 0.95], accuracy)
    return lat.groupBy(F.col("JobName").alias("job_name")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "job_name", "n", F.col("q")[0].cast("double").alias("p50_seconds"), F.col("q")[1].cast("double").alias("p95_seconds")
    )


JOB_RUN_DAILY_SUMMARY_SQL = (
    _LATEST_SQL
    + """
SELECT JobName AS job_name, CAST(timezone('Asia/Seoul', StartedOn) AS DATE) AS run_date,
       count(*) AS runs,
       count(*) FILTER (WHERE JobRunState = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE JobRunState IN ('FAILED', 'TIMEOUT', 'ERROR')) AS failed,
       count(*) FILTER (WHERE JobRunState = 'STOPPED') AS stopped,
       count(*) FILTER (WHERE JobRunState IS NULL
                        OR JobRunState NOT IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'ERROR', 'STOPPED')) AS unfinished,
       coalesce(sum(ExecutionTime) FILTER (WHERE CompletedOn IS NOT NULL), 0) AS execution_seconds,
       sum(DPUSeconds) AS dpu_seconds
FROM lat WHERE StartedOn IS NOT NULL GROUP BY 1, 2
"""
)


def job_run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and Seoul calendar day of the start: runs, how they ended, execution and DPU seconds."""
    lat = _latest(
        spark, data_dir, "JobName", "StartedOn", "CompletedOn", "JobRunState", "ExecutionTime", "DPUSeconds"
    ).where(F.col("StartedOn").isNotNull())
    state = F.col("JobRunState")
    return lat.groupBy(F.col("JobName").alias("job_name"), local_date("StartedOn", SEOUL).alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(state == "SUCCEEDED").alias("succeeded"),
        F.count_if(state.isin(*FAILED_STATES)).alias("failed"),
        F.count_if(state == "STOPPED").alias("stopped"),
        F.count_if(state.isNull() | ~state.isin(*FINAL_STATES)).alias("unfinished"),
        F.coalesce(F.sum(F.when(F.col("CompletedOn").isNotNull(), F.col("ExecutionTime"))), F.lit(0))
        .cast("long")
        .alias("execution_seconds"),
        F.sum("DPUSeconds").alias("dpu_seconds"),
    )


JOB_RUN_RETRY_CHAINS_SQL = (
    _LATEST_SQL
    + """,
walk AS (
  WITH RECURSIVE w(id, cur, depth) AS (
    SELECT Id, Id, 0 FROM lat
    UNION ALL
    SELECT w.id, p.Id, w.depth + 1
    FROM w JOIN lat c ON c.Id = w.cur JOIN lat p ON p.Id = c.PreviousRunId
    WHERE w.depth < 200)
  SELECT * FROM w),
root_of AS (
  SELECT w.id, w.cur AS root FROM walk w JOIN lat c ON c.Id = w.cur
  WHERE c.PreviousRunId IS NULL OR c.PreviousRunId NOT IN (SELECT Id FROM lat)),
m AS (SELECT r.root, l.* FROM root_of r JOIN lat l ON l.Id = r.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY root ORDER BY Attempt DESC NULLS LAST,
                                        StartedOn DESC NULLS LAST, Id DESC) AS rn FROM m)
SELECT g.root AS root_run_id, rl.JobName AS job_name, g.attempts, lr.Id AS last_run_id,
       lr.JobRunState AS final_state, g.succeeded
FROM (SELECT root, count(*) AS attempts, bool_or(coalesce(JobRunState = 'SUCCEEDED', false)) AS succeeded
      FROM m GROUP BY root) g
JOIN lat rl ON rl.Id = g.root
JOIN ranked lr ON lr.root = g.root AND lr.rn = 1
"""
)


def job_run_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retry chain, from its original run: attempts, last run, its state, and whether any attempt succeeded.

    A run's parent is the run its previous_run_id names, when present. Roots are
    found by pointer jumping (see `chain_roots`), so chain depth is not bounded;
    runs on a parent cycle have no root and are left out.
    """
    lat = _latest(spark, data_dir, "JobName", "Attempt", "PreviousRunId", "StartedOn", "JobRunState")
    roots = chain_roots(lat.select(F.col("Id").alias("id"), F.col("PreviousRunId").alias("parent")))
    members = roots.join(lat.withColumnRenamed("Id", "id"), "id")
    order = F.struct(F.col("Attempt"), F.col("StartedOn"), F.col("id"))
    chains = members.groupBy("root").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct(F.col("id"), F.col("JobRunState")), order).alias("last"),
        F.max(F.coalesce(F.col("JobRunState") == "SUCCEEDED", F.lit(False))).alias("succeeded"),
    )
    root_names = lat.select(F.col("Id").alias("root"), F.col("JobName").alias("job_name"))
    return chains.join(root_names, "root").select(
        F.col("root").alias("root_run_id"),
        "job_name",
        "attempts",
        F.col("last.id").alias("last_run_id"),
        F.col("last.JobRunState").alias("final_state"),
        "succeeded",
    )


JOB_RUN_PAGE_VALIDATION_SQL = """
WITH p AS (
  SELECT export_id, count(*) AS pages, max(page_no) AS max_page_no, min(page_no) AS min_page_no,
         count(DISTINCT page_no) AS distinct_pages,
         arg_max(next_token IS NULL, page_no) AS last_null,
         count(*) FILTER (WHERE next_token IS NULL) AS null_tokens,
         sum(len(JobRuns)) AS entries
  FROM job_run_pages GROUP BY 1),
e AS (SELECT export_id, job_name, unnest(JobRuns) AS r FROM job_run_pages),
q AS (SELECT export_id, count(DISTINCT r.Id) AS distinct_runs,
             count(*) FILTER (WHERE r.Id IS NULL) AS null_ids,
             count(*) FILTER (WHERE r.JobName IS DISTINCT FROM job_name) AS job_mismatch
      FROM e GROUP BY 1)
SELECT p.export_id, pages, max_page_no,
       (min_page_no = 0 AND distinct_pages = max_page_no + 1 AND pages = max_page_no + 1) AS contiguous,
       (last_null AND null_tokens = 1) AS token_ok,
       entries, coalesce(distinct_runs, 0) AS distinct_runs, coalesce(null_ids, 0) AS null_ids,
       coalesce(job_mismatch, 0) AS job_mismatch,
       (min_page_no = 0 AND distinct_pages = max_page_no + 1 AND pages = max_page_no + 1)
         AND (last_null AND null_tokens = 1) AND entries = coalesce(distinct_runs, 0)
         AND coalesce(null_ids, 0) = 0 AND coalesce(job_mismatch, 0) = 0 AS valid
FROM p LEFT JOIN q USING (export_id)
"""


def validate_pages(pages: DataFrame) -> DataFrame:
    """Per export: page numbering, continuation tokens and run entries, with an overall `valid` flag."""
    per_export = pages.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page_no").alias("max_page_no"),
        F.min("page_no").alias("min_page_no"),
        F.count_distinct("page_no").alias("distinct_pages"),
        F.max_by(F.col("next_token").isNull(), F.col("page_no")).alias("last_null"),
        F.count_if(F.col("next_token").isNull()).alias("null_tokens"),
        F.sum(F.size("JobRuns")).cast("long").alias("entries"),
    )
    entries = pages.select("export_id", "job_name", F.explode("JobRuns").alias("r"))
    flagged = entries.select(
        "export_id",
        F.col("r.Id").alias("Id"),
        (~F.col("r.JobName").eqNullSafe(F.col("job_name"))).alias("mismatch"),
    )
    per_run = flagged.groupBy("export_id", "Id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("mismatch").alias("mismatch")
    )
    per_entry = per_run.groupBy("export_id").agg(
        F.count("Id").alias("distinct_runs"),
        F.sum(F.when(F.col("Id").isNull(), F.col("copies")).otherwise(0)).cast("long").alias("null_ids"),
        F.sum("mismatch").cast("long").alias("job_mismatch"),
    )
    contiguous = (
        (F.col("min_page_no") == 0)
        & (F.col("distinct_pages") == F.col("max_page_no") + 1)
        & (F.col("pages") == F.col("max_page_no") + 1)
    )
    token_ok = F.col("last_null") & (F.col("null_tokens") == 1)
    out = per_export.join(per_entry, "export_id", "left").select(
        "export_id",
        "pages",
        "max_page_no",
        contiguous.alias("contiguous"),
        token_ok.alias("token_ok"),
        "entries",
        F.coalesce("distinct_runs", F.lit(0)).alias("distinct_runs"),
        F.coalesce("null_ids", F.lit(0)).alias("null_ids"),
        F.coalesce("job_mismatch", F.lit(0)).alias("job_mismatch"),
    )
    return out.withColumn(
        "valid",
        F.col("contiguous")
        & F.col("token_ok")
        & (F.col("entries") == F.col("distinct_runs"))
        & (F.col("null_ids") == 0)
        & (F.col("job_mismatch") == 0),
    )


def job_run_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of every export, to be checked before any load."""
    return validate_pages(read_job_run_pages(spark, data_dir))


# ---------------------------------------------------------------- ETL

ETL_DAY = dt.date(2024, 1, 25)
_ETL_TIMES = ["StartedOn", "LastModifiedOn", "CompletedOn"]


def job_run_etl_frame(pages: DataFrame, day: dt.date = ETL_DAY, tz: str = SEOUL, max_pages: int = 10) -> DataFrame:
    """One local day's runs from each export's first pages: Seoul times, snake_case, arguments as rows.

    The page filter reaches the scan; the day is tested as a UTC range on the
    bare start time, before the times are converted.
    """
    entries = job_run_entries(pages, max_pages).drop("job_name", "exported_at")
    day_runs = filter_local_date(entries, "StartedOn", day, tz)
    flat = snake_case_columns(to_local_time(day_runs, _ETL_TIMES, tz))
    rest = [c for c in flat.columns if c != "arguments"]
    return flat.select(*rest, F.explode_outer("arguments").alias("argument_key", "argument_value"))


JOB_RUN_ETL_SQL = """
WITH e AS (SELECT export_id, page_no, unnest(JobRuns) AS r FROM job_run_pages WHERE page_no < 10),
d AS (SELECT * FROM e WHERE r.StartedOn >= TIMESTAMPTZ '2024-01-24 15:00:00+00'
                        AND r.StartedOn < TIMESTAMPTZ '2024-01-25 15:00:00+00'),
a AS (SELECT d.*, unnest(CASE WHEN r.Arguments IS NULL OR cardinality(r.Arguments) = 0 THEN [NULL]
                              ELSE map_entries(r.Arguments) END) AS kv FROM d)
SELECT export_id, page_no, r.Id AS id, r.Attempt AS attempt, r.PreviousRunId AS previous_run_id,
       r.TriggerName AS trigger_name, r.JobName AS job_name,
       timezone('Asia/Seoul', r.StartedOn) AS started_on,
       timezone('Asia/Seoul', r.LastModifiedOn) AS last_modified_on,
       timezone('Asia/Seoul', r.CompletedOn) AS completed_on,
       r.JobRunState AS job_run_state, r.ErrorMessage AS error_message, r.ExecutionTime AS execution_time,
       r.Timeout AS timeout, r.MaxCapacity AS max_capacity, r.WorkerType AS worker_type,
       r.NumberOfWorkers AS number_of_workers, r.GlueVersion AS glue_version, r.DPUSeconds AS dpu_seconds,
       r.ExecutionClass AS execution_class, kv.key AS argument_key, kv.value AS argument_value
FROM a
"""


def job_run_etl(spark: SparkSession, data_dir: str, day: dt.date = ETL_DAY, path: str | None = None) -> DataFrame:
    """Flatten one Seoul day of job runs and save it as Snappy Parquet; returns the saved table."""
    out = job_run_etl_frame(read_job_run_pages(spark, data_dir), day)
    target = path or work_dir(spark, "job_run_etl")
    export_parquet(out, target, compression="snappy")
    return spark.read.schema(out.schema).parquet(target)


JOB_RUN_STATE_CHANGES_SQL = """
WITH e AS (SELECT export_id, exported_at, unnest(JobRuns) AS r FROM job_run_pages),
c AS (SELECT r.Id AS id, r.JobName AS job_name, r.JobRunState AS state, exported_at, export_id FROM e WHERE r.Id IS NOT NULL)
SELECT id, arg_min(job_name, (exported_at, export_id)) AS job_name, count(*) AS n_copies,
       count(DISTINCT state) AS n_states,
       arg_min(state, (exported_at, export_id)) AS first_state,
       arg_max(state, (exported_at, export_id)) AS last_state,
       min(exported_at) AT TIME ZONE 'UTC' AS first_exported_at,
       max(exported_at) AT TIME ZONE 'UTC' AS last_exported_at
FROM c GROUP BY id HAVING count(DISTINCT state) > 1
"""


def job_run_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose state differs between their copies in overlapping exports.

    One row per such run: copies, distinct states, the state in the earliest and
    in the latest export, and those export times; the span shows how long a
    listing kept reporting a run as RUNNING or STOPPING. Null states do not count
    as a state of their own.
    """
    entries = job_run_entries(read_job_run_pages(spark, data_dir), fields=("Id", "JobName", "JobRunState")).where(F.col("Id").isNotNull())
    order = F.struct("exported_at", "export_id")
    per_run = entries.groupBy(F.col("Id").alias("id")).agg(
        F.min_by("JobName", order).alias("job_name"),
        F.count(F.lit(1)).alias("n_copies"),
        F.size(F.collect_set("JobRunState")).cast("long").alias("n_states"),
        F.min_by("JobRunState", order).alias("first_state"),
        F.max_by("JobRunState", order).alias("last_state"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return per_run.where(F.col("n_states") > 1)


SLA_WINDOW_DAYS = 28
SLA_MIN_HISTORY = 5

JOB_RUN_SLA_BREACHES_SQL = (
    _LATEST_SQL
    + """,
ok AS (SELECT JobName, CAST(timezone('Asia/Seoul', StartedOn) AS DATE) AS d, ExecutionTime AS x FROM lat
       WHERE JobRunState = 'SUCCEEDED' AND ExecutionTime IS NOT NULL AND StartedOn IS NOT NULL),
r AS (SELECT Id, JobName, CAST(timezone('Asia/Seoul', StartedOn) AS DATE) AS d, StartedOn, JobRunState, ExecutionTime
      FROM lat WHERE ExecutionTime IS NOT NULL AND StartedOn IS NOT NULL),
b AS (SELECT r.Id, count(*) AS n, quantile_cont(ok.x, 0.95) AS p95
      FROM r JOIN ok ON ok.JobName = r.JobName AND ok.d < r.d AND ok.d >= r.d - 28 GROUP BY r.Id)
SELECT r.Id AS id, r.JobName AS job_name, r.d AS run_date, r.StartedOn AT TIME ZONE 'UTC' AS started_on,
       r.JobRunState AS job_run_state, r.ExecutionTime AS execution_time, b.n AS baseline_runs,
       b.p95 AS baseline_p95_seconds, CASE WHEN b.p95 > 0 THEN r.ExecutionTime / b.p95 END AS excess_ratio
FROM r JOIN b USING (Id)
WHERE b.n >= 5 AND r.ExecutionTime > b.p95
"""
)


def sla_breaches(latest: DataFrame, window_days: int = SLA_WINDOW_DAYS, min_history: int = SLA_MIN_HISTORY) -> DataFrame:
    """Runs slower than the 95th percentile of their job's successful runs on the preceding days.

    `latest` holds one record per run (CamelCase fields, as from `latest_runs`).
    A run's baseline is every successful run of the same job that started on one
    of the `window_days` Seoul days before the run's own day, so only earlier work
    sets the bar and a run never judges itself. Runs with fewer than `min_history`
    baseline runs are not judged. The percentile is exact (linear interpolation).

    The baselines come from `trailing_percentile` (per-day histograms copied
    forward and merged map-side), so a job holding a third of all runs is split
    over its days, and every run meets its baseline in one equi-join on (job, day). The narrowed runs are
    checkpointed once, so both sides read them instead of resolving runs twice.
    """
    timed = (
        latest.where(F.col("ExecutionTime").isNotNull() & F.col("StartedOn").isNotNull())
        .select("Id", "JobName", "StartedOn", "JobRunState", "ExecutionTime", local_date("StartedOn", SEOUL).alias("run_date"))
        .checkpoint()
    )
    baseline = trailing_percentile(
        timed.where(F.col("JobRunState") == "SUCCEEDED"), ["JobName"], "run_date", "ExecutionTime", window_days, 0.95
    ).withColumnRenamed("baseline_value", "baseline_p95_seconds")
    judged = timed.join(baseline, ["JobName", "run_date"]).where(
        (F.col("baseline_runs") >= min_history) & (F.col("ExecutionTime") > F.col("baseline_p95_seconds"))
    )
    p95 = F.col("baseline_p95_seconds")
    return judged.select(
        F.col("Id").alias("id"),
        F.col("JobName").alias("job_name"),
        "run_date",
        F.col("StartedOn").alias("started_on"),
        F.col("JobRunState").alias("job_run_state"),
        F.col("ExecutionTime").alias("execution_time"),
        "baseline_runs",
        "baseline_p95_seconds",
        F.when(p95 > 0, F.col("ExecutionTime") / p95).alias("excess_ratio"),
    )


def job_run_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose execution time exceeds their job's trailing 95th percentile over the previous 28 days' successes."""
    return sla_breaches(_latest(spark, data_dir, "JobName", "StartedOn", "JobRunState", "ExecutionTime"))


JOB_RUN_PEAK_CONCURRENCY_SQL = (
    _LATEST_SQL
    + """,
r AS (SELECT JobName, StartedOn AS s, CompletedOn AS e FROM lat
      WHERE StartedOn IS NOT NULL AND CompletedOn IS NOT NULL AND CompletedOn > StartedOn),
c AS (SELECT a.JobName, a.s, count(*) AS running
      FROM r a JOIN r b ON b.JobName = a.JobName AND b.s <= a.s AND b.e > a.s GROUP BY a.JobName, a.s)
SELECT JobName AS job_name, CAST(timezone('Asia/Seoul', s) AS DATE) AS run_date,
       (SELECT count(*) FROM r x WHERE x.JobName = c.JobName
          AND CAST(timezone('Asia/Seoul', x.s) AS DATE) = CAST(timezone('Asia/Seoul', c.s) AS DATE)) AS runs_started,
       max(running) AS peak_concurrency
FROM c GROUP BY 1, 2, 3
"""
)


def peak_concurrency(latest: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per job and Seoul day: runs started and the most runs of the job running at once at any of those starts.

    Only runs with both times and a positive duration count; a run is running
    from its start up to, not including, its completion. Starts and completions
    become +1 and -1 events, and the number running after each event is a running
    sum ordered by time (completions first at equal times), computed per time
    bucket with earlier buckets' totals carried in (see `prior_sum`), so a job
    holding a third of all runs is swept by many tasks.
    """
    runs = latest.where(
        F.col("StartedOn").isNotNull() & F.col("CompletedOn").isNotNull() & (F.col("CompletedOn") > F.col("StartedOn"))
    )
    events = runs.select("JobName", F.col("StartedOn").alias("t"), F.lit(1).alias("delta")).unionByName(
        runs.select("JobName", F.col("CompletedOn").alias("t"), F.lit(-1).alias("delta"))
    )
    width = duration_micros(bucket)
    swept = prior_sum(
        events, ["JobName"], ["t", "delta"], "delta", F.floor(F.unix_micros("t") / F.lit(width)).cast("long"), "before"
    )
    starts = swept.where(F.col("delta") == 1).select(
        "JobName", local_date("t", SEOUL).alias("run_date"), (F.col("before") + 1).alias("running")
    )
    return starts.groupBy(F.col("JobName").alias("job_name"), "run_date").agg(
        F.count(F.lit(1)).alias("runs_started"), F.max("running").cast("long").alias("peak_concurrency")
    )


def job_run_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runs of each job overlapped at most on each Seoul day, to size worker pools and spot pile-ups."""
    return peak_concurrency(_latest(spark, data_dir, "JobName", "StartedOn", "CompletedOn"))
