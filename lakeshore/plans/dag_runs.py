"""Jobs over workflow run records: business dates, run configurations, fan-out, health, schedule gaps.

Each run's ``conf`` is JSON text. It is read as an object only when it is one:
null, invalid JSON or any other JSON value counts as no object, and keys compare
exactly. The per-run rules that a scheduler would apply one run at a time are
written here as column expressions over the whole run table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import json_object, json_type_at
from lakeshore.functions.time import add_micros, bucket_index, local_date, seconds_between, utc_date
from lakeshore.operators.grouping import trailing_percentile
from lakeshore.operators.windows import prior_max
from lakeshore.session import work_dir
from lakeshore.sources.files import load

SEOUL = "Asia/Seoul"
# Target date used for manual runs whose configuration names none.
DEFAULT_TARGET_DATE = "20241211"
# Configuration keys every run must carry, in report order.
REQUIRED_KEYS = ("layer", "base_date", "target_tables")
# Branches a run can be routed to by its configuration's layer value.
ROUTES = ("task_1", "task_2")
# Fan-out: trigger copies a microsecond apart, each crossed with these tables.
FAN_OUT_COPIES = 3
FAN_OUT_TABLES = ("ea01", "eb01", "ec01")


def read_dag_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dag_runs")


# Valid JSON objects only; DuckDB's json_type fails on invalid text, hence the guard.
_OBJ_SQL = "(json_valid(conf) AND json_type(conf) = 'OBJECT')"

DAG_RUN_TARGET_DATES_SQL = f"""
SELECT id,
  CASE WHEN run_type = 'scheduled' THEN
         strftime(date_trunc('month', timezone('Asia/Seoul', data_interval_end) - INTERVAL 1 MONTH), '%Y%m%d')
       WHEN run_type = 'manual' THEN
         CASE WHEN {_OBJ_SQL} AND list_contains(json_keys(conf), 'target_date')
              THEN json_extract_string(conf, '$."target_date"') ELSE '{DEFAULT_TARGET_DATE}' END
  END AS target_date
FROM dag_runs
"""


def target_date(run_type: F.Column, interval_end: F.Column, conf: F.Column, default: str = DEFAULT_TARGET_DATE, tz: str = SEOUL) -> F.Column:
    """Business date of a run as yyyyMMdd.

    Scheduled: the interval end in local time, one calendar month back, first day of
    that month. Manual: the configuration's target_date when the key is present
    (JSON null gives null), else `default`. Anything else: null.
    """
    scheduled = F.date_format(F.trunc(F.add_months(local_date(interval_end, tz), -1), "month"), "yyyyMMdd")
    obj = json_object(conf)
    manual = F.when(F.map_contains_key(obj, F.lit("target_date")), F.try_element_at(obj, F.lit("target_date"))).otherwise(
        F.lit(default)
    )
    return F.when(run_type == "scheduled", scheduled).when(run_type == "manual", manual)


def dag_run_target_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's business target date from its run type, interval end and configuration."""
    runs = read_dag_runs(spark, data_dir)
    return runs.select("id", target_date(F.col("run_type"), F.col("data_interval_end"), F.col("conf")).alias("target_date"))


DAG_CONF_VALIDATION_SQL = f"""
WITH k AS (SELECT id, CASE WHEN {_OBJ_SQL} THEN json_keys(conf) END AS keys FROM dag_runs)
SELECT id,
  CASE WHEN keys IS NULL THEN ['layer', 'base_date', 'target_tables']
       ELSE list_filter(['layer', 'base_date', 'target_tables'], lambda x: NOT list_contains(keys, x)) END AS missing_keys,
  CASE WHEN keys IS NULL THEN []::VARCHAR[]
       ELSE list_sort(list_distinct(list_filter(keys, lambda x: x NOT IN ('layer', 'base_date', 'target_tables')))) END
    AS unknown_keys,
  CASE WHEN keys IS NULL THEN false
       ELSE len(list_filter(['layer', 'base_date', 'target_tables'], lambda x: NOT list_contains(keys, x))) = 0 END
    AS is_valid
FROM k
"""


def check_required_keys(df: DataFrame, column: str = "conf", required: tuple[str, ...] = REQUIRED_KEYS) -> DataFrame:
    """Add missing_keys (required keys absent, in required order), unknown_keys (other keys, sorted) and is_valid.

    A key is present whatever its value, JSON null included. Without an object,
    every required key is missing and none is unknown.
    """
    keys = F.when(json_object(column).isNotNull(), F.json_object_keys(column))
    req = F.array(*[F.lit(k) for k in required])
    missing = F.when(keys.isNull(), req).otherwise(F.filter(req, lambda k: ~F.array_contains(keys, k)))
    unknown = F.when(keys.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(F.filter(keys, lambda k: ~F.array_contains(req, k))))
    )
    return df.withColumn("missing_keys", missing).withColumn("unknown_keys", unknown).withColumn(
        "is_valid", F.size("missing_keys") == 0
    )


def dag_conf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unknown configuration keys of every run, and whether it is valid."""
    return check_required_keys(read_dag_runs(spark, data_dir)).select("id", "missing_keys", "unknown_keys", "is_valid")


DAG_CONF_ROUTING_SQL = f"""
SELECT id, dag_id,
  CASE WHEN {_OBJ_SQL} AND json_type(conf, '$."layer"') = 'VARCHAR'
            AND json_extract_string(conf, '$."layer"') IN ('task_1', 'task_2')
       THEN json_extract_string(conf, '$."layer"') END AS route
FROM dag_runs
"""


def route_rows(df: DataFrame, selector: F.Column, routes: tuple[str, ...] = ROUTES) -> DataFrame:
    """Add `route`: the selector's value when it is exactly one of `routes`, else null."""
    return df.withColumn("route", F.when(selector.isin(*routes), selector))


def write_routed(df: DataFrame, path: str) -> str:
    """Write rows split by route, one folder per route and one for null, rebalanced to avoid tiny files."""
    df.hint("rebalance", "route").write.mode("errorifexists").partitionBy("route").parquet(path)
    return path


def dag_conf_routing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Route each run by its configuration's layer, write runs split by route, and read them back."""
    runs = read_dag_runs(spark, data_dir)
    obj = json_object(F.col("conf"))
    layer = F.when(json_type_at(F.col("conf"), "$.layer") == "STRING", F.try_element_at(obj, F.lit("layer")))
    routed = route_rows(runs, layer).select("id", "dag_id", "route")
    target = path or work_dir(spark, "dag_routes")
    write_routed(routed, target)
    return spark.read.schema(routed.schema).parquet(target).select("id", "dag_id", "route")


DAG_RUN_FAN_OUT_SQL = """
SELECT id, CAST(i AS INTEGER) AS copy_index, make_timestamp(epoch_us(data_interval_end) + i) AS execution_date,
       CAST(j AS INTEGER) AS table_index, ['ea01', 'eb01', 'ec01'][j + 1] AS table_name
FROM dag_runs, range(3) c(i), range(3) t(j)
WHERE data_interval_end IS NOT NULL
"""


def fan_out(df: DataFrame, time_col: str, copies: int = FAN_OUT_COPIES, tables: tuple[str, ...] = FAN_OUT_TABLES) -> DataFrame:
    """Expand each row into `copies` times a microsecond apart, each crossed with every table name.

    Both expansions are generators over literal arrays, so rows never meet in a join.
    """
    rows = df.where(F.col(time_col).isNotNull())
    with_copies = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy_index"))
    crossed = with_copies.select(
        "*", F.posexplode(F.array(*[F.lit(t) for t in tables])).alias("table_index", "table_name")
    )
    return crossed.withColumn("execution_date", add_micros(F.col(time_col), F.col("copy_index").cast("long")))


def dag_run_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with an interval end, as 3 trigger times times 3 target tables."""
    out = fan_out(read_dag_runs(spark, data_dir).select("id", "data_interval_end"), "data_interval_end")
    return out.select(
        "id",
        F.col("copy_index").cast("int").alias("copy_index"),
        "execution_date",
        F.col("table_index").cast("int").alias("table_index"),
        "table_name",
    )


DAG_RUN_DAILY_HEALTH_SQL = """
SELECT dag_id, CAST(logical_date AT TIME ZONE 'UTC' AS DATE) AS run_day, count(*) AS runs,
       count(*) FILTER (WHERE state = 'success') AS succeeded,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed')) AS other,
       avg((epoch_us(end_date) - epoch_us(start_date)) / 1e6) AS mean_duration_seconds
FROM dag_runs GROUP BY 1, 2
"""


def dag_run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workflow and UTC day: runs by outcome and mean run duration of finished runs."""
    runs = read_dag_runs(spark, data_dir)
    state = F.col("state")
    return runs.groupBy("dag_id", utc_date("logical_date").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(state == "success").alias("succeeded"),
        F.count_if(state == "failed").alias("failed"),
        F.count_if(state.isNull() | ~state.isin("success", "failed")).alias("other"),
        F.avg(seconds_between("start_date", "end_date")).alias("mean_duration_seconds"),
    )


DAG_SCHEDULE_GAPS_SQL = """
WITH s AS (SELECT dag_id, data_interval_start AS st, data_interval_end AS en FROM dag_runs
           WHERE run_type = 'scheduled' AND data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL),
c AS (SELECT *, max(en) OVER (PARTITION BY dag_id ORDER BY st, en ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS covered FROM s)
SELECT dag_id, covered AT TIME ZONE 'UTC' AS gap_start, st AT TIME ZONE 'UTC' AS gap_end,
       (epoch_us(st) - epoch_us(covered)) // 1000000 AS missing_seconds
FROM c WHERE st > covered
"""


def dag_schedule_gaps(spark: SparkSession, data_dir: str, slot: str = "1 day") -> DataFrame:
    """Stretches of time no scheduled run of a workflow covers: the intervals a backfill would need.

    The end of coverage so far is a running maximum over runs ordered by interval
    start; it is computed per time slot of each workflow and carried across slots,
    so a workflow with very many runs is scanned by many tasks.
    """
    runs = read_dag_runs(spark, data_dir).where(
        (F.col("run_type") == "scheduled") & F.col("data_interval_start").isNotNull() & F.col("data_interval_end").isNotNull()
    )
    scanned = prior_max(
        runs.select("dag_id", "data_interval_start", "data_interval_end"),
        ["dag_id"],
        ["data_interval_start", "data_interval_end"],
        F.unix_micros("data_interval_end"),
        bucket_index("data_interval_start", slot),
        "__covered",
    )
    gaps = scanned.where(F.unix_micros("data_interval_start") > F.col("__covered"))
    return gaps.select(
        "dag_id",
        F.timestamp_micros("__covered").alias("gap_start"),
        F.col("data_interval_start").alias("gap_end"),
        F.floor((F.unix_micros("data_interval_start") - F.col("__covered")) / F.lit(1_000_000)).cast("long").alias(
            "missing_seconds"
        ),
    )


DAG_CONF_TARGET_TABLES_SQL = f"""
WITH o AS (SELECT id, conf FROM dag_runs WHERE {_OBJ_SQL} AND json_type(conf, '$."target_tables"') = 'ARRAY'),
e AS (SELECT id, conf, unnest(range(CAST(json_array_length(conf, '$."target_tables"') AS BIGINT))) AS i FROM o)
SELECT id, CAST(i AS INTEGER) AS position, json_extract_string(conf, '$."target_tables"[' || i || ']') AS table_name
FROM e
"""


def dag_conf_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each run configuration's target_tables list, with its position."""
    runs = read_dag_runs(spark, data_dir)
    obj = json_object(F.col("conf"))
    is_array = F.startswith(json_type_at(F.col("conf"), "$.target_tables"), F.lit("ARRAY"))
    items = F.when(is_array, F.from_json(F.try_element_at(obj, F.lit("target_tables")), "array<string>"))
    return runs.select("id", F.posexplode(items).alias("position", "table_name")).select(
        "id", F.col("position").cast("int").alias("position"), "table_name"
    )


DAG_RUN_START_DELAY_SQL = """
SELECT dag_id, CAST(data_interval_end AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
       avg((epoch_us(start_date) - epoch_us(data_interval_end)) / 1e6) AS mean_delay_seconds,
       max((epoch_us(start_date) - epoch_us(data_interval_end)) / 1e6) AS max_delay_seconds
FROM dag_runs
WHERE run_type = 'scheduled' AND start_date IS NOT NULL AND data_interval_end IS NOT NULL
GROUP BY 1, 2
"""


def dag_run_start_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler latency per workflow and UTC day of the interval end: how long scheduled runs waited to start.

    Delay is start_date minus data_interval_end in seconds (a scheduled run can
    only start once its interval is over); queued runs without a start are left out.
    """
    runs = read_dag_runs(spark, data_dir).where(
        (F.col("run_type") == "scheduled") & F.col("start_date").isNotNull() & F.col("data_interval_end").isNotNull()
    )
    delay = seconds_between("data_interval_end", "start_date")
    return runs.groupBy("dag_id", utc_date("data_interval_end").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(delay).alias("mean_delay_seconds"), F.max(delay).alias("max_delay_seconds")
    )


DAG_RUN_BACKFILL_PLAN_SQL = """
WITH s AS (SELECT dag_id, data_interval_start AS st, data_interval_end AS en FROM dag_runs
           WHERE run_type = 'scheduled' AND data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL),
c AS (SELECT *, max(en) OVER (PARTITION BY dag_id ORDER BY st, en ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS covered FROM s),
gaps AS (SELECT dag_id, epoch_us(covered) AS g0, epoch_us(st) AS g1 FROM c WHERE st > covered),
lens AS (SELECT dag_id, epoch_us(en) - epoch_us(st) AS l, count(*) AS n FROM s GROUP BY 1, 2),
len AS (SELECT dag_id, arg_max(l, (n, -l)) AS l FROM lens WHERE l > 0 GROUP BY 1),
gl AS (SELECT g.dag_id, g.g0, g.g1, coalesce(len.l, g.g1 - g.g0) AS l FROM gaps g LEFT JOIN len USING (dag_id)),
p AS (SELECT *, unnest(range(0, CAST(ceil((g1 - g0) / l) AS BIGINT))) AS i FROM gl)
SELECT dag_id, make_timestamp(g0 + i * l) AS interval_start, make_timestamp(least(g0 + (i + 1) * l, g1)) AS interval_end
FROM p
"""


def dag_run_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intervals a backfill must create to close each schedule gap, at the workflow's usual interval length.

    The interval length of a workflow is the most common (end - start) of its
    scheduled runs (ties: the shorter). Each gap found by `dag_schedule_gaps` is
    cut into consecutive intervals of that length from the gap's start, the last
    one ending at the gap's end; a workflow whose intervals all have zero length has
    its whole gap as one. One row per interval: dag_id, interval_start,
    interval_end. Each gap expands by a generator, so no rows meet in a join
    except the one-row-per-workflow length table.
    """
    runs = read_dag_runs(spark, data_dir).where(
        (F.col("run_type") == "scheduled") & F.col("data_interval_start").isNotNull() & F.col("data_interval_end").isNotNull()
    )
    span = F.unix_micros("data_interval_end") - F.unix_micros("data_interval_start")
    lengths = (
        runs.select("dag_id", span.alias("l"))
        .where(F.col("l") > 0)
        .groupBy("dag_id", "l")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("dag_id")
        .agg(F.max_by("l", F.struct(F.col("n"), -F.col("l"))).alias("l"))
    )
    gaps = dag_schedule_gaps(spark, data_dir).select(
        "dag_id", F.unix_micros("gap_start").alias("g0"), F.unix_micros("gap_end").alias("g1")
    )
    steps = F.ceil((F.col("g1") - F.col("g0")) / F.col("l")).cast("long")
    # A workflow whose intervals all have zero length has no usual one: its gap is one interval.
    sized = gaps.join(lengths, "dag_id", "left").withColumn("l", F.coalesce("l", F.col("g1") - F.col("g0")))
    planned = sized.select(
        "dag_id", "g0", "g1", "l", F.explode(F.sequence(F.lit(0).cast("long"), steps - 1)).alias("i")
    )
    start = F.col("g0") + F.col("i") * F.col("l")
    return planned.select(
        "dag_id",
        F.timestamp_micros(start).alias("interval_start"),
        F.timestamp_micros(F.least(start + F.col("l"), F.col("g1"))).alias("interval_end"),
    )


STUCK_AFTER_HOURS = 24

DAG_RUN_STUCK_RUNS_SQL = """
WITH n AS (SELECT greatest(max(start_date), max(end_date)) AS as_of FROM dag_runs),
w AS (SELECT *, CASE WHEN state = 'running' THEN start_date
                     WHEN state = 'queued' THEN coalesce(data_interval_end, logical_date) END AS since
      FROM dag_runs)
SELECT id, dag_id, run_id, run_type, state, since AS waiting_since,
       (epoch_us(as_of) - epoch_us(since)) / 3.6e9 AS hours_waiting, as_of
FROM w, n WHERE since IS NOT NULL AND epoch_us(since) < epoch_us(as_of) - 24 * 3600000000
"""


def stuck_runs(runs: DataFrame, as_of_micros: int | None, hours: int = STUCK_AFTER_HOURS) -> DataFrame:
    """Runs still running or queued more than `hours` before `as_of_micros` (UTC epoch microseconds).

    A running run waits from its start; a queued run from the end of its data
    interval, or its logical date when it has none. Other states and runs
    without such a time are never stuck. A row-wise filter: no shuffle.
    """
    since = (
        F.when(F.col("state") == "running", F.col("start_date"))
        .when(F.col("state") == "queued", F.coalesce(F.col("data_interval_end"), F.col("logical_date")))
    )
    as_of = F.lit(as_of_micros).cast("long")
    waited = runs.select("id", "dag_id", "run_id", "run_type", "state", since.alias("waiting_since"))
    return waited.where(F.unix_micros("waiting_since") < as_of - F.lit(hours * 3_600_000_000)).select(
        "*",
        ((as_of - F.unix_micros("waiting_since")) / F.lit(3.6e9)).alias("hours_waiting"),
        F.timestamp_micros(as_of).alias("as_of"),
    )


def dag_run_stuck_runs(spark: SparkSession, data_dir: str, hours: int = STUCK_AFTER_HOURS) -> DataFrame:
    """Runs left running or queued over a day before the newest start or end in the export, for operators to clear.

    The reference time is one aggregate over two columns, read first and used as
    a literal, so the filter stays a narrow scan of the run table.
    """
    runs = read_dag_runs(spark, data_dir)
    newest = runs.select(F.unix_micros(F.greatest(F.max("start_date"), F.max("end_date"))).alias("t")).first()
    return stuck_runs(runs, newest.t if newest is not None else None, hours)


SLA_WINDOW_DAYS = 28
SLA_MIN_HISTORY = 5

DAG_RUN_SLA_MISSES_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid, id, dag_id, run_id, state, data_interval_end, end_date,
                  CAST(data_interval_end AT TIME ZONE 'UTC' AS DATE) AS d,
                  CAST(floor((epoch_us(end_date) - epoch_us(data_interval_end)) / 1e6) AS BIGINT) AS delay
           FROM dag_runs
           WHERE run_type = 'scheduled' AND end_date IS NOT NULL AND data_interval_end IS NOT NULL),
ok AS (SELECT dag_id, d, delay FROM s WHERE state = 'success'),
b AS (SELECT s.rid, count(*) AS n, quantile_cont(ok.delay, 0.95) AS p95
      FROM s JOIN ok ON ok.dag_id = s.dag_id AND ok.d < s.d AND ok.d >= s.d - 28 GROUP BY s.rid)
SELECT s.id, s.dag_id, s.run_id, s.state, s.d AS interval_end_date, s.data_interval_end, s.end_date,
       s.delay AS end_delay_seconds, b.n AS baseline_runs, b.p95 AS baseline_p95_seconds
FROM s JOIN b USING (rid)
WHERE b.n >= 5 AND s.delay > b.p95
"""


def dag_run_sla_misses(
    spark: SparkSession, data_dir: str, window_days: int = SLA_WINDOW_DAYS, min_history: int = SLA_MIN_HISTORY
) -> DataFrame:
    """Scheduled runs that finished later after their interval than the workflow usually does.

    A run's end delay is the whole seconds from its data interval end to its
    end. Its bar is the exact 95th percentile of the delays of the workflow's
    successful scheduled runs whose interval ended on the `window_days` UTC days
    before its own (see `trailing_percentile`); runs with fewer than
    `min_history` such runs are not judged. Every finished scheduled run is
    judged, failed ones included, in one equi-join on (workflow, day).
    """
    runs = read_dag_runs(spark, data_dir).where(
        (F.col("run_type") == "scheduled") & F.col("end_date").isNotNull() & F.col("data_interval_end").isNotNull()
    )
    delay = F.floor((F.unix_micros("end_date") - F.unix_micros("data_interval_end")) / F.lit(1_000_000)).cast("long")
    timed = runs.select(
        "id", "dag_id", "run_id", "state", utc_date("data_interval_end").alias("interval_end_date"),
        "data_interval_end", "end_date", delay.alias("end_delay_seconds"),
    )
    baseline = trailing_percentile(
        timed.where(F.col("state") == "success"), ["dag_id"], "interval_end_date", "end_delay_seconds", window_days, 0.95
    ).withColumnRenamed("baseline_value", "baseline_p95_seconds")
    return timed.join(baseline, ["dag_id", "interval_end_date"]).where(
        (F.col("baseline_runs") >= min_history) & (F.col("end_delay_seconds") > F.col("baseline_p95_seconds"))
    ).select(
        "id", "dag_id", "run_id", "state", "interval_end_date", "data_interval_end", "end_date", "end_delay_seconds",
        "baseline_runs", "baseline_p95_seconds",
    )
