"""Versioned person tables: create, update, delete, upsert, apply a change feed, time travel, audit.

Tables use the snapshot convention of `lakeshore.sources.tables`: every change is
written as a new version and every version stays readable by number. Each
change reads the previous version from storage and writes the next, so lineage
never grows across versions and no job overwrites the folder it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.basic import preview
from lakeshore.operators.changes import delete_where, merge_upsert, rows_to_delete, update_where
from lakeshore.session import work_dir
from lakeshore.sources.files import load
from lakeshore.sources.tables import (
    VersionNotFoundError,
    create_table,
    insert_into,
    overwrite_table,
    read_table,
    read_version,
    versions,
    write_table,
)

PEOPLE_COLUMNS = ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn", "salary"]
VALUE_COLUMNS = PEOPLE_COLUMNS[1:]

# The person table's declared columns; lastName carries its comment.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("middleName", T.StringType()),
        T.StructField("lastName", T.StringType(), metadata={"comment": "surname"}),
        T.StructField("gender", T.StringType()),
        T.StructField("birthDate", T.TimestampType()),
        T.StructField("ssn", T.StringType()),
        T.StructField("salary", T.IntegerType()),
    ]
)


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "people").select(*PEOPLE_COLUMNS)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "people_changes")


_P = ", ".join(f'"{c}"' if c != "birthDate" else "\"birthDate\" AT TIME ZONE 'UTC' AS \"birthDate\"" for c in PEOPLE_COLUMNS)

# ---------------------------------------------------------------- create / update / delete

PEOPLE_CREATE_TABLE_SQL = f"SELECT {_P} FROM people"


def people_create_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write people as version 0 of a new table (refusing an existing one) and read it back."""
    target = path or work_dir(spark, "people")
    write_table(read_people(spark, data_dir), target)
    return read_table(spark, target)


PEOPLE_UPDATE_WHERE_SQL = f"""
SELECT CASE WHEN id % 2 = 0 THEN id + 100 ELSE id END AS id, {_P.split(", ", 1)[1]} FROM people
"""


def people_update_where(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Version 1 of the people table: rows with an even id get id + 100."""
    target = path or work_dir(spark, "people")
    write_table(read_people(spark, data_dir), target)
    v = overwrite_table(update_where(read_table(spark, target), "id % 2 = 0", {"id": "id + 100"}), target)
    return read_version(spark, target, v)


PEOPLE_DELETE_WHERE_SQL = f"SELECT {_P} FROM people WHERE gender IS DISTINCT FROM 'M'"


def people_delete_where(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Version 1 of the people table without the rows whose gender is exactly 'M'."""
    target = path or work_dir(spark, "people")
    write_table(read_people(spark, data_dir), target)
    v = overwrite_table(delete_where(read_table(spark, target), "gender = 'M'"), target)
    return read_version(spark, target, v)


# ---------------------------------------------------------------- change feed

def last_change_per_id(
    changes: DataFrame, order: Sequence[str] = ("changed_at", "change_id"), per: Sequence[str] = ()
) -> DataFrame:
    """Net changes: repeated rows (same change_id) once; per non-null id only the last change by `order`.

    With `per` (e.g. ``("batch_id",)``) the reduction is done within each value of
    those columns, which are kept. Null-id changes are all kept, since no key ties
    them together. The reduction is a ``max_by`` aggregation, so an id changed very
    often is still reduced by many tasks before the shuffle.
    """
    per = list(per)
    distinct = changes.dropDuplicates(["change_id"])
    rec = F.struct(F.col("op"), *[F.col(c) for c in PEOPLE_COLUMNS])
    keyed = (
        distinct.where(F.col("id").isNotNull())
        .groupBy(*per, "id")
        .agg(F.max_by(rec, F.struct(*[F.col(c) for c in order])).alias("r"))
        .select(*per, "r.*")
    )
    return keyed.unionByName(distinct.where(F.col("id").isNull()).select(*per, "op", *PEOPLE_COLUMNS))


def apply_changes(table: DataFrame, net: DataFrame) -> DataFrame:
    """Merge net changes on id: upserts replace or insert the whole row (nulls included), deletes remove it.

    `net` comes from `last_change_per_id`, so it holds at most one row per non-null id.
    """
    return merge_upsert(
        table,
        net,
        ["id"],
        update={c: F.col(f"s.`{c}`") for c in VALUE_COLUMNS},
        insert={c: F.col(f"s.`{c}`") for c in PEOPLE_COLUMNS},
        delete_matched=F.col("s.op") == "delete",
        insert_when=F.col("s.op") == "upsert",
        source_unique=True,
    )


PEOPLE_UPSERT_SQL = f"""
WITH s0 AS (SELECT DISTINCT ON (change_id) * FROM people_changes WHERE batch_id = 1 AND op = 'upsert'),
s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
                       FROM s0 WHERE id IS NOT NULL) WHERE rn = 1
      UNION ALL SELECT * FROM s0 WHERE id IS NULL)
SELECT {_P} FROM people WHERE id NOT IN (SELECT id FROM s WHERE id IS NOT NULL)
UNION ALL SELECT {_P} FROM s
"""


def people_upsert(spark: SparkSession, data_dir: str, batch: int = 1, path: str | None = None) -> DataFrame:
    """Merge one change batch's upserts into people on id and read the new version back."""
    target = path or work_dir(spark, "people")
    write_table(read_people(spark, data_dir), target)
    source = read_changes(spark, data_dir).where((F.col("batch_id") == batch) & (F.col("op") == "upsert"))
    merged = apply_changes(read_table(spark, target), last_change_per_id(source))
    v = overwrite_table(merged, target)
    return read_version(spark, target, v)


def write_change_history(people: DataFrame, changes: DataFrame, path: str) -> None:
    """Write people once, and the net changes of every batch beside it, partitioned by batch.

    `people_at_version` reads any version from the two, so no batch rewrites the table.
    """
    write_table(people, f"{path}/people")
    net = last_change_per_id(changes, per=("batch_id",))
    write_table(net.select(*[c for c in net.columns if c != "batch_id"], "batch_id"), f"{path}/changes", ["batch_id"])


def people_at_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The people table after all change batches up to number `version` (the last one if not given).

    Versions bear the numbers of the batches: 0 is the table before any change, and
    a batch that is missing changes nothing. A version beyond the last batch raises
    VersionNotFoundError. Of each id only its last change up to the version is merged.
    """
    people, changes = read_table(spark, f"{path}/people"), read_table(spark, f"{path}/changes")
    last = changes.agg(F.max("batch_id")).first()[0] or 0
    if version is None:
        version = last
    if not 0 <= version <= last:
        raise VersionNotFoundError(f"the change feed at {path} has no version {version}")
    return apply_changes(people, last_change_per_batch(changes.where(F.col("batch_id") <= version)))


def last_change_per_batch(net: DataFrame) -> DataFrame:
    """Of the net changes of several batches, each id's last one, and all changes without an id."""
    row = F.struct("op", *PEOPLE_COLUMNS)
    keyed = net.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("key")).agg(F.max_by(row, "batch_id").alias("r"))
    return keyed.select("r.*").unionByName(net.where(F.col("id").isNull()).select("op", *PEOPLE_COLUMNS))


def _apply_sql(max_batch: int | None) -> str:
    cond = "" if max_batch is None else f" WHERE batch_id <= {max_batch}"
    return f"""
WITH c AS (SELECT DISTINCT ON (change_id) * FROM people_changes{cond}),
last AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, changed_at DESC,
                                                     change_id DESC) AS rn FROM c WHERE id IS NOT NULL) WHERE rn = 1),
after AS (SELECT {", ".join(f'"{c}"' for c in PEOPLE_COLUMNS)} FROM people WHERE id NOT IN (SELECT id FROM last)
          UNION ALL SELECT {", ".join(f'"{c}"' for c in PEOPLE_COLUMNS)} FROM last WHERE op = 'upsert'
          UNION ALL SELECT {", ".join(f'"{c}"' for c in PEOPLE_COLUMNS)} FROM c WHERE id IS NULL AND op = 'upsert')
"""


PEOPLE_APPLY_CHANGES_SQL = _apply_sql(None) + f"SELECT {_P} FROM after"
PEOPLE_VERSION_AS_OF_SQL = _apply_sql(5) + f"SELECT {_P} FROM after"


def people_apply_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The people table after every change batch, in order."""
    target = path or work_dir(spark, "people_versions")
    write_change_history(read_people(spark, data_dir), read_changes(spark, data_dir), target)
    return people_at_version(spark, target)


def people_version_as_of(spark: SparkSession, data_dir: str, version: int = 5, path: str | None = None) -> DataFrame:
    """The people table as it was after `version` change batches; an unknown version raises."""
    target = path or work_dir(spark, "people_versions")
    write_change_history(read_people(spark, data_dir), read_changes(spark, data_dir), target)
    return people_at_version(spark, target, version)


PEOPLE_CHANGE_AUDIT_SQL = (
    _apply_sql(None)
    + """
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'deleted' WHEN b.id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT * FROM people WHERE id IS NOT NULL) b
FULL JOIN (SELECT * FROM after WHERE id IS NOT NULL) a ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a."firstName" IS DISTINCT FROM b."firstName" OR a."middleName" IS DISTINCT FROM b."middleName"
   OR a."lastName" IS DISTINCT FROM b."lastName" OR a.gender IS DISTINCT FROM b.gender
   OR a."birthDate" IS DISTINCT FROM b."birthDate" OR a.ssn IS DISTINCT FROM b.ssn
   OR a.salary IS DISTINCT FROM b.salary
"""
)


def audit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids inserted, deleted or updated between two versions (null ids left out; null equals null)."""
    b = before.where(F.col("id").isNotNull()).withColumn("__b", F.lit(True)).alias("b")
    a = after.where(F.col("id").isNotNull()).withColumn("__a", F.lit(True)).alias("a")
    j = b.join(a, F.col("b.id") == F.col("a.id"), "full")
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | ~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
    change = (
        F.when(F.col("a.__a").isNull(), F.lit("deleted"))
        .when(F.col("b.__b").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
    )
    return j.select(F.coalesce(F.col("b.id"), F.col("a.id")).alias("id"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def people_change_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Which ids all change batches inserted, deleted or updated."""
    target = path or work_dir(spark, "people_versions")
    write_change_history(read_people(spark, data_dir), read_changes(spark, data_dir), target)
    return audit_changes(people_at_version(spark, target, 0), people_at_version(spark, target))


# ---------------------------------------------------------------- history

PEOPLE_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_id) * FROM people_changes WHERE id IS NOT NULL),
d AS (SELECT DISTINCT ON (id, changed_at) * FROM c ORDER BY id, changed_at, change_id DESC),
e AS (SELECT id, NULL::TIMESTAMPTZ AS since, true AS live, {{'a': "firstName", 'b': "middleName", 'c': "lastName", 'd': gender,
             'e': "birthDate", 'f': ssn, 'g': salary}} AS v FROM people
      UNION ALL
      SELECT id, changed_at, op = 'upsert', CASE WHEN op = 'upsert' THEN {{'a': "firstName", 'b': "middleName", 'c': "lastName",
             'd': gender, 'e': "birthDate", 'f': ssn, 'g': salary}} END FROM d),
s AS (SELECT *, lag(live) OVER w AS was_live, lag(v) OVER w AS was FROM e WINDOW w AS (PARTITION BY id ORDER BY since NULLS FIRST)),
b AS (SELECT * FROM s WHERE was_live IS NULL OR live <> was_live OR (live AND v IS DISTINCT FROM was)),
r AS (SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS ends FROM b)
SELECT id, v.a AS "firstName", v.b AS "middleName", v.c AS "lastName", v.d AS gender, v.e AT TIME ZONE 'UTC' AS "birthDate",
       v.f AS ssn, v.g AS salary, since AT TIME ZONE 'UTC' AS valid_from, ends AT TIME ZONE 'UTC' AS valid_to
FROM r WHERE live
"""


def record_history(people: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every person record with the time it held: the people columns, valid_from and valid_to.

    A record starts with its people row, valid_from null. An upsert that changes a
    value, or creates the record, begins a new state; a delete ends the current one.
    valid_to is null while a state holds. Repeated change rows count once, of
    changes at the same moment the one with the greatest change_id, and changes
    without an id not at all. A window follows each id through its own changes.
    """
    state = F.struct(*VALUE_COLUMNS)
    last = (
        changes.where(F.col("id").isNotNull())
        .groupBy("id", F.col("changed_at").alias("at"))
        .agg(F.max_by(F.struct("op", state.alias("state")), "change_id").alias("c"))
    )
    upserted = F.col("c.op") == "upsert"
    steps = people.select("id", F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("live"), state.alias("state")).union(
        last.select("id", "at", upserted, F.when(upserted, F.col("c.state")))
    )
    in_time = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first())
    # A deleted or not yet created record is a null state, so a change of state is a change of value.
    began = F.coalesce(F.lag("live").over(in_time), F.lit(False))
    turns = steps.withColumn("turn", (began != F.col("live")) | ~F.lag("state").over(in_time).eqNullSafe(F.col("state"))).where("turn")
    ended = turns.withColumn("valid_to", F.lead("at").over(in_time)).where("live")
    return ended.select("id", "state.*", F.col("at").alias("valid_from"), "valid_to")


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every person record from the people table and all its changes."""
    return record_history(read_people(spark, data_dir), read_changes(spark, data_dir))


# ---------------------------------------------------------------- other reads

PEOPLE_ROWS_TO_DELETE_SQL = f"""
SELECT {_P} FROM people p WHERE NOT EXISTS (SELECT 1 FROM people_changes c WHERE c.id = p.id)
"""


def people_rows_to_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows whose id never appears in the change feed: the candidates for deletion."""
    return rows_to_delete(read_people(spark, data_dir), read_changes(spark, data_dir), "id").select(*PEOPLE_COLUMNS)


PEOPLE_PREVIEW_SQL = f"SELECT {_P} FROM people ORDER BY id LIMIT 20"


def people_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n people with the smallest id (a top-k per task, then a merge; no full sort)."""
    return preview(read_people(spark, data_dir), n, order_by=["id"])


PEOPLE_PARTITIONED_TABLE_SQL = "SELECT " + _P.replace('"gender"', "nullif(gender, '') AS gender") + " FROM people"


def create_people_table(spark: SparkSession, name: str, location: str) -> str:
    """Create the catalog table of people: typed, commented columns, partitioned by gender."""
    return create_table(spark, name, PEOPLE_SCHEMA, partition_by=("gender",), location=location)


def people_partitioned_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Create the partitioned people catalog table, fill it, and read it back in declared column order."""
    table = name or f"people_by_gender_{uuid.uuid4().hex[:12]}"
    create_people_table(spark, table, work_dir(spark, table))
    insert_into(read_people(spark, data_dir), table)
    return spark.table(table).select(*PEOPLE_COLUMNS)


# ---------------------------------------------------------------- the change sequence

def change_sequence(ids: DataFrame, path: str) -> DataFrame:
    """Create a table from ids 5 to 9, add 100 to even ids, delete even ids, then upsert ids 0 to 19.

    Each step is a new version; returns every version read back by number as (version, id).
    """
    spark = ids.sparkSession
    base = ids.select(F.col("id").cast("long").alias("id"))
    write_table(base.where((F.col("id") >= 5) & (F.col("id") < 10)), path)
    overwrite_table(update_where(read_table(spark, path), "id % 2 = 0", {"id": "id + 100"}), path)
    overwrite_table(delete_where(read_table(spark, path), "id % 2 = 0"), path)
    source = base.where((F.col("id") >= 0) & (F.col("id") < 20))
    overwrite_table(merge_upsert(read_table(spark, path), source, ["id"]), path)
    parts = [read_version(spark, path, v).select(F.lit(v).alias("version"), "id") for v in versions(spark, path)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
