"""Row-level changes as DataFrame-to-DataFrame operators.

Each returns the table's new contents; `lakeshore.sources.tables.overwrite_table`
publishes them as the next version. Conditions and assignments accept SQL text or
Columns. Like SQL's UPDATE/DELETE/MERGE, a row changes only where the condition is
true (null leaves it alone) and every assignment reads the old row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _expr(e: ColumnLike) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def update_where(df: DataFrame, condition: ColumnLike, assignments: Mapping[str, ColumnLike]) -> DataFrame:
    """Rewrite the assigned columns of rows where `condition` is true, in one projection."""
    cond = F.coalesce(_expr(condition), F.lit(False))
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns in assignments: {sorted(unknown)}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for name in df.columns:
        old = F.col(_q(name))
        if name in assignments:
            new = _expr(assignments[name]).cast(types[name])
            cols.append(F.when(cond, new).otherwise(old).alias(name))
        else:
            cols.append(old)
    return df.select(*cols)


def delete_where(df: DataFrame, condition: ColumnLike) -> DataFrame:
    """Drop rows where `condition` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(_expr(condition), F.lit(False)))


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Mapping[str, ColumnLike] | None = None,
    insert: Mapping[str, ColumnLike] | None = None,
    delete_matched: ColumnLike | None = None,
    insert_when: ColumnLike | None = None,
    source_unique: bool = False,
) -> DataFrame:
    """MERGE INTO target USING source ON equal keys: update matched rows, insert unmatched source rows.

    Expressions may refer to the sides as ``t`` and ``s``. With no `update`, matched
    rows take every source column of the same name; with no `insert`, inserted rows
    take every source column of the same name and null elsewhere. Null keys never
    match. A target row matched by two source rows raises an error, as in SQL.
    A null source value does overwrite.

    `delete_matched` deletes matched rows where it is true (WHEN MATCHED AND ...
    THEN DELETE); `insert_when` limits which unmatched source rows are inserted.
    `source_unique=True` skips the duplicate-match check for a source that has at
    most one row per non-null key by construction.

    The target is left-joined to the source, and source rows whose keys the target
    lacks are added. Spark sees the bytes of both sides, so a small source is
    broadcast and the target not shuffled, and skewed keys are split.
    """
    on = list(on)
    tcols = target.columns
    if update is None:
        update = {c: F.col(f"s.{_q(c)}") for c in tcols if c in source.columns and c not in on}
    if insert is None:
        insert = {c: F.col(f"s.{_q(c)}") for c in tcols if c in source.columns}
    types = {f.name: f.dataType for f in target.schema.fields}

    rows = target
    if not source_unique:
        # Keys that occur more than once in the source, with counts taken map-side first.
        repeated = source.groupBy(*[_q(k) for k in on]).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
        found = rows.alias("t").join(repeated.alias("r"), [F.col(f"t.{_q(k)}") == F.col(f"r.{_q(k)}") for k in on], "left")
        error = F.raise_error(F.lit("MERGE: a target row matched more than one source row")).cast("boolean")
        rows = found.where(F.when(F.col("r.__n").isNotNull(), error).otherwise(F.lit(True))).select("t.*")

    same = [F.col(f"t.{_q(k)}") == F.col(f"s.{_q(k)}") for k in on]
    joined = rows.alias("t").join(source.withColumn("__in_src", F.lit(True)).alias("s"), same, "left")
    matched = F.col("s.__in_src").isNotNull()
    if delete_matched is not None:
        joined = joined.where(~(matched & F.coalesce(_expr(delete_matched), F.lit(False))))
    old = {c: F.col(f"t.{_q(c)}") for c in tcols}
    updated = {c: F.when(matched, _expr(update[c]).cast(types[c])).otherwise(old[c]) if c in update else old[c] for c in tcols}

    new = source.alias("s").join(target.select(*[_q(k) for k in on]).alias("t"), same, "left_anti")
    if insert_when is not None:
        new = new.where(F.coalesce(_expr(insert_when), F.lit(False)))
    inserted = [(_expr(insert[c]) if c in insert else F.lit(None)).cast(types[c]).alias(c) for c in tcols]
    return joined.select(*[updated[c].alias(c) for c in tcols]).unionByName(new.select(*inserted))


def rows_to_delete(target: DataFrame, source: DataFrame, on: Sequence[str] | str, null_safe: bool = False) -> DataFrame:
    """Target rows whose key appears nowhere in the source (an anti join).

    Duplicated target rows all stay. Null keys match nothing, so a null-keyed target
    row is always returned; with ``null_safe=True`` null keys match each other.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return target.join(source.select(*keys), keys, "left_anti")
    t = target.alias("t")
    s = source.select(*keys).alias("s")
    cond = [F.col(f"t.{_q(k)}").eqNullSafe(F.col(f"s.{_q(k)}")) for k in keys]
    return t.join(s, cond, "left_anti")


def removed_objects(watched: DataFrame, listing: DataFrame, keys: Sequence[str] = ("bucket", "key")) -> DataFrame:
    """Watched objects missing from an object listing, compared exactly; every watch row counts."""
    return rows_to_delete(watched, listing, list(keys))
