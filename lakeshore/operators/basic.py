"""Projections, filters, renames and small reshaping operators.

All of them are single projections or filters that Catalyst folds into the scan
or the next stage; none adds a shuffle except `distinct_values`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import snake_case, utf8_text
from lakeshore.functions.time import local_day_bounds_utc, local_wall_time


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Projection by SQL expressions with aliases, e.g. ``project(df, "value AS id")``."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def decode_payload(df: DataFrame, column: str = "value") -> DataFrame:
    """Replace a bytes column by its UTF-8 text, keeping every other column."""
    return df.withColumn(column, utf8_text(F.col(_q(column))))


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows where the condition is true."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of the given columns (nulls form a value of their own)."""
    return df.select(*[_q(c) for c in columns]).distinct()


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first `n` rows; with `order_by`, the `n` smallest by those columns (a top-k, not a sort)."""
    if order_by:
        df = df.orderBy(*[F.col(_q(c)).asc_nulls_last() for c in order_by])
    return df.limit(n)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename CamelCase columns to snake_case (DPUSeconds -> dpu_seconds). A name collision raises."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake_case renaming collides: {names}")
    return df.toDF(*names)


def to_local_time(df: DataFrame, columns: Sequence[str], tz: str = "Asia/Seoul") -> DataFrame:
    """Convert UTC timestamp columns to wall-clock times in `tz` (timestamp_ntz)."""
    out = df
    for c in columns:
        out = out.withColumn(c, local_wall_time(F.col(_q(c)), tz))
    return out


def filter_local_date(df: DataFrame, column: str, day: str | dt.date, tz: str = "Asia/Seoul") -> DataFrame:
    """Rows whose UTC timestamp falls on calendar day `day` in zone `tz`.

    Written as a range on the bare column, [local midnight, next local midnight)
    converted to UTC, so the bounds can be pushed to the scan.
    """
    start, end = local_day_bounds_utc(day, tz)
    c = F.col(_q(column))
    return df.where((c >= F.lit(start)) & (c < F.lit(end)))


def flatten_nested(df: DataFrame, column: str, keys: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
    """Expand a map column.

    Without `keys`: one row per entry as ``<column>_key`` / ``<column>_value``; a null
    or empty map keeps its row with both null. With `keys`: one column per key,
    null when the key is absent.
    """
    c = F.col(_q(column))
    if keys is None:
        rest = [_q(x) for x in df.columns if x != column]
        return df.select(*rest, F.explode_outer(c).alias(f"{column}_key", f"{column}_value"))
    return df.select(
        "*", *[F.try_element_at(c, F.lit(k)).alias(prefix + snake_case(k.lstrip("-").replace("-", "_"))) for k in keys]
    ).drop(column)
