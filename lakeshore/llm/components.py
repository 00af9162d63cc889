"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach: rows (id, component), for rows (a, b) that link two ids.

    Each pass hangs every id's larger neighbours on its smallest neighbour, then
    its smaller ones, so paths shrink fast and end as stars around the smallest
    ids. Passes move each link a fixed number of times, whatever the size of a
    component, and every pass is written, so none is repeated when executors are
    lost. Ids without a link to another id are left out.
    """
    larger = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components"
    )
    before = None
    while True:
        both = larger.union(larger.select("low", "high")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("least"))
        hung = both.where("other > at").join(least, "at").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        ends = hung.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        larger = saved(ends.where("high <> low").distinct(), "components")
        now = larger.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return larger.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        larger.select("low", "low").distinct().toDF("id", "component")
    )
