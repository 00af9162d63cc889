"""Jobs over regional population CSV files delivered in the EUC-KR charset.

The files arrive as rows of ``csv_drops (file_name, arrived_at, content)``. They
are decoded and parsed inside Spark, one task per group of files, so the work
grows with the number of files rather than passing through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_ws
from lakeshore.operators.basic import distinct_values
from lakeshore.sources.csv_content import REGIONAL_COLUMNS, parse_csv_content
from lakeshore.sources.files import load

# Province selected by the row filter.
PROVINCE = "가람도"


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "csv_drops")


def regional_rows(drops: DataFrame) -> DataFrame:
    """Every CSV row of every file: file_name and the five text columns as read."""
    return parse_csv_content(drops.select("file_name", "content")).select("file_name", *REGIONAL_COLUMNS)


def province_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct province values exactly as read (no trimming), null included when present."""
    return distinct_values(regional_rows(read_drops(spark, data_dir)), "province")


def province_rows_filter(spark: SparkSession, data_dir: str, province: str = PROVINCE) -> DataFrame:
    """Rows whose province equals `province` exactly, with their file name."""
    rows = regional_rows(read_drops(spark, data_dir))
    return rows.where(F.col("province") == F.lit(province))


def parse_base_date(col: F.Column) -> F.Column:
    """A date written yyyy-MM-dd or yyyyMMdd; anything else, or an impossible date, gives null."""
    return (
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(r"^\d{8}$"), F.try_to_date(col, "yyyyMMdd"))
    )


def province_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and summed population per trimmed province and base date; every file counts, repeated bytes included."""
    rows = regional_rows(read_drops(spark, data_dir))
    typed = rows.select(
        strip_ws(F.col("province")).alias("province"),
        parse_base_date(F.col("base_date")).alias("base_date"),
        F.regexp_replace(F.col("population"), ",", "").try_cast("long").alias("population"),
    ).where(F.col("province").isNotNull() & (F.col("province") != "") & F.col("base_date").isNotNull())
    return typed.groupBy("province", "base_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("population").alias("population")
    )
