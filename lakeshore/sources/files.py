"""Plain sources: named Parquet tables in a folder, literal rows, id ranges, CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore.session import configure


def load(spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the Parquet table `name` from the folder `data_dir` (``<data_dir>/<name>.parquet``)."""
    configure(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | Sequence[str] | str) -> DataFrame:
    """Literal rows to a table. Given only column names, types are inferred from the values
    (text to string, whole numbers to 64-bit integers) and every column is nullable."""
    return spark.createDataFrame(list(rows), schema)


def id_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """The half-open range [start, end) as one column `id: long`."""
    return spark.range(start, end)


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """CSV files with a header, possibly in a legacy charset such as EUC-KR.

    Every column is a string unless a schema is given; no type inference.
    """
    configure(spark)
    reader = spark.read.option("header", header).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
