"""CSV held as bytes in a table column, e.g. files delivered into a landing table.

Each row's content is decoded with a legacy charset such as EUC-KR, split into
lines (\\r\\n or \\n), and every line after the header is parsed with Spark's CSV
parser: comma-separated, double-quoted fields may hold commas, blank lines are
skipped, all values are strings, and an empty field is null. Quoted fields
spanning lines are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header of the regional population files (province, district, base date,
# population, remark) and the English column names given to its fields.
REGIONAL_HEADER = ("시도", "시군구", "기준일자", "인구수", "비고")
# Files labelled EUC-KR often hold characters of its superset, which reads both.
KOREAN = "x-windows-949"

REGIONAL_COLUMNS = ("province", "district", "base_date", "population", "remark")


def parse_csv_content(
    df: DataFrame,
    content_col: str = "content",
    columns: Sequence[str] = REGIONAL_COLUMNS,
    encoding: str = KOREAN,
    keep: Sequence[str] = ("file_name",),
) -> DataFrame:
    """One row per CSV record of every content cell, fields named by position after `columns`.

    Kept columns (e.g. the file name) are carried onto every record, together
    with `line_no`, the record's line number in its file (header = 0). Decoding a
    legacy charset needs ``spark.sql.legacy.javaCharsets=true``, which
    `lakeshore.session.configure` sets.
    """
    text = F.decode(F.col(content_col), encoding)
    lines = df.select(*keep, F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"))
    body = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    schema = ", ".join(f"c{i} string" for i in range(len(columns)))
    rec = F.from_csv(F.col("line"), schema, {"sep": ",", "quote": '"', "escape": '"', "nullValue": ""})
    return body.select(*keep, "line_no", *[rec[f"c{i}"].alias(name) for i, name in enumerate(columns)])
