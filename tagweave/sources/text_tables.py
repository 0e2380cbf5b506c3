"""Tag and profile tables as tab-delimited text.

Files live under ``<root>/<database>/<table>`` partitioned by ``dt``, one row
a line. NULL is written as ``\\N``; a backslash, tab, line feed and carriage
return inside a value as ``\\b``, ``\\t``, ``\\n`` and ``\\r``. So every value
reads back unchanged, and a large file can be split at any line. Reading
always uses an explicit schema: nothing is inferred, and ``dt`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TAG_TEXT_SCHEMA = "uid string, tag_value string, dt string"

NULL_TEXT = "\\N"

# The backslash is written first and read last, so no text is ambiguous.
_ESCAPES = (("\\", "\\b"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def _encoded(column: str) -> Column:
    text = F.col(column).cast("string")
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL_TEXT))


def _decoded(text: Column) -> Column:
    value = text
    for plain, escaped in reversed(_ESCAPES):
        value = F.replace(value, F.lit(escaped), F.lit(plain))
    return F.when(text != NULL_TEXT, value)


def _lines(rows: DataFrame) -> Column:
    return F.concat_ws("\t", *[_encoded(c) for c in rows.columns if c != "dt"]).alias("value")


def write_text_table(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows with a ``dt`` column as day folders of tab-delimited text."""
    rows.select(_lines(rows), "dt").write.mode(mode).partitionBy("dt").text(path, lineSep="\n")


def replace_text_day(rows: DataFrame, path: str, dt: str) -> None:
    """Replace one day folder of a text table; other days are left alone."""
    rows.select(_lines(rows)).write.mode("overwrite").text(f"{path}/dt={dt}", lineSep="\n")


def read_text_table(spark: SparkSession, path: str, schema: str = TAG_TEXT_SCHEMA) -> DataFrame:
    """Read a tab-delimited table with the given schema (partition column last)."""
    fields = [f for f in StructType.fromDDL(schema) if f.name != "dt"]
    lines = spark.read.schema("value string, dt string").option("basePath", path).text(path, lineSep="\n")
    cells = F.split("value", "\t", -1)
    return lines.select(*[_decoded(cells[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)], "dt")
