"""Exact ranks over whole tables, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import written


def _running(rows: DataFrame, amount: Column, *order: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all rows that come earlier in ``order``.

    Rows are sorted into ranges. Each range needs from the others only their
    sums, of which there is one for each.
    """
    ranged = rows.withColumn("amount", amount).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = written(ranged, "ranges")
    sums = ranged.groupBy("part").agg(F.sum("amount").alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("earlier") + F.coalesce(F.sum("amount").over(inside), F.lit(0))
    return ranged.join(F.broadcast(sums), "part").withColumn("before", before).drop("part", "amount", "earlier")


def with_rows_below(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows whose ``column`` is strictly smaller. ``column`` has no NULLs."""
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    below = _running(counts, F.col("rows"), F.col("value")).select("value", F.col("before").alias(name))
    return rows.join(below, F.col(column) == F.col("value")).drop("value")


def with_row_number(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``: the place of each row in ``order``, from 1."""
    return _running(rows, F.lit(1), *order).withColumn(name, F.col("before") + 1).drop("before")
