"""Group the page log into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP = "INTERVAL 30 MINUTES"


def _runs(rows: DataFrame, start: Column, stop: Column, keys: list[str], gap: str) -> DataFrame:
    """Add ``run``, which counts the gaps before each row of ``keys``, in the order of start and log_id."""
    order = Window.partitionBy(*keys).orderBy(start, "first_log_id")
    late = start > F.lag(stop).over(order) + F.expr(gap)
    rows = rows.withColumn("late", F.coalesce(late, F.lit(False)).cast("int"))
    return rows.withColumn("run", F.sum("late").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("late")


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    first, last = F.struct("started_at", "first_log_id"), F.struct("ended_at", "last_log_id")
    return rows.groupBy(*keys, "run").agg(
        F.min(F.struct(first, "entry_page")).alias("first"), F.max(F.struct(last, "exit_page")).alias("last"),
        F.sum("events").alias("events"),
    ).select(
        *keys, "first.col1.started_at", "first.col1.first_log_id", "first.entry_page",
        "last.col1.ended_at", "last.col1.last_log_id", "last.exit_page", "events",
    )


def log_visits(log: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per visit: a visitor's events with no more than ``gap`` between two.

    The visitor is the user or, for anonymous events, the device. Copies of
    a log row count once. Events are first grouped within each hour, so that
    a very active account is spread over many tasks; then the parts that
    touch are joined, of which there are few for each hour.
    """
    events = log.select("log_id", "user_id", "device_id", "page_id", "ts").dropDuplicates(["log_id"])
    device = F.when(F.col("user_id").isNull(), F.col("device_id")).alias("device_id")
    rows = events.select(
        "user_id", device, F.date_trunc("hour", "ts").alias("hour"),
        F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
        F.col("log_id").alias("first_log_id"), F.col("log_id").alias("last_log_id"),
        F.col("page_id").alias("entry_page"), F.col("page_id").alias("exit_page"), F.lit(1).cast("bigint").alias("events"),
    )
    visitor = ["user_id", "device_id"]
    started, ended = F.col("started_at"), F.col("ended_at")
    parts = _merged(_runs(rows, started, ended, [*visitor, "hour"], gap), [*visitor, "hour"]).drop("hour")
    visits = _merged(_runs(parts, started, ended, visitor, gap), visitor)
    return visits.select(
        "first_log_id", "user_id", "device_id", "started_at", "ended_at", "events", "entry_page", "exit_page"
    )
