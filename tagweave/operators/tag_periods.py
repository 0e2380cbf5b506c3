"""Validity periods of tag values, and the values known before a date.

A period is a longest run of stored days on which a user keeps one value of
a tag. ``values`` have one row per (tag_code, dt, uid): tag_code, dt, uid,
tag_value, as ``duplicate_tag_max`` gives them; NULL means no value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = ["tag_code", "uid", "tag_value", "valid_from", "valid_to"]


def validity_periods(values: DataFrame, days: Sequence[str]) -> DataFrame:
    """The periods (``PERIOD``) of values over all stored ``days``."""
    numbers = values.sparkSession.createDataFrame([(d, i) for i, d in enumerate(sorted(set(days)))], "day string, number int")
    rows = values.where("tag_value IS NOT NULL").join(F.broadcast(numbers), F.col("dt") == F.col("day"))
    # Days in a row with one value have the same distance from their number among the value's days.
    order = Window.partitionBy("tag_code", "uid", "tag_value").orderBy("number")
    return rows.withColumn("run", F.col("number") - F.row_number().over(order)).groupBy("tag_code", "uid", "tag_value", "run").agg(
        F.min("dt").alias("valid_from"), F.max("dt").alias("valid_to")
    ).select(*PERIOD)


def merge_day(periods: DataFrame, days: Sequence[str], values: DataFrame, day: str) -> DataFrame:
    """The periods after ``day`` got the given values; ``days`` are those stored before, with or without it.

    What the periods said about the day is replaced. Only periods that touch
    the day are regrouped, at most three for a user and tag; the others pass.
    """
    before = max((d for d in days if d < day), default=None)
    after = min((d for d in days if d > day), default=None)
    touches = F.lit(False)
    if before is not None:
        touches |= (F.col("valid_from") < day) & (F.col("valid_to") >= before)
    if after is not None:
        touches |= (F.col("valid_from") <= after) & (F.col("valid_to") > day)
    touches |= (F.col("valid_from") <= day) & (F.col("valid_to") >= day)

    near = periods.where(touches)
    left = F.when(F.col("valid_from") < day, F.struct("tag_value", F.col("valid_from").alias("day")))
    right = F.when(F.col("valid_to") > day, F.struct("tag_value", F.col("valid_to").alias("day")))
    none = F.lit(None).cast("string")
    sides = near.select("tag_code", "uid", left.alias("left"), right.alias("right"), none.alias("own")).unionByName(
        values.where("tag_value IS NOT NULL").select(
            "tag_code", "uid", F.lit(None).cast("struct<tag_value: string, day: string>").alias("left"),
            F.lit(None).cast("struct<tag_value: string, day: string>").alias("right"), F.col("tag_value").alias("own"),
        )
    )
    joined = sides.groupBy("tag_code", "uid").agg(*[F.max(c).alias(c) for c in ("left", "right", "own")])
    keeps = lambda side: F.coalesce(F.col(side)["tag_value"] == F.col("own"), F.lit(False))
    period = lambda value, start, end: F.struct(value.alias("tag_value"), start.alias("valid_from"), end.alias("valid_to"))
    start = F.when(keeps("left"), F.col("left.day")).otherwise(F.lit(day))
    end = F.when(keeps("right"), F.col("right.day")).otherwise(F.lit(day))
    parts = F.array(
        F.when(F.col("left").isNotNull() & ~keeps("left"), period(F.col("left.tag_value"), F.col("left.day"), F.lit(before))),
        F.when(F.col("own").isNotNull(), period(F.col("own"), start, end)),
        F.when(F.col("right").isNotNull() & ~keeps("right"), period(F.col("right.tag_value"), F.lit(after), F.col("right.day"))),
    )
    regrouped = joined.select("tag_code", "uid", F.inline(F.filter(parts, lambda p: p.isNotNull())))
    return periods.where(~touches).select(*PERIOD).unionByName(regrouped.select(*PERIOD))


def with_values_before(rows: DataFrame, user: str, date: str, values: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Add a column for each tag code: the user's value on the latest stored day strictly before ``date``.

    Each user's days are gathered in one list per tag, as long as there are
    stored days at most, so that no row per order and day is made. Rows of
    users without an earlier value get NULL.
    """
    entry = lambda code: F.when(F.col("tag_code") == code, F.struct("dt", "tag_value"))
    known = values.where(F.col("tag_code").isin(*codes) & F.col("tag_value").isNotNull()).groupBy(
        F.col("uid").alias("known_uid")
    ).agg(*[F.sort_array(F.collect_list(entry(code))).alias(code) for code in codes])
    day = F.date_format(date, "yyyy-MM-dd")
    latest = lambda code: F.try_element_at(F.filter(code, lambda x: x["dt"] < day), F.lit(-1))["tag_value"]
    return rows.join(known, F.col(user).cast("string") == F.col("known_uid"), "left").select(
        *rows.columns, *[latest(code).alias(code) for code in codes]
    )
