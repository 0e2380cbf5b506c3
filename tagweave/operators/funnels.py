"""How far users get in a sequence of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import written


def _latest_before(events: DataFrame, value: Column) -> DataFrame:
    """Add ``latest``: the greatest ``value`` among the user's earlier events, by ts and log_id.

    Events are compared within each hour, and hours by their greatest value,
    so that a very active user is spread over many tasks.
    """
    hour = ["user_id", "hour"]
    order = Window.partitionBy(*hour).orderBy("ts", "log_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*hour).agg(F.max(value).alias("greatest"))
    hours = hours.select(*hour, F.max("greatest").over(earlier).alias("earlier"))
    inside = events.withColumn("inside", F.max(value).over(order))
    return inside.join(hours, hour).withColumn("latest", F.greatest("inside", "earlier")).drop("inside", "earlier")


def furthest_steps(log: DataFrame, steps: Sequence[str], hours: int) -> DataFrame:
    """(user_id, furthest_step, reached_at) of every user who reaches the first step.

    A step is reached by an event on its page that follows one of the step
    before, at most ``hours`` after the first step's event. Of all ways to
    reach an event the one that began last leaves the most time, so only its
    start is kept. Copies count once; events without a user or time are left out.
    """
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("page_id").isin(list(steps))
    events = log.where(known).select("log_id", "user_id", "page_id", "ts").dropDuplicates(["log_id"])
    events = events.withColumn("hour", F.date_trunc("hour", "ts"))
    events = events.withColumn("start", F.when(F.col("page_id") == steps[0], F.col("ts")))
    reached = []
    for number, page in enumerate(steps, 1):
        if number > 1:
            in_time = (F.col("page_id") == page) & (F.col("ts") <= F.col("latest") + F.expr(f"INTERVAL {hours} HOURS"))
            events = _latest_before(events, F.col("start")).withColumn("start", F.when(in_time, F.col("latest"))).drop("latest")
        events = written(events, "funnel-step")
        reached.append(events.where("start IS NOT NULL").groupBy("user_id").agg(F.min("ts").alias("at")).withColumn("step", F.lit(number)))
    every = reached[0]
    for step in reached[1:]:
        every = every.unionByName(step)
    return every.groupBy("user_id").agg(F.max("step").alias("furthest_step"), F.max_by("at", "step").alias("reached_at"))
