"""Estimates over the stored rows and the warehouse, as functions of (spark, folder)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators.estimates import approx_daily_active, approx_quantiles, approx_value_users
from tagweave.plans.profile_reports import DEFAULT_DT, day_rows
from tagweave.session import utc_session
from tagweave.sources.tables import read_table

SPEND_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_tag_value_users(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Estimated users per tag value present on ``dt``."""
    return approx_value_users(day_rows(spark, base_dir, dt))


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily active logged-in users and devices per UTC date of the log."""
    with utc_session(spark):
        return approx_daily_active(read_table(spark, base_dir, "behavior_log"))


def spend_30d(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Per user, the exact non-cancelled amount of distinct orders created in (dt-30, dt]."""
    end = datetime.date.fromisoformat(dt)
    start = end - datetime.timedelta(days=30)
    with utc_session(spark):
        orders = read_table(spark, base_dir, "trade_orders")
        day = F.to_date("create_time")
        window = orders.where(
            (F.col("order_status") != F.lit("1003"))
            & (day > F.lit(start))
            & (day <= F.lit(end))
        ).select("order_id", "user_id", "total_amount").distinct()
        return window.groupBy("user_id").agg(F.sum("total_amount").alias("amount"))


def approx_spend_quantiles(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Estimated quantiles of 30-day spend per user, to set spend-tag bands."""
    amounts = spend_30d(spark, base_dir, dt)
    q = approx_quantiles(amounts, "amount", SPEND_PROBABILITIES)
    return q.select(F.col("p").cast("double"), F.col("amount").cast("decimal(26,2)"))
