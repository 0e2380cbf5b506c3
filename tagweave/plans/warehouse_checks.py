"""Are the order and log tables complete enough to compute tags from?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.plans import tag_queries
from tagweave.plans.profile_reports import DEFAULT_DT
from tagweave.plans.store import TagStore
from tagweave.session import utc_session
from tagweave.sources.tables import read_table

#: The checked tables, with the columns that identify a row and tell when it happened.
CHECKED = {"trade_orders": ("order_id", "create_time"), "behavior_log": ("log_id", "ts")}


def _arrivals(rows: DataFrame, users: DataFrame, table: str, key: str, time: str) -> DataFrame:
    """Counts of one table for every calendar day from its first to its last."""
    known = users.select(F.col("user_id").alias("known_id")).distinct()
    rows = rows.select("dt", key, "user_id", F.to_date(time).alias("happened"))
    counts = rows.join(known, F.col("user_id") == F.col("known_id"), "left").groupBy(F.to_date("dt").alias("day")).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(key)).alias("repeated_rows"),
        F.count_if(F.col("user_id").isNotNull() & F.col("known_id").isNull()).alias("unknown_users"),
        F.count_if(F.col("happened") < F.to_date("dt")).alias("late_rows"),
    )
    ends = rows.agg(F.to_date(F.min("dt")).alias("first"), F.to_date(F.max("dt")).alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(counts, "day", "left").na.fill(0).withColumn("table_name", F.lit(table))


def check_warehouse_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts, copies, unknown users and late rows of every arrival day, and whether the day is complete.

    A day is incomplete if nothing arrived, or less than half of the mean of
    the seven days before.
    """
    with utc_session(spark):
        users = read_table(spark, base_dir, "user_base")
        orders, events = (_arrivals(read_table(spark, base_dir, t), users, t, *c) for t, c in CHECKED.items())
        before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-7, -1)
        usual = F.when(F.count("*").over(before) == 7, F.avg("row_count").over(before))
        few = F.coalesce(F.col("row_count") < F.col("usual_rows") / 2, F.lit(False))
        return orders.unionByName(events).withColumn("usual_rows", usual).select(
            "table_name", F.col("day").cast("string").alias("dt"), "row_count", "repeated_rows", "unknown_users", "late_rows",
            "usual_rows", ((F.col("row_count") > 0) & ~few).alias("complete"),
        )


def refresh_complete_day(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, store: TagStore | None = None) -> DataFrame:
    """The daily run for ``dt``; raises before it stores anything if a table's day is missing or incomplete."""
    sound = check_warehouse_days(spark, base_dir).where((F.col("dt") == dt) & F.col("complete"))
    missing = set(CHECKED) - {r["table_name"] for r in sound.select("table_name").collect()}
    if missing:
        raise ValueError(f"{dt} is not complete in {', '.join(sorted(missing))}")
    return tag_queries.daily_profile_refresh(spark, base_dir, dt, store)


CHECK_WAREHOUSE_DAYS_SQL = """
WITH arrived AS (
  SELECT 'trade_orders' AS table_name, dt::DATE AS d, order_id AS id, user_id, (create_time AT TIME ZONE 'UTC')::DATE AS happened FROM trade_orders
  UNION ALL
  SELECT 'behavior_log', dt::DATE, log_id, user_id, (ts AT TIME ZONE 'UTC')::DATE FROM behavior_log
), days AS (
  SELECT table_name, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM arrived GROUP BY table_name
), counts AS (
  SELECT table_name, d, count(*) AS n, count(*) - count(DISTINCT id) AS copies,
    count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_base WHERE user_id IS NOT NULL)) AS strangers,
    count(*) FILTER (happened < d) AS late
  FROM arrived GROUP BY table_name, d
), filled AS (
  SELECT table_name, d, coalesce(n, 0) AS n, coalesce(copies, 0) AS copies, coalesce(strangers, 0) AS strangers, coalesce(late, 0) AS late
  FROM days LEFT JOIN counts USING (table_name, d)
), judged AS (
  SELECT a.*, (SELECT CASE WHEN count(*) = 7 THEN avg(b.n) END FROM filled b
    WHERE b.table_name = a.table_name AND b.d BETWEEN a.d - 7 AND a.d - 1) AS usual FROM filled a
)
SELECT table_name, d::VARCHAR AS dt, n AS row_count, copies AS repeated_rows, strangers AS unknown_users, late AS late_rows,
  usual AS usual_rows, n > 0 AND (usual IS NULL OR n >= usual / 2) AS complete
FROM judged
"""
