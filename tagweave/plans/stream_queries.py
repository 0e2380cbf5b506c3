"""Streaming jobs run to completion over the given tables, as functions of (spark, folder).

Each function streams a table of ``base_dir`` with an available-now
trigger, so the query consumes everything present and stops; the same
code with a continuous trigger keeps the targets current as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagweave.plans.profile_reports import profile_codes
from tagweave.session import scratch_dir
from tagweave.sources.catalog import load_catalog
from tagweave.sources.tables import TAG_ROWS, read_table, table_path
from tagweave.streaming import carts
from tagweave.streaming import log_streams as ls

LOG = "behavior_log"


def table_stream(spark: SparkSession, base_dir: str, name: str) -> tuple[DataFrame, StructType]:
    """Stream a table that is a folder of part files, or one file among others."""
    table = read_table(spark, base_dir, name)
    path = table_path(base_dir, name)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return ls.file_stream(spark, base_dir, table.schema, glob=f"{name}.parquet"), table.schema
    return ls.file_stream(spark, path, table.schema), table.schema


def stream_deduplicated_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log after streaming the whole table: one row per log_id."""
    root = scratch_dir(spark, "stream")
    stream, schema = table_stream(spark, base_dir, LOG)
    ls.deduplicate_log(spark, stream, schema, f"{root}/clean_log", f"{root}/_ck/clean").awaitTermination()
    clean = spark.read.schema(schema).parquet(f"{root}/clean_log")
    return clean.select("log_id", "user_id", "page_id", "ts", "dt")


def stream_day_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per arrival day and user after streaming the whole log."""
    root = scratch_dir(spark, "stream")
    stream, _ = table_stream(spark, base_dir, LOG)
    ls.day_page_views(stream, f"{root}/day_pv", f"{root}/_ck/day_pv").awaitTermination()
    return ls.read_day_page_views(spark, f"{root}/day_pv")


def stream_last_active_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last active UTC date and distinct events per user after streaming the log."""
    root = scratch_dir(spark, "stream")
    stream, schema = table_stream(spark, base_dir, LOG)
    ls.deduplicate_log(spark, stream, schema, f"{root}/clean_log", f"{root}/_ck/clean").awaitTermination()
    clean = ls.file_stream(spark, f"{root}/clean_log", schema)
    ls.last_active(spark, clean, f"{root}/last_active", f"{root}/_ck/last_active").awaitTermination()
    return ls.read_last_active(spark, f"{root}/last_active")


def stream_profile_upsert(
    spark: SparkSession,
    base_dir: str,
    columns: tuple[str, ...] = ("tg_base_gender", "tg_visit_day_pv", "tg_order_count_30d"),
) -> DataFrame:
    """The serving profile kept current from streamed tag rows; three columns shown."""
    root = scratch_dir(spark, "stream")
    codes = profile_codes(load_catalog(spark, base_dir))
    stream, _ = table_stream(spark, base_dir, TAG_ROWS)
    ls.profile_upserts(stream, codes, f"{root}/profile", f"{root}/_ck/profile").awaitTermination()
    return ls.read_profile_upserts(spark, f"{root}/profile", codes).select("uid", *columns)


# -- reference SQL ------------------------------------------------------------------
# DuckDB statements for what the streams hold once the whole table is consumed.

STREAM_DEDUPLICATED_LOG_SQL = """
SELECT DISTINCT log_id, user_id, page_id, ts, dt FROM behavior_log
"""

STREAM_DAY_PAGE_VIEWS_SQL = """
SELECT dt, CAST(user_id AS VARCHAR) AS uid, count(*)::BIGINT AS views
FROM behavior_log WHERE user_id IS NOT NULL GROUP BY dt, user_id
"""

STREAM_LAST_ACTIVE_DATE_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid,
       strftime(max(CAST(timezone('UTC', ts) AS DATE)), '%Y-%m-%d') AS last_date,
       count(DISTINCT log_id)::BIGINT AS events
FROM behavior_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_PROFILE_UPSERT_SQL = """
WITH enabled AS (
  SELECT lower(tag_code) AS code FROM tag_info
  WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')),
r AS (SELECT * FROM tag_rows WHERE tag_code IN (SELECT code FROM enabled)),
last AS (SELECT uid, tag_code, max(dt) AS dt FROM r GROUP BY 1, 2),
cell AS (
  SELECT l.uid, l.tag_code, max(r.tag_value) AS v
  FROM last l JOIN r ON r.uid = l.uid AND r.tag_code = l.tag_code AND r.dt = l.dt
  GROUP BY 1, 2)
SELECT u.uid,
  max(v) FILTER (WHERE tag_code = 'tg_base_gender') AS tg_base_gender,
  max(v) FILTER (WHERE tag_code = 'tg_visit_day_pv') AS tg_visit_day_pv,
  max(v) FILTER (WHERE tag_code = 'tg_order_count_30d') AS tg_order_count_30d
FROM (SELECT DISTINCT uid FROM r) u LEFT JOIN cell c ON c.uid = u.uid
GROUP BY u.uid
"""


def stream_abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart additions without an order within a day, after streaming the whole log and all orders."""
    root = scratch_dir(spark, "stream")
    log, orders = (table_stream(spark, base_dir, name)[0] for name in (LOG, "trade_orders"))
    carts.match_carts(log, orders, f"{root}/carts", f"{root}/_ck/carts").awaitTermination()
    return carts.read_abandoned(spark, f"{root}/carts")


STREAM_ABANDONED_CARTS_SQL = """
SELECT DISTINCT log_id, user_id, ts FROM behavior_log b
WHERE action = 'cart_add' AND user_id IS NOT NULL AND ts <= (SELECT max(ts) FROM behavior_log) - INTERVAL 24 HOURS
    AND NOT EXISTS (
        FROM trade_orders o WHERE o.user_id = b.user_id AND o.create_time BETWEEN b.ts AND b.ts + INTERVAL 24 HOURS
    )
"""
