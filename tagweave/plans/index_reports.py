"""Bitmap index reports over one day of stored tag rows.

The index of a day holds, per (tag_code, tag_value, bucket), the bitmap of
user ids holding that value; NULL and '' values are read as '0' and rows
whose uid is no valid integer are left out (see ``uid_quarantine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.values import uid_problem
from tagweave.operators.bitmap_index import (
    decode_members,
    index_size,
    tag_row_bitmaps,
    value_counts,
)
from tagweave.plans.profile_reports import DEFAULT_DT, day_rows
from tagweave.plans.store import TagStore, scratch_store
from tagweave.sources.tables import read_tag_rows


def tag_value_bitmaps(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Per (tag_code, tag_value, bucket): the bitmap of its users and their count."""
    return tag_row_bitmaps(day_rows(spark, base_dir, dt))


def bitmap_members_decode(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, tag_code: str = "tg_base_gender"
) -> DataFrame:
    """Read one tag's bitmaps back as (tag_value, user_id) pairs."""
    index = tag_row_bitmaps(day_rows(spark, base_dir, dt).where(F.col("tag_code") == F.lit(tag_code)))
    return decode_members(index).select("tag_value", "user_id")


def bitmap_value_counts(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Users per tag value summed over its bucket rows, and the number of rows."""
    return value_counts(tag_row_bitmaps(day_rows(spark, base_dir, dt)))


def bitmap_index_size(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Stored size of the day's index per tag, to spot near-unique tags."""
    return index_size(tag_row_bitmaps(day_rows(spark, base_dir, dt)))


BITMAP_TABLE = "tag_value_bitmaps"


def ensure_bitmap_table(store: TagStore) -> None:
    if not store.exists(BITMAP_TABLE):
        store._create_partitioned(
            BITMAP_TABLE, "tag_code STRING, tag_value STRING, bucket BIGINT, bitmap BINARY", None
        )


def write_bitmap_day(store: TagStore, rows: DataFrame, dt: str) -> None:
    """Replace one day of the bitmap table with the bitmaps of ``rows``."""
    ensure_bitmap_table(store)
    store.replace_day(BITMAP_TABLE, tag_row_bitmaps(rows), dt)


def bitmap_day_summary(store: TagStore) -> DataFrame:
    return store.table(BITMAP_TABLE).groupBy("dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("members"),
    )


def bitmap_day_replace(
    spark: SparkSession,
    base_dir: str,
    replace_dt: str = "2026-02-27",
    tag_code: str = "tg_base_gender",
    store: TagStore | None = None,
) -> DataFrame:
    """Index every stored day, then replace one day by the bitmaps of one tag.

    Returns rows and members per day afterwards; other days are unchanged.
    """
    store = store or scratch_store(spark, "bitmaps")
    rows = read_tag_rows(spark, base_dir)
    days = [r["dt"] for r in rows.select("dt").distinct().orderBy("dt").collect()]
    for day in days:
        write_bitmap_day(store, rows.where(F.col("dt") == F.lit(day)), day)
    write_bitmap_day(
        store,
        rows.where((F.col("dt") == F.lit(replace_dt)) & (F.col("tag_code") == F.lit(tag_code))),
        replace_dt,
    )
    return bitmap_day_summary(store)


CHECKED_ROWS = "checked_tag_rows"


def store_checked_rows(store: TagStore, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store tag rows in two parts, by whether their uid is a usable integer; (valid rows, quarantine).

    Both are written in one pass, side by side. Rows of the quarantine have the ``reason``.
    """
    checked = rows.withColumn("reason", uid_problem(F.col("uid")))
    checked = checked.withColumn("part", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    folder = store.location(CHECKED_ROWS)
    checked.write.mode("overwrite").partitionBy("part").parquet(folder)
    stored = store.spark.read.schema(checked.schema).parquet(folder)
    return stored.where("part = 'valid'").drop("reason", "part"), stored.where("part = 'quarantine'").drop("part")


def uid_quarantine(spark: SparkSession, base_dir: str, store: TagStore | None = None) -> DataFrame:
    """Set rows with unusable uids aside and index all others; the quarantine, copies as often as stored."""
    store = store or scratch_store(spark, "checked")
    valid, quarantine = store_checked_rows(store, read_tag_rows(spark, base_dir))
    for day in [r["dt"] for r in valid.select("dt").distinct().orderBy("dt").collect()]:
        write_bitmap_day(store, valid.where(F.col("dt") == F.lit(day)), day)
    return quarantine.select("row_id", "tag_code", "dt", "uid", "reason")


# -- reference SQL ------------------------------------------------------------------
# DuckDB statements stating what the bitmap reports return on 2026-02-28:
# bitmaps are compared through the distinct (value, user) pairs they hold.

_VALID_ROWS_SQL = """
WITH v AS (
  SELECT tag_code,
         CASE WHEN tag_value IS NULL OR tag_value = '' THEN '0' ELSE tag_value END AS tag_value,
         CAST(uid AS BIGINT) AS user_id
  FROM tag_rows
  WHERE dt = '2026-02-28' AND regexp_full_match(uid, '[0-9]+')
    AND TRY_CAST(uid AS BIGINT) IS NOT NULL)
"""

BITMAP_VALUE_COUNTS_SQL = _VALID_ROWS_SQL + """
SELECT tag_code, tag_value, count(DISTINCT user_id)::BIGINT AS user_count,
       count(DISTINCT user_id >> 15)::BIGINT AS buckets
FROM v GROUP BY 1, 2
"""

BITMAP_MEMBERS_DECODE_SQL = _VALID_ROWS_SQL + """
SELECT DISTINCT tag_value, user_id FROM v WHERE tag_code = 'tg_base_gender'
"""

BITMAP_INDEX_SIZE_SQL = _VALID_ROWS_SQL + """
, b AS (SELECT tag_code, tag_value, user_id >> 15 AS bucket, count(DISTINCT user_id) AS m
        FROM v GROUP BY 1, 2, 3)
SELECT tag_code, count(DISTINCT tag_value)::BIGINT AS distinct_values,
       count(*)::BIGINT AS bucket_rows, sum(m)::BIGINT AS members,
       (4096 * count(*))::BIGINT AS bytes, (4096 * count(*) / sum(m))::DOUBLE AS bytes_per_member
FROM b GROUP BY 1
"""

BITMAP_DAY_REPLACE_SQL = """
WITH v AS (
  SELECT dt, tag_code,
         CASE WHEN tag_value IS NULL OR tag_value = '' THEN '0' ELSE tag_value END AS tag_value,
         CAST(uid AS BIGINT) AS user_id
  FROM tag_rows
  WHERE regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
    AND (dt <> '2026-02-27' OR tag_code = 'tg_base_gender')),
b AS (SELECT dt, tag_code, tag_value, user_id >> 15 AS bucket, count(DISTINCT user_id) AS m
      FROM v GROUP BY 1, 2, 3, 4)
SELECT dt, count(*)::BIGINT AS rows, sum(m)::BIGINT AS members FROM b GROUP BY dt
"""

UID_QUARANTINE_SQL = """
SELECT row_id, tag_code, dt, uid,
  CASE WHEN uid = '' THEN 'empty'
       WHEN starts_with(uid, '-') OR starts_with(uid, '+') THEN 'sign'
       WHEN regexp_matches(uid, '\\s') THEN 'space'
       WHEN regexp_full_match(uid, '[0-9]+') THEN 'range'
       ELSE 'not_a_number' END AS reason
FROM tag_rows
WHERE NOT (regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL)
"""
