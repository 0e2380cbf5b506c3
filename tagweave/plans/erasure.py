"""Erase users from every store, and keep them out of later reruns.

A request first goes on the store's list of erased users, which jobs that
store tag days obey. Then every day with rows of these users is rewritten,
one store after the other. The rows to keep are written beside the day before
it is replaced, so a run that stops at any point goes on where it stopped
when it is started again with the same request name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.bitmaps import bucket_of
from tagweave.functions.values import plain_uid
from tagweave.operators.bitmap_index import decode_members, value_bitmaps
from tagweave.operators.catalog_ops import profile_tags
from tagweave.plans import tag_jobs
from tagweave.plans.history import table_versions
from tagweave.plans.index_reports import BITMAP_TABLE, write_bitmap_day
from tagweave.plans.store import TagStore, scratch_store
from tagweave.sources.catalog import load_catalog
from tagweave.sources.tables import read_tag_rows

TAG_DAYS = "stored_tag_days"
_REPORT = "store string, dt string, rows_before bigint, rows_after bigint, users_removed bigint"


def _listed(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of listed users (``left_semi``) or of all others (``left_anti``)."""
    keys = ids.select(F.col("user_id").cast("string").alias("erased_key"))
    return rows.join(keys, plain_uid(F.col("uid")) == F.col("erased_key"), how)


def without_members(index: DataFrame, ids: DataFrame) -> DataFrame:
    """A bitmap index without some users. Only the buckets that such users fall into are opened."""
    buckets = ids.select(bucket_of(F.col("user_id")).alias("bucket")).distinct()
    opened = decode_members(index.join(buckets, "bucket", "left_semi")).join(ids, "user_id", "left_anti")
    rebuilt = value_bitmaps(opened).select("tag_code", "tag_value", "bucket", "bitmap")
    return index.join(buckets, "bucket", "left_anti").select(*rebuilt.columns).unionByName(rebuilt)


@dataclass(frozen=True)
class Copy:
    """One kind of stored copy of user data: how a day is read, filtered and replaced."""

    name: str
    read: Callable[[str], DataFrame]
    keep: Callable[[DataFrame, DataFrame], DataFrame]
    removed: Callable[[DataFrame, DataFrame], int]
    replace: Callable[[DataFrame, str], object]


def _copies(store: TagStore, serving: TagStore) -> list[Copy]:
    keep = lambda rows, ids: _listed(rows, ids, "left_anti")
    removed = lambda rows, ids: _listed(rows, ids, "left_semi").select("uid").distinct().count()
    members = lambda index, ids: (
        decode_members(index.join(ids.select(bucket_of(F.col("user_id")).alias("bucket")).distinct(), "bucket", "left_semi"))
        .join(ids, "user_id", "left_semi").select("user_id").distinct().count()
    )
    day = lambda table: lambda dt: store.read_day(table, dt).drop("dt")
    ordered = lambda rows: rows.repartitionByRange("uid").sortWithinPartitions("uid")
    return [
        Copy("tag", day(TAG_DAYS), keep, removed, lambda rows, dt: store.replace_day(TAG_DAYS, rows, dt)),
        Copy("profile", store.read_profile, keep, removed, store.replace_profile),
        Copy("serving", serving.read_profile, keep, removed, lambda rows, dt: serving.replace_profile(ordered(rows), dt)),
        Copy("index", day(BITMAP_TABLE), without_members, members, lambda rows, dt: store.replace_day(BITMAP_TABLE, rows, dt)),
    ]


def erase(store: TagStore, serving: TagStore, ids: Sequence[int], days: Sequence[str], request: str) -> DataFrame:
    """Erase users from the stored days; returns the rows before and after of every store and day.

    Days without rows of these users are not rewritten. A finished request
    that is started again changes nothing.
    """
    spark = store.spark
    tag_jobs.add_erased_users(store, ids)
    users = spark.createDataFrame([(i,) for i in ids], "user_id bigint").distinct()
    report, done = f"erased_{request}", store.finished_items("erase_users", request, "day")
    for copy in _copies(store, serving):
        for dt in days:
            item = f"{copy.name}_{dt.replace('-', '')}"
            if item in done:
                continue
            kept = f"{report}_{item}"
            versions = table_versions(store, kept)
            if not any(versions.values()):
                rows = copy.read(dt)
                before, removed = rows.count(), copy.removed(rows, users)
                number = max(versions, default=0) + 1
                # The counts lie beside the rows, for a run that goes on later.
                note = spark.createDataFrame([(copy.name, dt, before, removed)], "store string, dt string, before bigint, removed bigint")
                note.coalesce(1).write.mode("append").parquet(store.location(f"{kept}_counts"))
                (copy.keep(rows, users) if removed else rows.limit(0)).write.parquet(f"{store.location(kept)}/{number}")
                versions = {number: True}
            stored = spark.read.parquet(f"{store.location(kept)}/{max(n for n, whole in versions.items() if whole)}")
            name, _, before, removed = spark.read.parquet(store.location(f"{kept}_counts")).first()
            if removed:
                copy.replace(stored, dt)
            line = [(name, dt, before, stored.count() if removed else before, removed)]
            spark.createDataFrame(line, _REPORT).coalesce(1).write.mode("append").parquet(store.location(report))
            store.mark_finished("erase_users", request, "day", item)
    return spark.read.schema(_REPORT).parquet(store.location(report)).dropDuplicates(["store", "dt"])


def store_all_copies(spark: SparkSession, sf_dir: str, store: TagStore, serving: TagStore, days: Sequence[str]) -> None:
    """Store the given days of all tag rows with their profile, serving copy and index, without erased users."""
    tags = profile_tags(load_catalog(spark, sf_dir))
    if not store.exists(TAG_DAYS):
        store._create_partitioned(TAG_DAYS, "row_id BIGINT, tag_code STRING, uid STRING, tag_value STRING", "all tag rows of a day")
    for dt in days:
        rows = tag_jobs.without_erased_users(store, read_tag_rows(spark, sf_dir).where(F.col("dt") == dt))
        store.replace_day(TAG_DAYS, rows, dt)
        tag_jobs.build_profile(store, rows, tags, dt)
        tag_jobs.export_profile(store, serving, dt)
        write_bitmap_day(store, rows, dt)


def erase_users(spark: SparkSession, sf_dir: str, ids: Sequence[int] = (10001, 10003, 10007, 10050)) -> DataFrame:
    """Store every day of the tag rows, then erase some users from all copies."""
    store = scratch_store(spark, "erasure")
    serving = TagStore(spark, store.root, store.database + "_serving")
    days = sorted(r["dt"] for r in read_tag_rows(spark, sf_dir).select("dt").distinct().collect())
    store_all_copies(spark, sf_dir, store, serving, days)
    return erase(store, serving, ids, days, "request")


ERASE_USERS_SQL = """
WITH enabled AS (
    SELECT lower(tag_code) AS tag_code FROM tag_info JOIN task_info ON tag_task_id = task_info.id WHERE task_status = '1'
), marked AS (
    SELECT *, regexp_replace(trim(uid, ' '), '^0+(.)', '\\1') IN ('10001', '10003', '10007', '10050') AS erased FROM tag_rows
), users AS (SELECT DISTINCT dt, uid, erased FROM marked WHERE tag_code IN (FROM enabled)
), members AS (
    SELECT DISTINCT dt, tag_code, coalesce(nullif(tag_value, ''), '0') AS tag_value, CAST(uid AS BIGINT) AS user_id, erased
    FROM marked WHERE regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
)
SELECT 'tag', dt, count(*), count_if(NOT erased), count(DISTINCT uid) FILTER (erased) FROM marked GROUP BY dt
UNION ALL SELECT kind, dt, count(*), count_if(NOT erased), count_if(erased) FROM users, (VALUES ('profile'), ('serving')) k(kind) GROUP BY ALL
UNION ALL SELECT 'index', dt, count(DISTINCT (tag_code, tag_value, user_id // 32768)),
    count(DISTINCT (tag_code, tag_value, user_id // 32768)) FILTER (NOT erased), count(DISTINCT user_id) FILTER (erased) FROM members GROUP BY dt
"""
