"""The daily jobs: compute tags, merge the profile, export it and index it.

Each job takes a resolved catalog and a :class:`~tagweave.plans.store.TagStore`
and replaces whole days, so rerunning a day, or restarting after a stop at
any step, ends with the same tables. The catalog is read once per run.
Stored tag queries read whatever tables the session resolves their names
to; register the warehouse first (``sources.tables.register_warehouse``).
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.bitmaps import bitmap_agg, bucket_of
from tagweave.functions.values import (
    INDEX_TABLE_ORDER,
    CatalogError,
    index_table_of,
    missing_as_default,
    plain_uid,
    typed_value_strict,
    uid_is_valid,
    value_type_of,
)
from tagweave.operators.catalog_ops import TagDef, computable_tags, profile_tags, tag_of_task
from tagweave.operators.profile import pivot_profile, serving_cells, unpivot_profile
from tagweave.operators.tag_values import (
    Rule,
    catalog_rules,
    stored_tag_rows,
    tag_values,
    validate_business_date,
)
from tagweave.plans.store import INDEX_VALUE_TYPES, TagStore, checked_identifier, index_table_name
from tagweave.sources.catalog import Catalog

log = logging.getLogger(__name__)


# -- one tag ----------------------------------------------------------------------


def tag_day_values(spark: SparkSession, tag: TagDef, rules: list[Rule], dt: str) -> DataFrame:
    """One tag's day as stored: (uid text, tag_value of the tag's type)."""
    validate_business_date(dt)
    value_type_of(tag.value_type)
    if tag.task_sql is None or not tag.task_sql.strip():
        raise CatalogError(f"task {tag.task_id} has no stored query")
    return stored_tag_rows(tag_values(spark, tag.task_sql, rules, dt), tag.value_type)


def tag_day_text(spark: SparkSession, tag: TagDef, rules: list[Rule], dt: str) -> DataFrame:
    """The same rows with ``tag_value`` rendered as text, without storing them."""
    return tag_day_values(spark, tag, rules, dt).select(
        "uid", F.col("tag_value").cast("string").alias("tag_value")
    )


ERASED = "erased_users"


def add_erased_users(store: TagStore, ids: Sequence[int]) -> None:
    """Put users on the store's list of those that no tag day may hold again."""
    rows = store.spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    rows.coalesce(1).write.mode("append").parquet(store.location(ERASED))


def without_erased_users(store: TagStore, rows: DataFrame) -> DataFrame:
    """Rows whose ``uid``, without spaces around it and leading zeros, is on no erasure list of the store."""
    folder = store.spark._jvm.org.apache.hadoop.fs.Path(store.location(ERASED))
    if not folder.getFileSystem(store.spark._jsc.hadoopConfiguration()).exists(folder):
        return rows
    listed = store.spark.read.schema("user_id bigint").parquet(store.location(ERASED))
    keys = listed.select(F.col("user_id").cast("string").alias("erased_key"))
    return rows.join(keys, plain_uid(F.col("uid")) == F.col("erased_key"), "left_anti")


def store_tag_day(
    spark: SparkSession, store: TagStore, tag: TagDef, rules: list[Rule], dt: str
) -> str:
    """Compute and store one day of one tag; returns the table name."""
    rows = tag_day_values(spark, tag, rules, dt)
    checked_identifier(tag.table_name)
    table = store.ensure_tag_table(tag)
    store.replace_day(table, without_erased_users(store, rows), dt)
    return table


def read_tag_day(store: TagStore, table: str, dt: str) -> DataFrame:
    return store.read_day(table, dt).select(
        "uid", F.col("tag_value").cast("string").alias("tag_value"), "dt"
    )


def compute_tag(
    spark: SparkSession, catalog: Catalog, store: TagStore, task_id: int, dt: str
) -> DataFrame:
    """Compute one task's tag for ``dt`` and store that day; returns the stored day.

    The tag is the lowest tag id on the task; the task runs even when it is
    disabled. The day is replaced, so an empty result empties it and other
    days stay as they were.
    """
    validate_business_date(dt)
    tag = tag_of_task(catalog, task_id)
    rules = catalog_rules(catalog).get(task_id, [])
    table = store_tag_day(spark, store, tag, rules, dt)
    return read_tag_day(store, table, dt)


# -- all tags of a day ------------------------------------------------------------


@dataclass
class DayRun:
    """What a run over the enabled tags of one day did."""

    dt: str
    computed: list[TagDef] = field(default_factory=list)
    skipped: list[tuple[int, str]] = field(default_factory=list)
    failed: list[tuple[int, str]] = field(default_factory=list)


@dataclass
class ResolvedCatalog:
    """The catalog read once: tags to compute, skipped tags and rules."""

    tags: list[TagDef]
    skipped: list[tuple[int, str]]
    rules: dict[int, list[Rule]]

    @classmethod
    def read(cls, catalog: Catalog) -> ResolvedCatalog:
        tags, skipped = computable_tags(catalog)
        return cls(tags, skipped, catalog_rules(catalog))


def compute_enabled_tags_for_day(
    spark: SparkSession,
    resolved: ResolvedCatalog,
    store: TagStore,
    dt: str,
    done: set[str] | None = None,
    max_parallel: int = 8,
    on_finished=None,
) -> DayRun:
    """Store day ``dt`` of every computable enabled tag.

    Tags are independent Spark jobs; up to ``max_parallel`` of them are
    submitted at once so small tags share the cluster instead of queueing.
    A failing tag is reported and does not stop or change the others. Tags
    named in ``done`` were finished by an earlier attempt of the same run
    and are not recomputed.
    """
    validate_business_date(dt)
    run = DayRun(dt=dt, skipped=list(resolved.skipped))
    todo = [t for t in resolved.tags if done is None or t.table_name not in done]
    for tag in resolved.tags:
        if tag not in todo:  # a new session may not know the table yet
            store.ensure_tag_table(tag)

    def one(tag: TagDef) -> tuple[TagDef, str | None]:
        try:
            store_tag_day(spark, store, tag, resolved.rules.get(tag.task_id, []), dt)
        except Exception as exc:  # reported per tag; other tags go on
            log.warning("tag %s failed for %s: %s", tag.code, dt, exc)
            return tag, (str(exc).splitlines()[0] if str(exc) else repr(exc))
        if on_finished is not None:
            on_finished(tag)
        return tag, None

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        outcomes = dict((t.id, err) for t, err in pool.map(one, todo))
    for tag in resolved.tags:
        err = outcomes.get(tag.id)
        if err is None:
            run.computed.append(tag)
        else:
            run.failed.append((tag.id, err))
    for tag_id, reason in run.skipped:
        log.info("tag %s skipped: %s", tag_id, reason)
    return run


def raise_if_failed(run: DayRun) -> None:
    """An incomplete day is an error; the tags that did finish stay stored."""
    if run.failed:
        raise RuntimeError(f"tags failed for {run.dt}: {run.failed}")


RUN_REPORT = "tag_run_report"


def record_day_run(spark: SparkSession, store: TagStore, run: DayRun) -> None:
    """Replace the day's run report: each tag computed, skipped or failed, with a reason."""
    if not store.exists(RUN_REPORT):
        store._create_partitioned(
            RUN_REPORT, "tag_id BIGINT, tag_code STRING, status STRING, reason STRING", None
        )
    rows = [(t.id, t.table_name, "computed", None) for t in run.computed]
    rows += [(tag_id, None, "skipped", reason) for tag_id, reason in run.skipped]
    rows += [(tag_id, None, "failed", reason) for tag_id, reason in run.failed]
    report = spark.createDataFrame(
        rows, "tag_id bigint, tag_code string, status string, reason string"
    )
    store.replace_day(RUN_REPORT, report, run.dt)


def stored_long_rows(store: TagStore, tags: list[TagDef], dt: str) -> DataFrame:
    """One day of the given tags' tables stacked as (uid, tag_code, tag_value text).

    One ``UNION ALL`` statement is analysed once, whatever the number of
    tags; each branch prunes its table to the day's partition.
    """
    if not tags:
        raise CatalogError("no tag is enabled")
    branches = [
        f"SELECT uid, '{checked_identifier(t.table_name)}' AS tag_code, "
        f"CAST(tag_value AS STRING) AS tag_value FROM {store.qualified(t.table_name)} "
        "WHERE dt = :dt"
        for t in tags
    ]
    return store.spark.sql("\nUNION ALL\n".join(branches), args={"dt": dt})


def day_run_rows(store: TagStore, run: DayRun) -> DataFrame:
    """Stored rows of a day run as (tag_code, uid, tag_value, dt)."""
    return stored_long_rows(store, run.computed, run.dt).select(
        "tag_code", "uid", "tag_value", F.lit(run.dt).alias("dt")
    )


# -- profile, export, index -------------------------------------------------------


def build_profile(store: TagStore, long_rows: DataFrame, tags: list[TagDef], dt: str) -> str:
    """Merge one day of the tags into the day's profile table and replace it.

    Raises before writing when no tag is enabled, so the old profile stays.
    """
    validate_business_date(dt)
    codes = [t.table_name for t in tags]
    if not codes:
        raise CatalogError("no tag is enabled; the profile is left as it was")
    return store.replace_profile(pivot_profile(long_rows, codes), dt)


def sorted_serving_copy(profile: DataFrame) -> DataFrame:
    """Serving rows (NULL as '') range-partitioned and sorted by uid.

    Range partitions are written as files in partition order, so files and
    rows within them follow uid order.
    """
    return serving_cells(profile).repartitionByRange("uid").sortWithinPartitions("uid")


def export_profile(store: TagStore, serving: TagStore, dt: str) -> str:
    """Replace the day's serving copy with the stored profile, sorted by uid."""
    profile = store.read_profile(dt)
    return serving.replace_profile(sorted_serving_copy(profile), dt)


def export_profile_jdbc(
    profile: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    create_table_options: str | None = None,
    batch_size: int = 500,
    max_writers: int = 4,
) -> None:
    """Replace a relational serving table with the profile over JDBC.

    The table is dropped and recreated with the profile's all-text schema,
    then filled in batches of ``batch_size`` rows by at most ``max_writers``
    connections without a transaction. ``create_table_options`` carries
    engine clauses of the target database.
    """
    writer = (
        sorted_serving_copy(profile)
        .write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_writers))
        .option("isolationLevel", "NONE")
    )
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=dict(properties or {}))


def invalid_uids(profile: DataFrame) -> list[str | None]:
    """One user id that is no integer, which may be NULL, or an empty list."""
    return [r["uid"] for r in profile.where(~uid_is_valid(F.col("uid"))).select("uid").limit(1).collect()]


def index_rows(profile: DataFrame, tags: list[TagDef]) -> DataFrame:
    """Bitmaps of one index table's tags: (tag_code, tag_value typed, bucket, bitmap).

    Missing and empty cells are read as '0' and join real zeros. Values are
    converted to the table's type before grouping, so texts that convert to
    one number share one set.
    """
    codes = [t.table_name for t in tags]
    long_rows = unpivot_profile(profile, codes)
    defaulted = missing_as_default(F.col("tag_value"))
    typed = None
    for t in tags:
        branch = typed_value_strict(defaulted, t.value_type, f"value of {t.table_name}")
        typed = (F.when(F.col("tag_code") == F.lit(t.table_name), branch) if typed is None
                 else typed.when(F.col("tag_code") == F.lit(t.table_name), branch))
    rows = long_rows.select(
        "tag_code", typed.alias("tag_value"), F.col("uid").cast("bigint").alias("user_id")
    )
    return rows.groupBy("tag_code", "tag_value", bucket_of(F.col("user_id")).alias("bucket")).agg(
        bitmap_agg(F.col("user_id")).alias("bitmap")
    )


def empty_index_rows(spark: SparkSession, index_table: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("tag_code", T.StringType()),
            T.StructField("tag_value", T.StringType()),
            T.StructField("bucket", T.LongType()),
            T.StructField("bitmap", T.BinaryType()),
        ]
    )
    return spark.createDataFrame([], schema).withColumn(
        "tag_value", F.col("tag_value").cast(INDEX_VALUE_TYPES[index_table])
    )


def build_bitmap_index(spark: SparkSession, store: TagStore, tags: list[TagDef], dt: str) -> None:
    """Replace day ``dt`` of the four index tables from the stored profile.

    Every profile uid must be a plain decimal integer that fits 64 bits; the
    job checks them all before writing anything. Each table is replaced,
    also one with no enabled tag, so a rerun never leaves stale rows.
    """
    validate_business_date(dt)
    profile = store.read_profile(dt)
    if bad := invalid_uids(profile):
        raise ValueError(f"profile of {dt} holds a user id that is no integer: {bad[0]!r}")
    store.ensure_index_tables()
    usable = [t for t in tags if t.value_type in ("1", "2", "3", "4")]

    def one(index_table: str) -> None:
        mine = [t for t in usable if index_table_of(t.value_type) == index_table]
        rows = index_rows(profile, mine) if mine else empty_index_rows(spark, index_table)
        store.replace_day(index_table_name(index_table), rows, dt)

    # The four tables are independent jobs over the same stored profile.
    with ThreadPoolExecutor(max_workers=len(INDEX_TABLE_ORDER)) as pool:
        list(pool.map(one, INDEX_TABLE_ORDER))


def index_user_counts(store: TagStore, dt: str) -> DataFrame:
    """Users per (tag_code, tag_value) of the stored index of ``dt``."""
    return store.read_index(dt).groupBy("tag_code", "tag_value").agg(
        F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("user_count")
    )


# -- whole runs -------------------------------------------------------------------


def daily_profile_refresh(
    spark: SparkSession,
    catalog: Catalog,
    store: TagStore,
    serving: TagStore,
    dt: str,
    run_id: str | None = None,
) -> DayRun:
    """Whole daily run: tag days, profile, serving copy and index of ``dt``.

    Finished tags are recorded under ``run_id``, if one is given; restarting
    with the same id skips tags already stored and redoes the rest. Every step
    replaces whole days, so no row is ever duplicated.
    """
    validate_business_date(dt)
    resolved = ResolvedCatalog.read(catalog)
    done, mark = None, None
    if run_id is not None:
        done = store.finished_items("daily", run_id, dt)
        mark = lambda tag: store.mark_finished("daily", run_id, dt, tag.table_name)
    run = compute_enabled_tags_for_day(spark, resolved, store, dt, done=done, on_finished=mark)
    record_day_run(spark, store, run)
    raise_if_failed(run)
    build_profile(store, stored_long_rows(store, run.computed, dt), run.computed, dt)
    export_profile(store, serving, dt)
    build_bitmap_index(spark, store, run.computed, dt)
    return run


def date_range(first: str, last: str) -> list[str]:
    start = datetime.date.fromisoformat(validate_business_date(first))
    end = datetime.date.fromisoformat(validate_business_date(last))
    if start > end:
        raise ValueError(f"first date {first} is after last date {last}")
    return [(start + datetime.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def backfill_tag_dates(
    spark: SparkSession,
    catalog: Catalog,
    store: TagStore,
    task_id: int,
    first: str,
    last: str,
    run_id: str | None = None,
) -> DataFrame:
    """Recompute one tag for every day of an inclusive range, each day replaced.

    Finished days are recorded under ``run_id``, so a restart with the same
    id continues where it stopped. Returns the stored rows of the range.
    """
    days = date_range(first, last)
    tag = tag_of_task(catalog, task_id)
    rules = catalog_rules(catalog).get(task_id, [])
    store.ensure_tag_table(tag)
    done = store.finished_items("backfill", run_id, str(task_id)) if run_id is not None else set()
    for day in days:
        if day in done:
            continue
        store_tag_day(spark, store, tag, rules, day)
        if run_id is not None:
            store.mark_finished("backfill", run_id, str(task_id), day)
    return store.table(tag.table_name).where(F.col("dt").between(first, last)).select(
        "uid", F.col("tag_value").cast("string").alias("tag_value"), "dt"
    )


def profile_schema_drift(old: DataFrame, new: DataFrame) -> list[tuple[str, bool, bool, int | None]]:
    """Tag columns present in either of two profiles, where, and their new position."""
    old_cols = [c for c in old.columns if c != "uid"]
    new_cols = [c for c in new.columns if c != "uid"]
    names = old_cols + [c for c in new_cols if c not in old_cols]
    return [
        (c, c in old_cols, c in new_cols, new_cols.index(c) + 1 if c in new_cols else None)
        for c in names
    ]


def with_task_status(catalog: Catalog, statuses: dict[int, str]) -> Catalog:
    """The catalog with some tasks' status changed, as an operator would toggle them."""
    status = F.col("task_status")
    for task_id, value in statuses.items():
        status = F.when(F.col("id") == F.lit(task_id), F.lit(value)).otherwise(status)
    tasks = catalog.task_info.withColumn("task_status", status)
    return Catalog(catalog.tag_info, tasks, catalog.task_tag_rule)
