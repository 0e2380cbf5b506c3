"""Tag computations and stored-table jobs as functions of (spark, folder).

Each function reads the catalog and warehouse tables in ``base_dir``, runs
one job against a fresh store under the shared checkpoint folder and
returns what that job produced, read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.values import VALUE_TYPES
from tagweave.operators.catalog_ops import TagDef, profile_tags, tag_of_task
from tagweave.operators.tag_values import (
    catalog_rules,
    map_with_rules,
    passthrough_values,
    query_rows_as_text,
    run_tag_query,
)
from tagweave.plans import tag_jobs
from tagweave.plans.profile_reports import DEFAULT_DT, day_rows, profile_codes
from tagweave.plans.store import TagStore, profile_table_name, scratch_store
from tagweave.sources.catalog import Catalog, load_catalog
from tagweave.sources.tables import read_tag_rows, register_warehouse
from tagweave.sources.text_tables import read_text_table, write_text_table


def _warehouse(spark: SparkSession, base_dir: str) -> Catalog:
    register_warehouse(spark, base_dir)
    return load_catalog(spark, base_dir)


# -- one tag from the warehouse -------------------------------------------------


def tag_query_for_date(
    spark: SparkSession, base_dir: str, task_id: int = 302, dt: str = DEFAULT_DT
) -> DataFrame:
    """A task's stored query for ``dt``: (uid, query_value) rendered as text."""
    catalog = _warehouse(spark, base_dir)
    task = catalog.task_info.where(F.col("id") == task_id).select("task_sql").collect()
    if not task:
        raise ValueError(f"task {task_id} does not exist")
    return query_rows_as_text(run_tag_query(spark, task[0]["task_sql"], dt))


def tag_value_mapping(
    spark: SparkSession, base_dir: str, task_id: int = 101, dt: str = DEFAULT_DT
) -> DataFrame:
    """A task's raw values recoded to label texts by its rules."""
    catalog = _warehouse(spark, base_dir)
    tag = tag_of_task(catalog, task_id)
    rules = catalog_rules(catalog).get(task_id, [])
    mapped = map_with_rules(run_tag_query(spark, tag.task_sql, dt), rules)
    return mapped.select(
        F.col("uid").cast("string").alias("uid"),
        F.col("query_value").cast("string").alias("query_value"),
        "tag_value",
    )


def tag_value_passthrough(
    spark: SparkSession, base_dir: str, task_id: int = 201, dt: str = DEFAULT_DT
) -> DataFrame:
    """A task without usable rules: its raw values are the tag values."""
    catalog = _warehouse(spark, base_dir)
    tag = tag_of_task(catalog, task_id)
    return passthrough_values(spark, catalog, task_id, tag.task_sql, dt)


def task_tag_day(spark: SparkSession, base_dir: str, task_id: int, dt: str = DEFAULT_DT) -> DataFrame:
    """One task's tag for ``dt`` as compute_tag stores it, without storing it."""
    catalog = _warehouse(spark, base_dir)
    tag = tag_of_task(catalog, task_id)
    return tag_jobs.tag_day_text(spark, tag, catalog_rules(catalog).get(task_id, []), dt)


def tag_gender(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Gender labels from the user table, one row per stored user version."""
    return task_tag_day(spark, base_dir, 101, dt)


def tag_age_group(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Age-group labels as of ``dt`` from birthdays."""
    return task_tag_day(spark, base_dir, 102, dt)


def tag_day_page_views(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Log rows per logged-in user that arrived on ``dt``."""
    return task_tag_day(spark, base_dir, 201, dt)


def tag_active_days_7d(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Distinct active dates per user among rows arriving in the 7 days to ``dt``."""
    return task_tag_day(spark, base_dir, 202, dt)


def tag_main_os(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Each user's most used operating system on ``dt``, as a label."""
    return task_tag_day(spark, base_dir, 205, dt)


def tag_order_count_30d(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Distinct orders per user created in the 30 days to ``dt``."""
    return task_tag_day(spark, base_dir, 301, dt)


def tag_order_amount_30d(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Non-cancelled order amount per user over 30 days, as a whole number."""
    return task_tag_day(spark, base_dir, 302, dt)


def tag_last_order_date(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Each user's latest order date up to ``dt``."""
    return task_tag_day(spark, base_dir, 303, dt)


def tag_favorite_category_30d(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Each buyer's favourite category by quantity over 30 days, as a label."""
    return task_tag_day(spark, base_dir, 321, dt)


def page_view_tags(catalog: Catalog) -> list[TagDef]:
    """Enabled per-page view tags ('tg_page_<page>_7d') the daily run computes."""
    tags, _ = tag_jobs.computable_tags(catalog)
    return [
        t for t in tags if t.table_name.startswith("tg_page_") and t.table_name.endswith("_7d")
    ]


def tag_page_views_7d(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Views of each page per user over the 7 arrival days to ``dt``, every enabled page."""
    catalog = _warehouse(spark, base_dir)
    rules = catalog_rules(catalog)
    parts = [
        tag_jobs.tag_day_text(spark, t, rules.get(t.task_id, []), dt).select(
            F.lit(t.table_name).alias("tag_code"), "uid", "tag_value"
        )
        for t in page_view_tags(catalog)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_coverage_report(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Per mapped tag and raw value: query rows and the label its rules give."""
    catalog = _warehouse(spark, base_dir)
    rules = catalog_rules(catalog)
    tags, _ = tag_jobs.computable_tags(catalog)
    parts = []
    for t in tags:
        if not rules.get(t.task_id):
            continue
        mapped = map_with_rules(run_tag_query(spark, t.task_sql, dt), rules[t.task_id])
        parts.append(
            mapped.groupBy(F.col("query_value").cast("string").alias("query_value"))
            .agg(F.first("tag_value").alias("label"), F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(t.table_name).alias("tag_code"), "query_value", "label", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- stored-table jobs ----------------------------------------------------------


def compute_tag(
    spark: SparkSession, base_dir: str, task_id: int = 101, dt: str = DEFAULT_DT,
    store: TagStore | None = None,
) -> DataFrame:
    """Compute and store one day of one task's tag; the stored day read back."""
    catalog = _warehouse(spark, base_dir)
    store = store or scratch_store(spark, "tags")
    return tag_jobs.compute_tag(spark, catalog, store, task_id, dt)


def compute_enabled_tags_for_day(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, store: TagStore | None = None
) -> DataFrame:
    """Store day ``dt`` of every computable enabled tag; all stored rows of the day."""
    catalog = _warehouse(spark, base_dir)
    store = store or scratch_store(spark, "tags")
    run = tag_jobs.compute_enabled_tags_for_day(
        spark, tag_jobs.ResolvedCatalog.read(catalog), store, dt
    )
    tag_jobs.record_day_run(spark, store, run)
    tag_jobs.raise_if_failed(run)
    return tag_jobs.day_run_rows(store, run)


def tag_table_create(spark: SparkSession, base_dir: str, store: TagStore | None = None) -> DataFrame:
    """Create each enabled, typed tag's table if absent; describe the tables after."""
    catalog = load_catalog(spark, base_dir)
    store = store or scratch_store(spark, "tags")
    rows = []
    for tag in profile_tags(catalog):
        if tag.value_type not in VALUE_TYPES:
            continue
        table = store.ensure_tag_table(tag)
        rows.append((table, store.tag_value_type(table), store.table_comment(table)))
    return spark.createDataFrame(rows, "table_name string, value_type string, comment string")


def build_profile(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, store: TagStore | None = None
) -> DataFrame:
    """Merge one day of every enabled tag's stored rows into the day's profile table."""
    catalog = load_catalog(spark, base_dir)
    store = store or scratch_store(spark, "profiles")
    tags = profile_tags(catalog)
    tag_jobs.build_profile(store, day_rows(spark, base_dir, dt), tags, dt)
    return store.read_profile(dt)


def export_profile(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, store: TagStore | None = None
) -> DataFrame:
    """Publish the day's profile as an all-text serving copy sorted by uid."""
    store = store or scratch_store(spark, "profiles")
    build_profile(spark, base_dir, dt, store)
    serving = TagStore(spark, store.root, store.database + "_serving")
    tag_jobs.export_profile(store, serving, dt)
    return serving.read_profile(dt)


def export_reconcile(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Compare the profile with its serving copy: mismatches per column."""
    store = scratch_store(spark, "profiles")
    serving_rows = export_profile(spark, base_dir, dt, store)
    profile = store.read_profile(dt)
    return reconcile(profile, serving_rows)


def reconcile(profile: DataFrame, serving_rows: DataFrame) -> DataFrame:
    """Mismatches per column between a profile and a serving copy, NULL equal to ''."""
    cols = [c for c in profile.columns if c != "uid"]
    p = profile.select("uid", *[F.col(c).alias("p_" + c) for c in cols], F.lit(True).alias("_p"))
    s = serving_rows.select("uid", *[F.col(c).alias("s_" + c) for c in cols], F.lit(True).alias("_s"))
    joined = p.join(s, "uid", "full_outer")
    both = F.col("_p").isNotNull() & F.col("_s").isNotNull()
    aggs = [F.count(F.when(F.col("_p").isNull() | F.col("_s").isNull(), 1)).alias("uid")]
    for c in cols:
        differs = ~F.coalesce(F.col("p_" + c), F.lit("")).eqNullSafe(F.col("s_" + c))
        aggs.append(F.count(F.when(both & differs, 1)).alias(c))
    counts = joined.agg(*aggs)
    return counts.unpivot([], ["uid", *cols], "column_name", "mismatches").select(
        "column_name", F.col("mismatches").cast("bigint").alias("mismatches")
    )


def profile_sorted_by_uid(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """The serving copy in storage order with a 1-based sequence number.

    Storage order is file name order, then row order within a file; the
    sequence is each file's offset plus the row's index in the file, so no
    single task has to number all rows.
    """
    store = scratch_store(spark, "profiles")
    export_profile(spark, base_dir, dt, store)
    serving = TagStore(spark, store.root, store.database + "_serving")
    return storage_sequence(serving.table(profile_table_name(dt)))


def storage_sequence(table: DataFrame) -> DataFrame:
    rows = table.select(
        "uid",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return rows.join(offsets, "_file").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + 1).cast("bigint").alias("seq"),
        "uid",
    )


def build_bitmap_index(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, store: TagStore | None = None
) -> DataFrame:
    """Build the day's four bitmap index tables from its profile; the index read back."""
    catalog = load_catalog(spark, base_dir)
    store = store or scratch_store(spark, "index")
    tags = profile_tags(catalog)
    tag_jobs.build_profile(store, day_rows(spark, base_dir, dt), tags, dt)
    tag_jobs.build_bitmap_index(spark, store, tags, dt)
    return store.read_index(dt)


def daily_profile_refresh(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, store: TagStore | None = None
) -> DataFrame:
    """The whole daily run from the warehouse; users per indexed tag value."""
    catalog = _warehouse(spark, base_dir)
    store = store or scratch_store(spark, "daily")
    serving = TagStore(spark, store.root, store.database + "_serving")
    tag_jobs.daily_profile_refresh(spark, catalog, store, serving, dt)
    return tag_jobs.index_user_counts(store, dt)


def backfill_tag_dates(
    spark: SparkSession,
    base_dir: str,
    task_id: int = 201,
    first: str = "2026-02-22",
    last: str = "2026-02-28",
    store: TagStore | None = None,
) -> DataFrame:
    """Recompute one tag for each day of a range; the stored rows of the range."""
    catalog = _warehouse(spark, base_dir)
    store = store or scratch_store(spark, "backfill")
    return tag_jobs.backfill_tag_dates(spark, catalog, store, task_id, first, last)


def tag_day_overwrite(
    spark: SparkSession,
    base_dir: str,
    tag_code: str = "tg_base_gender",
    dt: str = "2026-02-27",
    write_dt: str = "2026-02-28",
) -> DataFrame:
    """Store every day of one tag's rows, then replace day ``write_dt`` with the
    rows of day ``dt``; the whole table afterwards."""
    store = scratch_store(spark, "tags")
    tag = TagDef(0, tag_code, tag_code, "3", 0, None, None)
    table = store.ensure_tag_table(tag)
    rows = read_tag_rows(spark, base_dir).where(F.col("tag_code") == F.lit(tag_code))
    days = [r["dt"] for r in rows.select("dt").distinct().orderBy("dt").collect()]
    for day in days:
        store.replace_day(table, rows.where(F.col("dt") == F.lit(day)), day)
    store.replace_day(table, rows.where(F.col("dt") == F.lit(dt)), write_dt)
    return store.table(table).select("uid", "tag_value", "dt")


def tag_text_table_roundtrip(
    spark: SparkSession, base_dir: str, tag_code: str = "tg_base_gender", dt: str = DEFAULT_DT
) -> DataFrame:
    """Write one tag day as tab-delimited text and read it back with a fixed schema."""
    store = scratch_store(spark, "text")
    rows = read_tag_rows(spark, base_dir).where(
        (F.col("tag_code") == F.lit(tag_code)) & (F.col("dt") == F.lit(dt))
    ).select("uid", "tag_value", "dt")
    path = store.location(tag_code)
    write_text_table(rows, path)
    return read_text_table(spark, path).where(F.col("dt") == F.lit(dt))


def profile_history_upsert(
    spark: SparkSession,
    base_dir: str,
    days: Sequence[str] | None = None,
    columns: Sequence[str] = ("tg_base_gender", "tg_order_count_30d"),
) -> DataFrame:
    """Merge every stored day's profile into a latest-profile table, one row per uid."""
    from tagweave.plans.history import merge_profile_days, read_history

    store = scratch_store(spark, "history")
    rows = read_tag_rows(spark, base_dir)
    if days is None:
        days = [r["dt"] for r in rows.select("dt").distinct().collect()]
    catalog = load_catalog(spark, base_dir)
    codes = profile_codes(catalog)
    from tagweave.operators.profile import pivot_profile

    merge_profile_days(store, {day: pivot_profile(rows.where(F.col("dt") == F.lit(day)), codes) for day in days})
    return read_history(store).select("uid", "updated_dt", *columns)


# -- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own
# names, stating what the tag computations above return for their default
# parameters (business date 2026-02-28). Instants are read as UTC dates.

_DAY = "CAST(timezone('UTC', {col}) AS DATE)"
_ORDER_DAY = _DAY.format(col="create_time")
_IN_30_DAYS = f"{_ORDER_DAY} > DATE '2026-01-29' AND {_ORDER_DAY} <= DATE '2026-02-28'"
_IN_7_ARRIVAL_DAYS = "dt > '2026-02-21' AND dt <= '2026-02-28'"


def _label_sql(task_id: int, key_type: str, value: str) -> str:
    """The label of the lowest-id rule of a task whose converted key equals ``value``."""
    return (
        "(SELECT t.tag_name FROM task_tag_rule r JOIN tag_info t ON t.id = r.sub_tag_id "
        f"WHERE r.task_id = {task_id} AND TRY_CAST(r.query_value AS {key_type}) = {value} "
        "ORDER BY r.id LIMIT 1)"
    )


TAG_GENDER_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid,
       {_label_sql(101, 'VARCHAR', 'upper(trim(u.gender))')} AS tag_value
FROM user_base u
"""

COMPUTE_TAG_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid,
       {_label_sql(101, 'VARCHAR', 'upper(trim(u.gender))')} AS tag_value,
       '2026-02-28' AS dt
FROM user_base u
"""

TAG_VALUE_MAPPING_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid, upper(trim(u.gender)) AS query_value,
       {_label_sql(101, 'VARCHAR', 'upper(trim(u.gender))')} AS tag_value
FROM user_base u
"""

TAG_AGE_GROUP_SQL = f"""
WITH q AS (
  SELECT user_id,
         CAST(floor((DATE '2026-02-28' - birthday) / 3652.5) * 10 AS INTEGER) AS v
  FROM user_base WHERE birthday IS NOT NULL)
SELECT CAST(user_id AS VARCHAR) AS uid, {_label_sql(102, 'INTEGER', 'q.v')} AS tag_value FROM q
"""

TAG_DAY_PAGE_VIEWS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, CAST(count(*) AS VARCHAR) AS tag_value
FROM behavior_log WHERE dt = '2026-02-28' AND user_id IS NOT NULL GROUP BY user_id
"""

TAG_VALUE_PASSTHROUGH_SQL = TAG_DAY_PAGE_VIEWS_SQL

TAG_ACTIVE_DAYS_7D_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid,
       CAST(count(DISTINCT {_DAY.format(col='ts')}) AS VARCHAR) AS tag_value
FROM behavior_log WHERE {_IN_7_ARRIVAL_DAYS} AND user_id IS NOT NULL GROUP BY user_id
"""

TAG_MAIN_OS_SQL = f"""
WITH c AS (
  SELECT user_id, os, count(*) AS n FROM behavior_log
  WHERE dt = '2026-02-28' AND user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, os) AS rk FROM c)
SELECT CAST(user_id AS VARCHAR) AS uid, {_label_sql(205, 'VARCHAR', 'r.os')} AS tag_value
FROM r WHERE rk = 1
"""

TAG_ORDER_COUNT_30D_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid, CAST(count(DISTINCT order_id) AS VARCHAR) AS tag_value
FROM trade_orders WHERE {_IN_30_DAYS} GROUP BY user_id
"""

TAG_ORDER_AMOUNT_30D_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid,
       CAST(CAST(sum(total_amount) AS DECIMAL(10,0)) AS VARCHAR) AS tag_value
FROM (SELECT DISTINCT order_id, user_id, total_amount FROM trade_orders
      WHERE order_status <> '1003' AND {_IN_30_DAYS})
GROUP BY user_id
"""

TAG_QUERY_FOR_DATE_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid, CAST(sum(total_amount) AS VARCHAR) AS query_value
FROM (SELECT DISTINCT order_id, user_id, total_amount FROM trade_orders
      WHERE order_status <> '1003' AND {_IN_30_DAYS})
GROUP BY user_id
"""

TAG_LAST_ORDER_DATE_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS uid, strftime(max({_ORDER_DAY}), '%Y-%m-%d') AS tag_value
FROM trade_orders WHERE {_ORDER_DAY} <= DATE '2026-02-28' GROUP BY user_id
"""

TAG_FAVORITE_CATEGORY_30D_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id, create_time FROM trade_orders),
q AS (
  SELECT o.user_id, l.category1_id, sum(l.sku_num) AS qty
  FROM o JOIN order_lines l ON o.order_id = l.order_id
  WHERE {_IN_30_DAYS.replace('create_time', 'o.create_time')}
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY qty DESC NULLS LAST,
                                   category1_id) AS rk FROM q)
SELECT CAST(user_id AS VARCHAR) AS uid, {_label_sql(321, 'INTEGER', 'r.category1_id')} AS tag_value
FROM r WHERE rk = 1
"""

TAG_PAGE_VIEWS_7D_SQL = f"""
WITH pages AS (
  SELECT lower(t.tag_code) AS tag_code,
         regexp_extract(lower(t.tag_code), '^tg_page_(.*)_7d$', 1) AS page
  FROM tag_info t JOIN task_info k ON k.id = t.tag_task_id
  WHERE k.task_status = '1' AND regexp_full_match(lower(t.tag_code), 'tg_page_.*_7d'))
SELECT p.tag_code, CAST(b.user_id AS VARCHAR) AS uid, CAST(count(*) AS VARCHAR) AS tag_value
FROM behavior_log b JOIN pages p ON b.page_id = p.page
WHERE {_IN_7_ARRIVAL_DAYS.replace('dt', 'b.dt')} AND b.user_id IS NOT NULL
GROUP BY 1, 2
"""

BACKFILL_TAG_DATES_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid, CAST(count(*) AS VARCHAR) AS tag_value, dt
FROM behavior_log
WHERE dt BETWEEN '2026-02-22' AND '2026-02-28' AND user_id IS NOT NULL
GROUP BY user_id, dt
"""
