"""Daily jobs, reruns, resumable backfills and streaming restarts at sf0.01."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagweave.operators.catalog_ops import profile_tags
from tagweave.plans import index_reports, tag_jobs
from tagweave.plans import tag_queries as tq
from tagweave.plans.profile_reports import day_rows
from tagweave.plans.store import TagStore, scratch_store
from tagweave.session import scratch_dir
from tagweave.sources.catalog import load_catalog
from tagweave.sources.tables import read_table, register_warehouse
from tagweave.streaming import log_streams as ls


def test_daily_refresh_counts_cover_every_profile_user(spark, sf001):
    register_warehouse(spark, sf001)
    catalog = load_catalog(spark, sf001)
    store = scratch_store(spark, "test")
    serving = TagStore(spark, store.root, store.database + "_serving")
    run = tag_jobs.daily_profile_refresh(spark, catalog, store, serving, "2026-02-28")
    assert not run.failed and {t for t, _ in run.skipped} == {306}
    report = {r["tag_id"]: (r["status"], r["reason"])
              for r in store.read_day(tag_jobs.RUN_REPORT, "2026-02-28").collect()}
    assert report[306] == ("skipped", "shared_task") and report[101] == ("computed", None)
    users = store.read_profile("2026-02-28").count()
    sums = tag_jobs.index_user_counts(store, "2026-02-28").groupBy("tag_code").agg(
        F.sum("user_count").alias("s"))
    assert {r["s"] for r in sums.collect()} == {users}
    before = sorted(map(tuple, tag_jobs.index_user_counts(store, "2026-02-28").collect()))
    tag_jobs.daily_profile_refresh(spark, catalog, store, serving, "2026-02-28")
    after = sorted(map(tuple, tag_jobs.index_user_counts(store, "2026-02-28").collect()))
    assert before == after
    assert store.read_profile("2026-02-28").count() == users


def test_export_is_sorted_and_reconciles(spark, sf001):
    seq = tq.profile_sorted_by_uid(spark, sf001).orderBy("seq").collect()
    uids = [r["uid"] for r in seq]
    assert uids == sorted(uids, key=lambda u: u.encode("utf-8")) and len(set(uids)) == len(uids)
    assert [r["seq"] for r in seq] == list(range(1, len(seq) + 1))
    mismatches = {r["column_name"]: r["mismatches"] for r in tq.export_reconcile(spark, sf001).collect()}
    assert set(mismatches.values()) == {0} and "uid" in mismatches


def test_backfill_resumes_with_the_same_run_id(spark, sf001):
    register_warehouse(spark, sf001)
    catalog = load_catalog(spark, sf001)
    store = scratch_store(spark, "test")
    first = tag_jobs.backfill_tag_dates(spark, catalog, store, 201, "2026-02-26", "2026-02-27", "run1")
    rows_before = sorted(map(tuple, first.collect()))
    store.mark_finished("backfill", "run2", "201", "2026-02-26")
    resumed = tag_jobs.backfill_tag_dates(spark, catalog, store, 201, "2026-02-26", "2026-02-28", "run2")
    got = sorted(map(tuple, resumed.where("dt <= '2026-02-27'").collect()))
    assert got == rows_before
    assert resumed.where("dt = '2026-02-28'").count() > 0


def test_profile_snapshot_drops_disabled_tag_column(spark, sf001):
    catalog = load_catalog(spark, sf001)
    store = scratch_store(spark, "test")
    rows = day_rows(spark, sf001, "2026-02-28")
    tag_jobs.build_profile(store, rows, profile_tags(catalog), "2026-02-28")
    tag_jobs.build_profile(store, rows, profile_tags(catalog), "2026-02-27")
    city_task = catalog.tag_info.where("lower(tag_code) = 'tg_base_city'").first()["tag_task_id"]
    changed = tag_jobs.with_task_status(catalog, {city_task: "0"})
    tag_jobs.build_profile(store, rows, profile_tags(changed), "2026-02-28")
    assert "tg_base_city" not in store.read_profile("2026-02-28").columns
    assert "tg_base_city" in store.read_profile("2026-02-27").columns


def test_clean_log_stream_restarts_without_copies(spark, sf001):
    root = scratch_dir(spark, "test-stream")
    log = read_table(spark, sf001, "behavior_log")
    schema = log.schema
    inbox = f"{root}/inbox"
    days = sorted(r["dt"] for r in log.select("dt").distinct().collect())
    first, second = days[: len(days) // 2], days[len(days) // 2:]
    log.where(F.col("dt").isin(first)).write.mode("append").parquet(inbox)
    stream = ls.file_stream(spark, inbox, schema, max_files_per_trigger=2)
    ls.deduplicate_log(spark, stream, schema, f"{root}/clean", f"{root}/ck").awaitTermination()
    # More files arrive, one batch is replayed by writing its rows again, and
    # the stream restarts from its checkpoint.
    log.where(F.col("dt").isin(second)).write.mode("append").parquet(inbox)
    log.where(F.col("dt") == first[0]).write.mode("append").parquet(inbox)
    stream = ls.file_stream(spark, inbox, schema, max_files_per_trigger=2)
    ls.deduplicate_log(spark, stream, schema, f"{root}/clean", f"{root}/ck").awaitTermination()
    clean = spark.read.schema(schema).parquet(f"{root}/clean")
    assert clean.count() == log.select("log_id").distinct().count()
    assert clean.select("log_id").distinct().count() == clean.count()
    assert os.path.isdir(f"{root}/clean".replace("file:", ""))


def test_stream_targets_keep_one_row_per_key(spark):
    root = scratch_dir(spark, "test-stream")
    schema = "tag_code string, dt string, uid string, tag_value string"
    rows = [("a", "2026-01-02", "1", "x"), ("b", "2026-01-01", "1", "y"), ("a", "2026-01-02", None, "z")]
    later = [("a", "2026-01-01", "1", "old"), ("a", "2026-01-03", "2", None), ("b", "2026-01-05", "1", "new"), ("a", "2026-01-02", None, "zz")]
    log = "user_id bigint, dt string"
    for tags, views in ((rows, [(1, "d1"), (2, "d1"), (None, "d1"), (1, None)]), (later, [(1, "d1"), (3, "d2"), (1, None)])):
        spark.createDataFrame(tags, schema).write.mode("append").parquet(f"{root}/tags")
        spark.createDataFrame(views, log).write.mode("append").parquet(f"{root}/log")
        # Several batches each time, and a restart in between.
        stream = ls.file_stream(spark, f"{root}/tags", spark.read.parquet(f"{root}/tags").schema, max_files_per_trigger=1)
        ls.profile_upserts(stream, ["a", "b"], f"{root}/profile", f"{root}/ck/profile").awaitTermination()
        stream = ls.file_stream(spark, f"{root}/log", spark.read.parquet(f"{root}/log").schema, max_files_per_trigger=1)
        ls.day_page_views(stream, f"{root}/views", f"{root}/ck/views").awaitTermination()
    found = ls.read_profile_upserts(spark, f"{root}/profile", ["a", "b"]).collect()
    assert sorted(map(tuple, found), key=str) == [("1", "x", "new"), ("2", None, None), (None, "zz", None)]
    found = ls.read_day_page_views(spark, f"{root}/views").collect()
    assert sorted(map(tuple, found), key=str) == [("d1", "1", 2), ("d1", "2", 1), ("d2", "3", 1), (None, "1", 2)]


def test_batch_that_stopped_while_replacing_is_finished(spark):
    target = scratch_dir(spark, "test-stream") + "/target"
    batch = spark.createDataFrame([("1", 5, "d1")], "uid string, views bigint, dt string")
    write = ls._merge_into(spark, target, batch.schema, "uid", "dt")
    write(batch.union(batch.selectExpr("'2'", "views", "dt")), 0)
    write(batch.selectExpr("uid", "views + 1 AS views", "dt"), 1)
    # As if the stop had come after the old rows were gone: the day is empty, and the batch comes again.
    batch.limit(0).write.mode("overwrite").partitionBy("dt").parquet(target)
    write(batch.selectExpr("uid", "views + 1 AS views", "dt"), 1)
    assert sorted(map(tuple, ls.read_day_page_views(spark, target).collect())) == [("d1", "1", 6), ("d1", "2", 5)]


def test_valid_rows_beside_the_quarantine_are_indexed(spark, sf001):
    store = scratch_store(spark, "test")
    rows = read_table(spark, sf001, "tag_rows")
    bad = index_reports.uid_quarantine(spark, sf001, store).count()
    valid = spark.read.parquet(f"{store.location(index_reports.CHECKED_ROWS)}/part=valid")
    assert bad > 0 and valid.count() + bad == rows.count()
    days = {r.dt: r.members for r in index_reports.bitmap_day_summary(store).collect()}
    assert len(days) == 3 and all(days.values())
