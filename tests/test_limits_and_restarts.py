"""Catalogs of any size, tables stored as folders, failed tags and strict user ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagweave.functions.values import uid_is_valid
from tagweave.operators.catalog_ops import tag_tree_paths
from tagweave.operators.tag_values import Rule, map_with_rules
from tagweave.plans import stream_queries, tag_jobs, tag_queries
from tagweave.plans.store import TagStore, scratch_store
from tagweave.session import scratch_dir
from tagweave.sources.catalog import Catalog, load_catalog
from tagweave.sources.tables import read_table, register_warehouse


def test_more_than_ten_thousand_rules(spark):
    rules = [Rule(i, str(i % 10_001), f"label {i}") for i in range(10_005)]
    rows = spark.createDataFrame([("a", 10_000), ("b", 3), ("c", 20_000), ("d", None)], "uid string, query_value int")
    found = {r.uid: r.tag_value for r in map_with_rules(rows, rules).collect()}
    assert found == {"a": "label 10000", "b": "label 3", "c": None, "d": None}


def test_tree_deeper_than_a_hundred_levels(spark):
    rows = [(i, f"n{i}", i - 1 if i else None) for i in range(150)] + [(900, "x", 901), (901, "y", 900)]
    tags = spark.createDataFrame(rows, "id bigint, tag_name string, parent_tag_id bigint")
    found = {r.id: r for r in tag_tree_paths(spark, tags).collect()}
    assert found[149].depth == 150 and found[149].root_id == 0 and found[149].path.startswith("n0 / n1 / ")
    assert found[900].root_id is None and found[900].path == "y / x"


def test_streams_read_folders_of_part_files(spark, sf001):
    folder = scratch_dir(spark, "folders")
    for name in ("behavior_log",):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    one, parts = (stream_queries.stream_day_page_views(spark, d) for d in (sf001, folder))
    assert one.count() > 0 and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


def test_user_ids_have_digits_only(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (None,), ("",)], "uid string")
    assert [r[0] for r in rows.select(uid_is_valid(F.col("uid"))).collect()] == [True, False, False, False]
    assert tag_jobs.invalid_uids(rows.where("uid IS NULL")) == [None]


def test_failed_tag_is_an_error_and_others_stay(spark, sf001, monkeypatch):
    catalog = load_catalog(spark, sf001)
    broken = F.when(F.col("id") == 201, F.lit("SELECT nothing FROM nowhere")).otherwise(F.col("task_sql"))
    changed = Catalog(catalog.tag_info, catalog.task_info.withColumn("task_sql", broken), catalog.task_tag_rule)
    monkeypatch.setattr(tag_queries, "load_catalog", lambda *_: changed)
    store = scratch_store(spark, "broken")
    with pytest.raises(RuntimeError, match="tags failed"):
        tag_queries.compute_enabled_tags_for_day(spark, sf001, store=store)
    assert store.table("tag_run_report").where("status = 'computed'").count() == 26


def test_restart_registers_finished_tables(spark, sf001):
    register_warehouse(spark, sf001)
    catalog, store = load_catalog(spark, sf001), scratch_store(spark, "restart")
    days = ("2026-02-27", "2026-02-28")
    before = tag_jobs.backfill_tag_dates(spark, catalog, store, 201, *days, run_id="r1").count()
    # A session without a shared catalog knows the files, but not the table.
    spark.sql(f"DROP DATABASE `{store.database}` CASCADE")
    again = TagStore(spark, store.root, store.database)
    assert tag_jobs.backfill_tag_dates(spark, catalog, again, 201, *days, run_id="r1").count() == before > 0
