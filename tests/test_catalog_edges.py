"""Catalog edge cases on the sf0.01 catalog: unknown, shared and badly typed tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagweave.functions.values import CatalogError
from tagweave.operators.catalog_ops import profile_tags, tag_for_task, tag_of_task
from tagweave.plans import tag_jobs
from tagweave.plans.profile_reports import day_rows
from tagweave.plans.store import scratch_store
from tagweave.sources.catalog import Catalog, load_catalog
from tagweave.sources.tables import register_warehouse


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    register_warehouse(spark, sf001)
    return load_catalog(spark, sf001)


def test_unknown_task_raises(catalog):
    with pytest.raises(CatalogError, match="399"):
        tag_for_task(catalog, 399)


def test_shared_task_resolves_to_lowest_tag_id(catalog):
    assert tag_of_task(catalog, 301).id == 301


def test_bad_type_code_raises_before_writing(spark, catalog):
    store = scratch_store(spark, "test")
    with pytest.raises(CatalogError, match="type code"):
        tag_jobs.compute_tag(spark, catalog, store, 392, "2026-02-28")
    assert not store.exists("tg_bad_type")


def test_no_enabled_tag_raises_and_keeps_old_profile(spark, sf001, catalog):
    store = scratch_store(spark, "test")
    rows = day_rows(spark, sf001, "2026-02-28")
    tag_jobs.build_profile(store, rows, profile_tags(catalog), "2026-02-28")
    before = store.read_profile("2026-02-28").count()
    all_off = Catalog(catalog.tag_info, catalog.task_info.withColumn("task_status", F.lit("0")),
                      catalog.task_tag_rule)
    with pytest.raises(CatalogError):
        tag_jobs.build_profile(store, rows, profile_tags(all_off), "2026-02-28")
    assert store.read_profile("2026-02-28").count() == before


def test_index_day_is_replaced_in_tables_without_tags(spark, sf001, catalog):
    store = scratch_store(spark, "test")
    rows = day_rows(spark, sf001, "2026-02-28")
    tags = profile_tags(catalog)
    tag_jobs.build_profile(store, rows, tags, "2026-02-28")
    tag_jobs.build_bitmap_index(spark, store, tags, "2026-02-28")
    assert store.read_index("2026-02-28").where("index_table = 'date'").count() > 0
    without_dates = [t for t in tags if t.value_type != "4"]
    tag_jobs.build_profile(store, rows, without_dates, "2026-02-28")
    tag_jobs.build_bitmap_index(spark, store, without_dates, "2026-02-28")
    assert store.read_index("2026-02-28").where("index_table = 'date'").count() == 0


def test_column_order_ignores_catalog_row_order(spark, catalog):
    shuffled = Catalog(catalog.tag_info.orderBy(F.rand(3)), catalog.task_info.orderBy(F.rand(5)),
                       catalog.task_tag_rule)
    assert [t.id for t in profile_tags(shuffled)] == [t.id for t in profile_tags(catalog)]
