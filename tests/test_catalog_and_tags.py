"""Catalog reports, tag computations, bitmap reports and streams against reference SQL."""

from __future__ import annotations

import pytest

from tagweave.plans import catalog_queries as cq
from tagweave.plans import index_reports as ir
from tagweave.plans import stream_queries as sq
from tagweave.plans import tag_queries as tq
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (cq.enabled_tags, cq.ENABLED_TAGS_SQL),
    (cq.rule_labels, cq.RULE_LABELS_SQL),
    (cq.tag_for_task, cq.TAG_FOR_TASK_SQL),
    (cq.task_lookup, cq.TASK_LOOKUP_SQL),
    (cq.tags_by_value_type, cq.TAGS_BY_VALUE_TYPE_SQL),
    (cq.catalog_validation_report, cq.CATALOG_VALIDATION_REPORT_SQL),
    (cq.load_tag_catalog, cq.LOAD_TAG_CATALOG_SQL),
    (cq.tag_tree_paths, cq.TAG_TREE_PATHS_SQL),
    (cq.tag_subtree_counts, cq.TAG_SUBTREE_COUNTS_SQL),
    (tq.tag_gender, tq.TAG_GENDER_SQL),
    (tq.compute_tag, tq.COMPUTE_TAG_SQL),
    (tq.tag_value_mapping, tq.TAG_VALUE_MAPPING_SQL),
    (tq.tag_age_group, tq.TAG_AGE_GROUP_SQL),
    (tq.tag_day_page_views, tq.TAG_DAY_PAGE_VIEWS_SQL),
    (tq.tag_value_passthrough, tq.TAG_VALUE_PASSTHROUGH_SQL),
    (tq.tag_active_days_7d, tq.TAG_ACTIVE_DAYS_7D_SQL),
    (tq.tag_main_os, tq.TAG_MAIN_OS_SQL),
    (tq.tag_order_count_30d, tq.TAG_ORDER_COUNT_30D_SQL),
    (tq.tag_order_amount_30d, tq.TAG_ORDER_AMOUNT_30D_SQL),
    (tq.tag_query_for_date, tq.TAG_QUERY_FOR_DATE_SQL),
    (tq.tag_last_order_date, tq.TAG_LAST_ORDER_DATE_SQL),
    (tq.tag_favorite_category_30d, tq.TAG_FAVORITE_CATEGORY_30D_SQL),
    (tq.tag_page_views_7d, tq.TAG_PAGE_VIEWS_7D_SQL),
    (tq.backfill_tag_dates, tq.BACKFILL_TAG_DATES_SQL),
    (ir.bitmap_value_counts, ir.BITMAP_VALUE_COUNTS_SQL),
    (ir.bitmap_members_decode, ir.BITMAP_MEMBERS_DECODE_SQL),
    (ir.bitmap_index_size, ir.BITMAP_INDEX_SIZE_SQL),
    (ir.bitmap_day_replace, ir.BITMAP_DAY_REPLACE_SQL),
    (sq.stream_day_page_views, sq.STREAM_DAY_PAGE_VIEWS_SQL),
    (sq.stream_last_active_date, sq.STREAM_LAST_ACTIVE_DATE_SQL),
    (sq.stream_deduplicated_log, sq.STREAM_DEDUPLICATED_LOG_SQL),
    (sq.stream_profile_upsert, sq.STREAM_PROFILE_UPSERT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001).collect(), duckdb_rows(sf001, sql))
