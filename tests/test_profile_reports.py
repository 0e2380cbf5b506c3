"""Profile and stored-row reports against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from tagweave.plans import index_reports as ir
from tagweave.plans import profile_reports as pr
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (pr.tag_value_user_counts, pr.TAG_VALUE_USER_COUNTS_SQL),
    (pr.profile_unpivot, pr.PROFILE_UNPIVOT_SQL),
    (pr.missing_value_default, pr.MISSING_VALUE_DEFAULT_SQL),
    (pr.audience_and, pr.AUDIENCE_AND_SQL),
    (pr.audience_or, pr.AUDIENCE_OR_SQL),
    (pr.audience_and_not, pr.AUDIENCE_AND_NOT_SQL),
    (pr.audience_by_conditions, pr.AUDIENCE_BY_CONDITIONS_SQL),
    (pr.date_tag_range_audience, pr.DATE_TAG_RANGE_AUDIENCE_SQL),
    (pr.profile_coverage, pr.PROFILE_COVERAGE_SQL),
    (pr.profile_point_lookup, pr.PROFILE_POINT_LOOKUP_SQL),
    (pr.tag_cross_tab, pr.TAG_CROSS_TAB_SQL),
    (pr.index_value_cast, pr.INDEX_VALUE_CAST_SQL),
    (pr.tag_union_all_day, pr.TAG_UNION_ALL_SQL),
    (pr.duplicate_tag_max_all, pr.DUPLICATE_TAG_MAX_SQL),
    (pr.profile_pivot_fixed, pr.PROFILE_PIVOT_SQL),
    (pr.tag_day_scan, pr.TAG_DAY_SCAN_SQL),
    (pr.tag_value_cast, pr.TAG_VALUE_CAST_SQL),
    (pr.uid_validate_integer, pr.UID_VALIDATE_INTEGER_SQL),
    (ir.uid_quarantine, ir.UID_QUARANTINE_SQL),
    (pr.empty_tags_for_day, pr.EMPTY_TAGS_FOR_DAY_SQL),
    (pr.tag_freshness, pr.TAG_FRESHNESS_SQL),
    (pr.user_tag_conflicts, pr.USER_TAG_CONFLICTS_SQL),
    (pr.latest_tag_values, pr.LATEST_TAG_VALUES_SQL),
    (pr.tag_value_trend, pr.TAG_VALUE_TREND_SQL),
    (pr.tag_value_drift_alert, pr.TAG_VALUE_DRIFT_ALERT_SQL),
    (pr.tag_value_changes_between_days, pr.TAG_VALUE_CHANGES_BETWEEN_DAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001).collect(), duckdb_rows(sf001, sql))


def test_counts_sum_to_profile_rows(spark, sf001):
    counts = pr.tag_value_user_counts(spark, sf001)
    users = pr.day_profile(spark, sf001).count()
    sums = {r["tag_code"]: r["s"] for r in counts.groupBy("tag_code").sum("user_count")
            .withColumnRenamed("sum(user_count)", "s").collect()}
    assert set(sums.values()) == {users}


def test_profile_pivot_plans_one_shuffle(spark, sf001):
    plan = pr.day_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1


def test_point_lookup_pushes_uid_filter_to_scan(spark, sf001):
    df = pr.profile_point_lookup(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "uid" in plan.split("PushedFilters")[1][:400]


def test_uid_validation_raises_on_odd_day(spark, odd):
    with pytest.raises(Exception, match="invalid user id"):
        pr.uid_validate_integer(spark, odd, dt="2026-02-27").collect()
