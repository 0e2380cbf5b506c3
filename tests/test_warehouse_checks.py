"""Completeness of arrival days, against reference SQL, and the daily run that depends on it."""

import pytest

from tagweave.plans import warehouse_checks as wc
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_days_match_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(wc.check_warehouse_days(spark, base).collect(), duckdb_rows(base, wc.CHECK_WAREHOUSE_DAYS_SQL))


def test_run_of_a_day_without_rows_is_held_back(spark, sf001):
    with pytest.raises(ValueError, match="not complete in behavior_log, trade_orders"):
        wc.refresh_complete_day(spark, sf001, "2031-01-01")
