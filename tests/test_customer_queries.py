"""Customer queries against their reference SQL, and on small tables made for the tests."""

from __future__ import annotations

import itertools

import pytest

from tagweave.operators import tag_periods
from tagweave.operators.visits import log_visits
from tagweave.plans import customer_queries as cq
from tagweave.plans import customer_sql as sql
from tagweave.plans.store import scratch_store
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (cq.tag_history_intervals, sql.TAG_HISTORY_INTERVALS_SQL),
    (cq.orders_with_tags_asof, sql.ORDERS_WITH_TAGS_ASOF_SQL),
    (cq.log_visits, sql.LOG_VISITS_SQL),
    (cq.rfm_scores, sql.RFM_SCORES_SQL),
    (cq.audience_insight, sql.AUDIENCE_INSIGHT_SQL),
    (cq.audience_lookalike, sql.AUDIENCE_LOOKALIKE_SQL),
]


@pytest.mark.parametrize("fn,text", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, text):
    assert_same_rows(fn(spark, sf001).collect(), duckdb_rows(sf001, text))


def test_periods_are_the_same_in_any_order_of_days(spark):
    days = ["2026-01-01", "2026-01-03", "2026-01-04", "2026-01-09"]
    kept = {"a": "xxxx", "b": "xyxx", "c": "x xx", "d": "   x", "e": "xx y", "f": "x  x"}
    rows = [("t", day, uid, v[i]) for uid, v in kept.items() for i, day in enumerate(days) if v[i] != " "]
    values = spark.createDataFrame([*rows, ("t", days[0], "g", None)], "tag_code string, dt string, uid string, tag_value string")
    want = sorted(map(tuple, tag_periods.validity_periods(values, days).collect()))
    assert ("t", "c", "x", "2026-01-04", "2026-01-09") in want and len(want) == 11
    empty = tag_periods.validity_periods(values.limit(0), [])
    for order in itertools.islice(itertools.permutations(days), 0, None, 7):
        periods, known = empty, []
        for day in [*order, order[0]]:
            periods = tag_periods.merge_day(periods, known, values.where(f"dt = '{day}'"), day)
            known = sorted({*known, day})
        assert sorted(map(tuple, periods.collect())) == want, order


def test_rerun_day_replaces_what_the_history_said(spark):
    schema = "tag_code string, dt string, uid string, tag_value string"
    store = scratch_store(spark, "tag-history")
    day = lambda dt, value: spark.createDataFrame([("t", dt, "1", value)], schema)
    cq.merge_tag_days(store, day("2026-01-01", "x").union(day("2026-01-02", "x")).union(day("2026-01-03", "x")), ["2026-01-01", "2026-01-02", "2026-01-03"])
    cq.merge_tag_days(store, day("2026-01-02", "y"), ["2026-01-02"])
    periods, days = cq.read_periods(store)
    assert sorted((r.tag_value, r.valid_from[-1], r.valid_to[-1]) for r in periods.collect()) == [("x", "1", "1"), ("x", "3", "3"), ("y", "2", "2")]
    cq.merge_tag_days(store, day("2026-01-02", "x"), ["2026-01-02"])
    assert [(r.valid_from[-1], r.valid_to[-1]) for r in cq.read_periods(store)[0].collect()] == [("1", "3")] and len(days) == 3


def test_groups_of_a_long_chain_and_a_common_device(spark):
    chain = spark.range(1, 2000).selectExpr("id AS user_id", "concat('p', id div 2) AS phone_num")
    chain = chain.union(spark.createDataFrame([(5000, "  "), (5001, "  "), (5002, None)], "user_id bigint, phone_num string"))
    steps = spark.range(1, 2000).selectExpr("id AS user_id", "concat('d', (id + 1) div 2) AS device_id")
    common = spark.range(6000, 7000).selectExpr("id AS user_id", "'p7' AS device_id")
    log = steps.union(common).union(spark.createDataFrame([(None, "p7")], "user_id bigint, device_id string"))
    rows = {r.user_id: (r.group_id, r.members) for r in cq.group_accounts(chain, log).collect()}
    assert {rows[i] for i in range(1, 2000)} == {(1, 1999)}
    assert {rows[i] for i in range(6000, 7000)} == {(6000, 1000)}
    assert [rows[i] for i in (5000, 5001, 5002)] == [(5000, 1), (5001, 1), (5002, 1)] and len(rows) == 3002


def test_visits_go_on_over_hours_and_midnight(spark):
    times = ["23:40:00", "23:59:59"]
    rows = [(i, 7, f"d{i}", f"p{i}", f"2026-01-01 {t}") for i, t in enumerate(times)]
    rows += [(2, 7, "d", "p2", "2026-01-02 00:29:59"), (3, 7, "d", "p3", "2026-01-02 01:00:00"), (3, 7, "d", "p3", "2026-01-02 01:00:00"), (4, None, "d", "p4", "2026-01-02 00:30:00")]
    log = spark.createDataFrame(rows, "log_id bigint, user_id bigint, device_id string, page_id string, ts string").selectExpr("* EXCEPT (ts)", "CAST(ts AS TIMESTAMP) AS ts")
    found = sorted((r.first_log_id, r.user_id, r.device_id, r.events, r.entry_page, r.exit_page) for r in log_visits(log).collect())
    assert found == [(0, 7, None, 3, "p0", "p2"), (3, 7, None, 1, "p3", "p3"), (4, None, "d", 1, "p4", "p4")]
