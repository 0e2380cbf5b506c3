"""Campaign queries against their reference SQL, and on small tables made for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagweave.operators.funnels import furthest_steps
from tagweave.operators.profile import serving_cells
from tagweave.plans import campaign_queries as cq
from tagweave.plans.profile_reports import day_profile
from tagweave.plans.store import scratch_store
from tests.compare import assert_same_rows, duckdb_rows, normalise

CASES = [
    (cq.purchase_funnel, cq.PURCHASE_FUNNEL_SQL),
    (cq.repeat_purchase_cohorts, cq.REPEAT_PURCHASE_COHORTS_SQL),
    (cq.refresh_audiences, cq.REFRESH_AUDIENCES_SQL),
]


@pytest.mark.parametrize("fn,text", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, text):
    assert_same_rows(fn(spark, sf001).collect(), duckdb_rows(sf001, text))


def test_funnel_takes_the_start_that_leaves_most_time(spark):
    draw, rows = random.Random(5), []
    for user in range(40):
        for _ in range(draw.randrange(12)):
            rows.append((len(rows), user if user else None, draw.choice("abcx"), draw.randrange(12) * 1800))
    log = spark.createDataFrame([*rows, *rows[:5]], "log_id bigint, user_id bigint, page_id string, second bigint")
    found = furthest_steps(log.withColumn("ts", F.timestamp_seconds("second")).drop("second"), "abc", 2)
    want = {}
    for user in range(1, 40):
        events = sorted((s, i, p) for i, u, p, s in rows if u == user)
        for a in (e for e in events if e[2] == "a"):
            for b in (None, *[e for e in events if e[2] == "b" and e > a]):
                for c in (None, *[e for e in events if b and e[2] == "c" and e > b]):
                    path = [e for e in (a, b, c) if e]
                    if path[-1][0] - a[0] <= 7200:
                        want[user] = min(want.get(user, (0, 0)), (-len(path), path[-1][0]))
    got = found.select("user_id", -F.col("furthest_step"), F.unix_seconds("reached_at")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want


def test_changes_turn_the_old_copy_into_the_new(spark, sf001):
    store = scratch_store(spark, "test")
    changes = cq.export_profile_changes(spark, sf001, serving=store)
    new = serving_cells(day_profile(spark, sf001))
    want = normalise(new.collect())
    stored = store.read_profile("2026-02-28").select(*new.columns)
    assert normalise(stored.collect()) == want
    assert normalise(cq.apply_changes(stored, changes).collect()) == want
    assert {r.op for r in changes.select("op").distinct().collect()} == {"insert", "update", "delete"}


def test_changes_of_single_users(spark):
    copy = lambda *rows: spark.createDataFrame(rows, "uid string, a string, b string")
    old, new = copy(("1", "x", ""), ("2", "x", "y"), ("3", "", "")), copy(("1", "x", "z"), ("2", "x", "y"), ("4", "", ""), (None, "q", ""))
    found = {r.uid: (r.op, [tuple(c) for c in r.changes]) for r in cq.profile_changes(old, new).collect()}
    assert found == {"1": ("update", [("b", "z")]), "3": ("delete", []), "4": ("insert", []), None: ("insert", [("a", "q")])}
    first = cq.profile_changes(copy(("1", "", "")).limit(0), new)
    assert first.count() == 4 and cq.profile_changes(new, new).isEmpty()


def test_audiences_do_not_depend_on_each_other(spark, sf001):
    rules, store = cq.default_audiences(), scratch_store(spark, "test")
    one = cq.refresh_audiences(spark, sf001, audiences={"dormant": rules["dormant"]}, store=store).collect()
    both = cq.refresh_audiences(spark, sf001, audiences=rules, store=store)
    assert normalise(one) == normalise(both.where("audience = 'dormant'").collect())
    assert store.read_day(cq.AUDIENCE_TABLE, "2026-02-28").count() == both.where("change <> 'left'").count()
    assert cq.refresh_audiences(spark, sf001, dt="2026-02-14").where("change <> 'joined'").isEmpty()
