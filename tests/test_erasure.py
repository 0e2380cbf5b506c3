"""Erasing users from all stored copies."""

from __future__ import annotations

import pytest

from tagweave.plans import erasure, tag_jobs
from tagweave.plans.index_reports import BITMAP_TABLE
from tagweave.plans.store import TagStore, scratch_store
from tests.compare import assert_same_rows, duckdb_rows


def test_counts_match_reference_sql(spark, sf001):
    assert_same_rows(erasure.erase_users(spark, sf001).collect(), duckdb_rows(sf001, erasure.ERASE_USERS_SQL))


def test_stopped_and_repeated_runs_end_with_the_stores_of_the_other_users(spark, sf001, monkeypatch):
    day, ids = "2026-02-28", [10001, 10007, 5]
    store = scratch_store(spark, "erasure")
    serving = TagStore(spark, store.root, store.database + "_serving")
    erasure.store_all_copies(spark, sf001, store, serving, [day])

    def content():
        tables = [store.read_day(erasure.TAG_DAYS, day), store.read_profile(day), serving.read_profile(day), store.read_day(BITMAP_TABLE, day)]
        return [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in tables]

    replace = serving.replace_profile
    monkeypatch.setattr(serving, "replace_profile", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        erasure.erase(store, serving, ids, [day], "first")
    monkeypatch.setattr(serving, "replace_profile", replace)
    report = erasure.erase(store, serving, ids, [day], "first")
    assert {r.store: r.users_removed > 0 for r in report.collect()} == dict.fromkeys(["tag", "profile", "serving", "index"], True)
    erased = content()
    again = erasure.erase(store, serving, ids, [day], "second").collect()
    assert all(r.rows_before == r.rows_after and r.users_removed == 0 for r in again)
    # A rerun of the day reads all rows again, and the list keeps the users out.
    erasure.store_all_copies(spark, sf001, store, serving, [day])
    assert content() == erased
    left = tag_jobs.without_erased_users(store, spark.createDataFrame([(" 0010001",), ("100010",), ("abc",)], "uid string"))
    assert sorted(r.uid for r in left.collect()) == ["100010", "abc"]
