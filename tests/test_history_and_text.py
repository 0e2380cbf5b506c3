"""The latest-profile history and text tables on small rows written by hand."""

from __future__ import annotations

from tagweave.plans.history import merge_profile_days, read_history
from tagweave.plans.store import TagStore
from tagweave.sources.text_tables import read_text_table, replace_text_day, write_text_table


def profile(spark, *rows):
    return spark.createDataFrame(rows, "uid string, a string, b string")


def stored(store):
    return sorted(tuple(r) for r in read_history(store).select("uid", "updated_dt", "a", "b").collect())


def test_history_keeps_the_newest_day_in_any_order(spark, tmp_path):
    first = profile(spark, ("1", "9", None), ("2", "x", "y"))
    second = profile(spark, ("1", None, "z"), ("3", "n", None))
    expected = [("1", "2026-01-02", None, "z"), ("2", "2026-01-01", "x", "y"), ("3", "2026-01-02", "n", None)]
    for name, order in {"up": [0, 1], "down": [1, 0, 1]}.items():
        days = [("2026-01-01", first), ("2026-01-02", second)]
        for i in order:
            merge_profile_days(TagStore(spark, str(tmp_path), f"history_{name}"), dict([days[i]]))
        assert stored(TagStore(spark, str(tmp_path), f"history_{name}")) == expected
    both = TagStore(spark, str(tmp_path), "history_both")
    merge_profile_days(both, dict(days))
    assert stored(both) == expected


def test_history_takes_a_changed_rerun_and_skips_an_unfinished_merge(spark, tmp_path):
    store = TagStore(spark, str(tmp_path), "history_rerun")
    merge_profile_days(store, {"2026-01-01": profile(spark, ("1", "9", None), ("2", "x", None))})
    (tmp_path / "history_rerun" / "profile_history" / "2").mkdir()
    merge_profile_days(store, {"2026-01-01": profile(spark, ("1", "10", None))})
    assert stored(store) == [("1", "2026-01-01", "10", None), ("2", "2026-01-01", "x", None)]


def test_text_table_is_exact(spark, tmp_path):
    values = [None, "", "\\N", "\\", "\\n", "\\b", "\\\\t", "a\tb", "a\nb\r\nc", '"', ' " x ', "é 漢", " "]
    rows = [(u, v, "2026-01-01") for u in ("", "7") for v in values]
    path = str(tmp_path / "text")
    table = spark.createDataFrame(rows, "uid string, tag_value string, dt string")
    write_text_table(table, path)
    read = lambda: sorted(map(repr, (tuple(r) for r in read_text_table(spark, path).collect())))
    assert read() == sorted(map(repr, rows))
    replace_text_day(table.limit(0), path, "2026-01-01")
    assert read() == []
