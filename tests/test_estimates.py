"""Estimated users of tag values."""

from __future__ import annotations

from tagweave.operators.estimates import approx_value_users


def test_values_with_few_users_have_small_sketches(spark, capsys):
    rows = [("few", str(i), f"u{i}") for i in range(500)] + [("many", None, str(i)) for i in range(20_000)]
    rows += [("many", "0", ""), ("many", "", "7"), ("few", "empty", "")]
    found = approx_value_users(spark.createDataFrame(rows, "tag_code string, tag_value string, uid string"))
    users = {(r.tag_code, r.tag_value): r.approx_users for r in found.collect()}
    assert len(users) == 502 and abs(users.pop(("many", "0")) - 20_001) < 1_000
    assert set(users.values()) == {1}
    # A sketch with room for thousands of users in every group would take 12 KB for each of these values.
    found.explain()
    plan = capsys.readouterr().out
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
