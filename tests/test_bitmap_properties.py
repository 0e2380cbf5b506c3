"""Property: decoding the bitmaps of any set of ids gives back exactly those ids."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagweave.operators.bitmap_index import decode_members, value_bitmaps

IDS = st.lists(
    st.one_of(
        st.integers(min_value=0, max_value=70_000),
        st.integers(min_value=0, max_value=2**63 - 1),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=IDS, values=st.lists(st.sampled_from(["a", "b", "0"]), min_size=1, max_size=60))
def test_decode_round_trips(spark, ids, values):
    rows = [("t", values[i % len(values)], u) for i, u in enumerate(ids)]
    df = spark.createDataFrame(rows, "tag_code string, tag_value string, user_id long")
    index = value_bitmaps(df)
    expected = {(v, u) for _, v, u in rows}
    got = {(r["tag_value"], r["user_id"]) for r in decode_members(index).collect()}
    assert got == expected
    counts = {r["tag_value"]: r["n"] for r in index.groupBy("tag_value").agg(
        F.sum("user_count").alias("n")).collect()}
    assert counts == {v: len({u for vv, u in expected if vv == v}) for v in {v for v, _ in expected}}
