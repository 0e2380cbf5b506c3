"""Edge cases on small hand-built rows: typing, rules, profile, index and storage."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from tagweave.functions.values import uid_as_long_strict, uid_problem
from tagweave.operators.bitmap_index import decode_members
from tagweave.operators.catalog_ops import TagDef
from tagweave.operators.profile import pivot_profile
from tagweave.operators.tag_values import (
    Rule,
    bind_business_date,
    map_with_rules,
    stored_tag_rows,
    validate_business_date,
)
from tagweave.plans import tag_jobs
from tagweave.plans.store import scratch_store
from tagweave.sources.text_tables import read_text_table, replace_text_day, write_text_table

GENDER_RULES = [Rule(1, "M", "male"), Rule(2, "F", "female")]


def _tag(code, value_type):
    return TagDef(0, code, code, value_type, 0, None, None)


@pytest.fixture(scope="module")
def fixture_profile(spark):
    """Four tags over five users, crossing the bucket boundary at 32768."""
    gender = map_with_rules(
        spark.createDataFrame([(0, "M"), (1, "F"), (2, "X"), (32768, "M")], "uid long, query_value string"),
        GENDER_RULES,
    )
    visits = spark.createDataFrame([(0, 9), (0, 10), (1, 0)], "uid long, query_value long").withColumn(
        "tag_value", F.col("query_value"))
    spend = spark.createDataFrame(
        [(0, decimal.Decimal("12.50")), (32767, decimal.Decimal("0.49"))],
        "uid long, query_value decimal(10,2)",
    ).withColumn("tag_value", F.col("query_value"))
    seen = spark.createDataFrame([(1, "2024-01-14")], "uid long, query_value string").withColumn(
        "tag_value", F.col("query_value"))
    parts = []
    for code, vt, df in (("t_gender", "3", gender), ("t_visits", "1", visits),
                         ("t_spend", "2", spend), ("t_seen", "4", seen)):
        stored = stored_tag_rows(df, vt)
        parts.append(stored.select("uid", F.lit(code).alias("tag_code"),
                                   F.col("tag_value").cast("string").alias("tag_value")))
    long_rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return pivot_profile(long_rows, ["t_gender", "t_visits", "t_spend", "t_seen"])


def test_fixture_profile(fixture_profile):
    got = {tuple(r) for r in fixture_profile.collect()}
    assert got == {
        ("0", "male", "9", "13", None),
        ("1", "female", "0", None, "2024-01-14"),
        ("2", None, None, None, None),
        ("32767", None, None, "0", None),
        ("32768", "male", None, None, None),
    }


def test_fixture_index_decodes_to_expected_sets(spark, fixture_profile):
    tags = [_tag("t_gender", "3"), _tag("t_visits", "1"), _tag("t_spend", "2"), _tag("t_seen", "4")]
    parts = [tag_jobs.index_rows(fixture_profile, [t]).withColumn(
        "tag_value", F.col("tag_value").cast("string")) for t in tags]
    index = parts[0]
    for p in parts[1:]:
        index = index.unionByName(p)
    assert index.count() == 13
    members = {}
    for r in decode_members(index).collect():
        members.setdefault((r["tag_code"], r["tag_value"]), set()).add(r["user_id"])
    assert members == {
        ("t_gender", "male"): {0, 32768},
        ("t_gender", "female"): {1},
        ("t_gender", "0"): {2, 32767},
        ("t_visits", "9"): {0},
        ("t_visits", "0"): {1, 2, 32767, 32768},
        ("t_spend", "13"): {0},
        ("t_spend", "0"): {1, 2, 32767, 32768},
        ("t_seen", "2024-01-14"): {1},
        ("t_seen", "0"): {0, 2, 32767, 32768},
    }


def test_decimal_raw_value_matches_integer_key(spark):
    rows = spark.createDataFrame([(1, decimal.Decimal("1.00"))], "uid long, query_value decimal(10,2)")
    out = map_with_rules(rows, [Rule(1, "1", "one"), Rule(2, "M", "em"), Rule(3, "1.4", "x")])
    assert [r["tag_value"] for r in out.collect()] == ["one"]


def test_lowest_rule_id_wins_and_null_key_never_matches(spark):
    rows = spark.createDataFrame([(1, "F"), (2, None)], "uid long, query_value string")
    rules = [Rule(2, "F", "female"), Rule(4, "F", "unknown"), Rule(5, None, "unknown")]
    out = {r["uid"]: r["tag_value"] for r in map_with_rules(rows, rules).collect()}
    assert out == {1: "female", 2: None}


def test_text_compares_exactly(spark):
    rows = spark.createDataFrame([(1, "iOS "), (2, "ios")], "uid long, query_value string")
    out = {r["uid"]: r["tag_value"] for r in map_with_rules(rows, [Rule(1, "ios", "iOS")]).collect()}
    assert out == {1: None, 2: "iOS"}


def test_numeric_labels_convert_and_bad_ones_raise(spark):
    ok = spark.createDataFrame([("1", "5")], "uid string, tag_value string")
    assert stored_tag_rows(ok, "1").collect()[0]["tag_value"] == 5
    bad = spark.createDataFrame([("1", "five")], "uid string, tag_value string")
    with pytest.raises(Exception, match="does not convert"):
        stored_tag_rows(bad, "1").collect()


def test_decimal_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([("1", 12.5), ("2", -0.5)], "uid string, tag_value double")
    got = {r["uid"]: r["tag_value"] for r in stored_tag_rows(rows, "2").collect()}
    assert got == {"1": decimal.Decimal(13), "2": decimal.Decimal(-1)}


def test_business_date_is_validated_and_bound():
    assert bind_business_date("SELECT '$dt', DATE '$dt'", "2024-01-15") == (
        "SELECT '2024-01-15', DATE '2024-01-15'"
    )
    for bad in ("2024-02-30", "2024-1-5", "20240115", "x"):
        with pytest.raises(ValueError):
            validate_business_date(bad)


def test_invalid_uids_raise_and_are_classified(spark):
    # Made-up uid texts covering each way a stored uid can be unusable.
    uids = ["", "-1", "+5", " 10001", "9223372036854775808", "1e3", "abc", "0009"]
    df = spark.createDataFrame([(u,) for u in uids], "uid string")
    reasons = {r["uid"]: r["r"] for r in df.select("uid", uid_problem(F.col("uid")).alias("r")).collect()}
    assert reasons == {"": "empty", "-1": "sign", "+5": "sign", " 10001": "space",
                       "9223372036854775808": "range", "1e3": "not_a_number",
                       "abc": "not_a_number", "0009": None}
    with pytest.raises(Exception, match="invalid user id"):
        df.select(uid_as_long_strict(F.col("uid"))).collect()


def test_day_replace_keeps_other_days_and_empties_on_empty_write(spark):
    store = scratch_store(spark, "test")
    tag = _tag("t_days", "1")
    table = store.ensure_tag_table(tag)
    rows = spark.createDataFrame([("1", 5), ("2", 7)], "uid string, tag_value bigint")
    store.replace_day(table, rows, "2024-01-14")
    store.replace_day(table, rows, "2024-01-15")
    store.replace_day(table, rows.limit(0), "2024-01-15")
    got = sorted((r["uid"], r["tag_value"], r["dt"]) for r in store.table(table).collect())
    assert got == [("1", 5, "2024-01-14"), ("2", 7, "2024-01-14")]
    with pytest.raises(Exception, match="stores bigint"):
        store.ensure_tag_table(_tag("t_days", "3"))


def test_tag_table_comment_keeps_quotes_and_non_latin_text(spark):
    store = scratch_store(spark, "test")
    # A made-up label name with quotes, typographic marks and non-Latin text.
    name = "O'Neill's “gourmet” — 美食 \\ end"
    tag = TagDef(0, "t_comment", name, "3", 0, None, None)
    table = store.ensure_tag_table(tag)
    assert store.table_comment(table) == name


def test_text_table_round_trip(spark):
    store = scratch_store(spark, "test")
    # Made-up values with tabs, newlines, quotes, spaces, empties and NULLs.
    values = [("1", "a\tb"), ("2", "line1\nline2"), ("3", 'say "hi"'), ("4", "  pad  "),
              ("5", ""), ("6", None), ("7", "美食"), ("8", "\\N-ish")]
    rows = spark.createDataFrame([(u, v, "2024-01-15") for u, v in values],
                                 "uid string, tag_value string, dt string")
    path = store.location("t_text")
    write_text_table(rows, path)
    replace_text_day(rows.limit(2), path, "2024-01-16")
    back = read_text_table(spark, path)
    assert sorted(map(tuple, back.where("dt = '2024-01-15'").collect()), key=str) == sorted(
        [(u, v, "2024-01-15") for u, v in values], key=str)
    assert back.where("dt = '2024-01-16'").count() == 2
    assert dict(back.dtypes)["dt"] == "string"


def test_profile_schema_drift_positions(spark):
    old = spark.createDataFrame([], "uid string, a string, b string, c string")
    new = spark.createDataFrame([], "uid string, a string, c string, d string")
    assert tag_jobs.profile_schema_drift(old, new) == [
        ("a", True, True, 1), ("b", True, False, None), ("c", True, True, 2), ("d", False, True, 3)]


def test_date_range_is_inclusive_and_ordered():
    assert tag_jobs.date_range("2024-02-28", "2024-03-01") == ["2024-02-28", "2024-02-29", "2024-03-01"]
    with pytest.raises(ValueError):
        tag_jobs.date_range("2024-03-02", "2024-03-01")

