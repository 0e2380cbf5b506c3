"""Reports over stored tag rows and the day's profile.

Stored tag rows (``tag_rows``: row_id, tag_code, dt, uid, tag_value) stand
for the tag tables: one text row per stored (tag, day, user, value). The
profile of a day is the pivot of that day's rows of every enabled tag, as
:func:`day_profile` builds it. Each function takes the folder holding the
tables and returns a lazy DataFrame; nothing is collected except the
catalog's tag list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.functions.values import (
    CatalogError,
    missing_as_default,
    typed_value_lenient,
    typed_value_strict,
    uid_as_long_strict,
    uid_is_valid,
)
from tagweave.operators.catalog_ops import enabled_tag_columns, profile_tags
from tagweave.operators.profile import (
    default_missing,
    duplicate_tag_max,
    pivot_profile,
    tag_union_all,
    unpivot_profile,
)
from tagweave.sources.catalog import Catalog, load_catalog
from tagweave.sources.tables import read_tag_rows

DEFAULT_DT = "2026-02-28"


# -- building blocks ------------------------------------------------------------


def profile_codes(catalog: Catalog) -> list[str]:
    """Column names of the profile: lower-case codes of enabled tags by id."""
    codes = [t.table_name for t in profile_tags(catalog)]
    if not codes:
        raise CatalogError("no tag is enabled")
    return codes


def tag_types(catalog: Catalog) -> dict[str, str]:
    """Value type code per lower-case code of the enabled tags."""
    return {t.table_name: t.value_type for t in profile_tags(catalog)}


def enabled_codes_frame(catalog: Catalog) -> DataFrame:
    return enabled_tag_columns(catalog).select(F.lower("tag_code").alias("tag_code"), "id")


def day_rows(spark: SparkSession, base_dir: str, dt: str) -> DataFrame:
    return read_tag_rows(spark, base_dir).where(F.col("dt") == F.lit(dt))


def day_profile(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """The profile of ``dt``: one row per uid, one text column per enabled tag."""
    catalog = load_catalog(spark, base_dir)
    return pivot_profile(day_rows(spark, base_dir, dt), profile_codes(catalog))


def day_long_profile(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """The profile of ``dt`` as one row per user and enabled tag, NULL cells kept."""
    catalog = load_catalog(spark, base_dir)
    codes = profile_codes(catalog)
    return unpivot_profile(pivot_profile(day_rows(spark, base_dir, dt), codes), codes)


def _matches(cell: str, value: str) -> F.Column:
    return missing_as_default(F.col(cell)) == F.lit(value)


def _valid_users(profile: DataFrame, cond: F.Column) -> DataFrame:
    return profile.where(cond & uid_is_valid(F.col("uid"))).select(
        F.col("uid").cast("bigint").alias("user_id")
    )


# -- profile reports ------------------------------------------------------------


def tag_value_user_counts(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Users per value of each enabled tag on ``dt``; missing cells count as '0'."""
    long_rows = default_missing(day_long_profile(spark, base_dir, dt))
    return long_rows.groupBy("tag_code", "tag_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("user_count")
    )


def audience_and(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    first: tuple[str, str] = ("tg_base_gender", "Female"),
    second: tuple[str, str] = ("tg_visit_main_os", "iOS"),
) -> DataFrame:
    """Users holding both tag values on ``dt`` (integer user ids)."""
    profile = day_profile(spark, base_dir, dt)
    return _valid_users(profile, _matches(*first) & _matches(*second))


def audience_or(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    conditions: Sequence[tuple[str, str]] = (
        ("tg_pref_category_30d", "Beauty"),
        ("tg_pref_category_30d", "Phones"),
        ("tg_order_spend_level", "High spender"),
    ),
) -> DataFrame:
    """Users holding at least one of the tag values on ``dt``."""
    profile = day_profile(spark, base_dir, dt)
    cond = F.lit(False)
    for code, value in conditions:
        cond = cond | _matches(code, value)
    return _valid_users(profile, cond)


def audience_and_not(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    include: tuple[str, str] = ("tg_pref_coupon_user", "Y"),
    exclude: tuple[str, str] = ("tg_order_spend_level", "Low spender"),
) -> DataFrame:
    """Users holding one tag value and not another; a missing cell never matches."""
    profile = day_profile(spark, base_dir, dt)
    return _valid_users(profile, _matches(*include) & ~_matches(*exclude))


def _numeric_cell(cell: str) -> F.Column:
    return missing_as_default(F.col(cell)).try_cast("decimal(10,0)")


def audience_by_conditions(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    min_orders: int = 2,
    amount_range: tuple[int, int] = (100, 5000),
    genders: Sequence[str] = ("Male", "Female"),
) -> DataFrame:
    """Size an audience of numeric ranges and text equalities over the day's tags.

    Numeric cells compare after conversion to decimal(10,0), rounding half
    away from zero; a cell that does not convert never matches.
    """
    profile = day_profile(spark, base_dir, dt)
    lo, hi = amount_range
    cond = (
        (_numeric_cell("tg_order_count_30d") >= F.lit(min_orders))
        & _numeric_cell("tg_order_amount_30d").between(F.lit(lo), F.lit(hi))
        & missing_as_default(F.col("tg_base_gender")).isin(list(genders))
    )
    sized = profile.agg(
        F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).cast("bigint").alias("users"),
        F.count(F.lit(1)).alias("_all"),
    )
    return sized.select(
        "users",
        F.when(F.col("_all") == 0, F.lit(0.0))
        .otherwise(F.col("users") / F.col("_all"))
        .cast("double")
        .alias("share"),
    )


def date_tag_range_audience(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    tag_code: str = "tg_visit_last_date",
    first: str = "2026-02-20",
    last: str = "2026-02-28",
) -> DataFrame:
    """Users whose date tag lies in an inclusive range; '0' and bad dates never match."""
    profile = day_profile(spark, base_dir, dt)
    cell = F.col(tag_code)
    parsed = F.when(
        cell.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(cell, "yyyy-MM-dd")
    )
    return (
        profile.select("uid", parsed.alias("value_date"))
        .where(F.col("value_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    )


def profile_coverage(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Per enabled tag: profile users with a real value, the share, distinct values; all 0 on a day without users."""
    codes = spark.createDataFrame([(c,) for c in profile_codes(load_catalog(spark, base_dir))], "tag_code string")
    long_rows = day_long_profile(spark, base_dir, dt)
    filled = F.when(F.col("tag_value").isNotNull() & (F.col("tag_value") != F.lit("")), F.col("tag_value"))
    per_tag = long_rows.groupBy("tag_code").agg(
        F.count(filled).cast("bigint").alias("filled"),
        F.count(F.lit(1)).cast("bigint").alias("profile_users"),
        F.countDistinct(filled).cast("bigint").alias("distinct_values"),
    )
    return codes.join(per_tag, "tag_code", "left").na.fill(0).select(
        "tag_code",
        "filled",
        "profile_users",
        F.when(F.col("profile_users") == 0, F.lit(0.0))
        .otherwise(F.col("filled") / F.col("profile_users"))
        .cast("double")
        .alias("coverage"),
        "distinct_values",
    )


def profile_point_lookup(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    uids: Sequence[str] = ("10007", "10001", "abc", "999"),
    columns: Sequence[str] = ("tg_base_gender", "tg_visit_day_pv", "tg_order_count_30d"),
) -> DataFrame:
    """Profile rows of a batch of uids (exact text match).

    The uid filter sits above the pivot on its grouping key, so Spark pushes
    it down to the scan of the stored rows.
    """
    profile = day_profile(spark, base_dir, dt)
    return profile.where(F.col("uid").isin(list(uids))).select("uid", *columns)


def profile_unpivot(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """One row per profile row and enabled tag; NULL cells stay NULL."""
    return day_long_profile(spark, base_dir, dt)


def missing_value_default(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """The unpivoted profile with NULL and '' read as the index default '0'."""
    return default_missing(day_long_profile(spark, base_dir, dt))


def index_value_cast(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Defaulted profile values converted to their index table's type, as text.

    Numeric values that do not convert raise.
    """
    catalog = load_catalog(spark, base_dir)
    types = tag_types(catalog)
    long_rows = default_missing(day_long_profile(spark, base_dir, dt))
    index_of = {"1": "long", "2": "decimal", "3": "string", "4": "date"}
    table_expr = F.create_map(*[F.lit(x) for c, t in types.items() for x in (c, index_of[t])])
    typed = None
    for code, t in types.items():
        branch = typed_value_strict(F.col("tag_value"), t, f"value of {code}").cast("string")
        typed = (F.when(F.col("tag_code") == F.lit(code), branch) if typed is None
                 else typed.when(F.col("tag_code") == F.lit(code), branch))
    return long_rows.select(
        "uid",
        "tag_code",
        F.element_at(table_expr, F.col("tag_code")).alias("index_table"),
        typed.alias("typed_value"),
    )


def tag_cross_tab(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    tag_a: str = "tg_base_gender",
    tag_b: str = "tg_pref_category_30d",
) -> DataFrame:
    """Users per observed pair of values of two tags; missing cells read as '0'."""
    profile = day_profile(spark, base_dir, dt)
    return profile.groupBy(
        missing_as_default(F.col(tag_a)).alias("value_a"),
        missing_as_default(F.col(tag_b)).alias("value_b"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("users"))


# -- stored-row reports ---------------------------------------------------------


def tag_union_all_day(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """One day of every enabled tag stacked as (uid, tag_code, tag_value)."""
    catalog = load_catalog(spark, base_dir)
    return tag_union_all(day_rows(spark, base_dir, dt), profile_codes(catalog))


def duplicate_tag_max_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (dt, tag_code, uid): the largest value, the row count and distinct values."""
    return duplicate_tag_max(read_tag_rows(spark, base_dir))


def profile_pivot_fixed(
    spark: SparkSession,
    base_dir: str,
    dt: str = DEFAULT_DT,
    codes: Sequence[str] = (
        "tg_base_gender",
        "tg_visit_day_pv",
        "tg_order_amount_30d",
        "tg_visit_last_date",
    ),
) -> DataFrame:
    """Pivot one day of stored rows over a given tag list."""
    return pivot_profile(day_rows(spark, base_dir, dt), list(codes))


def tag_day_scan(
    spark: SparkSession, base_dir: str, tag_code: str = "tg_base_gender", dt: str = DEFAULT_DT
) -> DataFrame:
    """One day of one tag, duplicates kept, values unchanged."""
    rows = read_tag_rows(spark, base_dir)
    return rows.where((F.col("tag_code") == F.lit(tag_code)) & (F.col("dt") == F.lit(dt))).select(
        "uid", "tag_value"
    )


def tag_value_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row of a typed tag, its value read as the tag's type, as text.

    Text that is no number in range reads as NULL for numeric tags, as a typed
    text table would read it.
    """
    catalog = load_catalog(spark, base_dir)
    types = {
        r["code"]: r["tag_value_type"]
        for r in catalog.tag_info.where(F.col("tag_value_type").isin("1", "2", "3", "4"))
        .select(F.lower("tag_code").alias("code"), "tag_value_type")
        .distinct()
        .collect()
    }
    rows = read_tag_rows(spark, base_dir).where(F.col("tag_code").isin(list(types)))
    typed = None
    for code, t in types.items():
        branch = typed_value_lenient(F.col("tag_value"), t).cast("string")
        typed = (F.when(F.col("tag_code") == F.lit(code), branch) if typed is None
                 else typed.when(F.col("tag_code") == F.lit(code), branch))
    return rows.select("row_id", "tag_code", typed.alias("typed_value"))


def uid_validate_integer(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Distinct uids of ``dt`` parsed as integers; any invalid uid raises, naming it."""
    uids = day_rows(spark, base_dir, dt).select("uid").distinct()
    return uids.select("uid", uid_as_long_strict(F.col("uid")).alias("user_id"))


def empty_tags_for_day(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Enabled tags with no rows on ``dt`` ('no_rows') or only NULL values ('all_null')."""
    catalog = load_catalog(spark, base_dir)
    per_tag = day_rows(spark, base_dir, dt).groupBy("tag_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("tag_value").alias("_values")
    )
    enabled = enabled_codes_frame(catalog)
    joined = enabled.join(per_tag, "tag_code", "left")
    status = F.when(F.col("_rows").isNull(), F.lit("no_rows")).when(
        F.col("_values") == 0, F.lit("all_null")
    )
    return joined.select("tag_code", status.alias("status")).where(F.col("status").isNotNull())


def tag_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled tag: the latest stored day and its row count (duplicates counted)."""
    catalog = load_catalog(spark, base_dir)
    per_day = read_tag_rows(spark, base_dir).groupBy("tag_code", "dt").agg(
        F.count(F.lit(1)).alias("_n")
    )
    latest = per_day.groupBy("tag_code").agg(F.max(F.struct("dt", "_n")).alias("_last"))
    joined = enabled_codes_frame(catalog).join(latest, "tag_code", "left")
    return joined.select(
        "tag_code",
        F.col("_last.dt").alias("last_dt"),
        F.coalesce(F.col("_last._n"), F.lit(0)).cast("bigint").alias("rows"),
    )


def user_tag_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with two or more distinct non-NULL values for one tag and day.

    Values are listed in byte order; ``kept`` is the one the profile keeps.
    Copies are collapsed by the first aggregation, so each list holds only
    the distinct values of one user, tag and day.
    """
    distinct_values = (
        read_tag_rows(spark, base_dir)
        .where(F.col("tag_value").isNotNull())
        .select("dt", "tag_code", "uid", "tag_value")
        .distinct()
    )
    grouped = distinct_values.groupBy("dt", "tag_code", "uid").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("tag_value")).alias("values")
    )
    return grouped.where(F.col("_n") >= 2).select(
        "dt", "tag_code", "uid", "values", F.element_at("values", -1).alias("kept")
    )


def latest_tag_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag and user: the largest value of the newest day holding a non-NULL value."""
    rows = read_tag_rows(spark, base_dir).where(F.col("tag_value").isNotNull())
    latest = rows.groupBy("tag_code", "uid").agg(F.max(F.struct("dt", "tag_value")).alias("_s"))
    return latest.select(
        "tag_code", "uid", F.col("_s.tag_value").alias("tag_value"), F.col("_s.dt").alias("value_dt")
    )


def _resolved_enabled(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dt, tag_code, uid, tag_value) per user of enabled tags, missing read as '0'."""
    catalog = load_catalog(spark, base_dir)
    rows = read_tag_rows(spark, base_dir).where(
        F.col("tag_code").isin(profile_codes(catalog))
    )
    per_user = rows.groupBy("dt", "tag_code", "uid").agg(F.max("tag_value").alias("tag_value"))
    return per_user.withColumn("tag_value", missing_as_default(F.col("tag_value")))


def tag_value_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users holding each value of each enabled tag on every stored day."""
    return _resolved_enabled(spark, base_dir).groupBy("dt", "tag_code", "tag_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("users")
    )


def tag_value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a tag's users holding each value, per stored day."""
    counts = tag_value_trend(spark, base_dir)
    per_tag = Window.partitionBy("dt", "tag_code")
    return counts.withColumn(
        "share", (F.col("users") / F.sum("users").over(per_tag)).cast("double")
    )


def tag_value_drift_alert(
    spark: SparkSession, base_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Values whose share of a tag's users moved by more than ``threshold``
    between consecutive stored days; a value absent on a day has share 0."""
    shares = tag_value_shares(spark, base_dir).select("dt", "tag_code", "tag_value", "share")
    days = read_tag_rows(spark, base_dir).select("dt").distinct()
    pairs = days.select(
        F.lag("dt").over(Window.orderBy("dt")).alias("d1"), F.col("dt").alias("d2")
    ).where(F.col("d1").isNotNull())
    new = shares.join(pairs, shares["dt"] == pairs["d2"]).select(
        "d1", "d2", "tag_code", "tag_value", F.col("share").alias("new_share")
    )
    old = shares.join(pairs, shares["dt"] == pairs["d1"]).select(
        "d1", "d2", "tag_code", "tag_value", F.col("share").alias("old_share")
    )
    both = old.join(new, ["d1", "d2", "tag_code", "tag_value"], "full_outer")
    return both.select(
        F.col("d2").alias("dt"),
        "tag_code",
        "tag_value",
        F.coalesce("old_share", F.lit(0.0)).alias("old_share"),
        F.coalesce("new_share", F.lit(0.0)).alias("new_share"),
    ).where(F.abs(F.col("new_share") - F.col("old_share")) > F.lit(threshold))


def tag_value_changes_between_days(
    spark: SparkSession, base_dir: str, first: str = "2026-02-27", second: str = "2026-02-28"
) -> DataFrame:
    """Users whose resolved value of an enabled tag differs between two days."""
    catalog = load_catalog(spark, base_dir)
    rows = read_tag_rows(spark, base_dir).where(
        F.col("dt").isin(first, second) & F.col("tag_code").isin(profile_codes(catalog))
    )
    both = rows.groupBy("tag_code", "uid").agg(
        F.max(F.when(F.col("dt") == F.lit(first), F.col("tag_value"))).alias("old_value"),
        F.max(F.when(F.col("dt") == F.lit(second), F.col("tag_value"))).alias("new_value"),
    )
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "tag_code", "uid", "old_value", "new_value", change.alias("change")
    )



# -- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own
# names, stating what the reports above return for the default parameters.
# Tests run both and compare the rows.

_PROFILE_CELLS_SQL = """
WITH enabled AS (
  SELECT lower(tag_code) AS code FROM tag_info
  WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')),
day AS (
  SELECT uid, tag_code, tag_value FROM tag_rows
  WHERE dt = '{dt}' AND tag_code IN (SELECT code FROM enabled)),
users AS (SELECT DISTINCT uid FROM day),
cells AS (
  SELECT u.uid, e.code AS tag_code, c.v AS tag_value
  FROM users u CROSS JOIN enabled e
  LEFT JOIN (SELECT uid, tag_code, max(tag_value) AS v FROM day GROUP BY 1, 2) c
    ON c.uid = u.uid AND c.tag_code = e.code),
filled AS (
  SELECT uid, tag_code, tag_value,
         CASE WHEN tag_value IS NULL OR tag_value = '' THEN '0' ELSE tag_value END AS d
  FROM cells)
"""

_PROFILE_CELLS = _PROFILE_CELLS_SQL.format(dt=DEFAULT_DT)

_VALID_UID_SQL = "regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL"

TAG_VALUE_USER_COUNTS_SQL = _PROFILE_CELLS + """
SELECT tag_code, d AS tag_value, count(*)::BIGINT AS user_count FROM filled GROUP BY 1, 2
"""

PROFILE_UNPIVOT_SQL = _PROFILE_CELLS + "SELECT uid, tag_code, tag_value FROM filled"

MISSING_VALUE_DEFAULT_SQL = _PROFILE_CELLS + "SELECT uid, tag_code, d AS tag_value FROM filled"

AUDIENCE_AND_SQL = _PROFILE_CELLS + f"""
SELECT CAST(uid AS BIGINT) AS user_id FROM filled GROUP BY uid
HAVING bool_or(tag_code = 'tg_base_gender' AND d = 'Female')
   AND bool_or(tag_code = 'tg_visit_main_os' AND d = 'iOS')
   AND {_VALID_UID_SQL}
"""

AUDIENCE_OR_SQL = _PROFILE_CELLS + f"""
SELECT CAST(uid AS BIGINT) AS user_id FROM filled GROUP BY uid
HAVING bool_or((tag_code = 'tg_pref_category_30d' AND d IN ('Beauty', 'Phones'))
            OR (tag_code = 'tg_order_spend_level' AND d = 'High spender'))
   AND {_VALID_UID_SQL}
"""

AUDIENCE_AND_NOT_SQL = _PROFILE_CELLS + f"""
SELECT CAST(uid AS BIGINT) AS user_id FROM filled GROUP BY uid
HAVING bool_or(tag_code = 'tg_pref_coupon_user' AND d = 'Y')
   AND NOT bool_or(tag_code = 'tg_order_spend_level' AND d = 'Low spender')
   AND {_VALID_UID_SQL}
"""

AUDIENCE_BY_CONDITIONS_SQL = _PROFILE_CELLS + """
, per_user AS (
  SELECT uid,
    bool_or(tag_code = 'tg_order_count_30d' AND TRY_CAST(d AS DECIMAL(10,0)) >= 2) AS a,
    bool_or(tag_code = 'tg_order_amount_30d'
            AND TRY_CAST(d AS DECIMAL(10,0)) BETWEEN 100 AND 5000) AS b,
    bool_or(tag_code = 'tg_base_gender' AND d IN ('Male', 'Female')) AS c
  FROM filled GROUP BY uid)
SELECT count(*) FILTER (WHERE a AND b AND c)::BIGINT AS users,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE a AND b AND c) / count(*) END::DOUBLE AS share
FROM per_user
"""

DATE_TAG_RANGE_AUDIENCE_SQL = _PROFILE_CELLS + """
SELECT uid, TRY_CAST(tag_value AS DATE) AS value_date FROM filled
WHERE tag_code = 'tg_visit_last_date'
  AND regexp_full_match(tag_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(tag_value AS DATE) BETWEEN DATE '2026-02-20' AND DATE '2026-02-28'
"""

PROFILE_COVERAGE_SQL = _PROFILE_CELLS + """
SELECT tag_code,
       count(*) FILTER (WHERE tag_value <> '')::BIGINT AS filled,
       count(*)::BIGINT AS profile_users,
       (count(*) FILTER (WHERE tag_value <> '') / count(*))::DOUBLE AS coverage,
       count(DISTINCT tag_value) FILTER (WHERE tag_value <> '')::BIGINT AS distinct_values
FROM filled GROUP BY tag_code
"""

PROFILE_POINT_LOOKUP_SQL = _PROFILE_CELLS + """
SELECT uid,
       max(tag_value) FILTER (WHERE tag_code = 'tg_base_gender') AS tg_base_gender,
       max(tag_value) FILTER (WHERE tag_code = 'tg_visit_day_pv') AS tg_visit_day_pv,
       max(tag_value) FILTER (WHERE tag_code = 'tg_order_count_30d') AS tg_order_count_30d
FROM filled WHERE uid IN ('10007', '10001', 'abc', '999') GROUP BY uid
"""

TAG_CROSS_TAB_SQL = _PROFILE_CELLS + """
SELECT a.d AS value_a, b.d AS value_b, count(*)::BIGINT AS users
FROM filled a JOIN filled b ON a.uid = b.uid
WHERE a.tag_code = 'tg_base_gender' AND b.tag_code = 'tg_pref_category_30d'
GROUP BY 1, 2
"""

INDEX_VALUE_CAST_SQL = _PROFILE_CELLS + """
SELECT f.uid, f.tag_code,
       CASE t.tag_value_type WHEN '1' THEN 'long' WHEN '2' THEN 'decimal'
            WHEN '3' THEN 'string' WHEN '4' THEN 'date' END AS index_table,
       CASE t.tag_value_type WHEN '1' THEN CAST(CAST(f.d AS BIGINT) AS VARCHAR)
            WHEN '2' THEN CAST(CAST(f.d AS DECIMAL(10,0)) AS VARCHAR)
            ELSE f.d END AS typed_value
FROM filled f
JOIN (SELECT lower(tag_code) AS code, tag_value_type FROM tag_info
      WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')) t
  ON t.code = f.tag_code
"""

TAG_UNION_ALL_SQL = f"""
SELECT uid, tag_code, tag_value FROM tag_rows
WHERE dt = '{DEFAULT_DT}' AND tag_code IN (
  SELECT lower(tag_code) FROM tag_info
  WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1'))
"""

DUPLICATE_TAG_MAX_SQL = """
SELECT dt, tag_code, uid, max(tag_value) AS tag_value, count(*)::BIGINT AS value_count,
       count(DISTINCT tag_value)::BIGINT AS distinct_values
FROM tag_rows GROUP BY 1, 2, 3
"""

PROFILE_PIVOT_SQL = f"""
SELECT uid,
  max(tag_value) FILTER (WHERE tag_code = 'tg_base_gender') AS tg_base_gender,
  max(tag_value) FILTER (WHERE tag_code = 'tg_visit_day_pv') AS tg_visit_day_pv,
  max(tag_value) FILTER (WHERE tag_code = 'tg_order_amount_30d') AS tg_order_amount_30d,
  max(tag_value) FILTER (WHERE tag_code = 'tg_visit_last_date') AS tg_visit_last_date
FROM tag_rows
WHERE dt = '{DEFAULT_DT}' AND tag_code IN
  ('tg_base_gender', 'tg_visit_day_pv', 'tg_order_amount_30d', 'tg_visit_last_date')
GROUP BY uid
"""

TAG_DAY_SCAN_SQL = f"""
SELECT uid, tag_value FROM tag_rows WHERE tag_code = 'tg_base_gender' AND dt = '{DEFAULT_DT}'
"""

UID_VALIDATE_INTEGER_SQL = f"""
SELECT DISTINCT uid, CAST(uid AS BIGINT) AS user_id FROM tag_rows WHERE dt = '{DEFAULT_DT}'
"""

_ENABLED_CODES_SQL = """
  SELECT lower(tag_code) AS tag_code FROM tag_info
  WHERE tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')
"""

EMPTY_TAGS_FOR_DAY_SQL = f"""
WITH e AS ({_ENABLED_CODES_SQL}),
r AS (SELECT tag_code, count(*) AS n, count(tag_value) AS v FROM tag_rows
      WHERE dt = '{DEFAULT_DT}' GROUP BY 1)
SELECT e.tag_code, CASE WHEN r.n IS NULL THEN 'no_rows' ELSE 'all_null' END AS status
FROM e LEFT JOIN r ON r.tag_code = e.tag_code
WHERE r.n IS NULL OR r.v = 0
"""

TAG_FRESHNESS_SQL = f"""
WITH e AS ({_ENABLED_CODES_SQL}),
last AS (SELECT tag_code, max(dt) AS last_dt FROM tag_rows GROUP BY 1),
n AS (SELECT r.tag_code, count(*) AS rows FROM tag_rows r
      JOIN last l ON l.tag_code = r.tag_code AND l.last_dt = r.dt GROUP BY 1)
SELECT e.tag_code, l.last_dt, coalesce(n.rows, 0)::BIGINT AS rows
FROM e LEFT JOIN last l ON l.tag_code = e.tag_code LEFT JOIN n ON n.tag_code = e.tag_code
"""

USER_TAG_CONFLICTS_SQL = """
SELECT dt, tag_code, uid, list_sort(list(DISTINCT tag_value)) AS values,
       max(tag_value) AS kept
FROM tag_rows WHERE tag_value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT tag_value) >= 2
"""

LATEST_TAG_VALUES_SQL = """
WITH nn AS (SELECT * FROM tag_rows WHERE tag_value IS NOT NULL),
last AS (SELECT tag_code, uid, max(dt) AS value_dt FROM nn GROUP BY 1, 2)
SELECT l.tag_code, l.uid, max(n.tag_value) AS tag_value, l.value_dt
FROM last l JOIN nn n ON n.tag_code = l.tag_code AND n.uid = l.uid AND n.dt = l.value_dt
GROUP BY l.tag_code, l.uid, l.value_dt
"""

_RESOLVED_SQL = f"""
WITH e AS ({_ENABLED_CODES_SQL}),
per_user AS (
  SELECT dt, tag_code, uid,
         CASE WHEN max(tag_value) IS NULL OR max(tag_value) = '' THEN '0'
              ELSE max(tag_value) END AS tag_value
  FROM tag_rows WHERE tag_code IN (SELECT tag_code FROM e) GROUP BY 1, 2, 3)
"""

TAG_VALUE_TREND_SQL = _RESOLVED_SQL + """
SELECT dt, tag_code, tag_value, count(*)::BIGINT AS users FROM per_user GROUP BY 1, 2, 3
"""

TAG_VALUE_DRIFT_ALERT_SQL = _RESOLVED_SQL + """
, counts AS (SELECT dt, tag_code, tag_value, count(*) AS users FROM per_user GROUP BY 1, 2, 3),
shares AS (SELECT dt, tag_code, tag_value,
                  users / sum(users) OVER (PARTITION BY dt, tag_code) AS share FROM counts),
days AS (SELECT dt AS d2, lag(dt) OVER (ORDER BY dt) AS d1 FROM (SELECT DISTINCT dt FROM tag_rows)),
pairs AS (SELECT * FROM days WHERE d1 IS NOT NULL),
o AS (SELECT p.d1, p.d2, s.tag_code, s.tag_value, s.share FROM pairs p JOIN shares s ON s.dt = p.d1),
n AS (SELECT p.d1, p.d2, s.tag_code, s.tag_value, s.share FROM pairs p JOIN shares s ON s.dt = p.d2)
SELECT coalesce(n.d2, o.d2) AS dt, coalesce(n.tag_code, o.tag_code) AS tag_code,
       coalesce(n.tag_value, o.tag_value) AS tag_value,
       coalesce(o.share, 0)::DOUBLE AS old_share, coalesce(n.share, 0)::DOUBLE AS new_share
FROM o FULL OUTER JOIN n
  ON o.d1 = n.d1 AND o.tag_code = n.tag_code AND o.tag_value = n.tag_value
WHERE abs(coalesce(n.share, 0) - coalesce(o.share, 0)) > 0.05
"""

TAG_VALUE_CHANGES_BETWEEN_DAYS_SQL = f"""
WITH e AS ({_ENABLED_CODES_SQL}),
both_days AS (
  SELECT tag_code, uid,
         max(tag_value) FILTER (WHERE dt = '2026-02-27') AS old_value,
         max(tag_value) FILTER (WHERE dt = '2026-02-28') AS new_value
  FROM tag_rows WHERE dt IN ('2026-02-27', '2026-02-28')
    AND tag_code IN (SELECT tag_code FROM e)
  GROUP BY 1, 2)
SELECT tag_code, uid, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM both_days WHERE old_value IS DISTINCT FROM new_value
"""

TAG_VALUE_CAST_SQL = """
WITH t AS (
  SELECT DISTINCT lower(tag_code) AS code, tag_value_type FROM tag_info
  WHERE tag_value_type IN ('1', '2', '3', '4'))
SELECT r.row_id, r.tag_code,
       CASE t.tag_value_type
            WHEN '1' THEN CAST(TRY_CAST(r.tag_value AS BIGINT) AS VARCHAR)
            WHEN '2' THEN CAST(TRY_CAST(r.tag_value AS DECIMAL(10,0)) AS VARCHAR)
            ELSE r.tag_value END AS typed_value
FROM tag_rows r JOIN t ON t.code = r.tag_code
"""
