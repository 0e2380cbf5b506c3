"""Queries for campaigns: whom to address, and what became of earlier buyers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.values import missing_as_default
from tagweave.operators.funnels import furthest_steps
from tagweave.operators.profile import serving_cells
from tagweave.plans.profile_reports import DEFAULT_DT, day_profile
from tagweave.plans.store import TagStore, profile_table_name, scratch_store
from tagweave.session import utc_session, written
from tagweave.sources.tables import read_table, read_tag_rows


def purchase_funnel(
    spark: SparkSession, base_dir: str, steps: Sequence[str] = ("good_detail", "cart", "trade", "payment"), hours: int = 7 * 24
) -> DataFrame:
    """How far each user gets from a product page to payment, and when they first got there."""
    with utc_session(spark):
        return furthest_steps(read_table(spark, base_dir, "behavior_log"), steps, hours)


def repeat_purchase_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month in which buyers were won and later month: how many of them buy, and for how much.

    Cancelled orders don't count. Every month up to the newest has a row.
    """
    with utc_session(spark):
        orders = read_table(spark, base_dir, "trade_orders").where("order_status IS DISTINCT FROM '1003' AND create_time IS NOT NULL")
        month = (F.year("create_time") * 12 + F.month("create_time") - 1).alias("month")
        orders = orders.select("order_id", "user_id", month, "total_amount").dropDuplicates(["order_id"])
        spent = orders.groupBy("user_id", "month").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount"))
        spent = written(spent, "monthly-buyers")
        firsts = spent.groupBy(F.col("user_id").alias("buyer")).agg(F.min("month").alias("first"))
        bought = spent.join(firsts, F.col("user_id").eqNullSafe(F.col("buyer"))).groupBy("first", "month").agg(
            F.count("*").alias("buyers"), F.sum("amount").alias("amount")
        )
        bought = written(bought, "cohort-months")
        newest = spent.agg(F.max("month")).first()[0]
        cohorts = bought.where("first = month").select(
            F.col("first").alias("cohort_month"), F.col("buyers").alias("cohort_users"),
            F.explode(F.sequence("first", F.lit(newest).cast("int"))).alias("in_month"),
        )
        found = cohorts.join(bought, (F.col("first") == F.col("cohort_month")) & (F.col("month") == F.col("in_month")), "left")
        return found.select(
            F.format_string("%04d-%02d", F.expr("cohort_month div 12"), F.col("cohort_month") % 12 + 1).alias("cohort"),
            (F.col("in_month") - F.col("cohort_month")).alias("month_number"), "cohort_users",
            F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
            F.coalesce("amount", F.lit(0)).cast("decimal(26,2)").alias("amount"),
        )


# -- saved audiences ---------------------------------------------------------------


def has_value(code: str, *values: str) -> Column:
    """Whether the tag has one of the values; a missing one is '0'. Never NULL, so ``~`` means all others."""
    return F.coalesce(missing_as_default(F.col(code)).isin(list(values)), F.lit(False))


def in_range(code: str, least: int | None = None, most: int | None = None) -> Column:
    """Whether the tag's number, rounded as it is stored, lies in the range. Text that is no number never does."""
    number = missing_as_default(F.col(code)).try_cast("decimal(10,0)")
    held = number.isNotNull()
    if least is not None:
        held &= number >= least
    if most is not None:
        held &= number <= most
    return F.coalesce(held, F.lit(False))


def default_audiences() -> dict[str, Column]:
    """Users who neither visit nor order, and big spenders who don't depend on coupons."""
    return {
        "dormant": in_range("tg_visit_active_days_7d", 0, 0) & in_range("tg_order_count_30d", 0, 0),
        "big_spenders": in_range("tg_order_amount_30d", 500) & ~has_value("tg_pref_coupon_user", "Y"),
    }


AUDIENCE_TABLE = "audience_members"


def audience_members(profile: DataFrame, audiences: Mapping[str, Column]) -> DataFrame:
    """(audience, uid) for every user of the profile who fulfils an audience's rule, in one pass."""
    names = [F.when(rule, F.lit(name)) for name, rule in audiences.items()]
    return profile.select(F.explode(F.array(*names)).alias("audience"), "uid").where("audience IS NOT NULL")


def previous_day(spark: SparkSession, base_dir: str, dt: str) -> str | None:
    """The latest stored day before ``dt``."""
    return read_tag_rows(spark, base_dir).where(F.col("dt") < dt).agg(F.max("dt")).first()[0]


def refresh_audiences(
    spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, audiences: Mapping[str, Column] | None = None,
    store: TagStore | None = None,
) -> DataFrame:
    """Store the members of all saved audiences on ``dt``; who joined, stayed or left since the previous stored day."""
    store, audiences = store or scratch_store(spark, "audiences"), default_audiences() if audiences is None else audiences
    if not store.exists(AUDIENCE_TABLE):
        store._create_partitioned(AUDIENCE_TABLE, "audience STRING, uid STRING", "members of saved audiences")
    none = spark.createDataFrame([], "audience string, uid string")
    store.replace_day(AUDIENCE_TABLE, audience_members(day_profile(spark, base_dir, dt), audiences) if audiences else none, dt)
    before = previous_day(spark, base_dir, dt)
    then = audience_members(day_profile(spark, base_dir, before), audiences) if audiences and before else none
    both = store.read_day(AUDIENCE_TABLE, dt).select("audience", "uid", F.lit(1).alias("day")).unionByName(then.withColumn("day", F.lit(2)))
    days = both.groupBy("audience", "uid").agg(F.sum("day").alias("days"))
    return days.select("audience", "uid", F.element_at(F.array(*map(F.lit, ("joined", "left", "stayed"))), F.col("days").cast("int")).alias("change"))


# -- changes of the serving copy ----------------------------------------------------


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(uid, op, changes): what turns the serving copy ``old`` into ``new``, which have the same columns."""
    codes = [c for c in new.columns if c != "uid"]
    before = old.select(F.col("uid").alias("old_uid"), F.struct(*codes).alias("old"))
    after = new.select("uid", F.struct(*codes).alias("new"))
    both = before.join(after, F.col("old_uid").eqNullSafe(F.col("uid")), "full_outer")
    cells = F.array(*[
        F.when(F.col("new")[c] != F.coalesce(F.col("old")[c], F.lit("")), F.struct(F.lit(c).alias("tag_code"), F.col("new")[c].alias("tag_value")))
        for c in codes
    ])
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changes = both.select(F.when(F.col("new").isNull(), F.col("old_uid")).otherwise(F.col("uid")).alias("uid"), op.alias("op"), F.array_compact(cells).alias("changes"))
    return changes.where("op <> 'update' OR size(changes) > 0")


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """The serving copy after the changes; applying them again changes nothing."""
    codes = [c for c in copy.columns if c != "uid"]
    sent = changes.select(F.col("uid").alias("sent_uid"), "op", F.map_from_entries("changes").alias("sent"))
    both = copy.join(sent, F.col("uid").eqNullSafe(F.col("sent_uid")), "full_outer").where("op IS DISTINCT FROM 'delete'")
    uid = F.coalesce("uid", "sent_uid").alias("uid")
    return both.select(uid, *[F.coalesce(F.col("sent")[c], F.col(c), F.lit("")).alias(c) for c in codes])


def export_profile_changes(spark: SparkSession, base_dir: str, dt: str = DEFAULT_DT, serving: TagStore | None = None) -> DataFrame:
    """Bring the stored serving copy to ``dt`` by the users whose row changed since the previous day; these changes.

    The previous day's copy stays as it was, so a run that stopped can be repeated.
    """
    serving = serving or scratch_store(spark, "serving")
    new = serving_cells(day_profile(spark, base_dir, dt))
    before = previous_day(spark, base_dir, dt)
    if before is None:
        old = spark.createDataFrame([], new.schema)
    else:
        if not serving.exists(profile_table_name(before)):
            serving.replace_profile(serving_cells(day_profile(spark, base_dir, before)), before)
        old = serving.read_profile(before).select(*new.columns)
    changes = written(profile_changes(old, new), "profile-changes")
    serving.replace_profile(apply_changes(old, changes), dt)
    return changes


# -- reference SQL ------------------------------------------------------------------

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT log_id, user_id, page_id, ts FROM behavior_log WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, ts AS start, ts, log_id FROM e WHERE page_id = 'good_detail'),
s2 AS (SELECT e.user_id, max(start) AS start, e.ts, e.log_id FROM e JOIN s1 p ON e.user_id = p.user_id AND (e.ts, e.log_id) > (p.ts, p.log_id)
       WHERE page_id = 'cart' AND e.ts <= start + INTERVAL 168 HOURS GROUP BY ALL),
s3 AS (SELECT e.user_id, max(start) AS start, e.ts, e.log_id FROM e JOIN s2 p ON e.user_id = p.user_id AND (e.ts, e.log_id) > (p.ts, p.log_id)
       WHERE page_id = 'trade' AND e.ts <= start + INTERVAL 168 HOURS GROUP BY ALL),
s4 AS (SELECT e.user_id, max(start) AS start, e.ts, e.log_id FROM e JOIN s3 p ON e.user_id = p.user_id AND (e.ts, e.log_id) > (p.ts, p.log_id)
       WHERE page_id = 'payment' AND e.ts <= start + INTERVAL 168 HOURS GROUP BY ALL),
reached AS (
    SELECT user_id, 1 AS step, min(ts) AS got FROM s1 GROUP BY ALL UNION ALL SELECT user_id, 2, min(ts) FROM s2 GROUP BY ALL
    UNION ALL SELECT user_id, 3, min(ts) FROM s3 GROUP BY ALL UNION ALL SELECT user_id, 4, min(ts) FROM s4 GROUP BY ALL)
SELECT user_id, max(step), arg_max(got, step) FROM reached GROUP BY user_id
"""

REPEAT_PURCHASE_COHORTS_SQL = """
WITH o AS (
    SELECT DISTINCT order_id, user_id, date_trunc('month', timezone('UTC', create_time::TIMESTAMPTZ)) AS month, total_amount
    FROM trade_orders WHERE order_status <> '1003'),
c AS (SELECT user_id, min(month) AS first FROM o GROUP BY user_id),
months AS (SELECT DISTINCT month FROM o)
SELECT strftime(first, '%Y-%m'), datediff('month', first, m.month)::INT, count(DISTINCT c.user_id),
    count(DISTINCT o.user_id), coalesce(sum(total_amount), 0)::DECIMAL(26, 2)
FROM c JOIN months m ON m.month >= first LEFT JOIN o ON o.user_id = c.user_id AND o.month = m.month GROUP BY first, m.month
"""

REFRESH_AUDIENCES_SQL = """
WITH cell AS (SELECT dt, uid, tag_code, coalesce(nullif(max(tag_value), ''), '0') AS v FROM tag_rows
    WHERE dt IN ('2026-02-27', '2026-02-28') AND tag_code IN (SELECT lower(tag_code) FROM tag_info JOIN task_info ON tag_task_id = task_info.id WHERE task_status = '1')
    GROUP BY ALL),
p AS (SELECT dt, uid,
    coalesce(max(v) FILTER (tag_code = 'tg_visit_active_days_7d'), '0') AS days, coalesce(max(v) FILTER (tag_code = 'tg_order_count_30d'), '0') AS orders,
    coalesce(max(v) FILTER (tag_code = 'tg_order_amount_30d'), '0') AS amount, coalesce(max(v) FILTER (tag_code = 'tg_pref_coupon_user'), '0') AS coupon
    FROM cell GROUP BY ALL),
m AS (SELECT dt, uid, 'dormant' AS audience FROM p WHERE TRY_CAST(days AS DECIMAL(10, 0)) = 0 AND TRY_CAST(orders AS DECIMAL(10, 0)) = 0
    UNION ALL SELECT dt, uid, 'big_spenders' FROM p WHERE TRY_CAST(amount AS DECIMAL(10, 0)) >= 500 AND coupon <> 'Y')
SELECT audience, uid, CASE WHEN count(*) = 2 THEN 'stayed' WHEN max(dt) = '2026-02-28' THEN 'joined' ELSE 'left' END FROM m GROUP BY audience, uid
"""
