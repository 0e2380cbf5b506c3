"""Queries about how users change, belong together, visit and buy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.values import missing_as_default
from tagweave.operators import components, tag_periods, visits
from tagweave.operators.profile import default_missing, duplicate_tag_max, unpivot_profile
from tagweave.operators.ranks import with_row_number, with_rows_below
from tagweave.plans.history import table_versions
from tagweave.plans.profile_reports import DEFAULT_DT, day_profile, profile_codes
from tagweave.plans.store import TagStore, scratch_store
from tagweave.session import utc_session, written
from tagweave.sources.catalog import load_catalog
from tagweave.sources.tables import read_table, read_tag_rows

PERIODS_TABLE = "tag_periods"


# -- tag history ------------------------------------------------------------------


def read_periods(store: TagStore) -> tuple[DataFrame, list[str]] | None:
    """The stored validity periods and the days that they cover, or None before the first merge.

    Every merge writes a whole new version, which counts once it is complete.
    """
    versions = [number for number, complete in table_versions(store, PERIODS_TABLE).items() if complete]
    if not versions:
        return None
    stored = store.spark.read.parquet(f"{store.location(PERIODS_TABLE)}/{max(versions)}")
    days = stored.where("uid IS NULL AND tag_code IS NULL").select("valid_from").collect()
    return stored.where("tag_code IS NOT NULL"), [r["valid_from"] for r in days]


def _write_periods(store: TagStore, periods: DataFrame, days: Sequence[str]) -> None:
    # A row without a tag for each stored day, so that periods and days change together.
    covered = store.spark.createDataFrame([(None, None, None, d, d) for d in days], periods.schema)
    number = max(table_versions(store, PERIODS_TABLE), default=0) + 1
    periods.unionByName(covered).write.parquet(f"{store.location(PERIODS_TABLE)}/{number}")


def merge_tag_days(store: TagStore, values: DataFrame, days: Sequence[str]) -> None:
    """Put new or rerun ``days`` of tag values into the stored history, in any order and also again."""
    stored = read_periods(store)
    if stored is None:
        _write_periods(store, tag_periods.validity_periods(values.where(F.col("dt").isin(*days)), days), sorted(set(days)))
        return
    periods, known = stored
    for day in days:
        periods = tag_periods.merge_day(periods, known, values.where(F.col("dt") == day), day)
        known = sorted({*known, day})
    _write_periods(store, periods, known)


def enabled_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(tag_code, dt, uid, tag_value): one value per user, enabled tag and stored day."""
    codes = profile_codes(load_catalog(spark, sf_dir))
    return duplicate_tag_max(read_tag_rows(spark, sf_dir).where(F.col("tag_code").isin(*codes)))


def tag_history_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validity periods of all tag values: the earlier days stored first, then the newest merged."""
    days = sorted(r["dt"] for r in read_tag_rows(spark, sf_dir).select("dt").distinct().collect())
    store, values = scratch_store(spark, "tag-history"), enabled_values(spark, sf_dir)
    for some in (days[:-1], days[-1:]):
        if some:
            merge_tag_days(store, values, some)
    stored = read_periods(store)
    if stored is None:
        return spark.createDataFrame([], "tag_code string, uid string, tag_value string, valid_from string, valid_to string, is_current boolean")
    periods, known = stored
    return periods.withColumn("is_current", F.col("valid_to") == max(known))


def orders_with_tags_asof(
    spark: SparkSession, sf_dir: str,
    codes: Sequence[str] = ("tg_base_gender", "tg_order_spend_level", "tg_visit_active_days_7d"),
) -> DataFrame:
    """Every order with the buyer's tag values of the latest day before it."""
    with utc_session(spark):
        orders = read_table(spark, sf_dir, "trade_orders").select(
            "order_id", "user_id", F.to_date("create_time").alias("order_date")
        ).dropDuplicates(["order_id"])
        return tag_periods.with_values_before(orders, "user_id", "order_date", enabled_values(spark, sf_dir), codes)


# -- accounts and visits ------------------------------------------------------------


def group_accounts(users: DataFrame, log: DataFrame) -> DataFrame:
    """(user_id, group_id, members): accounts that share a phone number or device, directly or through others."""
    shared = users.select("user_id", F.concat(F.lit("phone "), "phone_num").alias("shared"), F.col("phone_num").alias("value"))
    shared = shared.unionByName(log.select("user_id", F.concat(F.lit("device "), "device_id").alias("shared"), F.col("device_id").alias("value")))
    shared = written(shared.where("user_id IS NOT NULL").distinct(), "shared-values")
    links = components.links_by_value(shared.where(r"value RLIKE '\\S'"), "user_id", "shared")
    roots = components.connected(links)
    accounts = shared.select("user_id").distinct().join(roots, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("root", "user_id").alias("group_id")
    )
    return accounts.join(accounts.groupBy("group_id").agg(F.count("*").alias("members")), "group_id").select("user_id", "group_id", "members")


def account_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every account in the user table and the page log."""
    return group_accounts(read_table(spark, sf_dir, "user_base"), read_table(spark, sf_dir, "behavior_log"))


def log_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visits in the whole page log."""
    return visits.log_visits(read_table(spark, sf_dir, "behavior_log"))


# -- buyers and audiences -----------------------------------------------------------


def score_buyers(orders: DataFrame, dt: str) -> DataFrame:
    """Recency, frequency and spending of every buyer up to ``dt``, each with a score from 1 to 5.

    A score is one more than the number of full fifths of all buyers that are strictly worse.
    """
    with utc_session(orders.sparkSession):
        rows = orders.where((F.to_date("create_time") <= F.lit(dt).cast("date")) & (F.col("order_status") != "1003"))
        buyers = rows.dropDuplicates(["order_id"]).groupBy("user_id").agg(
            F.datediff(F.lit(dt).cast("date"), F.max(F.to_date("create_time"))).alias("recency_days"), F.count("*").alias("orders"),
            F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(26,2)").alias("amount"),
        )
    buyers = written(buyers.withColumn("recent", -F.col("recency_days")), "buyers")
    count = buyers.count()
    scored = buyers
    for column, name in (("recent", "recency_score"), ("orders", "frequency_score"), ("amount", "money_score")):
        scored = with_rows_below(scored, column, name)
        scored = scored.withColumn(name, F.expr(f"CAST(1 + 5 * {name} div {max(count, 1)} AS INT)"))
    return scored.drop("recent").select("user_id", "recency_days", "orders", "amount", "recency_score", "frequency_score", "money_score")


def rfm_scores(spark: SparkSession, sf_dir: str, dt: str = DEFAULT_DT) -> DataFrame:
    """Scores of every buyer by recency, frequency and spending."""
    return score_buyers(read_table(spark, sf_dir, "trade_orders"), dt)


def _tag_cells(spark: SparkSession, sf_dir: str, dt: str, condition: tuple[str, str]) -> tuple[DataFrame, int, int]:
    """(uid, chosen, tag_code, tag_value) of the day's profile, and the number of chosen and of all users."""
    code, value = condition
    profile = written(day_profile(spark, sf_dir, dt), "profile")
    codes = [c for c in profile.columns if c != "uid"]
    chosen = missing_as_default(F.col(code)) == F.lit(value)
    size = profile.agg(F.count_if(chosen), F.count("*")).first()
    cells = default_missing(unpivot_profile(profile, codes))
    marked = profile.where(chosen).select(F.col("uid").alias("chosen_uid"))
    cells = cells.join(marked, F.col("uid").eqNullSafe(F.col("chosen_uid")), "left")
    return cells.select("uid", F.col("chosen_uid").isNotNull().alias("chosen"), "tag_code", "tag_value"), size[0], size[1]


def audience_insight(
    spark: SparkSession, sf_dir: str, dt: str = DEFAULT_DT, condition: tuple[str, str] = ("tg_order_spend_level", "High spender")
) -> DataFrame:
    """How much commoner every tag value is in an audience than among all users (100: as common)."""
    cells, audience, everyone = _tag_cells(spark, sf_dir, dt, condition)
    counts = cells.groupBy("tag_code", "tag_value").agg(
        F.count_if("chosen").alias("audience_users"), F.count("*").alias("profile_users")
    )
    index = 100 * (F.col("audience_users") / F.lit(float(audience or 1))) / (F.col("profile_users") / F.lit(float(everyone or 1)))
    return counts.withColumn("target_index", index if audience else F.lit(None).cast("double"))


def audience_lookalike(
    spark: SparkSession, sf_dir: str, dt: str = DEFAULT_DT, condition: tuple[str, str] = ("tg_order_spend_level", "High spender")
) -> DataFrame:
    """Score all other users by how their tag values resemble a seed audience, and pick as many as it has."""
    cells, seed, everyone = _tag_cells(spark, sf_dir, dt, condition)
    cells = written(cells.where(F.col("tag_code") != condition[0]), "tag-cells")
    held = cells.groupBy(F.col("tag_code").alias("of_code"), F.col("tag_value").alias("of_value")).agg(
        F.count_if("chosen").alias("s"), F.count("*").alias("p")
    )
    weight = F.log((F.col("s") + 1) / (F.col("p") * F.lit(float(seed)) / F.lit(float(everyone or 1)) + 1))
    weights = held.select("of_code", "of_value", weight.alias("weight"))
    same = (F.col("tag_code") == F.col("of_code")) & (F.col("tag_value") == F.col("of_value"))
    # Sums in the order of the codes, so that equal users get equal scores.
    listed = cells.where("NOT chosen").join(weights, same).groupBy("uid").agg(
        F.sort_array(F.collect_list(F.struct("tag_code", "weight"))).alias("weights")
    )
    total = F.aggregate("weights", F.lit(0.0), lambda total, x: total + x["weight"])
    scored = listed.select("uid", F.round(total, 6).alias("score"))
    numbered = with_row_number(scored, "place", F.col("score").desc(), F.col("uid"))
    return numbered.select("uid", "score", (F.col("place") <= seed).alias("picked"))
