"""Computing one tag's values: stored query, rule mapping and typing.

A tag's stored query returns ``uid`` and ``query_value``. Rules recode raw
values to label texts; without usable rules the raw value is the tag value.
The value is then stored as the tag's declared type.
"""

from __future__ import annotations

import datetime
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions.values import CatalogError, typed_value_strict
from tagweave.operators.catalog_ops import rule_labels
from tagweave.session import sql_utc
from tagweave.sources.catalog import Catalog

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")

def validate_business_date(dt: str) -> str:
    """A business date must be a real calendar date written 'yyyy-MM-dd'."""
    if not isinstance(dt, str) or not _ISO_DATE.fullmatch(dt):
        raise ValueError(f"business date must be 'yyyy-MM-dd': {dt!r}")
    try:
        datetime.date.fromisoformat(dt)
    except ValueError as exc:
        raise ValueError(f"business date is not a calendar date: {dt!r}") from exc
    return dt


def bind_business_date(task_sql: str, dt: str) -> str:
    """Replace every '$dt' in a stored query by the validated date, as plain text."""
    return task_sql.replace("$dt", validate_business_date(dt))


def run_tag_query(spark: SparkSession, task_sql: str, dt: str) -> DataFrame:
    """Evaluate a stored tag query for a date, keeping ``uid`` and ``query_value``.

    The query runs with UTC date semantics against the tables visible to the
    session. Column types are those the query returns.
    """
    if task_sql is None or not task_sql.strip():
        raise CatalogError("task has no stored query")
    return sql_utc(spark, bind_business_date(task_sql, dt)).select("uid", "query_value")


def as_text(col_name: str, data_type: T.DataType) -> F.Column:
    """Render a value as text: integers as digits, decimals plainly, dates ISO."""
    return F.col(col_name).cast("string")


def query_rows_as_text(rows: DataFrame) -> DataFrame:
    types = dict((f.name, f.dataType) for f in rows.schema)
    return rows.select(
        as_text("uid", types["uid"]).alias("uid"),
        as_text("query_value", types["query_value"]).alias("query_value"),
    )


def usable_rules(catalog: Catalog, task_id: int) -> DataFrame:
    """The task's rules whose label row exists, with the label text."""
    return rule_labels(catalog.task_tag_rule, catalog.tag_info).where(
        F.col("task_id") == F.lit(task_id)
    )


def _key_type(value_type: T.DataType) -> str:
    """Type in which rule keys and raw values are compared."""
    if isinstance(value_type, (T.DecimalType, T.FloatType, T.DoubleType)):
        return "double"
    return value_type.simpleString()


@dataclass(frozen=True)
class Rule:
    """One usable value rule: raw key text and the label it writes."""

    id: int
    key: str | None
    label: str | None


def catalog_rules(catalog: Catalog) -> dict[int, list[Rule]]:
    """Usable rules of every task, in rule id order, read once per run."""
    labelled = rule_labels(catalog.task_tag_rule, catalog.tag_info)
    out: dict[int, list[Rule]] = {}
    for r in labelled.orderBy("id").collect():
        out.setdefault(r["task_id"], []).append(Rule(r["id"], r["query_value"], r["sub_tag_value"]))
    return out


def map_with_rules(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Recode ``query_value`` through a task's rules to ``tag_value``.

    Keys are converted to the raw value's type (decimals compare as double)
    and joined to it; of equal keys the lowest rule id wins. NULL keys and
    keys that do not convert never match, and no match leaves NULL. Spark
    knows the rules' size and broadcasts them only while they are small.
    """
    qv_type = dict((f.name, f.dataType) for f in rows.schema)["query_value"]
    key_type = _key_type(qv_type)
    table = pa.table(
        {
            "_id": pa.array([r.id for r in rules], pa.int64()),
            "_text": pa.array([r.key for r in rules], pa.string()),
            "_label": pa.array([r.label for r in rules], pa.string()),
        }
    )
    labels = (
        rows.sparkSession.createDataFrame(table)
        .select(F.col("_text").try_cast(key_type).alias("_key"), "_id", "_label")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min_by("_label", "_id").alias("_label"))
    )
    return (
        rows.withColumn("_probe", F.col("query_value").cast(key_type))
        .join(labels, F.col("_probe") == F.col("_key"), "left")
        .select(*rows.columns, F.col("_label").alias("tag_value"))
    )


def tag_values(spark: SparkSession, task_sql: str, rules: list[Rule], dt: str) -> DataFrame:
    """(uid, query_value, tag_value) of one task and date from resolved rules."""
    rows = run_tag_query(spark, task_sql, dt)
    if not rules:
        return rows.withColumn("tag_value", F.col("query_value"))
    return map_with_rules(rows, rules)


def passthrough_values(
    spark: SparkSession, catalog: Catalog, task_id: int, task_sql: str, dt: str
) -> DataFrame:
    """For a task with no usable rules, the raw value is the tag value."""
    if usable_rules(catalog, task_id).limit(1).count() > 0:
        raise CatalogError(f"task {task_id} has rules; its values are mapped, not passed through")
    rows = query_rows_as_text(run_tag_query(spark, task_sql, dt))
    return rows.select("uid", F.col("query_value").alias("tag_value"))


def stored_tag_rows(values: DataFrame, value_type: str) -> DataFrame:
    """(uid text, tag_value typed) as a tag table stores them."""
    return values.select(
        F.col("uid").cast("string").alias("uid"),
        typed_value_strict(F.col("tag_value"), value_type).alias("tag_value"),
    )
