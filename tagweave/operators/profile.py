"""Merging tags into the profile and taking it apart again.

The long form is ``(uid, tag_code, tag_value)`` text rows of one day. The
profile has one row per user and one text column per enabled tag, in tag
id order. A cell is the largest non-NULL value of that user and tag,
compared as text in UTF-8 byte order (Spark's string order), so '9' beats
'10'.

The pivot is one ``groupBy(uid)`` holding one ``max(when(...))`` per tag.
That plans a single shuffle on ``uid`` with partial aggregation before it,
so a user with very many rows is collapsed on the map side; a
``pivot(...)`` would plan two shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.values import CatalogError, missing_as_default


def tag_union_all(rows: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Rows of the listed tag codes as (uid, tag_code, tag_value); duplicates kept."""
    return rows.where(F.col("tag_code").isin(list(codes))).select(
        "uid", "tag_code", F.col("tag_value").cast("string").alias("tag_value")
    )


def duplicate_tag_max(rows: DataFrame) -> DataFrame:
    """Resolve each (dt, tag_code, uid) group to its largest non-NULL value.

    Also counts the group's rows and its distinct non-NULL values. Distinct
    values are found by a first aggregation on the value itself, which
    collapses copies before the second, smaller aggregation.
    """
    per_value = rows.groupBy("dt", "tag_code", "uid", "tag_value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_value.groupBy("dt", "tag_code", "uid").agg(
        F.max("tag_value").alias("tag_value"),
        F.sum("_n").cast("bigint").alias("value_count"),
        F.count("tag_value").cast("bigint").alias("distinct_values"),
    )


def pivot_profile(long_rows: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per uid with at least one row of a listed tag, one column per tag.

    Rows of other codes are ignored; a NULL value still puts its user in the
    profile. Column names are the codes, in the given order.
    """
    if not codes:
        raise CatalogError("no tags to merge into a profile")
    wanted = long_rows.where(F.col("tag_code").isin(list(codes)))
    cells = [
        F.max(F.when(F.col("tag_code") == F.lit(c), F.col("tag_value"))).alias(c)
        for c in codes
    ]
    return wanted.groupBy("uid").agg(*cells)


def unpivot_profile(profile: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per profile row and tag, NULL cells kept: (uid, tag_code, tag_value)."""
    return profile.select("uid", *codes).unpivot(
        "uid", list(codes), "tag_code", "tag_value"
    )


def default_missing(long_rows: DataFrame) -> DataFrame:
    """NULL and '' values become '0', merged with real zeros, as the index reads them."""
    return long_rows.withColumn("tag_value", missing_as_default(F.col("tag_value")))


def stringify_profile(profile: DataFrame) -> DataFrame:
    """Render uid and every tag column as text."""
    return profile.select([F.col(c).cast("string").alias(c) for c in profile.columns])


def serving_cells(profile: DataFrame) -> DataFrame:
    """The serving copy's rows: every NULL cell written as the empty text."""
    return profile.select(
        "uid", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in profile.columns if c != "uid"]
    )
