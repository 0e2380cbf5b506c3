"""The inverted index: per tag value, the exact set of user ids holding it.

Rows are grouped by (tag, value, bucket) and each group's ids aggregated
into one bitmap with Spark's ``bitmap_construct_agg``. Partial aggregation
runs before the shuffle, so a value held by a third of all users still
sends at most one 4 KiB bitmap per bucket from each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.bitmaps import BITMAP_BYTES, bitmap_agg, bitmap_members, bucket_of
from tagweave.functions.values import missing_as_default, uid_as_long, uid_as_long_strict


def value_bitmaps(
    rows: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value")
) -> DataFrame:
    """Bitmaps of ``user_id`` (bigint) per key group and bucket, with member counts."""
    grouped = rows.groupBy(*keys, bucket_of(F.col("user_id")).alias("bucket")).agg(
        bitmap_agg(F.col("user_id")).alias("bitmap")
    )
    return grouped.withColumn("user_count", F.bitmap_count("bitmap"))


def tag_row_bitmaps(tag_rows: DataFrame) -> DataFrame:
    """Bitmaps of stored tag rows (tag_code, uid text, tag_value text).

    Rows whose uid is no valid integer are left out; NULL and '' values are
    read as '0'.
    """
    usable = tag_rows.select(
        "tag_code",
        missing_as_default(F.col("tag_value")).alias("tag_value"),
        uid_as_long(F.col("uid")).alias("user_id"),
    ).where(F.col("user_id").isNotNull())
    return value_bitmaps(usable).select(
        "tag_code", "tag_value", "bucket", "bitmap", "user_count"
    )


def profile_index_rows(long_rows: DataFrame) -> DataFrame:
    """Defaulted long rows with a parsed user id; an invalid uid raises."""
    return long_rows.select(
        "tag_code",
        missing_as_default(F.col("tag_value")).alias("tag_value"),
        uid_as_long_strict(F.col("uid")).alias("user_id"),
    )


def decode_members(index: DataFrame) -> DataFrame:
    """One row per (value, member) of a bitmap index; extra columns are kept."""
    return bitmap_members(index.drop("user_count"))


def value_counts(index: DataFrame, keys: tuple[str, ...] = ("tag_code", "tag_value")) -> DataFrame:
    """Members per value, summed over its buckets, and the number of bucket rows."""
    return index.groupBy(*keys).agg(
        F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("user_count"),
        F.count(F.lit(1)).cast("bigint").alias("buckets"),
    )


def index_size(index: DataFrame) -> DataFrame:
    """Per tag: values, bucket rows, members, bytes and bytes per member."""
    per_tag = index.groupBy("tag_code").agg(
        F.countDistinct("tag_value").cast("bigint").alias("distinct_values"),
        F.count(F.lit(1)).cast("bigint").alias("bucket_rows"),
        F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("members"),
    )
    return per_tag.select(
        "tag_code",
        "distinct_values",
        "bucket_rows",
        "members",
        (F.col("bucket_rows") * BITMAP_BYTES).cast("bigint").alias("bytes"),
        (F.col("bucket_rows") * BITMAP_BYTES / F.col("members")).cast("double").alias(
            "bytes_per_member"
        ),
    )
