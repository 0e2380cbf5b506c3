"""Streaming jobs over the page log and stored tag rows.

Each job reads a folder of Parquet files as a stream, keeps its progress
in a checkpoint folder and writes to a target folder, so a stopped query
restarts where it stopped and counts nothing twice:

* the clean log keeps exactly one row per ``log_id``. Each micro-batch is
  de-duplicated and anti-joined with the days it touches in the target, so
  the target itself is the state and a replayed batch adds nothing;
* aggregates (daily page views, last active date, the profile) keep their
  running values in Spark's state store, and every batch merges its changed
  rows into the target, which has one row per key. Only the touched days or
  buckets of the target are written again.

No watermark drops rows: late rows count toward their arrival day whenever
they come, so aggregate state grows with the number of keys. On a cluster
use the RocksDB state store provider, which keeps state on local disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagweave.session import utc_session

#: Parts of a target without days; a target keeps the number it began with.
BUCKETS = 64


def bucket_of(uid: Column) -> Column:
    return F.pmod(F.hash(uid), F.lit(BUCKETS)).alias("bucket")


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (optionally one glob)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType, partition: str | None) -> None:
    """Make an empty table folder so the first batch has something to join against."""
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


# -- clean log: exactly one row per log_id ------------------------------------------


def deduplicate_log(
    spark: SparkSession,
    log: DataFrame,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Deliver each ``log_id`` once into a ``dt``-partitioned clean table.

    Copies of a log row are identical, so they share an arrival day and an
    event time; each batch is checked only against rows of its own days and
    span of times.
    """
    ensure_folder(spark, target, schema, "dt")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["log_id"]).persist()
        try:
            days = [r["dt"] for r in batch.select("dt").distinct().collect()]
            if not days:
                return
            first, last = batch.agg(F.min("ts"), F.max("ts")).first()
            seen = (
                spark.read.schema(schema).parquet(target)
                .where(F.col("dt").isin(days) & (F.col("ts").isNull() | F.col("ts").between(first, last)))
                .select("log_id", "dt")
            )
            fresh = batch.join(seen, ["log_id", "dt"], "left_anti")
            fresh.write.mode("append").partitionBy("dt").parquet(target)
        finally:
            batch.unpersist()

    return _run(log.writeStream.foreachBatch(write_batch), checkpoint, once)


# -- merged aggregates ----------------------------------------------------------------


def _holds_batch(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether the folder was written completely, for this batch."""
    done = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return False
    return not spark.read.parquet(folder).where(F.col("batch_id") == batch_id).isEmpty()


def _among(column: str, values: Sequence) -> Column:
    """Whether the column has one of the values, which may include NULL."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def _merge_into(spark: SparkSession, target: str, schema: T.StructType, key: str, part: str):
    """A batch writer that replaces the rows of the batch's keys in ``target``, partitioned by ``part``.

    The new content of the touched parts is first written beside the target.
    A batch that stopped while it replaced them takes it from there.
    """
    ensure_folder(spark, target, schema, part)
    changed, merged = f"{target}_changed", f"{target}_merged"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not _holds_batch(spark, merged, batch_id):
            batch.write.mode("overwrite").parquet(changed)
            fresh = spark.read.schema(schema).parquet(changed)
            parts = [r[part] for r in fresh.select(part).distinct().collect()]
            if not parts:
                return
            new = fresh.select(F.col(key).alias("new_key"), F.col(part).alias("new_part"))
            same = F.col(key).eqNullSafe(F.col("new_key")) & F.col(part).eqNullSafe(F.col("new_part"))
            stored = spark.read.schema(schema).parquet(target).where(_among(part, parts))
            rows = stored.join(new, same, "left_anti").unionByName(fresh)
            rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(merged)
        rows = spark.read.parquet(merged).drop("batch_id").hint("rebalance", part)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(target)

    return write_batch


def _run_merged(spark: SparkSession, rows: DataFrame, target: str, part: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Keep the changing aggregates ``rows``, one per uid and ``part``, in ``target``."""
    writer = rows.writeStream.outputMode("update").foreachBatch(_merge_into(spark, target, rows.schema, "uid", part))
    return _run(writer, checkpoint, once)


def day_page_views(
    log: DataFrame, target: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep per (arrival day, user) the number of log rows, copies included."""
    counts = (
        log.where(F.col("user_id").isNotNull())
        .groupBy("dt", F.col("user_id").cast("string").alias("uid"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("views"))
    )
    return _run_merged(log.sparkSession, counts, target, "dt", checkpoint, once)


def read_day_page_views(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("uid string, views bigint, dt string").parquet(target).select("dt", "uid", "views")


def last_active(
    spark: SparkSession, clean_log: DataFrame, target: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep per user the latest UTC event date and the number of distinct events.

    The input is the clean log, which holds each ``log_id`` once, so counting
    rows counts distinct events and ``max`` never moves a date backwards.
    """
    with utc_session(spark):
        per_user = (
            clean_log.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").cast("string").alias("uid"), bucket_of(F.col("user_id").cast("string")))
            .agg(
                F.date_format(F.max(F.to_date("ts")), "yyyy-MM-dd").alias("last_date"),
                F.count(F.lit(1)).cast("bigint").alias("events"),
            )
        )
    return _run_merged(spark, per_user, target, "bucket", checkpoint, once)


def read_last_active(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("uid", "last_date", "events")


def profile_upserts(
    tag_rows: DataFrame, codes: Sequence[str], target: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep one profile row per uid from streamed tag rows, in any arrival order.

    Per tag, the state keeps ``max(struct(dt, tag_value))``: the newest day
    on which the user has a row of the tag and, within it, the largest
    non-NULL value (NULL when that day only has NULLs).
    """
    cells = [
        F.max(F.when(F.col("tag_code") == F.lit(c), F.struct("dt", "tag_value"))).alias(c)
        for c in codes
    ]
    per_uid = tag_rows.where(F.col("tag_code").isin(list(codes))).groupBy("uid", bucket_of(F.col("uid"))).agg(*cells)
    return _run_merged(tag_rows.sparkSession, per_uid, target, "bucket", checkpoint, once)


def read_profile_upserts(spark: SparkSession, target: str, codes: Sequence[str]) -> DataFrame:
    return spark.read.parquet(target).select("uid", *[F.col(c + ".tag_value").alias(c) for c in codes])
