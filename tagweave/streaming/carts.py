"""Cart additions that no order followed in time, kept current from two streams.

Log rows and orders arrive in any order, some days late. Both are stored by
the day of the cart additions that they concern. Every batch matches what is
new with all that is stored for its days and notes the additions that an
order answers, which withdraws them from the result however late the order
comes. A batch that is replayed after a stop notes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.streaming.log_streams import _run, ensure_folder

WAIT = "INTERVAL 24 HOURS"
_TABLES = {
    "carts": "log_id bigint, user_id bigint, ts timestamp, day bigint",
    "orders": "user_id bigint, ordered_at timestamp, day bigint",
    "answered": "log_id bigint",
    "clock": "newest timestamp",
}


def _day(time: str) -> str:
    return f"unix_seconds({time}) div 86400"


def _stored(spark: SparkSession, target: str, table: str) -> DataFrame:
    return spark.read.schema(_TABLES[table]).parquet(f"{target}/{table}")


def match_carts(log: DataFrame, orders: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep in ``target`` which cart additions of known users an order follows within ``WAIT``."""
    spark = log.sparkSession
    for table, schema in _TABLES.items():
        empty = spark.createDataFrame([], schema)
        ensure_folder(spark, f"{target}/{table}", empty.schema, "day" if "day" in empty.columns else None)
    rows = log.selectExpr("log_id", "user_id", "ts", "IF(action = 'cart_add' AND user_id IS NOT NULL, 'cart', 'other') AS kind").unionByName(
        orders.selectExpr("CAST(NULL AS BIGINT) AS log_id", "user_id", "create_time AS ts", "'order' AS kind")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carts = batch.where("kind = 'cart'").selectExpr("log_id", "user_id", "ts", f"{_day('ts')} AS day").distinct()
            # The additions that an order can answer lie on its own day and the one before.
            days = F.expr(f"explode(array({_day('ts')}, {_day(f'ts - {WAIT}')}))").alias("day")
            ordered = batch.where("kind = 'order' AND user_id IS NOT NULL").select("user_id", F.col("ts").alias("ordered_at"), days).distinct()
            batch.where("kind <> 'order'").agg(F.max("ts").alias("newest")).write.mode("append").parquet(f"{target}/clock")
            carts.write.mode("append").partitionBy("day").parquet(f"{target}/carts")
            ordered.write.mode("append").partitionBy("day").parquet(f"{target}/orders")
            touched = [r["day"] for r in carts.select("day").union(ordered.select("day")).distinct().collect()]
            stored = [_stored(spark, target, t).where(F.col("day").isin(touched)) for t in ("carts", "orders")]
            answered = _answered(carts, stored[1]).union(_answered(stored[0], ordered)).distinct()
            answered.write.mode("append").parquet(f"{target}/answered")
        finally:
            batch.unpersist()

    return _run(rows.writeStream.foreachBatch(write_batch), checkpoint, once)


def _answered(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """(log_id) of the cart additions that one of the orders follows in time."""
    carts, orders = carts.alias("c"), orders.alias("o")
    follows = F.expr(f"c.user_id = o.user_id AND c.day = o.day AND o.ordered_at BETWEEN c.ts AND c.ts + {WAIT}")
    return carts.join(orders, follows, "left_semi").select("log_id")


def read_abandoned(spark: SparkSession, target: str) -> DataFrame:
    """(log_id, user_id, ts) of the additions that no order answers, once their time has passed in the log."""
    newest = _stored(spark, target, "clock").agg(F.max("newest")).first()[0]
    carts = _stored(spark, target, "carts").where(F.col("ts") <= F.lit(newest) - F.expr(WAIT)).select("log_id", "user_id", "ts")
    return carts.dropDuplicates(["log_id"]).join(_stored(spark, target, "answered"), "log_id", "left_anti")
