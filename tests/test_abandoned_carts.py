"""Abandoned carts from two streams, with late orders and a restart."""

from __future__ import annotations

from tagweave.plans import stream_queries as sq
from tagweave.session import scratch_dir
from tagweave.streaming import carts
from tagweave.streaming.log_streams import file_stream
from tests.compare import assert_same_rows, duckdb_rows


def test_matches_reference_sql(spark, sf001):
    assert_same_rows(sq.stream_abandoned_carts(spark, sf001).collect(), duckdb_rows(sf001, sq.STREAM_ABANDONED_CARTS_SQL))


def test_a_late_order_withdraws_what_was_stored(spark):
    root = scratch_dir(spark, "carts")
    log, orders = "log_id bigint, user_id bigint, action string, ts timestamp", "user_id bigint, create_time timestamp"

    def arrive(name, schema, rows):
        frame = spark.createDataFrame(rows, schema.replace("timestamp", "string"))
        time = frame.columns[-1]
        frame.withColumn(time, frame[time].cast("timestamp")).write.mode("append").parquet(f"{root}/{name}")

    def run():
        streams = [file_stream(spark, f"{root}/{n}", spark.createDataFrame([], s).schema) for n, s in (("log", log), ("orders", orders))]
        carts.match_carts(*streams, f"{root}/out", f"{root}/ck").awaitTermination()
        return sorted(r.log_id for r in carts.read_abandoned(spark, f"{root}/out").collect())

    at = "2026-01-02 12:00:00"
    arrive("log", log, [(1, 1, "cart_add", at), (1, 1, "cart_add", at), (2, 2, "cart_add", at), (3, 3, "view", at), (4, None, "cart_add", at)])
    arrive("log", log, [(5, None, "view", "2026-01-03 12:00:00"), (6, 1, "cart_add", "2026-01-02 12:00:01")])
    arrive("orders", orders, [(1, "2026-01-02 11:59:59"), (2, "2026-01-03 12:00:01")])
    assert run() == [1, 2]
    arrive("orders", orders, [(1, "2026-01-03 12:00:00")])
    assert run() == [2]
    arrive("log", log, [(7, 1, "cart_add", "2026-01-03 00:00:00"), (8, 2, "view", "2026-01-09 00:00:00")])
    assert run() == [2]
