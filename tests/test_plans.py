"""Plan shapes: partition pruning, partial aggregation, no Python in the data path."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagweave.operators.catalog_ops import TagDef
from tagweave.plans import index_reports as ir
from tagweave.plans import profile_reports as pr
from tagweave.plans import tag_jobs
from tagweave.plans.store import scratch_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_day_scan_prunes_partitions(spark):
    store = scratch_store(spark, "test")
    tag = TagDef(0, "t_prune", "t_prune", "3", 0, None, None)
    table = store.ensure_tag_table(tag)
    rows = spark.createDataFrame([("1", "a")], "uid string, tag_value string")
    store.replace_day(table, rows, "2024-01-14")
    store.replace_day(table, rows, "2024-01-15")
    plan = _plan(tag_jobs.stored_long_rows(store, [tag], "2024-01-15"))
    assert "PartitionFilters" in plan and "2024-01-15" in plan.split("PartitionFilters")[1][:300]
    assert tag_jobs.stored_long_rows(store, [tag], "2024-01-15").count() == 1


def test_bitmaps_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(ir.tag_value_bitmaps(spark, sf001))
    before_shuffle = plan.split("Exchange")[1]
    assert "partial_bitmap_construct_agg" in before_shuffle


def test_no_python_udf_in_main_plans(spark, sf001):
    frames = [
        pr.day_profile(spark, sf001),
        pr.tag_value_user_counts(spark, sf001),
        ir.tag_value_bitmaps(spark, sf001),
        ir.bitmap_members_decode(spark, sf001),
        pr.tag_value_trend(spark, sf001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_profile_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(pr.audience_and(spark, sf001).select(F.col("user_id")))
    schema = plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else plan
    assert "row_id" not in schema
