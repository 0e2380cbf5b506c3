"""Reading the warehouse and stored tag rows from a folder of Parquet tables.

Every table ``name`` lives at ``<base_dir>/<name>.parquet``. Reads are lazy,
so filters and column choices of the caller reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the stored tag queries may read.
WAREHOUSE_TABLES = ("user_base", "trade_orders", "order_lines", "behavior_log")

# Stored day rows of all tag tables in one text form:
# row_id bigint, tag_code string, dt string, uid string, tag_value string.
TAG_ROWS = "tag_rows"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tag rows: one row per stored (tag, day, user, value) record."""
    return read_table(spark, base_dir, TAG_ROWS).select(
        "row_id", "tag_code", "dt", "uid", "tag_value"
    )


def register_warehouse(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] = WAREHOUSE_TABLES
) -> None:
    """Expose warehouse tables as temporary views under their own names.

    Stored tag queries name tables without a database, as a user would in a
    notebook; the views make those names resolve to the given folder.
    """
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
