"""The tag catalog: tags, the tasks that compute them and value rules.

The three tables have fixed schemas. Whatever the source (Parquet files or a
relational database over JDBC), rows are cast to these schemas by name, so
a drifted source type fails loudly instead of changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.sources.tables import read_table

TAG_INFO_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tag_code", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("tag_level", T.LongType()),
        T.StructField("parent_tag_id", T.LongType()),
        T.StructField("tag_type", T.StringType()),
        T.StructField("tag_value_type", T.StringType()),
        T.StructField("tag_task_id", T.LongType()),
        T.StructField("tag_comment", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("update_time", T.TimestampType()),
    ]
)

TASK_INFO_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_comment", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("exec_type", T.StringType()),
        T.StructField("main_class", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("task_args", T.StringType()),
        T.StructField("task_sql", T.StringType()),
        T.StructField("task_exec_level", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

TASK_TAG_RULE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("query_value", T.StringType()),
        T.StructField("sub_tag_id", T.LongType()),
    ]
)

CATALOG_SCHEMAS = {
    "tag_info": TAG_INFO_SCHEMA,
    "task_info": TASK_INFO_SCHEMA,
    "task_tag_rule": TASK_TAG_RULE_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its fixed type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables as DataFrames with fixed schemas."""

    tag_info: DataFrame
    task_info: DataFrame
    task_tag_rule: DataFrame


def load_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Read the catalog from Parquet tables in ``base_dir``."""
    frames = {
        name: conform(read_table(spark, base_dir, name), schema)
        for name, schema in CATALOG_SCHEMAS.items()
    }
    return Catalog(**frames)


def load_catalog_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None
) -> Catalog:
    """Read the catalog from a relational database over JDBC.

    Each table is read in one query and cast to its fixed schema; the
    catalog is small, so no partitioned read is needed.
    """
    props = dict(properties or {})
    frames = {
        name: conform(spark.read.jdbc(url, name, properties=props), schema)
        for name, schema in CATALOG_SCHEMAS.items()
    }
    return Catalog(**frames)
