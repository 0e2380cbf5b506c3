"""Where tag days, profiles, serving copies and indexes are stored.

A :class:`TagStore` is one database in the session catalog whose tables are
Parquet folders under ``<root>/<database>/<table>``:

* tag tables ``lower(tag_code)``: ``(uid string, tag_value T)`` partitioned
  by ``dt``, commented with the tag's name;
* profiles ``up_tag_merge_<yyyyMMdd>``: one unpartitioned table per day;
* index tables ``user_tag_value_{string,long,decimal,date}``: bitmaps
  partitioned by ``dt``.

One day is replaced with a static ``INSERT OVERWRITE ... PARTITION (dt=...)``,
which empties the day when no rows are written and never touches another
day. Writes go through Spark's commit protocol, so lost executors are
retried and a rerun of a day rewrites it identically.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.functions.values import (
    INDEX_TABLE_ORDER,
    CatalogError,
    value_type_of,
)
from tagweave.operators.catalog_ops import TagDef
from tagweave.session import scratch_dir

_IDENT = re.compile(r"^[A-Za-z0-9_]+$")

# Stored value type of each index table.
INDEX_VALUE_TYPES = {
    "string": "string",
    "long": "bigint",
    "decimal": "decimal(10,0)",
    "date": "string",
}


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` unchanged."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def checked_identifier(name: str) -> str:
    if not name or not _IDENT.fullmatch(name):
        raise CatalogError(f"not a usable table name: {name!r}")
    return name


def profile_table_name(dt: str) -> str:
    return "up_tag_merge_" + dt.replace("-", "")


def index_table_name(index_table: str) -> str:
    return f"user_tag_value_{index_table}"


class TagStore:
    """Tables of one database under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = checked_identifier(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"LOCATION {sql_string(self.root + '/' + self.database)}"
        )

    # -- naming -------------------------------------------------------------
    def location(self, table: str) -> str:
        return f"{self.root}/{self.database}/{checked_identifier(table)}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{checked_identifier(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # -- partitioned tables -------------------------------------------------
    def _create_partitioned(self, table: str, columns: str, comment: str | None) -> None:
        comment_sql = f"COMMENT {sql_string(comment)} " if comment is not None else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}, dt STRING) "
            f"USING parquet PARTITIONED BY (dt) {comment_sql}"
            f"LOCATION {sql_string(self.location(table))}"
        )
        # A table re-registered over existing folders (a new session after a
        # stop) learns its stored days from the file system. A new table has
        # no folder yet and nothing to recover.
        try:
            self.spark.catalog.recoverPartitions(self.qualified(table))
        except Exception as exc:
            if "FileNotFoundException" not in str(exc) and "does not exist" not in str(exc):
                raise

    def replace_day(self, table: str, rows: DataFrame, dt: str) -> None:
        """Replace day ``dt`` of a partitioned table with ``rows``; other days stay."""
        view = f"_tw_day_{uuid.uuid4().hex}"
        cols = [c for c in self.table(table).columns if c != "dt"]
        rows.select(*cols).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION (dt = :dt) "
                f"SELECT {', '.join('`' + c + '`' for c in cols)} FROM `{view}`",
                args={"dt": dt},
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def read_day(self, table: str, dt: str) -> DataFrame:
        return self.table(table).where(F.col("dt") == F.lit(dt))

    # -- tag tables ---------------------------------------------------------
    def ensure_tag_table(self, tag: TagDef) -> str:
        """Create the tag's table if absent; raise if it exists with another value type."""
        value_type = value_type_of(tag.value_type)
        name = checked_identifier(tag.table_name)
        if self.exists(name):
            stored = dict(
                (f.name, f.dataType.simpleString()) for f in self.table(name).schema
            ).get("tag_value")
            if stored != value_type:
                raise CatalogError(
                    f"tag table {name} stores {stored}, but tag {tag.code} is now {value_type}"
                )
            return name
        self._create_partitioned(name, f"uid STRING, tag_value {value_type}", tag.name)
        return name

    def table_comment(self, table: str) -> str | None:
        return self.spark.catalog.getTable(self.qualified(table)).description

    def tag_value_type(self, table: str) -> str:
        return dict((f.name, f.dataType.simpleString()) for f in self.table(table).schema)[
            "tag_value"
        ]

    # -- profiles -----------------------------------------------------------
    def replace_profile(self, profile: DataFrame, dt: str, database_table: str | None = None) -> str:
        """Drop and rewrite the day's profile; its schema follows ``profile``."""
        name = database_table or profile_table_name(dt)
        profile.write.mode("overwrite").format("parquet").option(
            "path", self.location(name)
        ).saveAsTable(self.qualified(name))
        return name

    def read_profile(self, dt: str) -> DataFrame:
        return self.table(profile_table_name(dt))

    # -- progress of resumable runs -------------------------------------------
    PROGRESS = "job_progress"
    _PROGRESS_SCHEMA = "job string, run_id string, scope string, item string, finished_at timestamp"

    def _progress_dir(self, job: str, run_id: str) -> str:
        return f"{self.location(self.PROGRESS)}/{checked_identifier(job)}/{checked_identifier(run_id)}"

    def mark_finished(self, job: str, run_id: str, scope: str, item: str) -> None:
        """Record that one item (a tag or a day) of a run is stored.

        Each marker is its own small folder, so tags finishing at the same
        time in parallel jobs never share an output folder.
        """
        row = self.spark.createDataFrame(
            [(job, run_id, scope, item)], "job string, run_id string, scope string, item string"
        ).withColumn("finished_at", F.current_timestamp())
        row.coalesce(1).write.mode("errorifexists").parquet(
            f"{self._progress_dir(job, run_id)}/{uuid.uuid4().hex}"
        )

    def finished_items(self, job: str, run_id: str, scope: str) -> set[str]:
        """Items an earlier attempt of the same run finished."""
        try:
            done = (
                self.spark.read.schema(self._PROGRESS_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(self._progress_dir(job, run_id))
            )
            rows = done.where(F.col("scope") == scope).select("item").distinct().collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return set()
            raise
        return {r["item"] for r in rows}

    # -- bitmap index -------------------------------------------------------
    def ensure_index_tables(self) -> None:
        for index_table in INDEX_TABLE_ORDER:
            name = index_table_name(index_table)
            if not self.exists(name):
                self._create_partitioned(
                    name,
                    f"tag_code STRING, tag_value {INDEX_VALUE_TYPES[index_table]}, "
                    "bucket BIGINT, bitmap BINARY",
                    None,
                )

    def read_index(self, dt: str | None = None) -> DataFrame:
        """All four index tables as one, ``tag_value`` as text."""
        parts = []
        for index_table in INDEX_TABLE_ORDER:
            t = self.table(index_table_name(index_table))
            if dt is not None:
                t = t.where(F.col("dt") == F.lit(dt))
            parts.append(
                t.select(
                    F.lit(index_table).alias("index_table"),
                    "tag_code",
                    F.col("tag_value").cast("string").alias("tag_value"),
                    "bucket",
                    "bitmap",
                    "dt",
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out



def scratch_store(spark: SparkSession, purpose: str) -> TagStore:
    """A fresh store under the shared checkpoint folder, for one run."""
    folder = scratch_dir(spark, purpose)
    database = "tw_" + folder.rsplit("-", 1)[-1]
    return TagStore(spark, folder, database)
