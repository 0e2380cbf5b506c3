"""Session helpers shared by the jobs.

Stored tag queries cast instants to calendar dates, so they are analysed
with the session time zone set to UTC. Jobs that cut lineage or keep
scratch tables use the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

TZ_KEY = "spark.sql.session.timeZone"
CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Serialises the time-zone switch when several threads plan tag queries at once.
_TZ_LOCK = threading.RLock()


@contextlib.contextmanager
def utc_session(spark: SparkSession):
    """Analyse plans inside the block with the session time zone at UTC.

    Spark binds the time zone into date casts while analysing, which
    ``spark.sql`` and DataFrame calls do eagerly, so plans built here keep
    UTC semantics after the previous zone is restored.
    """
    with _TZ_LOCK:
        previous = spark.conf.get(TZ_KEY)
        spark.conf.set(TZ_KEY, "UTC")
        try:
            yield
        finally:
            spark.conf.set(TZ_KEY, previous)


def sql_utc(spark: SparkSession, text: str, **kwargs) -> DataFrame:
    """Run ``spark.sql`` with UTC date semantics."""
    with utc_session(spark):
        return spark.sql(text, **kwargs)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only where none is configured (local runs and
    tests) a fresh folder is made and set, so that later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tagweave-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows neither recomputes the table nor depends on one executor,
    and Spark knows its size when it chooses a join. The shuffle files behind
    it are removed at once, so that those of several steps don't add up.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    previous = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_KEY, previous)
    return spark.read.schema(df.schema).parquet(path)
