"""A long-lived latest-profile table, upserted from the profiles of some days.

The target holds one row per uid: the whole profile row of the newest day
on which the user was in a profile, with that day as ``updated_dt``. Days may
be merged in any order. Merging a day again replaces the rows it gave before.

Each merge writes the table anew into the next numbered folder, which readers
use once it is complete. A stop in between leaves the earlier one in use, and
a new session finds the table by its files. Earlier folders stay.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.plans.store import TagStore

HISTORY_TABLE = "profile_history"


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per uid, the row with the greatest ``updated_dt``; on equal days the one with the greatest ``merge_no``."""
    cols = [c for c in rows.columns if c not in ("uid", "updated_dt", "merge_no")]
    picked = rows.groupBy("uid").agg(F.max(F.struct("updated_dt", "merge_no", *cols)).alias("_r"))
    return picked.select("uid", "_r.updated_dt", *[F.col("_r." + c).alias(c) for c in cols])


def table_versions(store: TagStore, table: str) -> dict[int, bool]:
    """Numbers of the table's folders, and whether each is complete."""
    hadoop = store.spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(store.location(table))
    files = root.getFileSystem(store.spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    folders = [status.getPath() for status in files.listStatus(root)]
    return {int(f.getName()): files.exists(hadoop.Path(f, "_SUCCESS")) for f in folders if f.getName().isdigit()}


def merge_profile_days(store: TagStore, profiles: Mapping[str, DataFrame]) -> None:
    """Upsert the profiles of some days, given by day, in one pass."""
    versions = table_versions(store, HISTORY_TABLE)
    parts = [
        profile.select("uid", F.lit(day).alias("updated_dt"), F.lit(1).alias("merge_no"), *[c for c in profile.columns if c != "uid"])
        for day, profile in profiles.items()
    ]
    if any(versions.values()):
        parts.append(read_history(store).withColumn("merge_no", F.lit(0)))
    if not parts:
        return
    merged = latest_rows(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
    merged.write.parquet(f"{store.location(HISTORY_TABLE)}/{max(versions, default=0) + 1}")


def read_history(store: TagStore) -> DataFrame:
    """The table after the last complete merge."""
    newest = max(number for number, complete in table_versions(store, HISTORY_TABLE).items() if complete)
    return store.spark.read.parquet(f"{store.location(HISTORY_TABLE)}/{newest}")
