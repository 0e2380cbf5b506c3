"""Cheap estimates for audience sizing and value bands.

Distinct counts of a few large groups use Spark's HyperLogLog++
(``approx_count_distinct``), those of many groups its HLL sketches, which are
as small as their group. Quantiles use the Greenwald-Khanna sketch
(``percentile_approx``). All are aggregated partially on the map side, so only
small sketches are shuffled, whatever the skew of the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions.values import missing_as_default

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01

# Binary logarithm of the registers that a distinct-count sketch of a large group has; its error is about 0.8 %.
SKETCH_LOG_SIZE = 14

# Accuracy of the quantile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_value_users(rows: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct uids per (tag_code, tag_value); missing values read as '0'.

    Most values have few users, and their sketches hold only these.
    """
    # Sketches pass over empty texts, but not over their hash.
    user = F.when(F.col("uid").isNotNull(), F.xxhash64("uid"))
    return rows.groupBy(
        "tag_code", missing_as_default(F.col("tag_value")).alias("tag_value")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, F.lit(log_size))).cast("bigint").alias("approx_users"))


def approx_daily_active(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct logged-in users and devices per event date."""
    return log.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"),
        F.approx_count_distinct("device_id", rsd).cast("bigint").alias("devices"),
    )


def approx_quantiles(
    values: DataFrame, column: str, probabilities: Sequence[float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per probability with an estimated quantile of ``column``."""
    probs = [float(p) for p in probabilities]
    sketch = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, probs, accuracy).alias("_q")
    )
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]), F.col("_q"))).alias(
            "_i", "_z"
        )
    ).select(F.col("_z.0").alias("p"), F.col("_z._q").alias("amount"))
