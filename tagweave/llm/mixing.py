"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mix over its
share of the input. A document is repeated as often as a Poisson variable
with that mean, drawn by inverting the distribution at a number that its
hash gives, so the mix is the same in every run and no row needs its
neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import free_name, text_key, whole_text, written
from tagweave.sources.tables import read_table


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7, total: float = 1.0
) -> DataFrame:
    """(source, rate, least, steps): each source's rate and its Poisson distribution.

    ``weights`` maps sources to their share of the mix; sources that it lacks
    get none. Without weights a source's share is its characters to the power
    ``flatten``, which lifts small sources. ``total`` is the size of the mix
    over that of the input, in characters. Documents without a source are a
    source of their own. Empty texts count as one character. ``steps`` are
    the chances of at most ``least``, ``least + 1``, ... repetitions.
    """
    size = F.sum(F.greatest(F.length(whole_text()), F.lit(1)).cast("double"))
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(flatten))
    else:
        named = [F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()]
        share = F.coalesce(*named, F.lit(0.0))
    sizes = written(sizes.withColumn("share", share), "source-sizes")
    sums = sizes.agg(F.sum("size"), F.sum("share")).first()
    scale = total * (sums[0] or 0.0) / sums[1] if sums[1] else 0.0
    rated = sizes.select("source", (F.col("share") * scale / F.col("size")).alias("rate"))
    poisson = F.pandas_udf(_poisson_steps, "struct<least: int, steps: array<double>>")
    return rated.withColumn("poisson", poisson("rate")).select("source", "rate", "poisson.*")


def _poisson_steps(rates: pd.Series) -> pd.DataFrame:
    """Cumulative chances within twelve standard deviations, beyond which no double is left to draw."""
    rows = []
    for rate in rates:
        reach = 12 * rate**0.5 + 20
        least = max(0, int(rate - reach))
        if rate <= 0:
            rows.append((0, [2.0]))
            continue
        counts = np.arange(least, int(rate + reach) + 1)
        logs = counts * np.log(rate) - rate - math.lgamma(least + 1) - np.cumsum(np.log(np.maximum(counts, 1))) + np.log(max(least, 1))
        rows.append((least, np.cumsum(np.exp(logs)).tolist()))
    return pd.DataFrame(rows, columns=["least", "steps"])


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7, total: float = 1.0, seed: int = 1
) -> DataFrame:
    """Repeat documents to their source's rate and shuffle them globally.

    Returns the documents' columns and ``copy`` (1, 2, ...; with underscores
    added if the input has that column). Rows that are equal in doc_id and
    text are repeated alike. An empty input gives an empty mix.
    """
    copy, draw, place, source = (free_name(docs, n) for n in ("copy", "draw", "place", "rate_source"))
    least = free_name(docs, "least")
    rates = written(repetition_rates(docs, weights, flatten, total), "rates")
    rates = rates.select(F.col("source").alias(source), F.col("least").alias(least), F.col("steps").alias(draw))
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), text_key(whole_text()))
    # 53 bits make a number from 0 to below 1.
    number = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    times = F.size(F.filter(F.col(draw), lambda step: step <= F.col(place)))
    times = times + F.col(least)
    out = (
        docs.join(rates, docs["source"].eqNullSafe(rates[source]))
        .withColumn(place, number)
        .withColumn(draw, times)
        .where(F.col(draw) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(draw))))
        .withColumn(place, F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col(place), F.col(copy)))
    )
    return out.repartition(F.col(place)).sortWithinPartitions(place).select(*docs.columns, copy)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in random order."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
