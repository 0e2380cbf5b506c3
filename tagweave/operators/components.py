"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.session import written


def links_by_value(rows: DataFrame, node: str, value: str) -> DataFrame:
    """(a, b): every ``node`` of a ``value`` linked to the smallest node that has it.

    So nodes that share a value are connected by one link each, and not by one for each pair.
    """
    pairs = rows.select(F.col(node).alias("a"), F.col(value).alias("shared")).distinct()
    least = pairs.groupBy("shared").agg(F.min("a").alias("b"))
    return pairs.join(least, "shared").where("a != b").select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links a - b; root is the smallest node it is connected with.

    Each step links every node's larger neighbours to its smallest, then
    every node and its smaller neighbours to the smallest of them, until
    nothing changes. The number of steps grows with the logarithm of the
    longest chain, and no step gathers a group in one place.
    """
    edges = written(links.select("a", "b"), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, F.col("b") > F.col("a"))
        edges = _to_smallest(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), F.lit(True))
        edges = written(edges, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
            ).distinct()
        before = now


def _to_smallest(edges: DataFrame, chosen) -> DataFrame:
    """Link the chosen neighbours b of every a, and a itself, to the smallest of a and its neighbours."""
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    moved = edges.where(chosen).join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()
