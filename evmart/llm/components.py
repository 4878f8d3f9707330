"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves the larger neighbours, else the node itself and the smaller ones move.
    """
    both = edges.union(edges.select("b", "a").toDF("a", "b")) if larger_only else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a").where("b > a" if larger_only else "true")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def smallest_in_component(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node with an edge.

    Large-star and small-star steps take turns until every node points to its
    component's smallest one.  Each turn is checkpointed, so a lost executor
    costs one turn; only its row count and a checksum reach the driver.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        edges = _to_smallest(_to_smallest(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select("b", F.col("b").alias("component"))
    return edges.toDF("node", "component").union(roots.toDF("node", "component"))
