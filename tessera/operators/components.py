"""Connected components of a large graph, by rounds of joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_root


def settled(frame: DataFrame) -> DataFrame:
    """The frame's rows written to the shared checkpoint folder and read from there."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``edges (a, b)``; a component is named by its smallest node.

    Each round links every node to its smallest neighbour, first from the larger neighbours' side, then
    from the smaller ones', until the edges are stars around the smallest nodes. The number of rounds grows
    with the logarithm of the longest path. Edges with a null end and loops are ignored.
    The joins never send a side whole to the driver.
    """
    edges = settled(edges.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    print_of = lambda frame: frame.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
    seen = print_of(edges)
    while seen[0]:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least.hint("merge"), "node").where("other > node").select(F.least("node", "least").alias("low"), F.col("other").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least.hint("merge"), "high").select(F.col("least").alias("low"), F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"))
        edges = settled(small.union(least.select("least", "high")).where("low != high").distinct())
        last, seen = seen, print_of(edges)
        if seen == last:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
