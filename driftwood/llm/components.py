"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node that can be reached.  Nodes are long
    integers; loops, repeated edges and both directions of an edge are fine, and
    an empty table of edges gives an empty result.

    Alternating star contraction: every node first hands its larger neighbours
    to its smallest one, then its smaller neighbours too.  The number of steps
    grows with the logarithm of the longest path, the number of edges never
    grows, and a node with many neighbours costs one aggregated row per task.
    Each step is checkpointed, so a lost executor never restarts the search.
    """
    low, high = F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")
    stars = edges.select(low, high).where("u < v").distinct().checkpoint()
    seen = None
    while True:
        both = stars.select(F.col("u").alias("x"), F.col("v").alias("y")).union(stars.select("v", "u"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        big = both.join(least, "x").where("y > x").select(F.col("m").alias("u"), F.col("y").alias("v")).distinct()
        least = big.groupBy("v").agg(F.min("u").alias("m"))
        small = big.join(least, "v").where("u > m").select(F.col("m").alias("u"), F.col("u").alias("v"))
        stars = small.union(least.select(F.col("m").alias("u"), "v")).distinct().checkpoint()
        mark = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if mark == seen:
            break
        seen = mark
    return stars.select(F.col("v").alias("node"), F.col("u").alias("component")).union(stars.select("u", "u").distinct())
