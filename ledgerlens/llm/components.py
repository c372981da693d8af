"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps: every node's neighbours are
hung onto its smallest neighbour until each component is one star around its
smallest node.  The number of steps grows with the logarithm of the longest
path.  Minimums are taken by aggregation and joined back, so a node with very
many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _hang(links: DataFrame) -> DataFrame:
    """Hangs every ``v`` of a node ``u`` onto the smallest among u and its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), root its smallest reachable node.

    Links to oneself, repeated links and links with a null end count for nothing.
    """
    edges = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges, before = materialize(edges), None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _hang(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _hang(large)
        small = (hung.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(hung.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = state
