"""Connected components of a table of links, without collecting links or components.

Every round rewires links so that each node points to a smaller node of its component: first each
node's greater neighbours to its least neighbour, then its smaller ones. The number of links never
grows and the rounds needed grow with the logarithm of a component's width. A node with very many
links is reduced by grouped minima, which combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.stage import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the least node of its component) for every node that has a link in
    `links` (`a`, `b`) and isn't itself the least. Repeated links, links to oneself and either
    direction are fine."""
    edges = stage_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").distinct(), "links")
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stage_table(_to_least(_to_least(both, greater=True), greater=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_least(edges: DataFrame, greater: bool) -> DataFrame:
    """Link the neighbours `b` of each node `a` that are greater than it (or else all, and the node
    itself) to the least of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.join(least, "a").filter("b > a" if greater else "b <> m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.filter("a <> m").select("a", F.col("m").alias("b"))
    return moved.unionByName(own).filter("a <> b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
