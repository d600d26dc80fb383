"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.shared import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Each round links every node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until every component is a star around its root.
    Rounds grow with the logarithm of the longest path. Neighbours are only
    ever reduced to their minimum, never gathered, so a node may have any
    number of them. Links with a null end and links from a node to itself
    are left out.
    """
    stars = _ordered(links.select("a", "b")).distinct()
    before = None
    while True:
        stars = materialize(_small_star(_large_star(stars)), "links")
        # A star graph maps to itself: the sums over all links then stand still.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Links with the larger end first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
