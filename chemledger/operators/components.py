"""Connected components of an edge table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.session import materialise


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b): the smallest node it can reach.

    Each round sets leaves aside, the nodes with a single link, to a smaller node. The rest takes
    two steps: every node links its larger neighbours to the smallest node it knows, then its
    smaller ones. That halves long chains at least, and turns a component into leaves around its
    smallest node, so finished ones leave the rounds. The edges never become more than nodes and
    links together. In the end, leaves get the component of the node that they were linked to.
    """
    edges = materialise(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .filter(F.col("a") < F.col("b")).distinct())
    set_aside = []
    while not edges.isEmpty():
        nodes = _both_ways(edges).groupBy(F.col("a").alias("b")).agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("links"))
        leaves = materialise(nodes.filter((F.col("links") == 1) & (F.col("a") < F.col("b"))).select("a", "b"))
        set_aside.append(leaves)
        edges = _towards_smallest(materialise(edges.join(leaves, "b", "left_anti").select("a", "b")))
    found = edges
    for leaves in reversed(set_aside):
        low = found.select(F.col("a").alias("low"), F.col("b").alias("a"))
        found = materialise(found.union(leaves.join(low, "a", "left").select(F.coalesce("low", "a"), "b")))
    return found.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        found.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """The edges after both steps of a round; ``a`` is the smaller end."""
    near = _both_ways(edges)
    low = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = (near.join(low, "a").filter(F.col("b") > F.col("a"))
              .select(F.col("low").alias("a"), "b").filter(F.col("a") < F.col("b")).distinct())
    # Now every edge has the smaller end in a; point each b, and all its smaller neighbours, at the smallest.
    low = larger.groupBy("b").agg(F.min("a").alias("low"))
    smaller = larger.join(low, "b")
    return materialise(smaller.select(F.col("low").alias("a"), "b")
                       .union(smaller.select("low", "a").filter(F.col("low") < F.col("a"))).distinct())
