"""Connected components of a graph of integer ids, by alternating stars.

Every round first links each node's larger neighbours to its smallest one, then
its smaller neighbours to the smallest one, until each component is a single
star around its smallest id. Rounds grow with the logarithm of a component's
width, and a node with very many neighbours is never gathered in one place: its
smallest neighbour comes from an aggregation and is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.scratch import settle


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, or else only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(True).alias("below")).union(edges.select("b", F.lit(False)).distinct())
    return ends.groupBy("node").agg(F.count("*").alias("roles")).where("roles > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` but each component's smallest.

    The component is named by its smallest node. Links of a node to itself are
    ignored; an empty graph has no rows.
    """
    edges = settle(edges.where("a != b").select("a", "b"), "components")
    while True:
        edges = settle(_small_star(_large_star(edges)), "components")
        if _is_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
