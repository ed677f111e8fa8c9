"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from frostmart.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; `edges` holds longs a, b.

    The component is its smallest node. Alternates "large star" and "small
    star" steps, each of which links nodes to the smallest neighbour found,
    until every node hangs directly on its component's smallest. A step takes
    minima map-side and joins them back, so the hub of a huge star is never
    gathered in one task, and each round is checkpointed.
    """
    stars = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while before != (state := _state(stars)):
        before = state
        stars = checkpointed(_small_star(_large_star(stars)))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(stars: DataFrame):
    """A value that stays the same once a round changes no edge."""
    return stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where("a <> b").distinct()
