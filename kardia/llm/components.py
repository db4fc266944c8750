"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import stage


def _centre(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest neighbour of ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) as (node, component): every node of an edge, with the smallest
    node that it is connected to.

    Edges are turned into stars around ever smaller nodes, first through all neighbours
    of a node and then through its smaller ones, until nothing changes.  The number of
    rounds grows with the logarithm of the longest chain, and the edges never multiply.
    """
    known = None
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _centre(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = large.distinct()
        small = _centre(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stage(small.filter("a != b").distinct(), "components")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        known = state
