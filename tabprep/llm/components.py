"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.sources.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it is connected with.

    Returns (node, component). Each pass hangs the larger neighbours of a node under its
    smallest neighbour, then the smaller ones; the link count never grows and the depth
    halves, so a few passes suffice. A node with very many links is only ever reduced
    with ``min``, never gathered. An empty link table gives an empty map.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        edges = cut_lineage(small.where("a > b").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links, equal only when a pass changed nothing."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
