"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.sources.sinks import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every node with a link to another, as (node, component).

    The component is its smallest node; text compares by code point. Two
    star-forming steps alternate: one points the larger neighbours of a node at its
    smallest neighbour, the other its smaller ones. The number of passes grows with the
    logarithm of the longest chain, and each pass only joins and aggregates. Links with
    a NULL end and links of a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = checkpointed(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    before = None
    while True:
        edges = checkpointed(_link_smaller(_link_larger(edges)))
        # Once every node points straight at its component's smallest, a pass changes nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("near"), F.col("near")).distinct()
            return edges.select("node", F.col("near").alias("component")).union(roots)
        before = now


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("near", "node"))
    lowest = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("lowest"))
    larger = both.where(F.col("near") > F.col("node")).join(lowest, "node")
    return larger.select(F.col("near").alias("node"), F.col("lowest").alias("near")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("near").alias("lowest"))
    others = edges.join(lowest, "node").where(F.col("near") != F.col("lowest"))
    return others.select(F.col("near").alias("node"), F.col("lowest").alias("near")).union(lowest).distinct()
