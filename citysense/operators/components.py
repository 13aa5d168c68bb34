"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.session import cut_lineage


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``a``, ``b`` with ``low``, the smallest of ``a`` and all its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``a``, ``b`` with the smallest node it can
    reach: columns ``node`` and ``component``. Nodes are any type with an order.

    Every round hangs the larger neighbours of a node, then the smaller ones and the node
    itself, on its smallest neighbour. Trees flatten to stars in a number of rounds that grows
    with the logarithm of the longest path, and the work stops when an entire round changes
    nothing. Edges with a null end and loops are ignored."""
    links = edges.select("a", "b").filter("a != b").distinct()
    links = cut_lineage(links)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours hang on the smallest one.
        larger = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours and the node itself do the same.
        smaller = _nearest(larger)
        links = cut_lineage(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                            .filter("a != b").distinct())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
