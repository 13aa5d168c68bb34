"""Correlations between devices and feeds, and graph components over device pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.functions.numeric import guarded_corr, pairwise_count
from citysense.operators import components


def both_ends(pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each unordered pair as two directed rows: sensor_id, partner and ``cols``."""
    a, b = F.col("sensor_a"), F.col("sensor_b")
    ends = F.array(*[F.struct(x.alias("sensor_id"), y.alias("partner")) for x, y in ((a, b), (b, a))])
    return pairs.select(F.inline(ends), *cols)


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "sensor_id") -> DataFrame:
    """Label each vertex with the smallest vertex id that the edges (sensor_a, sensor_b)
    between vertices lead to; a vertex without edges is a component of its own."""
    nodes = vertices.select(F.col(id_col).alias("v")).distinct()
    links = (edges.select(F.col("sensor_a").alias("a"), F.col("sensor_b").alias("b"))
             .join(nodes.withColumnRenamed("v", "a"), "a", "left_semi").join(nodes.withColumnRenamed("v", "b"), "b", "left_semi"))
    labels = (nodes.join(components.connected_components(links).withColumnRenamed("node", "v"), "v", "left")
              .select("v", F.coalesce("component", "v").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("v").alias(id_col), F.col("label").alias("cluster_id"),
                                              "cluster_size")


def correlation_long(df: DataFrame, columns: Sequence[str], min_n: int = 3) -> DataFrame:
    """All ordered pairs (x, y), x != y, with pairwise-complete n and Pearson r (null
    when n < min_n or a side is constant), from one aggregation."""
    aggs, names = [], []
    for i, x in enumerate(columns):
        for y in columns[i + 1:]:
            k = len(names)
            aggs += [pairwise_count(x, y).alias(f"n{k}"), guarded_corr(x, y).alias(f"r{k}")]
            names.append((x, y))
    agg = df.agg(*aggs)
    rows = []
    for k, (x, y) in enumerate(names):
        r = F.when(F.col(f"n{k}") >= min_n, F.col(f"r{k}"))
        for a, b in ((x, y), (y, x)):
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n{k}").alias("n"), r.alias("r")))
    return agg.select(F.inline(F.array(*rows)))


def named_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], min_n: int = 3) -> DataFrame:
    aggs = []
    for k, (x, y) in enumerate(pairs):
        aggs += [pairwise_count(x, y).alias(f"n{k}"), guarded_corr(x, y).alias(f"r{k}")]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{k}").alias("n"),
                     F.when(F.col(f"n{k}") >= min_n, F.col(f"r{k}")).alias("r"))
            for k, (x, y) in enumerate(pairs)]
    return agg.select(F.inline(F.array(*rows)))
