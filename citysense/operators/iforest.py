"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fitting: each of ``n_trees`` trees gets its own uniform subsample of ``sample_size``
rows, drawn by a deterministic per-row, per-tree hash, so no group is ever larger
than the subsample. Trees are grown in parallel, one ``applyInPandas`` group per
tree. The fitted forest has at most n_trees * (2 * sample_size - 1) nodes, a proven
bound, so it is collected once and shipped to the scoring tasks, which run
``mapInPandas`` over Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329
TREE_SCHEMA = ("tree int, node int, feature int, split double, left int, right int, size int")


def average_path_length(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns node rows (node, feature, split, left, right, size)."""
    nodes = []
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes.append((node, -1, 0.0, -1, -1, len(idx)))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes.append((node, -1, 0.0, -1, -1, len(idx)))
            continue
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left_mask = sub[:, f] < split
        left, right = next_id, next_id + 1
        next_id += 2
        nodes.append((node, f, split, left, right, len(idx)))
        stack.append((left, idx[left_mask], depth + 1))
        stack.append((right, idx[~left_mask], depth + 1))
    return nodes


def fit_forest(df: DataFrame, features: Sequence[str], n_trees: int = 100, sample_size: int = 256,
               seed: int = 42, key: Column | None = None) -> tuple[list[pd.DataFrame], int]:
    """Fit the forest. ``key`` identifies a row deterministically (default: a hash of
    the feature values and the row's position in its file). Returns (trees, psi)."""
    n = df.count()
    if n == 0:
        return [], 0
    psi = min(sample_size, n)
    p = min(1.0, 1.5 * psi / n)
    k = key if key is not None else F.xxhash64(*[F.col(c) for c in features],
                                               F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    feats = [F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    base = df.select(k.alias("_key"), *feats)

    def unit(t):
        return F.pmod(F.xxhash64(F.col("_key"), t, F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007.0

    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: unit(t) < p)
    s = base.select("*", F.explode(trees).alias("tree")).withColumn("_u", unit(F.col("tree")))
    s = s.withColumn("_rn", F.row_number().over(Window.partitionBy("tree").orderBy("_u", "_key")))
    s = s.filter(F.col("_rn") <= psi).drop("_rn", "_u", "_key")
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    n_feat = len(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[[f"f{i}" for i in range(n_feat)]].to_numpy(dtype=float)
        rng = np.random.default_rng(seed * 1_000_003 + tree)
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out

    fitted = s.groupBy("tree").applyInPandas(grow, TREE_SCHEMA)
    rows = fitted.toPandas()
    forest = [g.sort_values("node").reset_index(drop=True) for _, g in rows.groupby("tree")]
    return forest, psi


def _tree_arrays(tree: pd.DataFrame):
    size = int(tree["node"].max()) + 1
    feat = np.full(size, -1, dtype=np.int64)
    split = np.zeros(size)
    left = np.full(size, -1, dtype=np.int64)
    right = np.full(size, -1, dtype=np.int64)
    leaf_adj = np.zeros(size)
    nodes = tree["node"].to_numpy()
    feat[nodes] = tree["feature"].to_numpy()
    split[nodes] = tree["split"].to_numpy()
    left[nodes] = tree["left"].to_numpy()
    right[nodes] = tree["right"].to_numpy()
    leaf_adj[nodes] = [average_path_length(s) for s in tree["size"].to_numpy()]
    return feat, split, left, right, leaf_adj


def path_lengths(x: np.ndarray, arrays) -> np.ndarray:
    feat, split, left, right, leaf_adj = arrays
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = feat[node[idx]]
        go_left = x[idx, f] < split[node[idx]]
        node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
        depth[idx] += 1
        active = feat[node] >= 0
    return depth + leaf_adj[node]


def score(df: DataFrame, features: Sequence[str], forest: list[pd.DataFrame], psi: int,
          out_col: str = "score") -> DataFrame:
    """Anomaly score s = 2^(-E[h(x)] / c(psi)) per row, in (0, 1]; higher is more anomalous."""
    arrays = [_tree_arrays(t) for t in forest]
    c = average_path_length(psi)
    sc = df.sparkSession.sparkContext.broadcast(arrays)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out_col, T.DoubleType(), True)])
    cols = list(features)

    def run(batches):
        trees = sc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            h = np.zeros(len(pdf))
            for arr in trees:
                h += path_lengths(x, arr)
            pdf[out_col] = np.power(2.0, -(h / max(len(trees), 1)) / c) if c > 0 else 0.5
            yield pdf

    return df.mapInPandas(run, schema)
