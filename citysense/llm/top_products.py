"""Exact search for the largest inner products by pivot-table elimination.

With one more component that brings every candidate to the same length, the largest inner
product becomes the smallest distance. Distances from candidates to a set of pivots are
worked out once per block. By the triangle inequality, the difference of two distances to a
pivot bounds the distance between query and candidate from below; the largest of these
bounds over all pivots is used. Candidates are evaluated in the order of their bounds until
the best ones found beat every bound that is left.

Queries meet all candidates in blocks of bounded size, a pair of blocks per task group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.vectors import MATCH, QUERY_STEP, best, matrix, stored_vectors, usable
from citysense.sources.tables import load

BLOCK_ROWS = 8_192
PIVOTS = 32
BATCH = 256


def block_top(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray,
              k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the positions and inner products of its ``k`` best points, ties to the
    smaller id. A point whose row is the query's own doesn't count. Integer arithmetic."""
    x, q = points.astype(np.float64), queries.astype(np.float64)
    norms = np.einsum("ij,ij->i", x, x)
    longest = norms.max()
    lift = np.sqrt(longest - norms)
    pivots = np.unique(np.linspace(0, len(x) - 1, PIVOTS).astype(int))
    apart = lambda squared: np.sqrt(np.maximum(squared, 0))
    table = apart(2 * longest - 2 * (x @ x[pivots].T + np.outer(lift, lift[pivots])))
    reach = np.einsum("ij,ij->i", q, q) + longest
    to_pivots = apart(reach[:, None] - 2 * q @ x[pivots].T)
    # Bounds hold up to rounding; products are integers, so half a unit of slack keeps them safe.
    slack = 0.5 + 1e-9 * reach
    found = []
    for i in range(len(q)):
        bound = np.abs(table - to_pivots[i]).max(axis=1)
        most = (reach[i] - bound * bound) / 2 + slack[i]
        order = np.argsort(-most, kind="stable")
        kept, scores = np.zeros(0, int), np.zeros(0, np.int64)
        for start in range(0, len(order), BATCH):
            if len(kept) == k and most[order[start]] < scores[-1]:
                break
            more = order[start:start + BATCH]
            more = more[rows[more] != own[i]]
            kept, scores = np.append(kept, more), np.append(scores, points[more] @ queries[i])
            first = np.lexsort((ids[kept], -scores))[:k]
            kept, scores = kept[first], scores[first]
        found.append((kept, scores))
    return found


def top_products(table: DataFrame, k: int = 5, scale: int = 256, query_step: int = QUERY_STEP) -> DataFrame:
    """For every row whose ``vec_id`` is divisible by ``query_step``: the ``k`` other rows with
    the largest inner product of the vectors ``floor(scale * component)``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller id. Vectors that
    are null or hold null or non-finite components take no part. Of repeated rows, each is a
    query and a candidate of its own. An empty table gives no rows."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = stored_vectors(table.filter(usable("embedding") & F.col("vec_id").isNotNull()), whole, "product-vectors")
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    blocks, query_blocks = (max(1, -(-t.count() // BLOCK_ROWS)) for t in (vectors, queries))
    met = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    spread = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    left = vectors.withColumn("block", spread(blocks)).withColumn("query_block", met(query_blocks))
    right = queries.withColumn("query_block", spread(query_blocks)).withColumn("block", met(blocks))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        ids, rows = points["vec_id"].to_numpy(), points["row"].to_numpy()
        own, own_ids = asked["row"].to_numpy(), asked["vec_id"].to_numpy()
        found = block_top(matrix(points), ids, rows, matrix(asked), own, k) if len(ids) and len(own) else []
        at = np.concatenate([p for p, _ in found]) if found else np.zeros(0, int)
        n = [len(p) for p, _ in found]
        scores = np.concatenate([s for _, s in found]) if found else np.zeros(0, np.int64)
        return pa.table({"query": np.repeat(own[:len(n)], n), "query_id": np.repeat(own_ids[:len(n)], n),
                         "row": rows[at], "vec_id": ids[at], "score": scores})

    keys = ("block", "query_block")
    return best(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, MATCH.format("long")), k)


def top_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding."""
    return top_products(load(spark, data_dir, "embeddings"))
