"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are brought to length one and cut into two halves. Each half has its own small
codebook; the pair of nearest centroids is a vector's cell, so two codebooks of ``CENTROIDS``
give ``CENTROIDS ** 2`` cells. A query visits cells by the sum of its halves' distances to
their centroids, with a heap, until the cells hold ``VISITED`` of all vectors. All vectors in
visited cells are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.vectors import MATCH, QUERY_STEP, best, matrix, stored_vectors, usable
from citysense.sources.tables import load

CENTROIDS = 32
# The codebooks are fitted on this many vectors at most.
SAMPLE_ROWS = 20_000
ROUNDS = 12
VISITED = 0.6
BLOCK_ROWS = 8_192
# Queries whose cosines with a block are worked out at once.
BATCH = 256


def codebook(points: np.ndarray, size: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids by Lloyd's method, started from distinct points spread over the sample."""
    distinct = np.unique(points, axis=0)
    random = np.random.default_rng(3)
    centres = distinct[random.permutation(len(distinct))[:size]]
    for _ in range(rounds):
        near = nearest(points, centres)
        for c in range(len(centres)):
            if (near == c).any():
                centres[c] = points[near == c].mean(axis=0)
    return centres


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared(points, centres).argmin(axis=1)


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Pairs of centroids by increasing sum of the two distances, until their cells hold
    ``wanted`` entries. Empty cells are passed over."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        n = counts[a[i], b[j]]
        if n:
            cells.append((int(a[i]), int(b[j])))
            held += n
        # Each pair enters the heap once: from the left in its row, and from above in column 0.
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def nearest_vectors(table: DataFrame, k: int = 5, visited: float = VISITED, query_step: int = QUERY_STEP) -> DataFrame:
    """For every row whose ``vec_id`` is divisible by ``query_step``: the ``k`` nearest other rows
    found, by cosine. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part. Of repeated
    rows, each is a query and a candidate of its own. All rows are indexed; ``visited`` is the
    share of them that a query is compared with, ``k`` others at least, and 1 makes the search exact."""
    there = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    vectors = stored_vectors(table.filter(there), F.transform("embedding", lambda x: x.cast("double")), "cosine-vectors")
    sample = vectors.orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).select("values").toArrow()
    if not len(sample):
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    unit = _unit(matrix(sample))
    half = max(1, unit.shape[1] // 2)
    books = codebook(unit[:, :half]), codebook(unit[:, half:])

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def cell(values: pa.Array) -> pa.Array:
        points = _unit(matrix(pa.table({"values": values})))
        pairs = np.stack([nearest(points[:, :half], books[0]), nearest(points[:, half:], books[1])], axis=1)
        return pa.array(list(pairs.astype(np.int32)), pa.list_(pa.int32()))

    indexed = vectors.withColumn("cell", cell("values")).withColumns({"first": F.col("cell")[0], "second": F.col("cell")[1]})
    counts = np.zeros((len(books[0]), len(books[1])), int)
    for r in indexed.groupBy("first", "second").count().collect():
        counts[r["first"], r["second"]] = r["count"]
    blocks = [max(1, -(-int(n) // BLOCK_ROWS)) for n in counts.sum(axis=1)]
    wanted = max(visited * counts.sum(), k + 1)  # the query is one of them

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("seconds", T.ArrayType(T.IntegerType()))])))
    def route(values: pa.Array) -> pa.Array:
        points = _unit(matrix(pa.table({"values": values})))
        near = _squared(points[:, :half], books[0]), _squared(points[:, half:], books[1])
        out = []
        for a, b in zip(*near):
            seconds: dict[int, list[int]] = {}
            for i, j in visit(a, b, counts, wanted):
                seconds.setdefault(i, []).append(j)
            out.append([{"first": i, "seconds": js} for i, js in seconds.items()])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("seconds", pa.list_(pa.int32()))])))

    # Cells with the same first centroid lie together, in blocks of bounded size. They meet the
    # queries in blocks too, as most queries visit most first centroids.
    size = F.element_at(F.array(*map(F.lit, blocks)), F.col("first") + 1)
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    query_blocks = F.lit(max(1, -(-queries.count() // BLOCK_ROWS)))
    met = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), (n - 1).cast("long")))
    left = (indexed.withColumn("block", F.pmod(F.xxhash64("row"), size)).withColumn("query_block", met(query_blocks))
            .select("first", "block", "query_block", "row", "vec_id", "values", "second"))
    right = (queries.withColumn("to", F.explode(route("values"))).select("row", "vec_id", "values", "to.*")
             .withColumn("query_block", F.pmod(F.xxhash64("row"), query_blocks)).withColumn("block", met(size)))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        out = {c: [] for c in ("query", "query_id", "row", "vec_id", "score")}
        if len(points) and len(asked):
            x, q = matrix(points), matrix(asked)
            ids, rows, second = (points[c].to_numpy() for c in ("vec_id", "row", "second"))
            lengths = np.sqrt((x * x).sum(axis=1))
            units, asked_units = _unit(x), _unit(q)
            for i, (row, vec_id, seconds) in enumerate(zip(*(asked[c].to_pylist() for c in ("row", "vec_id", "seconds")))):
                if i % BATCH == 0:
                    rough = asked_units[i:i + BATCH] @ units.T
                there = np.flatnonzero(np.isin(second, seconds) & (rows != row))
                near = rough[i % BATCH, there]
                if len(there) > k:  # rounding can't hide a match from the exact ranking
                    there = there[near >= np.partition(near, -k)[-k] - 1e-9]
                score = (x[there] * q[i]).sum(axis=1) / (lengths[there] * np.sqrt((q[i] * q[i]).sum()))
                top = np.lexsort((ids[there], -score))[:k]
                for c, v in zip(out, ([row] * len(top), [vec_id] * len(top), rows[there[top]], ids[there[top]], score[top])):
                    out[c].extend(v)
        kinds = (pa.int64(),) * 4 + (pa.float64(),)
        return pa.table({c: pa.array(v, kind) for (c, v), kind in zip(out.items(), kinds)})

    keys = ("first", "block", "query_block")
    return best(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, MATCH.format("double")), k)


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.sqrt((points * points).sum(axis=1, keepdims=True))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours found for every fiftieth embedding."""
    return nearest_vectors(load(spark, data_dir, "embeddings"))
