"""Reading embedding tables and picking each query's best matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.session import scratch_path

QUERY_STEP = 50
MATCH = "query long, query_id long, row long, vec_id long, score {}"


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def stored_vectors(table: DataFrame, values: Column, name: str) -> DataFrame:
    """``row`` (one number per row, also for repeated ids), ``vec_id`` and ``values``, written
    once so that the number stays with its row."""
    path = scratch_path(table.sparkSession, name)
    table.select(F.monotonically_increasing_id().alias("row"), "vec_id", values.alias("values")).write.parquet(path)
    return table.sparkSession.read.parquet(path)


def matrix(table: pa.Table, column: str = "values") -> np.ndarray:
    """An array column as a matrix with a row per row."""
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def best(matches: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores, ties to the smaller id, ranked from 1. The matches hold
    at most ``k`` rows for a query and block of candidates. They are written first: no search runs
    twice, and callers may select or count columns without taking any from the search."""
    path = scratch_path(matches.sparkSession, "matches")
    matches.write.parquet(path)
    matches = matches.sparkSession.read.parquet(path)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
