"""Join helpers: size-checked broadcast and key-preserving lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only when the table is proven small; otherwise leave the
    choice to the planner (sort-merge or shuffled hash join with AQE)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def referential_orphans(child: DataFrame, parent: DataFrame, child_key: str,
                        parent_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row (anti join; nulls never orphan)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (child.filter(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_pk"), "left_anti"))
