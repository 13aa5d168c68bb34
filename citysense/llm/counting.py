"""Selecting the head of a frequency table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Rows with the largest ``n``, at most ``limit``. Rows whose frequencies lie within a tenth of
    each other come together or not at all, so the choice doesn't depend on their order."""
    level = F.floor(F.log2("n") * 8)
    total, least = 0, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > limit:
            break
        least = r["level"]
    return counts.filter(level >= least if least is not None else F.lit(False)).toArrow()
