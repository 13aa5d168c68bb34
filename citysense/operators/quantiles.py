"""Exact quantiles of groups that no single task could hold.

Equal values are counted first. The counts are added up per range of values, which tells the range
that each wanted position falls in, and only the values of these ranges are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.session import scratch_path

RANGES = 4096  # per doubling of the value


def value_range(value: Column, ranges: int = RANGES) -> Column:
    """The number of a value's range. It never falls as values rise, whatever their distribution."""
    distance = F.floor((F.log2(F.abs(value)) + 1075) * ranges) + 1  # the smallest number is 2^-1074
    return (F.when(F.isnan(value), F.lit((1 << 63) - 1)).when(value > 0, distance).when(value < 0, -distance)
            .otherwise(F.lit(0)).cast("long"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                    interpolate: bool = True) -> DataFrame:
    """The keys and ``quantiles``, one per probability, interpolated between neighbouring values
    or the lower of the two.

    Null values and rows with a null key are left out. NaN counts as larger than all numbers."""
    there = F.col(value).isNotNull()
    for key in keys:
        there = there & F.col(key).isNotNull()
    path = scratch_path(df.sparkSession, "value-counts")
    (df.filter(there).groupBy(*keys, F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
     .withColumn("_range", value_range(F.col("_value"))).write.parquet(path))
    counts = df.sparkSession.read.parquet(path)

    group = Window.partitionBy(*keys)
    position = lambda p: F.lit(float(p)) * (F.col("_all") - 1)
    ranks = F.array_distinct(F.array(*[f(position(p)).cast("long") for p in probabilities for f in (F.floor, F.ceil)]))
    in_range = lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_in_range"))
    wanted = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
              .withColumn("_before", F.sum("_in_range").over(group.orderBy("_range")) - F.col("_in_range"))
              .withColumn("_all", F.sum("_in_range").over(group))
              .withColumn("_ranks", F.filter(ranks, in_range)).filter(F.size("_ranks") > 0))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    found = (counts.join(wanted, [*keys, "_range"]).withColumn("_end", end)
             .select(*keys, "_all", "_value", "_end", "_n", F.explode("_ranks").alias("_rank"))
             .filter((F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_n")))
             .groupBy(*keys, "_all").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at")))

    def quantile(p: float) -> Column:
        low, high = F.floor(position(p)).cast("long"), F.ceil(position(p)).cast("long")
        below, above = F.col("_at")[low], F.col("_at")[high]
        if not interpolate:
            return below
        return F.when(below == above, below).otherwise((high - position(p)) * below + (position(p) - low) * above)

    return found.select(*keys, F.array(*[quantile(p) for p in probabilities]).alias("quantiles"))
