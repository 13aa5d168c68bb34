"""Data profiling: size, nulls, duplicates, distributions and cardinality.

Each profile is one aggregation pass over the data; results are turned into long
form with ``inline`` so that one row describes one column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.operators.quantiles import exact_quantiles


def visible_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not f.name.startswith("_")
            and f.name not in exclude]


def null_profile(df: DataFrame, dataset: str) -> DataFrame:
    """dataset, column_name, rows, n_columns, null_count, null_pct (null on empty input).
    Empty strings and NaN are values, not nulls."""
    cols = visible_columns(df)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    long = agg.select(F.col("_rows").alias("rows"), F.inline(F.array(*structs)))
    return long.select(
        F.lit(dataset).alias("dataset"), "column_name", "rows",
        F.lit(len(cols)).cast("int").alias("n_columns"), "null_count",
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("null_pct"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: duplicate_rows = rows minus distinct whole rows. Partial aggregation
    collapses repeats within each task before the shuffle."""
    cols = [F.col(f"`{c}`") for c in visible_columns(df)]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
            .agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("duplicate_rows")))


def dataset_report(df: DataFrame, dataset: str) -> DataFrame:
    """Size, missing values and duplicates of one dataset, one row per column."""
    dup = duplicate_count(df).withColumn("dataset", F.lit(dataset))
    return null_profile(df, dataset).join(dup, "dataset", "left")


def numeric_summary(df: DataFrame, feed: str, exclude: Sequence[str] = ()) -> DataFrame:
    """feed, column_name, n, mean, stddev (sample), min_value, max_value."""
    cols = numeric_columns(df, exclude)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"))
               for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*structs)))


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
            name_col: str = "column_name", value_col: str = "value",
            value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` to (name, value) rows; values cast to one type."""
    return df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in columns]).unpivot(
        list(keep), list(columns), name_col, value_col)


def category_cardinality(long: DataFrame) -> DataFrame:
    """From (table_name, column_name, value) rows: n_distinct, top_value (most rows,
    ties to the smallest string), top_share over non-null rows, null_rows."""
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    nn = F.col("value").isNotNull()
    return counts.groupBy("table_name", "column_name").agg(
        F.count_if(nn).alias("n_distinct"),
        F.min_by(F.when(nn, F.col("value")), F.when(nn, F.struct(-F.col("k"), F.col("value")))).alias("top_value"),
        F.max(F.when(nn, F.col("k"))).alias("_top_k"),
        F.sum(F.when(nn, F.col("k"))).alias("_nn_rows"),
        F.coalesce(F.sum(F.when(~nn, F.col("k"))), F.lit(0)).cast("long").alias("null_rows"),
    ).select("table_name", "column_name", "n_distinct", "top_value",
             F.try_divide(F.col("_top_k"), F.col("_nn_rows")).alias("top_share"), "null_rows")


def histograms(long: DataFrame, keys: Sequence[str] = ("feed", "column_name"),
               buckets: int = 10) -> DataFrame:
    """Quartiles (linear interpolation) and an equal-width histogram per key."""
    vals = long.filter(F.col("value").isNotNull())
    quartiles = exact_quantiles(vals, keys, "value", [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q")
    stats = vals.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).join(quartiles, list(keys))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(buckets)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width).cast("int") + 1, F.lit(buckets)))
    binned = vals.join(F.broadcast(stats), list(keys)).withColumn("bucket", b)
    counts = binned.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"))
    out = counts.join(F.broadcast(stats), list(keys))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(buckets)
    return out.select(
        *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        F.col("bucket").cast("int").alias("bucket"),
        (F.col("_lo") + (F.col("bucket") - 1) * w).alias("bucket_low"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bucket") * w).alias("bucket_high"),
        "n")


def missing_patterns(df: DataFrame, id_col: str, hour_col: Column, measures: Sequence[str]) -> DataFrame:
    """Null rate of each measure by device and by hour of day, in one grouping-sets pass."""
    base = df.withColumn("hour", hour_col)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(m).isNull()).alias(f"_miss_{m}") for m in measures]
    g = base.groupingSets([[id_col], ["hour"]], id_col, "hour").agg(
        *aggs, F.grouping_id().alias("_gid"))
    structs = [F.struct(F.lit(m).alias("measure"), F.col(f"_miss_{m}").alias("missing")) for m in measures]
    return g.select(
        F.when(F.col("_gid") == 1, F.lit("sensor")).otherwise(F.lit("hour")).alias("grouping"),
        F.col(id_col).alias("sensor_id"), F.col("hour").cast("int").alias("hour"), "rows",
        F.inline(F.array(*structs))).withColumn(
        "missing_rate", F.col("missing") / F.col("rows")).select(
        "grouping", "sensor_id", "hour", "measure", "rows", "missing", "missing_rate")
