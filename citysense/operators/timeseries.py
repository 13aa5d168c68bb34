"""Time-series operators: dedupe, dense hourly grids, lags, rolling frames, fills.

Raw-reading operators use the block-split helpers in ``sequence`` so busy devices
do not serialise on one task. Grid operators work on one row per device and hour,
whose size is bounded by devices times hours rather than by reading volume, so a
window per device there is cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.timeparts import epoch_seconds, hour_start
from citysense.operators.sequence import carry_last, nearest_values, time_block, with_previous


def dedupe_last(df: DataFrame, keys: Sequence[str], order: Column, count_col: str | None = None,
                together: bool = False) -> DataFrame:
    """One row per key: the row that is last by ``order`` (a resent correction replaces
    the first send); optionally the number of copies. Copies are few, so rows are brought together
    first and sorted once there; combining them before would sort every row for nothing. With
    ``together``, the caller has dealt them out by some of the keys already."""
    keys = list(keys)
    if not together:
        df = df.repartition(*keys)
    others = [c for c in df.columns if c not in keys and c != "_order"]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"),
            F.max(order).alias("_order")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    g = df.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *[F.col("_row")[c].alias(c) for c in others], "_order",
                    *([count_col] if count_col else []))


def hour_index(col) -> Column:
    return F.floor(epoch_seconds(col) / 3600).cast("long")


def hourly_grid(df: DataFrame, id_col: str, ts_col: str, value_col: str,
                mean_col: str = "pm25_mean", count_col: str | None = "n") -> DataFrame:
    """Dense grid per device from the hour of its first to its last reading; the mean
    of non-null values in each hour (null when none) and the reading count."""
    base = df.filter(F.col(id_col).isNotNull() & F.col(ts_col).isNotNull())
    agg = (base.groupBy(id_col, hour_start(ts_col).alias("hour_ts"))
           .agg(F.avg(value_col).alias(mean_col), F.count(F.lit(1)).alias("_n")))
    span = agg.groupBy(id_col).agg(F.min("hour_ts").alias("_a"), F.max("hour_ts").alias("_b"))
    grid = span.select(id_col, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    out = grid.join(agg, [id_col, "hour_ts"], "left")
    cols = [id_col, F.col("hour_ts").cast("timestamp_ntz").alias("hour_ts"), mean_col]
    if count_col:
        cols.append(F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_col))
    return out.select(*cols)


def lag_features(grid: DataFrame, id_col: str, value_col: str, lags: Sequence[int]) -> DataFrame:
    """Value exactly k hours earlier on a dense hourly grid."""
    w = Window.partitionBy(id_col).orderBy("hour_ts")
    return grid.withColumns({f"lag_{k}": F.lag(value_col, k).over(w) for k in lags})


def _hour_frame(id_col: str, start: int, end: int):
    return (Window.partitionBy(id_col).orderBy(hour_index("hour_ts"))
            .rangeBetween(start, end))


def rolling_stats(grid: DataFrame, id_col: str, value_col: str, widths: Sequence[int]) -> DataFrame:
    """Trailing mean, sample std, min and max over the last w hours (by time)."""
    cols = {}
    for w in widths:
        fr = _hour_frame(id_col, -(w - 1), 0)
        v = F.col(value_col)
        cols[f"mean_{w}"] = F.avg(v).over(fr)
        cols[f"std_{w}"] = F.stddev_samp(v).over(fr)
        cols[f"min_{w}"] = F.min(v).over(fr)
        cols[f"max_{w}"] = F.max(v).over(fr)
    return grid.withColumns(cols)


def rolling_percentiles(grid: DataFrame, id_col: str, value_col: str, width: int,
                        probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    fr = _hour_frame(id_col, -(width - 1), 0)
    p = F.percentile(F.col(value_col), F.array(*[F.lit(x) for x in probs])).over(fr)
    g = grid.withColumn("_p", p)
    names = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    return g.withColumns({f"{names.get(x, str(x))}_{width}": F.col("_p")[i]
                          for i, x in enumerate(probs)}).drop("_p")


def seasonal_naive_fill(grid: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Fill a null hour with the latest earlier non-null value at the same hour of day."""
    w = (Window.partitionBy(id_col, F.hour("hour_ts")).orderBy("hour_ts")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.last(F.col(value_col), ignorenulls=True).over(w)
    v = F.col(value_col)
    return grid.withColumn("_prior", prior).withColumns({
        "filled": F.coalesce(v, F.col("_prior")),
        "method": F.when(v.isNotNull(), "observed").when(F.col("_prior").isNotNull(), "seasonal")
        .otherwise("none"),
    }).drop("_prior")


def backfill_within(grid: DataFrame, id_col: str, value_col: str, limit_hours: int,
                    constant: float) -> DataFrame:
    """Null hours take the next later non-null value within ``limit_hours``, else a constant."""
    w = Window.partitionBy(id_col).orderBy(hour_index("hour_ts")).rangeBetween(1, limit_hours)
    nxt = F.first(F.col(value_col), ignorenulls=True).over(w)
    v = F.col(value_col)
    return grid.withColumn("_next", nxt).withColumns({
        "filled": F.coalesce(v, F.col("_next"), F.lit(constant)),
        "method": F.when(v.isNotNull(), "observed").when(F.col("_next").isNotNull(), "backfill")
        .otherwise("constant"),
    }).drop("_next")


def interpolate_columns(df: DataFrame, id_col: str, ts_col: str, filled: Mapping[str, tuple[str, str]], order: Sequence[Column],
                        max_gap_seconds: float, block_seconds: int = 6 * 3600) -> DataFrame:
    """Time-weighted linear fill of null values between the nearest earlier and later
    observed values when those are less than ``max_gap_seconds`` apart; no extrapolation.

    ``filled`` names, per column, the new columns for its values and for whether they were filled. All
    columns are filled in one pass over the rows."""
    ts = F.col(ts_col)
    seen = {(f"_before_{c}", f"_after_{c}"): F.when(F.col(c).isNotNull(), F.struct(ts.alias("t"), F.col(c).alias("v"))) for c in filled}
    d = nearest_values(df, [id_col], order, time_block(ts_col, block_seconds), seen)
    new = {}
    for c, (out_col, flag_col) in filled.items():
        v, before, after = F.col(c), F.col(f"_before_{c}"), F.col(f"_after_{c}")
        t0 = epoch_seconds(before["t"])
        span = epoch_seconds(after["t"]) - t0
        interp = before["v"] + (after["v"] - before["v"]) * F.try_divide(epoch_seconds(ts) - t0, span)
        ok = F.coalesce(v.isNull() & before.isNotNull() & after.isNotNull() & (span < max_gap_seconds), F.lit(False))
        new |= {out_col: F.when(v.isNotNull(), v).when(ok, F.coalesce(interp, before["v"])), flag_col: ok}
    return d.withColumns(new).drop(*[name for names in seen for name in names])


def interpolate_linear(df: DataFrame, id_col: str, ts_col: str, value_col: str, order: Sequence[Column],
                       max_gap_seconds: float, out_col: str, block_seconds: int = 6 * 3600) -> DataFrame:
    """``interpolate_columns`` for one column; ``filled_flag`` tells which values were filled."""
    return interpolate_columns(df, id_col, ts_col, {value_col: (out_col, "filled_flag")}, order, max_gap_seconds, block_seconds)


def forward_fill(df: DataFrame, id_col: str, ts_col: str, value_col: str, order: Sequence[Column],
                 out_col: str, block_seconds: int = 6 * 3600) -> DataFrame:
    blk = time_block(ts_col, block_seconds)
    return carry_last(df, [id_col], order, blk, F.col(value_col), out_col, include_current=True)


def intervals(df: DataFrame, keys: Sequence[str], ts_col: str, block_seconds: int = 6 * 3600) -> DataFrame:
    """Distinct timestamps per device with the seconds since the previous one."""
    d = df.select(*keys, ts_col).filter(F.col(ts_col).isNotNull()).distinct()
    blk = time_block(ts_col, block_seconds)
    p = with_previous(d, keys, [F.col(ts_col)], blk, [ts_col], prefix="prev_")
    return p.withColumn("interval_s", epoch_seconds(ts_col) - epoch_seconds(f"prev_{ts_col}"))


def interval_stats(iv: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per device: n_intervals, mean and sample std of intervals, their CV."""
    return iv.groupBy(*keys).agg(
        F.count("interval_s").alias("n_intervals"),
        F.avg("interval_s").alias("mean_interval_s"),
        F.stddev_samp("interval_s").alias("std_interval_s"),
        F.count(F.lit(1)).alias("n_timestamps"),
    ).withColumn("cv", F.try_divide(F.col("std_interval_s"), F.col("mean_interval_s")))


def daily_integral(df: DataFrame, key: str, ts: str, value: str, long_gap_seconds: float = 3600) -> DataFrame:
    """Per device and date, the area under its value over time: key, date_day, ``hours`` covered,
    ``total`` (value times hours) and ``estimated``, the part of it across long gaps.

    The value changes linearly between readings, of which there is one per device and time. Stretches
    over midnight are divided there. Time before a device's first and after its last reading isn't covered."""
    before_ts, before = f"prev_{ts}", f"prev_{value}"
    stretches = (with_previous(df.select(key, ts, value), [key], [F.col(ts)], time_block(ts), [ts, value])
                 .filter(F.col(before_ts).isNotNull())
                 .withColumn("date_day", F.explode(F.sequence(F.to_date(before_ts), F.to_date(ts)))))
    start, end = epoch_seconds(before_ts), epoch_seconds(ts)
    lo = F.greatest(start, epoch_seconds("date_day"))
    hi = F.least(end, epoch_seconds(F.date_add("date_day", 1)))
    level = lambda at: F.col(before) + (F.col(value) - F.col(before)) * ((at - start) / (end - start))
    hours = (hi - lo) / 3600
    parts = stretches.filter(hi > lo).select(key, "date_day", hours.alias("hours"), ((level(lo) + level(hi)) / 2 * hours).alias("total"),
                                             (end - start >= long_gap_seconds).alias("_long"))
    return parts.groupBy(key, "date_day").agg(F.sum("hours").alias("hours"), F.sum("total").alias("total"),
                                              F.sum(F.when(F.col("_long"), F.col("total")).otherwise(0.0)).alias("estimated"))
