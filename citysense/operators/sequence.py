"""Order-dependent operations per device that stay parallel on hot devices.

A window partitioned by device alone sends all of one device's rows to one task;
one busy sensor can hold a large share of a feed. These helpers partition by
(device, time block) instead. Each block is processed in parallel, and a small
per-block summary (one row per device and block) carries the state across block
boundaries: the last row of the previous non-empty block, the last non-null value
seen so far, or the running total. The result equals a per-device window.

Blocks start as stretches of time. Where one has more than ``BLOCK_ROWS`` rows, it is divided
further, so a task's share doesn't grow with the busiest device.

``keys`` must be non-null. ``order`` is a list of Columns that totally orders rows
within a device (a timestamp first, then a tie-breaker such as table order).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.timeparts import epoch_seconds

DEFAULT_BLOCK_SECONDS = 6 * 3600


def time_block(ts, seconds: int = DEFAULT_BLOCK_SECONDS) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(float(seconds))).cast("long")


BLOCK_ROWS = 1_000_000


def _in_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column) -> DataFrame:
    """Add ``_blk``: the block, and the part of it if it has too many rows. Rows from ``dealt_by_block`` keep theirs."""
    if "_blk" in df.columns:
        return df
    d, at = df.withColumn("_blk", block), epoch_seconds(order[0])
    large = (d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_rows"), F.min(at).alias("_from"), F.max(at).alias("_to"))
             .filter(F.col("_rows") > BLOCK_ROWS))
    part = F.floor(F.try_divide(at - F.col("_from"), F.col("_to") - F.col("_from")) * F.ceil(F.col("_rows") / BLOCK_ROWS))
    # One row for every BLOCK_ROWS rows at most, so it can be broadcast however large the feed is.
    return (d.join(F.broadcast(large), [*keys, "_blk"], "left")
            .withColumn("_blk", F.struct("_blk", F.coalesce(part, F.lit(0)).alias("part"))).select(*df.columns, "_blk"))


def dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring rows with equal keys together, in as many partitions as the session shuffles into. Adaptive
    execution would merge them by their size, which is small for rows whose measures are still to be split."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dealt_by_block(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column) -> DataFrame:
    """Add ``_blk`` and bring each block's rows together once. Later steps that group by the keys, ``_blk`` and any
    further columns then need no exchange of their own, nor a sort before it."""
    return dealt(_in_blocks(df, keys, order, block), [*keys, "_blk"])


def _ordered(order: Sequence[Column], reverse: bool) -> list[Column]:
    return [o.desc() if reverse else o.asc() for o in order]


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                  cols: Sequence[str], prefix: str = "prev_", reverse: bool = False) -> DataFrame:
    """Add ``prefix + c`` holding column c of the immediately preceding row of the
    same device (the following row when ``reverse``)."""
    keys = list(keys)
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    blocked = _in_blocks(df, keys, order, block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*_ordered(order, reverse))
    d = blocked.withColumn("_prev", F.lag(payload).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    ordk = F.struct(*order)
    pick = F.min_by if reverse else F.max_by
    last = (blocked.groupBy(*keys, "_blk")
            .agg(pick(payload, ordk).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(F.col("_blk").desc() if reverse else F.col("_blk").asc())
    carry = last.select(*keys, "_blk", F.lag("_last").over(wb).alias("_carry"))
    out = d.join(carry, [*keys, "_blk"], "left")
    p = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return out.withColumn("_p", p).select(*df.columns, *[F.col("_p")[c].alias(prefix + c) for c in cols])


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
               payload: Column, out_col: str, include_current: bool = False,
               reverse: bool = False) -> DataFrame:
    """``out_col`` = the latest non-null ``payload`` at an earlier row of the same device
    (at or before the current row with ``include_current``; later rows when ``reverse``)."""
    keys = list(keys)
    d = _in_blocks(df, keys, order, block).withColumn("_pay", payload)
    w = (Window.partitionBy(*keys, "_blk").orderBy(*_ordered(order, reverse))
         .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    ordk = F.struct(*order)
    pick = F.min_by if reverse else F.max_by
    summ = d.groupBy(*keys, "_blk").agg(
        pick(F.col("_pay"), F.when(F.col("_pay").isNotNull(), ordk)).alias("_bl"))
    wb = (Window.partitionBy(*keys).orderBy(F.col("_blk").desc() if reverse else F.col("_blk").asc())
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summ.select(*keys, "_blk", F.last("_bl", ignorenulls=True).over(wb).alias("_carry"))
    out = d.withColumn("_in", F.last("_pay", ignorenulls=True).over(w)).join(carry, [*keys, "_blk"], "left")
    return out.withColumn(out_col, F.coalesce(F.col("_in"), F.col("_carry"))).select(*df.columns, out_col)


def nearest_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                   payloads: Mapping[tuple[str, str], Column]) -> DataFrame:
    """For each of ``payloads``, named (before, after): add its latest non-null value before each row and
    the earliest one after it.

    Both directions and all payloads share one exchange of the rows: they are sorted forwards and backwards
    within their block, and one summary row per block brings the values from outside."""
    keys, pay = list(keys), {names: f"_pay{i}" for i, names in enumerate(payloads)}
    d = _in_blocks(df, keys, order, block).withColumns({pay[names]: p for names, p in payloads.items()})
    past = (Window.unboundedPreceding, -1)
    # (new column, its payload, whether it looks ahead)
    sides = [(name, pay[names], reverse) for names in payloads for name, reverse in zip(names, (False, True))]
    inside = {f"_in_{name}": F.last(p, ignorenulls=True).over(
        Window.partitionBy(*keys, "_blk").orderBy(*_ordered(order, reverse)).rowsBetween(*past)) for name, p, reverse in sides}
    place = lambda p: F.when(F.col(p).isNotNull(), F.struct(*order))
    ends = d.groupBy(*keys, "_blk").agg(*[(F.min_by if reverse else F.max_by)(p, place(p)).alias(f"_end_{name}") for name, p, reverse in sides])
    outside = {f"_out_{name}": F.last(f"_end_{name}", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(F.col("_blk").desc() if reverse else F.col("_blk").asc()).rowsBetween(*past))
        for name, _, reverse in sides}
    return (d.withColumns(inside).join(ends.withColumns(outside).select(*keys, "_blk", *outside), [*keys, "_blk"], "left")
            .select(*df.columns, *[F.coalesce(f"_in_{name}", f"_out_{name}").alias(name) for name, _, _ in sides]))


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
         value_col: str, ts_col: str, member: Column | None = None,
         extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Maximal runs of consecutive rows with equal non-null ``value_col`` (or, when
    ``member`` is given, consecutive rows where ``member`` is true). Returns one row
    per run: keys, value, run_start, run_end, run_length, max_value, min_value and
    ``extra_aggs``.

    One sort per (device, block) numbers the runs inside the block; a summary with
    one row per block (its first and last row and its internal run starts) decides
    whether a block's first row continues the previous block's last run and how many
    runs came before, and one join hands that back to the rows."""
    keys = list(keys)
    v = F.col(value_col)
    m = F.coalesce(member, F.lit(False)) if member is not None else v.isNotNull()
    by_value = member is None

    def same_run(a: Column, b: Column) -> Column:
        both = a["m"] & b["m"]
        return both & (a["v"] == b["v"]) if by_value else both

    d = _in_blocks(df, keys, order, block).withColumn("_st", F.struct(m.alias("m"), v.alias("v")))
    w = Window.partitionBy(*keys, "_blk").orderBy(*_ordered(order, False))
    prev = F.lag("_st").over(w)
    d = d.withColumn("_first", F.row_number().over(w) == 1).withColumn(
        "_inner_start", F.col("_st.m") & ~F.coalesce(same_run(prev, F.col("_st")), F.lit(False)))
    d = d.withColumn("_inner_start", F.when(F.col("_first"), F.lit(False)).otherwise(F.col("_inner_start")))
    d = d.withColumn("_cum", F.sum(F.col("_inner_start").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    ordk = F.struct(*order)
    summ = d.groupBy(*keys, "_blk").agg(
        F.min_by("_st", ordk).alias("_bfirst"), F.max_by("_st", ordk).alias("_blast"),
        F.sum(F.col("_inner_start").cast("long")).alias("_inner"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    summ = summ.withColumn("_prev_last", F.lag("_blast").over(wb))
    first_start = F.col("_bfirst.m") & ~F.coalesce(same_run(F.col("_prev_last"), F.col("_bfirst")), F.lit(False))
    summ = summ.withColumn("_fs", first_start.cast("long")).withColumn(
        "_before", F.coalesce(F.sum(F.col("_fs") + F.col("_inner")).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    j = d.join(summ.select(*keys, "_blk", "_fs", "_before"), [*keys, "_blk"])
    run_id = F.col("_before") + F.col("_fs") + F.col("_cum")
    return (j.filter(F.col("_st.m")).withColumn("_run", run_id)
            .groupBy(*keys, "_run")
            .agg(F.first(v, ignorenulls=True).alias("value"),
                 F.min(ts_col).alias("run_start"), F.max(ts_col).alias("run_end"),
                 F.count(F.lit(1)).alias("run_length"),
                 F.max(v).alias("max_value"), F.min(v).alias("min_value"), *extra_aggs))


def member_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                member: Column, aggs: Sequence[Column]) -> DataFrame:
    """Maximal runs of consecutive rows where ``member`` is true, one output row per run
    with ``aggs`` (plus keys and ``_run``), by gaps and islands.

    A row's position among all rows of its device minus its position among member rows
    is constant along a run and changes between runs. Both positions are one windowed
    pass per (device, block) plus a carry from per-block counts, and only member rows
    are joined to that (small) carry, so non-member rows never travel a second time."""
    keys = list(keys)
    d = _in_blocks(df, keys, order, block).withColumn("_mem", F.coalesce(member, F.lit(False)))
    w = (Window.partitionBy(*keys, "_blk").orderBy(*_ordered(order, False))
         .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("_rn", F.count(F.lit(1)).over(w)).withColumn(
        "_mn", F.sum(F.col("_mem").cast("long")).over(w))
    summ = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"),
                                        F.sum(F.col("_mem").cast("long")).alias("_m"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.select(*keys, "_blk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_cn"),
                        F.coalesce(F.sum("_m").over(wb), F.lit(0)).alias("_cm"))
    mem = d.filter(F.col("_mem")).join(carry, [*keys, "_blk"])
    island = (F.col("_cn") + F.col("_rn")) - (F.col("_cm") + F.col("_mn"))
    return mem.withColumn("_run", island).groupBy(*keys, "_run").agg(*aggs)
