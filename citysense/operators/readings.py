"""The long readings shape: one row per device, time and measure, across feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.functions.numeric import to_number
from citysense.functions.timeparts import parse_timestamp
from citysense.sources.schemas import MEASURES, UNITS, valid_range
from citysense.sources.tables import DEVICE_COL, FEED_LABEL, Tables


def conformed_feed(t: Tables, table: str, with_order: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """A feed with ``device_id``, parsed ``timestamp`` and numeric measures (energy
    voltage converted from trimmed text)."""
    df = t(table, with_order)
    if table == "air_feed":
        df = df.withColumn("timestamp", parse_timestamp("timestamp"))
    if table == "energy_feed":
        df = df.withColumn("voltage", to_number("voltage"))
    label = FEED_LABEL[table]
    cols = [F.col(DEVICE_COL[table]).alias("device_id"), F.lit(label).alias("sensor_type"), "timestamp",
            *[F.col(m).cast("double").alias(m) for m in MEASURES[label]], *keep]
    if with_order:
        cols.append("_order")
    return df.select(*cols)


def long_readings(t: Tables, tables: Sequence[str] = tuple(FEED_LABEL), with_order: bool = True,
                  keep: Sequence[str] = (), drop_null_values: bool = True, need_device: bool = True,
                  measures: dict[str, Sequence[str]] | None = None,
                  deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Unpivot every feed's measures into (device_id, sensor_type, timestamp,
    measurement_type, value); rows with an unparseable time are left out, and those
    with a null device unless ``need_device`` is false.
    ``measures`` (feed label -> measure names) limits the unpivot to those measures.
    ``deal`` brings feed rows together by device and time while they are whole, so that each travels
    once and not once per measure; columns it adds are kept."""
    parts, names = [], F.lit(None).cast("array<string>")
    for table in tables:
        label = FEED_LABEL[table]
        cols = list(MEASURES[label]) if measures is None else [m for m in MEASURES[label]
                                                                if m in measures.get(label, ())]
        if not cols:
            continue
        df = conformed_feed(t, table, with_order, keep)
        ids = ["device_id", "sensor_type", "timestamp", *keep] + (["_order"] if with_order else [])
        if deal is None:
            parts.append(df.unpivot(ids, cols, "measurement_type", "value"))
        else:
            parts.append(df.select(*ids, F.array(*cols).alias("_values")))
            names = F.when(F.col("sensor_type") == label, F.array(*[F.lit(c) for c in cols])).otherwise(names)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.filter(F.col("timestamp").isNotNull())
    if need_device:
        out = out.filter(F.col("device_id").isNotNull())
    if deal is not None:
        out = deal(out)
        pairs = F.arrays_zip(names.alias("measurement_type"), F.col("_values").alias("value"))
        out = out.select(*[c for c in out.columns if c != "_values"], F.inline(pairs).alias("measurement_type", "value"))
    if drop_null_values:
        out = out.filter(F.col("value").isNotNull())
    return out


def unit_of(measure: Column) -> Column:
    expr = F.lit(None).cast("string")
    for m, u in UNITS.items():
        expr = F.when(measure == m, F.lit(u)).otherwise(expr)
    return expr


def out_of_range(measure: Column, value: Column) -> Column:
    """True when a non-null value breaks its measure's valid range."""
    expr = F.lit(False)
    for m in UNITS:
        lo, hi = valid_range(m)
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (value < lo)
        if hi is not None:
            cond = cond | (value > hi)
        expr = F.when(measure == m, cond).otherwise(expr)
    return F.coalesce(value.isNotNull() & expr, F.lit(False))
