"""How the hourly series of nearby devices go together.

Pairs grow with the square of a city's device density, so hours are never joined per pair. The map
is cut into tiles of a limited number of devices. Each device's series travels once for every tile
within reach, and two tiles are compared by matrix products, which yield one row per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.functions.geo import EARTH_RADIUS_KM, haversine_km
from citysense.functions.numeric import RELATIVE_ZERO
from citysense.operators.spatial import cell_sizes, max_abs_latitude, neighbour_cells
from citysense.operators.timeseries import hour_index

# Devices of one map tile at most, on average; two tiles are compared at a time.
TILE_DEVICES = 500


def _matrix(hours: pa.Array, values: np.ndarray, axis: np.ndarray, lag: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Per device and hour of ``axis``: the value ``lag`` hours later, and 1 where there is one."""
    row = np.repeat(np.arange(len(hours)), hours.value_lengths().to_numpy())
    hour = hours.flatten().to_numpy() - lag
    at = np.minimum(np.searchsorted(axis, hour), len(axis) - 1)
    there = axis[at] == hour
    x, known = np.zeros((len(hours), len(axis))), np.zeros((len(hours), len(axis)))
    x[row[there], at[there]], known[row[there], at[there]] = values[there], 1
    return x, known


def _centred(hours: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values less their device's mean, and the means. Equal values give exact zeros."""
    n, flat = hours.value_lengths().to_numpy(), values.flatten().to_numpy()
    row = np.repeat(np.arange(len(n)), n)
    base = np.zeros(len(n))
    base[n > 0] = flat[(np.cumsum(n) - n)[n > 0]]
    less = flat - base[row]
    mean = np.bincount(row, less, len(n)) / np.maximum(n, 1)
    return less - mean[row], base + mean


def _pearson(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], min_hours: int) -> np.ndarray:
    """r of every device of ``a`` with every device of ``b`` over their common hours, else NaN."""
    (xa, ka, mean_a), (xb, kb, mean_b) = a, b
    n, sum_a, sum_b = ka @ kb.T, xa @ kb.T, ka @ xb.T
    square_a, square_b = (xa * xa) @ kb.T, ka @ (xb * xb).T
    with np.errstate(all="ignore"):
        var_a, var_b, cov = square_a - sum_a * sum_a / n, square_b - sum_b * sum_b / n, xa @ xb.T - sum_a * sum_b / n
        # Where little is left of the squares, rounding counts: take the common hours' own means.
        unsure = (n >= min_hours) & (square_a > 0) & (square_b > 0) & ((var_a < square_a / 100) | (var_b < square_b / 100))
        for i in np.flatnonzero(unsure.any(axis=1)):
            j = np.flatnonzero(unsure[i])
            both = (ka[i] * kb[j]) > 0
            da, db = (np.where(both, x - (np.where(both, x, 0).sum(axis=1) / n[i, j])[:, None], 0) for x in (xa[i], xb[j]))
            var_a[i, j], var_b[i, j], cov[i, j] = (da * da).sum(axis=1), (db * db).sum(axis=1), (da * db).sum(axis=1)
        spread = [np.sqrt(var / (n - 1)) > RELATIVE_ZERO * np.abs(mean + total / n) + 1e-300
                  for var, mean, total in ((var_a, mean_a[:, None], sum_a), (var_b, mean_b, sum_b))]
        r = np.clip(cov / (np.sqrt(var_a) * np.sqrt(var_b)), -1, 1)
    # Rounded, so that equal correlations stay equal in whatever order they were summed.
    return np.where((n >= min_hours) & spread[0] & spread[1], np.round(r, 12), np.nan)


def _compare_tiles(table: pa.Table, lags: Sequence[int], min_hours: int, max_km: float) -> pa.Table:
    """Every pair of devices from two tiles, or within one, that may be near enough."""
    table = table.combine_chunks()
    column = {c: table[c].combine_chunks() for c in table.column_names}
    low, one = column["low"].to_numpy(zero_copy_only=False), column["one"].to_numpy(zero_copy_only=False)
    left, right = np.flatnonzero(low), np.flatnonzero(~low | one)
    ids = np.array(column["id"].to_pylist(), object)
    lat, lon = (np.radians(column[c].to_numpy()) for c in ("lat", "lon"))
    i, j = left[:, None], right[None, :]
    half = np.sin((lat[j] - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[j]) * np.sin((lon[j] - lon[i]) / 2) ** 2
    near = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))) <= max_km * 1.001 + 1e-6  # the exact test follows
    ahead = (ids[i] < ids[j]).astype(bool)
    # Within one tile each pair comes up twice.
    at = np.nonzero(near & (ahead | ((ids[i] > ids[j]).astype(bool) & ~one[i])))
    ahead = ahead[at]
    a, b = np.where(ahead, left[at[0]], right[at[1]]), np.where(ahead, right[at[1]], left[at[0]])

    hours = column["hours"]
    axis = np.unique(hours.take(pa.array(left)).flatten().to_numpy())
    n_hours, found = np.zeros(len(a), np.int64), np.full((len(a), len(lags)), np.nan)
    if len(axis) and len(a):
        own = [hours.take(pa.array(side)) for side in (left, right)]
        if lags:
            values = [_centred(h, column["values"].take(pa.array(side))) for h, side in zip(own, (left, right))]
            first = (*_matrix(own[0], values[0][0], axis), values[0][1])
            # Where the second device comes first in the pair, the lag runs the other way.
            for lag in sorted({*lags, *(-lag for lag in lags)}):
                r = _pearson(first, (*_matrix(own[1], values[1][0], axis, lag), values[1][1]), min_hours)[at]
                for k, wanted in enumerate(lags):
                    use = (ahead & (wanted == lag)) | (~ahead & (wanted == -lag))
                    found[use, k] = r[use]
        else:
            known = [_matrix(h, np.ones(len(h.flatten())), axis)[1] for h in own]
            n_hours = (known[0] @ known[1].T)[at].astype(np.int64)
    r = pa.array(found.ravel(), from_pandas=True)
    ends = {f"{c}_{side}": column[c].take(pa.array(rows)) for side, rows in (("a", a), ("b", b)) for c in ("id", "lat", "lon", "n")}
    return pa.table({**ends, "n_hours": n_hours,
                     "r": pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1) * len(lags), pa.int32()), r)})


def near_pairs(points: DataFrame, series: DataFrame, id_col: str, lat_col: str, lon_col: str, max_km: float,
               value_col: str | None = None, lags: Sequence[int] = (0,), min_hours: int = 24) -> DataFrame:
    """Pairs a < b of devices within ``max_km``, with how their hourly series go together.

    ``points`` has one row per device, ``series`` one per device and ``hour_ts``. ``r`` lists, per lag L, the
    Pearson correlation of a's value at t and b's at t + L over hours where both are non-null: null with
    fewer than ``min_hours`` such hours or a constant side. Without ``value_col``, ``n_hours`` counts the common
    hours instead; ``n_a`` and ``n_b`` are each device's own."""
    lags = list(lags) if value_col else []
    fields = {"hours": hour_index("hour_ts").cast("int")}
    if value_col:
        series = series.filter(F.col(value_col).isNotNull())
        fields["values"] = F.col(value_col).cast("double")
    lists = (series.groupBy(F.col(id_col).alias("id")).agg(F.collect_list(F.struct(*[f.alias(c) for c, f in fields.items()])).alias("_s"))
             .select("id", F.size("_s").alias("n"), *[F.col(f"_s.{c}").alias(c) for c in fields]))

    pts = points.filter(F.col(id_col).isNotNull() & F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull())
    dlat, dlon = cell_sizes(max_km, max_abs_latitude((pts, lat_col)))
    placed = pts.select(F.col(id_col).alias("id"), F.col(lat_col).cast("double").alias("lat"), F.col(lon_col).cast("double").alias("lon"),
                        F.floor(F.col(lat_col) / dlat).cast("long").alias("ci"), F.floor(F.col(lon_col) / dlon).cast("long").alias("cj"))
    cells = placed.groupBy("ci", "cj").agg(F.ceil(F.count(F.lit(1)) / TILE_DEVICES).cast("int").alias("parts"))
    around = (cells.withColumn("_n", neighbour_cells())
              .select("ci", "cj", "parts", (F.col("ci") + F.col("_n.di")).alias("oi"), (F.col("cj") + F.col("_n.dj")).alias("oj"))
              .join(cells.select(F.col("ci").alias("oi"), F.col("cj").alias("oj"), F.col("parts").alias("others")), ["oi", "oj"])
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
              .select("ci", "cj", "parts", F.struct(F.col("oi").alias("i"), F.col("oj").alias("j"), "part").alias("other")))
    own = F.struct(F.col("ci").alias("i"), F.col("cj").alias("j"), F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    none = {c: F.coalesce(c, F.array().cast(f"array<{'int' if c == 'hours' else 'double'}>")).alias(c) for c in fields}
    dealt = (placed.join(lists, "id", "left").join(around, ["ci", "cj"]).withColumn("own", own)
             .select(F.least("own", "other").alias("tile"), F.greatest("own", "other").alias("next"), (F.col("own") <= F.col("other")).alias("low"),
                     (F.col("own") == F.col("other")).alias("one"), "id", "lat", "lon", F.coalesce("n", F.lit(0)).alias("n"), *none.values()))
    ends = ", ".join(f"id_{s} string, lat_{s} double, lon_{s} double, n_{s} int" for s in "ab")
    pairs = dealt.groupBy("tile", "next").applyInArrow(lambda table: _compare_tiles(table, lags, min_hours, max_km),
                                                       f"{ends}, n_hours long, r array<double>")
    return (pairs.withColumn("distance_km", haversine_km("lat_a", "lon_a", "lat_b", "lon_b")).filter(F.col("distance_km") <= max_km)
            .select(F.col("id_a").alias("sensor_a"), F.col("id_b").alias("sensor_b"), "distance_km", "n_a", "n_b", "n_hours", "r"))
