"""Derived indices: combined air quality index and its dominant pollutant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Breakpoints (concentration low, concentration high, index low, index high) of the
# piecewise-linear sub-indices; concentrations in ug/m3.
PM25_BREAKPOINTS = (
    (0.0, 12.0, 0.0, 50.0),
    (12.0, 35.4, 50.0, 100.0),
    (35.4, 55.4, 100.0, 150.0),
    (55.4, 150.4, 150.0, 200.0),
    (150.4, 250.4, 200.0, 300.0),
    (250.4, 500.4, 300.0, 500.0),
)
NO2_BREAKPOINTS = (
    (0.0, 53.0, 0.0, 50.0),
    (53.0, 100.0, 50.0, 100.0),
    (100.0, 360.0, 100.0, 150.0),
    (360.0, 649.0, 150.0, 200.0),
    (649.0, 1249.0, 200.0, 300.0),
    (1249.0, 2049.0, 300.0, 500.0),
)


def sub_index(col, breakpoints) -> Column:
    """Piecewise-linear interpolation; null for negative or above-range values."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("double")
    for c_lo, c_hi, i_lo, i_hi in reversed(breakpoints):
        seg = F.lit(i_lo) + (F.lit(i_hi - i_lo) / F.lit(c_hi - c_lo)) * (c - F.lit(c_lo))
        expr = F.when((c >= c_lo) & (c <= c_hi), seg).otherwise(expr)
    return expr


def aqi_columns(pm25="pm25", no2="no2") -> dict[str, Column]:
    p = sub_index(pm25, PM25_BREAKPOINTS)
    n = sub_index(no2, NO2_BREAKPOINTS)
    aqi = F.greatest(p, n)
    dominant = (F.when(p.isNull() & n.isNull(), F.lit(None).cast("string"))
                .when(n.isNull(), "pm25").when(p.isNull(), "no2")
                .when(p >= n, "pm25").otherwise("no2"))
    return {"aqi": aqi, "dominant": dominant}
