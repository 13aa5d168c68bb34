"""Numeric conversions and guarded statistics as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_numeric(col, default: float = 0.0) -> Column:
    """Strict rule: text of only digits and dots becomes a double (null when that
    fails, as for ``1.2.3``); anything else, null included, becomes ``default``."""
    text = _c(col)
    return (
        F.when(text.rlike(r"^[0-9.]+$"), text.try_cast("double"))
        .otherwise(F.lit(default).cast("double"))
    )


def to_number(col) -> Column:
    """Plain conversion: trimmed text to double when it is a valid number, else null."""
    return F.trim(_c(col)).try_cast("double")


# A spread this small relative to the mean is rounding noise of a constant series.
RELATIVE_ZERO = 1e-9


def has_spread(std: Column, mean: Column) -> Column:
    """True when a standard deviation is a real spread, not zero or rounding noise."""
    return std > F.lit(RELATIVE_ZERO) * F.abs(mean) + F.lit(1e-300)


def guarded_corr(x, y) -> Column:
    """Pearson correlation that is null (not an error) for tiny inputs and for series that
    are constant up to rounding.

    Use as an aggregate; rows where either side is null are skipped.
    """
    xc, yc = _c(x), _c(y)
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc)
    ys = F.when(both, yc)
    sx = F.stddev_samp(xs)
    sy = F.stddev_samp(ys)
    cov = F.covar_samp(xs, ys)
    r = F.try_divide(cov, sx * sy)
    return F.when(has_spread(sx, F.avg(xs)) & has_spread(sy, F.avg(ys)), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pairwise_count(x, y) -> Column:
    return F.count_if(_c(x).isNotNull() & _c(y).isNotNull())


def round_half_up(col, scale: int) -> Column:
    """Half-up rounding done in decimal so that 1.005 rounds to 1.01."""
    return F.round(_c(col).cast("decimal(38,12)"), scale)


def quality_score(missing, total, outliers) -> Column:
    """Warehouse score: 0 for no values, else max(0, 1 - 0.5*missing/total - 0.3*outliers/total),
    stored as decimal(3,2) rounded half-up."""
    m = _c(missing).cast("decimal(38,12)")
    t = _c(total).cast("decimal(38,12)")
    o = _c(outliers).cast("decimal(38,12)")
    raw = F.greatest(F.lit(0).cast("decimal(38,12)"),
                     F.lit(1) - (F.lit(5) * m + F.lit(3) * o) / (t * F.lit(10)))
    return F.when(t == 0, F.lit(0)).otherwise(F.round(raw, 2)).cast("decimal(3,2)")
