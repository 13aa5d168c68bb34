"""Timestamp parsing and calendar parts as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats that devices send, tried in this order; the first that parses wins.
KNOWN_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
)

# Readings stamped before this are clock resets, not real times.
VALID_FROM = "2000-01-01 00:00:00"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col, formats=KNOWN_FORMATS) -> Column:
    """Parse text by the first format that fits the whole text; null when none does.

    The result is a timestamp without zone holding the wall-clock time as written.
    """
    text = _c(col)
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def epoch_seconds(col) -> Column:
    """Seconds since 1970-01-01 of a zoneless timestamp (session zone is UTC)."""
    return F.unix_micros(_c(col).cast("timestamp")) / F.lit(1_000_000.0)


def hour_start(col) -> Column:
    return F.date_trunc("hour", _c(col)).cast("timestamp_ntz")


def is_weekend(col) -> Column:
    """Sunday (1) or Saturday (7); false when the time is null."""
    return F.coalesce(F.dayofweek(_c(col)).isin(1, 7), F.lit(False))


def time_parts(col) -> dict[str, Column]:
    ts = _c(col)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
        "is_weekend": is_weekend(ts),
    }


def valid_time(col) -> Column:
    return _c(col) >= F.lit(VALID_FROM).cast("timestamp_ntz")


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
