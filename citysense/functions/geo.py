"""Distances and grid cells on latitude and longitude."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance; null if a coordinate is missing."""
    la1, lo1, la2, lo2 = (F.radians(_c(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def haversine_py(lat1, lon1, lat2, lon2) -> float:
    la1, lo1, la2, lo2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = (math.sin((la2 - la1) / 2) ** 2
         + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def cell_of(col, size_deg: float) -> Column:
    return F.floor(_c(col) / F.lit(size_deg)).cast("long")


# A decimal number, or whole degrees, whole minutes and decimal seconds with marks, colons or spaces
# between them, after a minus sign or before a letter for the direction.
COORDINATE = (r"^\s*(-?)(?:(\d+(?:\.\d+)?)|(\d+)(?:°\s*|:|\s+)(\d+)(?:['′]\s*|:|\s+)(\d+(?:\.\d+)?)[\"″]?)"
              r"\s*([NSEWnsew]?)\s*$")
LATITUDE, LONGITUDE = (90.0, "N", "S"), (180.0, "E", "W")


def to_decimal_degrees(col, axis: tuple[float, str, str]) -> Column:
    """Decimal degrees from coordinate text, south and west negative. ``axis`` is LATITUDE or LONGITUDE.

    Null for other text, for values out of range, minutes or seconds of 60 or more, the other axis's
    letter, and a minus sign together with a letter."""
    largest, positive, negative = axis
    text = _c(col).cast("string")
    sign, plain, degrees, minutes, seconds, letter = (F.regexp_extract(text, COORDINATE, i) for i in range(1, 7))
    letter, (d, m, s) = F.upper(letter), (x.try_cast("double") for x in (degrees, minutes, seconds))
    value = F.coalesce(plain.try_cast("double"), F.when((m < 60) & (s < 60), d + m / 60 + s / 3600))
    fits = (value <= largest) & letter.isin("", positive, negative) & ((sign == "") | (letter == ""))
    return F.when(fits, F.when((sign == "-") | (letter == negative), -value).otherwise(value))
