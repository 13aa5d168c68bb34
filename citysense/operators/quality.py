"""Validation, cleaning and standardisation operators.

Flags are never null: a null or inapplicable measure counts as invalid.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.functions.geo import LATITUDE, LONGITUDE, to_decimal_degrees
from citysense.functions.timeparts import KNOWN_FORMATS, parse_timestamp


def in_range(col, lo=None, hi=None) -> Column:
    """Inclusive range test that is false (never null) for a null value."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def traffic_flags(df: DataFrame, id_col: str = "sensor_id") -> DataFrame:
    return df.withColumns({
        "has_missing_values": F.col(id_col).isNull(),
        "valid_speed": in_range("avg_speed", 0, 100),
        "valid_vehicle_count": in_range("vehicle_count", 0, None),
    })


def air_quality_flags(df: DataFrame, id_col: str = "sensor_id") -> DataFrame:
    return df.withColumns({
        "has_missing_values": F.col(id_col).isNull(),
        "valid_pm25": in_range("pm25", 0, 500),
        "valid_temperature": in_range("temperature", -50, 50),
    })


# Domain rules as data: flag name -> (column, lower, upper), bounds inclusive.
WEATHER_RULES = {
    "valid_humidity": ("humidity", 0.0, 100.0),
    "valid_wind_direction": ("wind_direction", 0.0, 360.0),
    "valid_wind_speed": ("wind_speed", 0.0, None),
    "valid_precipitation": ("precipitation", 0.0, None),
}
ENERGY_RULES = {
    "valid_power": ("power_consumption", 0.0, None),
    "valid_power_factor": ("power_factor", 0.0, 1.0),
}


def domain_rules(df: DataFrame, rules: Mapping[str, tuple], absent: Sequence[str] = ()) -> DataFrame:
    """Add one boolean column per rule; ``absent`` flags (rules of another feed) are null."""
    cols = {name: in_range(c, lo, hi) for name, (c, lo, hi) in rules.items()}
    cols.update({name: F.lit(None).cast("boolean") for name in absent})
    return df.withColumns(cols)


def quality_gate(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` (names of failed rules, in rule order) and ``accepted``.

    Each rule is (name, condition that is true when the row FAILS)."""
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return df.withColumn("failed_rules", failed).withColumn("accepted", F.size("failed_rules") == 0)


def traffic_gate_rules(known_ids: Column | None = None) -> list[tuple[str, Column]]:
    """Warehouse entry rules for traffic rows. ``known_ids`` is a column that is
    non-null when the sensor is registered (from a left join)."""
    ts = F.col("timestamp")
    rules = [
        ("null_sensor_id", F.col("sensor_id").isNull()),
        ("null_timestamp", ts.isNull()),
        ("timestamp_out_of_range",
         ts.isNotNull() & ((ts < F.lit("2000-01-01").cast("timestamp_ntz"))
                           | (ts >= F.lit("2100-01-01").cast("timestamp_ntz")))),
    ]
    if known_ids is not None:
        rules.append(("unknown_sensor", F.col("sensor_id").isNotNull() & known_ids.isNull()))
    rules += [
        ("bad_speed", F.col("avg_speed").isNotNull() & ~F.col("avg_speed").between(0, 100)),
        ("bad_count", F.col("vehicle_count").isNotNull() & (F.col("vehicle_count") < 0)),
        ("bad_congestion", F.col("congestion_level").isNotNull()
         & ~F.col("congestion_level").isin("low", "medium", "high")),
    ]
    return rules


def simple_type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


def schema_mismatches(df: DataFrame, expected: T.StructType) -> list[str]:
    """Names of columns that are missing, extra or of another type (metadata only)."""
    actual = {f.name: simple_type_name(f.dataType) for f in df.schema.fields if not f.name.startswith("_")}
    wanted = {f.name: simple_type_name(f.dataType) for f in expected.fields}
    return sorted(n for n in set(actual) | set(wanted) if actual.get(n) != wanted.get(n))


def convertible(col: Column, target: T.DataType, source: T.DataType) -> Column:
    """Value converted to ``target`` the way a loader would (null when it fails)."""
    if isinstance(source, T.StringType):
        if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
            return parse_timestamp(col, KNOWN_FORMATS)
        if isinstance(target, T.NumericType):
            return F.trim(col).try_cast(target)
    return col.try_cast(target)


def schema_validation(df: DataFrame, expected: T.StructType, dataset: str) -> DataFrame:
    """One row per column in either schema: status ok/missing/extra/type_mismatch and
    the number of non-null values that do not convert to the expected type.

    All counts come from one aggregation pass over the data."""
    actual = {f.name: f.dataType for f in df.schema.fields if not f.name.startswith("_")}
    wanted = {f.name: f.dataType for f in expected.fields}
    names = list(wanted) + [n for n in actual if n not in wanted]
    aggs, meta = [], []
    for name in names:
        e, a = wanted.get(name), actual.get(name)
        e_name = simple_type_name(e) if e is not None else None
        a_name = simple_type_name(a) if a is not None else None
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif e_name == a_name:
            status = "ok"
        else:
            status = "type_mismatch"
        if status == "type_mismatch":
            c = F.col(name)
            aggs.append(F.count_if(c.isNotNull() & convertible(c, e, a).isNull()).alias(name))
        meta.append((name, e_name, a_name, status))
    counts = df.agg(*aggs) if aggs else None
    rows = []
    for name, e_name, a_name, status in meta:
        if status == "type_mismatch":
            bad = F.col(f"_c.`{name}`").cast("long")
        elif status == "missing":
            bad = F.lit(None).cast("long")
        else:
            bad = F.lit(0).cast("long")
        rows.append(F.struct(
            F.lit(dataset).alias("dataset"), F.lit(name).alias("column_name"),
            F.lit(e_name).cast("string").alias("expected_type"),
            F.lit(a_name).cast("string").alias("actual_type"),
            F.lit(status).alias("status"), bad.alias("bad_values")))
    base = (counts.select(F.struct(*counts.columns).alias("_c")) if counts is not None
            else df.sparkSession.range(1).select(F.lit(None).alias("_c")))
    return base.select(F.inline(F.array(*rows)))


# Conversions to standard units: unit -> (target unit, factor, offset), value = (x + offset) * factor.
UNIT_TABLE = {
    "km/h": ("km/h", 1.0, 0.0),
    "mph": ("km/h", 1.609344, 0.0),
    "degC": ("degC", 1.0, 0.0),
    "degF": ("degC", 5.0 / 9.0, -32.0),
    "kW": ("kW", 1.0, 0.0),
    "W": ("kW", 0.001, 0.0),
}


def standardize_units(df: DataFrame, measure_col: str, value_col: str,
                      source_units: Mapping[str, str]) -> DataFrame:
    """Convert ``value_col`` of each measure from its source unit to the standard unit
    and add ``unit``. ``source_units`` maps measure name to the unit the data uses."""
    value = F.lit(None).cast("double")
    unit = F.lit(None).cast("string")
    for measure, src in source_units.items():
        target, factor, offset = UNIT_TABLE[src]
        hit = F.col(measure_col) == F.lit(measure)
        value = F.when(hit, (F.col(value_col) + F.lit(offset)) * F.lit(factor)).otherwise(value)
        unit = F.when(hit, F.lit(target)).otherwise(unit)
    return df.withColumn(value_col, value).withColumn("unit", unit)


def standardize_coordinates(df: DataFrame, latitude: str = "latitude_text",
                            longitude: str = "longitude_text") -> DataFrame:
    """Add ``latitude`` and ``longitude`` in decimal degrees, each from its own text; null where
    the text is no valid coordinate of its axis."""
    return df.withColumns({"latitude": to_decimal_degrees(latitude, LATITUDE), "longitude": to_decimal_degrees(longitude, LONGITUDE)})


def hash_sample(df: DataFrame, key_cols: Sequence[Column], fraction: float) -> DataFrame:
    """Keep rows whose key hashes below ``fraction``: the first 8 hex digits of the MD5
    of the key parts joined by '|' (null parts as empty text), as an unsigned integer.
    The same key is always kept or dropped, whatever the partitioning."""
    text = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in key_cols])
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return df.filter(bucket.cast("double") < F.lit(float(fraction) * 2.0 ** 32))


def cap_values(df: DataFrame, col: str, lo: float, hi: float, out_col: str) -> DataFrame:
    """Cap to [lo, hi]; nulls stay null; ``treated`` tells whether the value changed."""
    c = F.col(col)
    capped = F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
    return df.withColumn(out_col, F.when(c.isNotNull(), capped)).withColumn(
        "treated", F.coalesce((c < lo) | (c > hi), F.lit(False)))
