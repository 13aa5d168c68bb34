"""Decoding the readings message log.

Each message carries a JSON payload with sensor_id, sensor_type, ts (ISO time, Z),
metric, value (a number or numeric text), unit, seq and sometimes a note or the device's
position as lat and lon. A message
is well-formed when the payload parses with those fields present, ts parses and
the value is numeric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()), T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("broker_time", T.TimestampNTZType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("sensor_type", T.StringType()),
    T.StructField("ts", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("note", T.StringType()),
    T.StructField("lat", T.StringType()), T.StructField("lon", T.StringType()),
])

# ISO event-time formats of the payload (UTC, literal Z).
ISO_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_iso(col: Column) -> Column:
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in ISO_FORMATS])


def decode(messages: DataFrame) -> DataFrame:
    """Add the payload fields, ``event_time`` (timestamp, for watermarks and windows),
    ``timestamp`` (the same time without zone), the numeric ``reading``, the position
    ``lat`` and ``lon``, and ``well_formed``."""
    p = F.from_json(F.col("value"), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    d = messages.withColumn("_p", p)
    event = parse_iso(F.col("_p.ts"))
    reading = F.trim(F.col("_p.value")).try_cast("double")
    d = d.select(
        "msg_partition", "msg_offset", "topic", "msg_key", "value", "broker_time",
        F.col("_p.sensor_id").alias("sensor_id"), F.col("_p.sensor_type").alias("sensor_type"),
        F.col("_p.metric").alias("metric"), F.col("_p.unit").alias("unit"), F.col("_p.seq").alias("seq"),
        event.alias("event_time"), reading.alias("reading"),
        *[F.col(f"_p.{c}").try_cast("double").alias(c) for c in ("lat", "lon")])
    ok = (F.col("sensor_id").isNotNull() & F.col("sensor_type").isNotNull() & F.col("metric").isNotNull()
          & F.col("event_time").isNotNull() & F.col("reading").isNotNull())
    return d.withColumn("well_formed", F.coalesce(ok, F.lit(False))).withColumn(
        "timestamp", F.col("event_time").cast("timestamp_ntz"))


def malformed_reason(d: DataFrame) -> Column:
    return (F.when(F.col("value").isNull(), "null_payload")
            .when(F.col("sensor_id").isNull() | F.col("sensor_type").isNull() | F.col("metric").isNull(),
                  "missing_field_or_bad_json")
            .when(F.col("event_time").isNull(), "bad_ts")
            .otherwise("bad_value"))
