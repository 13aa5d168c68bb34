"""Structured Streaming jobs over the readings message log.

* ``start_quarantine``: malformed messages with their partition and offset.
* ``start_clean_log``: well-formed messages with redeliveries (same key and payload)
  and messages behind the event-time watermark dropped; an exactly-once file sink.
* ``start_readings_upsert``: the clean log upserted per micro-batch into the long
  readings table, the highest sequence number (then offset) winning.
* ``start_window_partials``: sliding-window statistics per sensor type, metric and
  sensor, kept in watermark-bounded state and emitted once, when the watermark passes
  the window's end; ``window_aggregates`` adds the windows that are still open.
* ``start_enriched_readings``: typed readings with time parts, city zones and a
  validity flag, for live views.
* ``start_delivery_log``: what ``delivery_report`` needs to tell which messages came
  malformed, again or late.
* ``start_anomaly_scores``: pm25 readings scored on arrival against a static
  per-sensor baseline (stream-static join).

Every query has its own checkpoint, so a stopped job restarts where it left off
without losing or doubling rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citysense.functions.timeparts import time_parts
from citysense.operators.joins import bounded_broadcast
from citysense.operators.quality import in_range
from citysense.operators.zones import map_to_zones
from citysense.streaming.messages import LOG_SCHEMA, decode, malformed_reason
from citysense.streaming.tables import append_batch, read_latest

READING_KEYS = ("sensor_id", "timestamp", "measurement_type")
READING_ORDER = ("seq", "msg_offset", "msg_partition")


def read_log_stream(spark: SparkSession, log_dir: str, files_per_trigger: int = 1,
                    schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """The message log as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(log_dir))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_quarantine(stream: DataFrame, quarantine_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    bad = decode(stream).filter(~F.col("well_formed"))
    bad = bad.select("msg_partition", "msg_offset", "topic", "msg_key", "value", "broker_time",
                     malformed_reason(bad).alias("reason"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, quarantine_dir, batch_id)

    w = bad.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def clean_messages(stream: DataFrame, late_delay: str = "1 hour") -> DataFrame:
    """Well-formed messages; a redelivery (same key and payload text, hence the same
    event time) is dropped; messages behind the event-time watermark are dropped.
    Keeping the event time in the deduplication key lets the watermark both drop
    late messages and evict old keys from state."""
    good = decode(stream).filter(F.col("well_formed"))
    return (good.withWatermark("event_time", late_delay)
            .dropDuplicates(["msg_key", "value", "event_time"])
            .select("msg_partition", "msg_offset", "msg_key", "broker_time", "sensor_id", "sensor_type", "metric",
                    "unit", "seq", "event_time", "timestamp", "reading"))


def start_clean_log(stream: DataFrame, clean_dir: str, checkpoint: str, late_delay: str = "1 hour",
                    available_now: bool = True) -> StreamingQuery:
    w = (clean_messages(stream, late_delay).writeStream.format("parquet").outputMode("append")
         .option("path", clean_dir).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def read_clean_stream(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean log as a stream. The file sink's commit log hands over whole sink
    batches per trigger (no file limit), so a downstream watermark never runs ahead of
    events that arrived together."""
    schema = spark.read.parquet(clean_dir).schema
    return spark.readStream.schema(schema).parquet(clean_dir)


def start_readings_upsert(clean: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    rows = clean.select("sensor_id", "sensor_type", "timestamp", F.col("metric").alias("measurement_type"),
                        F.col("reading").alias("value"), "unit", "seq", "msg_offset", "msg_partition")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_dir, batch_id)

    w = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def readings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    r = read_latest(spark, table_dir, list(READING_KEYS), list(READING_ORDER))
    return r.select("sensor_id", "sensor_type", "timestamp", "measurement_type", "value", "unit")


WINDOW_KEYS = ("window_start", "window_end", "sensor_type", "metric", "sensor_id")


def _window_partials(clean: DataFrame, width: str, slide: str) -> DataFrame:
    """Per window, type, metric and sensor: count, sum, min and max."""
    agg = (clean.groupBy(F.window("event_time", width, slide).alias("w"), "sensor_type", "metric", "sensor_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("reading").alias("s"),
                F.min("reading").alias("lo"), F.max("reading").alias("hi")))
    return agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      "sensor_type", "metric", "sensor_id", "n", "s", "lo", "hi")


def start_window_partials(clean: DataFrame, table_dir: str, checkpoint: str, width: str = "15 minutes",
                          slide: str = "5 minutes", late_delay: str = "1 hour",
                          available_now: bool = True) -> StreamingQuery:
    """Window statistics in append mode: each window is emitted once, after the watermark has
    passed its end. Its state is dropped then, and so are messages that arrive behind it."""
    out = _window_partials(clean.withWatermark("event_time", late_delay), width, slide)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_dir, batch_id)

    w = out.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def window_aggregates(spark: SparkSession, table_dir: str, clean: DataFrame | None = None,
                      width: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Statistics per window, type and metric. Without ``clean``, only closed windows; with the clean
    log, windows that no watermark has passed yet are added as they stand now."""
    partials = spark.read.option("basePath", table_dir).parquet(os.path.join(table_dir, "batch=*")).drop("batch")
    if clean is not None:
        # All windows up to the last emitted one are closed, so the open ones end after it.
        closed = partials.agg(F.max("window_end")).first()[0]
        if closed is not None:
            end = F.lit(closed).cast("timestamp_ntz")
            clean = clean.filter(F.col("event_time").cast("timestamp_ntz") >= end - F.expr(f"INTERVAL {width}"))
        still_open = _window_partials(clean, width, slide)
        partials = partials.union(still_open if closed is None else still_open.filter(F.col("window_end") > end))
    return partials.groupBy("window_start", "window_end", "sensor_type", "metric").agg(
        F.sum("n").alias("n_messages"), (F.sum("s") / F.sum("n")).alias("avg_value"),
        F.min("lo").alias("min_value"), F.max("hi").alias("max_value"),
        F.count(F.lit(1)).alias("n_sensors"))


# Valid values of live readings, bounds inclusive.
LIVE_RANGES = {"avg_speed": (0, 100), "vehicle_count": (0, None), "pm25": (0, 500), "temperature": (-50, 50)}


def enriched_readings(stream: DataFrame, zones: DataFrame) -> DataFrame:
    """Well-formed messages with the parts of their time, every city zone that contains their
    position and ``valid_value``, which is null for metrics without a valid range.

    A message in no zone or without a position appears once, without a zone. Redelivered and
    late messages stay: each row depends on its own message only."""
    rows = decode(stream).filter("well_formed")
    valid = F.lit(None).cast("boolean")
    for metric, (low, high) in LIVE_RANGES.items():
        valid = F.when(F.col("metric") == metric, in_range("reading", low, high)).otherwise(valid)
    parts = time_parts("timestamp")
    return (map_to_zones(rows, zones, "lat", "lon").withColumns({**parts, "valid_value": valid})
            .select(F.col("msg_partition").cast("long"), "msg_offset", "sensor_id", "sensor_type", "timestamp", "metric",
                    F.col("reading").alias("value"), *parts, "zone_id", "zone_name", "zone_type", "valid_value"))


def start_enriched_readings(stream: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    w = (enriched_readings(stream, zones).writeStream.format("parquet").outputMode("append")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def start_delivery_log(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One short row per message: where and when it came, its key, a digest of its payload, its
    event time and whether it is well-formed."""
    rows = decode(stream).select("msg_partition", "msg_offset", "broker_time", "msg_key",
                                 F.unhex(F.sha2("value", 256)).alias("payload"), "timestamp", "well_formed")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_dir, batch_id)

    w = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def delivery_report(spark: SparkSession, table_dir: str, late_delay: str = "1 hour") -> DataFrame:
    """Per log partition and day of arrival, the messages that are malformed, redelivered (an earlier
    one in any partition has the same key and payload), late (their event time is more than
    ``late_delay`` behind the largest that came before) and kept.

    What came before is decided by broker time, not by the batch that read a message: a batch can
    hold one partition's future next to another's past. So the stream keeps what the classes
    depend on, and the report is the same however the log was split."""
    log = spark.read.option("basePath", table_dir).parquet(os.path.join(table_dir, "batch=*"))
    day = F.to_date("broker_time").alias("date_day")
    total = log.groupBy("msg_partition", day).agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(~F.col("well_formed")).alias("malformed"))
    good = log.filter("well_formed")

    # Largest event time before each moment: within its minute, and in all minutes before.
    moments = (good.groupBy("broker_time").agg(F.max("timestamp").alias("largest"))
               .withColumn("minute", F.date_trunc("minute", "broker_time")))
    before = lambda w: F.max("largest").over(w.rowsBetween(Window.unboundedPreceding, -1))
    minutes = (moments.groupBy("minute").agg(F.max("largest").alias("largest"))
               .select("minute", before(Window.orderBy("minute")).alias("in_minutes")))
    moments = (moments.withColumn("in_minute", before(Window.partitionBy("minute").orderBy("broker_time"))).join(minutes, "minute")
               .select("broker_time", F.greatest("in_minute", "in_minutes").alias("largest_before")))

    first = good.groupBy("msg_key", "payload").agg(F.min(F.struct("broker_time", "msg_partition", "msg_offset", "timestamp")).alias("m"))
    late = F.coalesce(F.col("timestamp") < F.col("largest_before") - F.expr(f"INTERVAL {late_delay}"), F.lit(False))
    first = (first.select("m.*").join(moments, "broker_time").groupBy("msg_partition", day)
             .agg(F.count(F.lit(1)).alias("first"), F.count_if(late).alias("late")))
    return (total.join(first, ["msg_partition", "date_day"], "left").na.fill(0, ["first", "late"])
            .select(F.col("msg_partition").cast("long"), "date_day", "n_messages", "malformed",
                    (F.col("n_messages") - F.col("malformed") - F.col("first")).alias("redelivered"), "late",
                    (F.col("first") - F.col("late")).alias("kept")))


def start_anomaly_scores(clean: DataFrame, baseline: DataFrame, out_dir: str, checkpoint: str,
                         metric: str = "pm25", limit: float = 3.0, available_now: bool = True) -> StreamingQuery:
    """Score each arriving reading of ``metric`` against the baseline (sensor_id, mean, std)."""
    b = bounded_broadcast(baseline.select("sensor_id", F.col("mean").alias("_m"), F.col("std").alias("_s")))
    s = clean.filter(F.col("metric") == metric).join(b, "sensor_id", "left")
    z = F.when(F.col("_s") > 0, (F.col("reading") - F.col("_m")) / F.col("_s"))
    out = s.select("sensor_id", "timestamp", F.col("reading").alias("value"), z.alias("z"),
                   F.coalesce(F.abs(z) > limit, F.lit(False)).alias("is_anomaly"))
    w = (out.writeStream.format("parquet").outputMode("append").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to drain its input and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def paths(base: str) -> dict[str, str]:
    names = ("clean", "quarantine", "readings", "partials", "scores", "enriched", "delivery")
    out = {n: os.path.join(base, n) for n in names}
    out.update({f"{n}_ckpt": os.path.join(base, "checkpoints", n) for n in names})
    return out
