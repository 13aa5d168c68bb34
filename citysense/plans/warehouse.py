"""Warehouse loading and monitoring: the long readings fact, aggregates, dimensions,
status views, quality gate, monitoring checks and table maintenance.

Jobs that store tables take an optional output folder; without one they use a
fresh folder under the shared scratch area and return what was stored.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citysense.functions.numeric import quality_score, round_half_up
from citysense.functions.timeparts import (
    epoch_seconds, hour_start, is_weekend, parse_timestamp, ts_literal, valid_time)
from citysense.operators.joins import bounded_broadcast, referential_orphans
from citysense.operators.quality import quality_gate, traffic_gate_rules
from citysense.operators.readings import conformed_feed, long_readings, out_of_range, unit_of
from citysense.operators.sequence import dealt, runs, time_block, with_previous
from citysense.operators.timeseries import dedupe_last
from citysense.operators.upsert import read_table, upsert
from citysense.operators.zones import map_to_zones
from citysense.plans.day_one import AIR_TS_SQL, TRAFFIC_COLS
from citysense.session import run_folder, scratch_path
from citysense.sources.schemas import MEASURES, VALID_RANGES
from citysense.sources.sinks import (
    compact_clustered, delete_expired_partitions, overwrite_partitions, write_parquet, write_partitioned)
from citysense.sources.tables import DEVICE_COL, FEED_LABEL, Tables

log = logging.getLogger(__name__)

FACT_COLS = ["sensor_id", "sensor_type", "timestamp", "measurement_type", "value", "unit",
             "quality_score", "anomaly_flag"]
VALUE_TYPE = "decimal(15,6)"


def _dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_path(spark, name)


def _by_device_and_time(rows: DataFrame) -> DataFrame:
    return dealt(rows, ["device_id", "timestamp"])


def fact_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accepted fact rows, quarantined rows) of the long readings fact.

    Quarantine holds feed rows with a null device or unparseable time, and values
    that overflow decimal(15,6)."""
    t = Tables(spark, data_dir)
    dec = F.col("value").try_cast(VALUE_TYPE)
    good = long_readings(t, deal=_by_device_and_time).withColumn("_dec", dec).filter(F.col("_dec").isNotNull())
    facts = dedupe_last(
        good.select(F.col("device_id").alias("sensor_id"), "sensor_type", "timestamp", "measurement_type",
                    "value", "_dec", "_order"),
        ["sensor_id", "timestamp", "measurement_type"], F.col("_order"), together=True)
    facts = facts.select(
        "sensor_id", "sensor_type", "timestamp", "measurement_type", F.col("_dec").alias("value"),
        unit_of(F.col("measurement_type")).alias("unit"),
        F.lit(1).cast("decimal(3,2)").alias("quality_score"),
        out_of_range(F.col("measurement_type"), F.col("value")).alias("anomaly_flag"))
    overflow = long_readings(t, with_order=False).filter(dec.isNull()).select(
        F.col("device_id").alias("sensor_id"), "sensor_type", "timestamp",
        F.concat(F.lit("overflow:"), F.col("measurement_type")).alias("reason"))
    bad = []
    for table in FEED_LABEL:
        f = conformed_feed(t, table, with_order=False)
        bad.append(f.filter(F.col("device_id").isNull() | F.col("timestamp").isNull()).select(
            F.col("device_id").alias("sensor_id"), "sensor_type", "timestamp",
            F.when(F.col("device_id").isNull(), "null_device").otherwise("unparseable_time").alias("reason")))
    quarantine = overflow
    for b in bad:
        quarantine = quarantine.unionByName(b)
    return facts.withColumn("date_day", F.to_date("timestamp")), quarantine


FACT_KEYS = ["sensor_id", "timestamp", "measurement_type"]


def load_readings_fact(spark: SparkSession, data_dir: str, base: str) -> str:
    """Upsert the feeds' readings into ``<base>/fact``, by date; returns the folder with this run's
    rejected rows."""
    facts, quarantine = fact_rows(spark, data_dir)
    rejected = write_parquet(quarantine, f"{base}/quarantine/{run_folder()}")
    upsert(spark, f"{base}/fact", facts, FACT_KEYS, partition_by=["date_day"], unique=True)
    return rejected


def sensor_readings_fact(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unify the four feeds into the long sensor_readings fact and upsert it, keyed by
    device, time and measure, into a date-partitioned versioned table; rejected rows
    go to a quarantine folder per run. Rerunning adds a run there and leaves the table
    unchanged."""
    base = _dir(spark, output_dir, "sensor_readings")
    load_readings_fact(spark, data_dir, base)
    return read_table(spark, f"{base}/fact").select(*FACT_COLS)


def _per_feed(spark: SparkSession, name: str, **counts: DataFrame) -> DataFrame:
    """One row per feed. Each of ``counts`` has ``sensor_type`` and the number named like it;
    feeds without rows there count 0."""
    out = spark.createDataFrame([(label,) for label in FEED_LABEL.values()], f"{name} string")
    for column, rows in counts.items():
        out = out.join(rows.select(F.col("sensor_type").alias(name), column), name, "left")
    return out.na.fill(0, list(counts))


def _counted(rows: DataFrame, name: str, condition: Column | None = None) -> DataFrame:
    return rows.groupBy("sensor_type").agg((F.count(F.lit(1)) if condition is None else F.count_if(condition)).alias(name))


TOO_LARGE = "reason LIKE 'overflow:%'"


def upsert_changes(before: DataFrame, after: DataFrame, keys: list[str] = FACT_KEYS) -> DataFrame:
    """Rows of a table that were added, removed or changed between two of its versions, with
    ``change``, the keys and all other values as structs ``before`` and ``after``."""
    others = [c for c in before.columns if c not in keys]
    old, new = (t.select(*keys, F.struct(*others).alias(name)) for t, name in ((before, "before"), (after, "after")))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    return old.join(new, keys, "full").withColumn("change", change).filter(F.col("change").isNotNull())


def warehouse_upsert_replay(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the readings fact twice from the same feeds and report, per feed, rows and rejected
    rows after each load and what the second load added, removed or changed. An idempotent
    upsert leaves these at 0. The differing rows are kept under ``changes`` with their values before
    and after."""
    base = _dir(spark, output_dir, "upsert_replay")
    loads = []
    for _ in range(2):
        rejected = spark.read.parquet(load_readings_fact(spark, data_dir, base)).filter(f"NOT {TOO_LARGE}")
        loads.append((read_table(spark, f"{base}/fact").select(*FACT_COLS), rejected))
    (first, rejected_first), (second, rejected_second) = loads
    write_parquet(upsert_changes(first, second), f"{base}/changes")
    changes = spark.read.parquet(f"{base}/changes").withColumn("sensor_type", F.coalesce("after.sensor_type", "before.sensor_type"))
    return _per_feed(
        spark, "sensor_type", rows_first=_counted(first, "rows_first"), rows_second=_counted(second, "rows_second"),
        **{f"rows_{c}": _counted(changes, f"rows_{c}", F.col("change") == c) for c in ("added", "removed", "changed")},
        quarantined_first=_counted(rejected_first, "quarantined_first"), quarantined_second=_counted(rejected_second, "quarantined_second"))


def warehouse_reconciliation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Follow every measured value from the feeds into the readings fact and both aggregate tables,
    and tell per feed whether the counts balance: each value is in the fact, was too large for it,
    or was replaced by a later one of the same device, time and measure; the aggregates count
    all but the large ones."""
    base = _dir(spark, output_dir, "reconciliation")
    rejected = spark.read.parquet(load_readings_fact(spark, data_dir, base))
    fact = read_table(spark, f"{base}/fact")
    hourly, daily = warehouse_hourly_aggregates(spark, data_dir), warehouse_daily_aggregates(spark, data_dir)

    t = Tables(spark, data_dir)
    feeds = None
    for table, label in FEED_LABEL.items():
        rows = conformed_feed(t, table, with_order=False)
        known = F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
        values = sum(F.when(known & F.col(m).isNotNull(), 1).otherwise(0) for m in MEASURES[label])
        counts = rows.agg(F.count(F.lit(1)).alias("feed_rows"), F.coalesce(F.sum(values), F.lit(0)).alias("measure_values"))
        counts = counts.withColumn("sensor_type", F.lit(label))
        feeds = counts if feeds is None else feeds.unionByName(counts)

    # Of the values with one key, all but the last in table order are replaced, whichever feed they are from.
    labels = list(FEED_LABEL.values())
    accepted = long_readings(t, deal=_by_device_and_time).filter(F.col("value").try_cast(VALUE_TYPE).isNotNull())
    shared = (accepted.groupBy("device_id", "timestamp", "measurement_type")
              .agg(F.max_by("sensor_type", "_order").alias("last"), *[F.count_if(F.col("sensor_type") == label).alias(label) for label in labels]))
    replaced = shared.agg(*[F.sum(F.col(label) - (F.col("last") == label).cast("long")).alias(label) for label in labels])
    replaced = replaced.unpivot([], labels, "sensor_type", "superseded_values")

    total = lambda table, name: table.groupBy("sensor_type").agg(F.sum("count_readings").alias(name))
    out = _per_feed(
        spark, "feed", feed_rows=feeds, quarantined_rows=_counted(rejected, "quarantined_rows", F.expr(f"NOT {TOO_LARGE}")), measure_values=feeds,
        rejected_values=_counted(rejected, "rejected_values", F.expr(TOO_LARGE)), superseded_values=replaced, fact_rows=_counted(fact, "fact_rows"),
        hourly_readings=total(hourly, "hourly_readings"), daily_readings=total(daily, "daily_readings"))
    accepted_values = F.col("measure_values") - F.col("rejected_values")
    balanced = ((accepted_values == F.col("superseded_values") + F.col("fact_rows"))
                & (F.col("hourly_readings") == accepted_values) & (F.col("daily_readings") == accepted_values))
    return out.withColumn("balanced", balanced)


def _long_sql(complete: bool = True) -> str:
    parts = []
    specs = {
        "traffic_feed": ("traffic", "sensor_id", "timestamp", {"vehicle_count": "vehicle_count::DOUBLE", "avg_speed": "avg_speed"}),
        "air_feed": ("air_quality", "sensor_id", AIR_TS_SQL, {m: m for m in MEASURES["air_quality"]}),
        "weather_feed": ("weather", "station_id", "timestamp", {m: m for m in MEASURES["weather"]}),
        "energy_feed": ("energy", "meter_id", "timestamp", {"power_consumption": "power_consumption",
                                                           "voltage": "TRY_CAST(trim(voltage) AS DOUBLE)",
                                                           "current": "current", "power_factor": "power_factor"}),
    }
    for table, (label, dev, ts, measures) in specs.items():
        for m, expr in measures.items():
            parts.append(f"SELECT {dev} AS device_id, '{label}' AS sensor_type, {ts} AS timestamp, "
                         f"'{m}' AS measurement_type, {expr} AS value FROM {table}")
    body = " UNION ALL ".join(parts)
    cond = "timestamp IS NOT NULL" + (" AND device_id IS NOT NULL AND value IS NOT NULL" if complete else "")
    return f"SELECT * FROM ({body}) WHERE {cond}"


LONG_READINGS_QUERY = _long_sql()


def device_hour_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count, min and max per device, type, hour and metric: the partial
    aggregate shared by the hourly and daily tables (aggregated before any join). Values
    too large for the readings fact are rejected here as they are there."""
    t = Tables(spark, data_dir)
    long = long_readings(t, with_order=False).filter(F.col("value").try_cast(VALUE_TYPE).isNotNull())
    return long.groupBy("device_id", "sensor_type", hour_start("timestamp").alias("hour_timestamp"),
                        F.col("measurement_type").alias("metric_name")).agg(
        F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))


def _with_zone(spark: SparkSession, data_dir: str, partials: DataFrame) -> DataFrame:
    reg = Tables(spark, data_dir).registry().select(F.col("sensor_id").alias("device_id"), "zone_id")
    return partials.join(reg, "device_id", "left")


def _final_aggregates(df: DataFrame, keys) -> DataFrame:
    g = df.groupBy(*keys).agg(F.sum("_sum").alias("_s"), F.sum("_n").alias("_c"),
                              F.min("_min").alias("_lo"), F.max("_max").alias("_hi"))
    d = "decimal(15,6)"
    return g.select(*keys,
                    round_half_up(F.col("_s") / F.col("_c"), 6).cast(d).alias("avg_value"),
                    round_half_up(F.col("_lo"), 6).cast(d).alias("min_value"),
                    round_half_up(F.col("_hi"), 6).cast(d).alias("max_value"),
                    F.col("_c").cast("int").alias("count_readings"))


HOURLY_COLS = ["zone_id", "sensor_type", "hour_timestamp", "metric_name", "avg_value", "min_value",
               "max_value", "count_readings"]


def warehouse_hourly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """hourly_aggregates per zone, sensor type, hour and metric, stored by day in a table
    this job builds; recomputed days replace their partitions."""
    z = _with_zone(spark, data_dir, device_hour_partials(spark, data_dir))
    agg = _final_aggregates(z, ["zone_id", "sensor_type", "hour_timestamp", "metric_name"])
    path = scratch_path(spark, "hourly_aggregates")
    overwrite_partitions(agg.withColumn("date_day", F.to_date("hour_timestamp")), path, ["date_day"])
    return spark.read.parquet(path).select(*HOURLY_COLS)


def _agg_sql(period: str) -> str:
    return f"""
WITH l AS ({LONG_READINGS_QUERY}),
z AS (SELECT l.*, r.zone_id FROM l LEFT JOIN sensor_registry r ON r.sensor_id = l.device_id
      WHERE TRY_CAST(value AS DECIMAL(15,6)) IS NOT NULL)
SELECT zone_id, sensor_type, {period}, measurement_type AS metric_name,
       CAST(round(CAST(avg(value) AS DECIMAL(38,12)), 6) AS DECIMAL(15,6)) AS avg_value,
       CAST(round(CAST(min(value) AS DECIMAL(38,12)), 6) AS DECIMAL(15,6)) AS min_value,
       CAST(round(CAST(max(value) AS DECIMAL(38,12)), 6) AS DECIMAL(15,6)) AS max_value,
       CAST(count(*) AS INTEGER) AS count_readings
FROM z GROUP BY ALL
"""


WAREHOUSE_HOURLY_AGGREGATES_SQL = _agg_sql("date_trunc('hour', timestamp) AS hour_timestamp")
WAREHOUSE_DAILY_AGGREGATES_SQL = _agg_sql("CAST(timestamp AS DATE) AS date_day")

DAILY_COLS = ["zone_id", "sensor_type", "date_day", "metric_name", "avg_value", "min_value",
              "max_value", "count_readings"]


def warehouse_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """daily_aggregates from sums and counts (never an average of hourly averages), stored
    by day in a table this job builds; recomputed days replace their partitions."""
    z = _with_zone(spark, data_dir, device_hour_partials(spark, data_dir))
    z = z.withColumn("date_day", F.to_date("hour_timestamp"))
    agg = _final_aggregates(z, ["zone_id", "sensor_type", "date_day", "metric_name"])
    path = scratch_path(spark, "daily_aggregates")
    overwrite_partitions(agg.withColumn("_day", F.col("date_day")), path, ["_day"])
    return spark.read.parquet(path).select(*DAILY_COLS)


def feed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(device_id, sensor_type, timestamp, location_lat, location_lon) of all feeds."""
    t = Tables(spark, data_dir)
    parts = [conformed_feed(t, table, with_order=False, keep=("location_lat", "location_lon"))
             .select("device_id", "sensor_type", "timestamp", "location_lat", "location_lon")
             for table in FEED_LABEL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("device_id").isNotNull())


def sensor_dimension(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per device seen in any feed or the registry: type, latest position,
    first-seen date, exactly one zone (lowest id containing it) and registry status."""
    t = Tables(spark, data_dir)
    fp = feed_positions(spark, data_dir)
    has_pos = fp.filter(F.col("timestamp").isNotNull() & F.col("location_lat").isNotNull()
                        & F.col("location_lon").isNotNull())
    seen = fp.groupBy("device_id").agg(
        F.min("sensor_type").alias("feed_type"),
        F.min(F.when(valid_time("timestamp"), F.col("timestamp"))).alias("_first"))
    latest = has_pos.groupBy("device_id").agg(F.max_by(
        F.struct("location_lat", "location_lon"),
        F.struct("timestamp", "location_lat", "location_lon")).alias("_p"))
    reg = (t.registry().join(bounded_broadcast(t.sensor_types().select("sensor_type_id", "type_name")),
                             "sensor_type_id", "left")
           .select(F.col("sensor_id").alias("device_id"), "type_name", F.col("location_lat").alias("_rlat"),
                   F.col("location_lon").alias("_rlon"), F.lower(F.trim("status")).alias("status"),
                   F.lit(True).alias("_in_reg")))
    devices = seen.join(reg, "device_id", "full").join(latest, "device_id", "left")
    d = devices.select(
        F.col("device_id").alias("sensor_id"),
        F.coalesce("feed_type", "type_name").alias("sensor_type"),
        F.coalesce(F.col("_p.location_lat"), F.col("_rlat")).alias("latest_lat"),
        F.coalesce(F.col("_p.location_lon"), F.col("_rlon")).alias("latest_lon"),
        F.to_date("_first").alias("first_seen"),
        F.coalesce(F.col("_in_reg"), F.lit(False)).alias("in_registry"), "status")
    zoned = map_to_zones(d, t.zones(), "latest_lat", "latest_lon", mode="lowest")
    out = zoned.select("sensor_id", "sensor_type", "latest_lat", "latest_lon", "first_seen", "zone_id",
                       "in_registry", "status")
    path = _dir(spark, output_dir, "sensor_dimension")
    write_parquet(out, path)
    return spark.read.parquet(path)


def sensor_location_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The periods in which each device stood at one position, with the lowest zone there.

    A period lasts until the first reading from another position; the last one is open. Readings
    before 2000 are clock resets. Of several positions at one time, the most northern counts, then
    the most eastern. The periods depend on the readings alone, not on when or how often they came."""
    readings = feed_positions(spark, data_dir).filter(
        valid_time("timestamp") & F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull())
    places = (readings.groupBy("device_id", "timestamp")
              .agg(F.max(F.struct("location_lat", "location_lon")).alias("place")))
    time_of = lambda c: ([F.col(c)], time_block(c))
    stays = runs(places, ["device_id"], *time_of("timestamp"), "place", "timestamp").select("device_id", "run_start", "value.*")
    stays = with_previous(stays, ["device_id"], *time_of("run_start"), ["run_start"], prefix="next_", reverse=True)
    out = map_to_zones(stays, Tables(spark, data_dir).zones(), mode="lowest").select(
        F.col("device_id").alias("sensor_id"), F.col("run_start").alias("valid_from"), F.col("next_run_start").alias("valid_to"),
        "location_lat", "location_lon", "zone_id", F.col("next_run_start").isNull().alias("is_current"))
    path = _dir(spark, output_dir, "sensor_location_history")
    write_parquet(out, path)
    return spark.read.parquet(path)


SENSOR_LOCATION_HISTORY_SQL = f"""
WITH f AS (
  SELECT sensor_id AS d, timestamp AS ts, location_lat AS lat, location_lon AS lon FROM traffic_feed
  UNION ALL SELECT sensor_id, {AIR_TS_SQL}, location_lat, location_lon FROM air_feed
  UNION ALL SELECT station_id, timestamp, location_lat, location_lon FROM weather_feed
  UNION ALL SELECT meter_id, timestamp, location_lat, location_lon FROM energy_feed),
p AS (SELECT d, ts, max((lat, lon)) AS place FROM f WHERE d IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts >= TIMESTAMP '2000-01-01' GROUP BY 1, 2),
n AS (SELECT *, lag(place) OVER (PARTITION BY d ORDER BY ts) AS last FROM p),
s AS (SELECT d, ts, place[1] AS lat, place[2] AS lon, lead(ts) OVER (PARTITION BY d ORDER BY ts) AS next FROM n WHERE last IS NULL OR last <> place)
SELECT d AS sensor_id, ts AS valid_from, next AS valid_to, lat AS location_lat, lon AS location_lon,
       (SELECT min(zone_id) FROM city_zones WHERE lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max) AS zone_id, next IS NULL AS is_current
FROM s
"""


def time_dimension(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per hour from the first to the last valid traffic hour, with calendar
    attributes and the event of that day."""
    t = Tables(spark, data_dir)
    span = (t.traffic().filter(valid_time("timestamp"))
            .agg(hour_start(F.min("timestamp")).alias("_a"), hour_start(F.max("timestamp")).alias("_b")))
    hours = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour_timestamp"))
    hours = hours.withColumn("hour_timestamp", F.col("hour_timestamp").cast("timestamp_ntz"))
    h = F.col("hour_timestamp")
    d = hours.select("hour_timestamp", F.to_date(h).alias("date_day"), F.year(h).alias("year"),
                     F.month(h).alias("month"), F.dayofmonth(h).alias("day"), F.hour(h).alias("hour"),
                     F.dayofweek(h).alias("day_of_week"), F.weekofyear(h).alias("week_of_year"),
                     is_weekend(h).alias("is_weekend"))
    cal = bounded_broadcast(t.calendar().select(F.col("day").alias("date_day"), "event_name"))
    out = d.join(cal, "date_day", "left").select(
        "hour_timestamp", "date_day", "year", "month", "day", "hour", "day_of_week", "week_of_year",
        "is_weekend", "event_name")
    path = _dir(spark, output_dir, "time_dimension")
    write_parquet(out, path)
    return spark.read.parquet(path)


TIME_DIMENSION_SQL = """
WITH s AS (SELECT date_trunc('hour', min(timestamp)) AS a, date_trunc('hour', max(timestamp)) AS b
           FROM traffic_feed WHERE timestamp >= TIMESTAMP '2000-01-01'),
h AS (SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_timestamp FROM s)
SELECT hour_timestamp, CAST(hour_timestamp AS DATE) AS date_day, CAST(year(hour_timestamp) AS INTEGER) AS year,
       CAST(month(hour_timestamp) AS INTEGER) AS month, CAST(day(hour_timestamp) AS INTEGER) AS day,
       CAST(hour(hour_timestamp) AS INTEGER) AS hour, CAST(dayofweek(hour_timestamp) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(hour_timestamp) AS INTEGER) AS week_of_year, dayofweek(hour_timestamp) IN (0, 6) AS is_weekend,
       c.event_name
FROM h LEFT JOIN city_calendar c ON c.day = CAST(hour_timestamp AS DATE)
"""


def last_readings(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """Latest reading time at or before ``as_of`` per device id, across feeds."""
    fp = feed_positions(spark, data_dir)
    return (fp.filter(F.col("timestamp") <= ts_literal(as_of)).groupBy("device_id")
            .agg(F.max("timestamp").alias("last_reading")))


def current_sensor_status(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00",
                          graded: bool = False) -> DataFrame:
    """Registry status view: type, zone and the age class of each sensor's last reading.

    As in the original view, 'stale' (older than 1 hour) is tested before 'warning'
    (older than 6 hours), so warning never appears; ``graded`` gives active, stale,
    warning and no_data instead."""
    t = Tables(spark, data_dir)
    reg = t.registry().join(bounded_broadcast(t.sensor_types().select("sensor_type_id", "type_name")),
                            "sensor_type_id", "inner")
    zones = bounded_broadcast(t.zones().select("zone_id", "zone_name", "zone_type"))
    last = last_readings(spark, data_dir, as_of).withColumnRenamed("device_id", "sensor_id")
    j = reg.join(zones, "zone_id", "left").join(last, "sensor_id", "left")
    lr = F.col("last_reading")
    one = ts_literal(as_of) - F.expr("INTERVAL 1 HOUR")
    six = ts_literal(as_of) - F.expr("INTERVAL 6 HOURS")
    if graded:
        status = (F.when(lr.isNull(), "no_data").when(lr < six, "warning").when(lr < one, "stale")
                  .otherwise("active"))
    else:
        status = F.when(lr < one, "stale").otherwise("active")
    return j.select("sensor_id", F.col("type_name").alias("sensor_type"), "location_lat", "location_lon",
                    "zone_id", "zone_name", "zone_type", "status", status.alias("data_status"), "last_reading")


CURRENT_SENSOR_STATUS_SQL = f"""
WITH f AS (
  SELECT sensor_id AS d, timestamp AS ts FROM traffic_feed
  UNION ALL SELECT sensor_id, {AIR_TS_SQL} FROM air_feed
  UNION ALL SELECT station_id, timestamp FROM weather_feed
  UNION ALL SELECT meter_id, timestamp FROM energy_feed
), l AS (SELECT d, max(ts) AS last_reading FROM f WHERE d IS NOT NULL AND ts <= TIMESTAMP '2025-03-31 00:00:00' GROUP BY 1)
SELECT r.sensor_id, t.type_name AS sensor_type, r.location_lat, r.location_lon, r.zone_id, z.zone_name, z.zone_type,
       r.status, CASE WHEN l.last_reading < TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 1 HOUR THEN 'stale' ELSE 'active' END AS data_status,
       l.last_reading
FROM sensor_registry r JOIN sensor_types t USING (sensor_type_id)
LEFT JOIN city_zones z ON z.zone_id = r.zone_id LEFT JOIN l ON l.d = r.sensor_id
"""


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: registered sensors, those with status exactly 'active', and the number
    of distinct sensor types; zones without sensors give zeros."""
    t = Tables(spark, data_dir)
    reg = t.registry().join(bounded_broadcast(t.sensor_types().select("sensor_type_id", "type_name")),
                            "sensor_type_id", "left")
    per = reg.filter(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.count_distinct("sensor_id").alias("total_sensors"),
        F.count_distinct(F.when(F.col("status") == "active", F.col("sensor_id"))).alias("active_sensors"),
        F.count_distinct("type_name").alias("sensor_types_count"))
    z = t.zones().join(per, "zone_id", "left")
    return z.select("zone_id", "zone_name", "zone_type", "population",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("total_sensors", "active_sensors", "sensor_types_count")])


ZONE_SUMMARY_SQL = """
SELECT z.zone_id, z.zone_name, z.zone_type, z.population,
       count(DISTINCT r.sensor_id) AS total_sensors,
       count(DISTINCT CASE WHEN r.status = 'active' THEN r.sensor_id END) AS active_sensors,
       count(DISTINCT t.type_name) AS sensor_types_count
FROM city_zones z LEFT JOIN sensor_registry r ON r.zone_id = z.zone_id
LEFT JOIN sensor_types t ON t.sensor_type_id = r.sensor_type_id
GROUP BY 1, 2, 3, 4
"""


def _measure_checks(label: str):
    """(missing, outlier) Column expressions per measure of a conformed feed."""
    out = []
    for m in MEASURES[label]:
        c = F.col(m)
        lo, hi = VALID_RANGES.get(m, (0.0, None))
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        out.append((c.isNull(), c.isNotNull() & bad))
    return out


def quality_monitoring(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily quality score per feed from missing and out-of-range measures with the
    warehouse scoring formula. Row counts and the run time go to a run log."""
    started = time.time()
    t = Tables(spark, data_dir)
    parts = []
    for table, label in FEED_LABEL.items():
        f = conformed_feed(t, table, with_order=False).filter(F.col("timestamp").isNotNull())
        checks = _measure_checks(label)
        miss = sum((m.cast("int") for m, _ in checks), F.lit(0))
        outl = sum((o.cast("int") for _, o in checks), F.lit(0))
        parts.append(f.select(F.lit(label).alias("feed"), F.to_date("timestamp").alias("date_day"),
                              F.lit(len(checks)).alias("_k"), miss.alias("_miss"), outl.alias("_out")))
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    obs = Observation("quality_monitoring")
    allr = allr.observe(obs, F.count(F.lit(1)).alias("input_rows"))
    g = allr.groupBy("feed", "date_day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_k").cast("long").alias("total_values"),
        F.sum("_miss").cast("long").alias("missing_values"), F.sum("_out").cast("long").alias("outlier_count"))
    res = g.withColumn("quality_score", quality_score("missing_values", "total_values", "outlier_count"))
    base = _dir(spark, output_dir, "quality_monitoring")
    write_parquet(res, f"{base}/scores")
    stored = spark.read.parquet(f"{base}/scores")
    metrics = obs.get
    run = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "quality_monitoring",
          int(metrics.get("input_rows", 0)), time.time() - started)],
        "run_at timestamp_ntz, job string, input_rows long, seconds double")
    write_parquet(run, f"{base}/run_log", mode="append")
    return stored.select("feed", "date_day", "rows", "total_values", "missing_values", "outlier_count",
                         "quality_score")


def freshness_check(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00",
                    max_age_minutes: int = 60) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = [conformed_feed(t, table, with_order=False).select("sensor_type", "timestamp") for table in FEED_LABEL]
    fp = parts[0]
    for p in parts[1:]:
        fp = fp.unionByName(p)
    fp = fp.filter(F.col("timestamp") <= ts_literal(as_of))
    newest = fp.groupBy("sensor_type").agg(F.max("timestamp").alias("newest"))
    feeds = fp.sparkSession.createDataFrame([(v,) for v in FEED_LABEL.values()], "sensor_type string")
    j = feeds.join(newest, "sensor_type", "left")
    age = F.floor((epoch_seconds(ts_literal(as_of)) - epoch_seconds("newest")) / 60).cast("long")
    return j.select(F.col("sensor_type").alias("feed"), "newest", age.alias("age_minutes"),
                    F.coalesce(age <= max_age_minutes, F.lit(False)).alias("is_fresh"))


FRESHNESS_CHECK_SQL = f"""
WITH f AS (
  SELECT 'traffic' AS feed, timestamp AS ts FROM traffic_feed
  UNION ALL SELECT 'air_quality', {AIR_TS_SQL} FROM air_feed
  UNION ALL SELECT 'weather', timestamp FROM weather_feed
  UNION ALL SELECT 'energy', timestamp FROM energy_feed
), n AS (SELECT feed, max(ts) AS newest FROM f WHERE ts <= TIMESTAMP '2025-03-31 00:00:00' GROUP BY 1),
k AS (SELECT * FROM (VALUES ('traffic'), ('air_quality'), ('weather'), ('energy')) v(feed))
SELECT k.feed, n.newest, CAST(floor((epoch(TIMESTAMP '2025-03-31 00:00:00') - epoch(n.newest)) / 60) AS BIGINT) AS age_minutes,
       COALESCE(floor((epoch(TIMESTAMP '2025-03-31 00:00:00') - epoch(n.newest)) / 60) <= 60, false) AS is_fresh
FROM k LEFT JOIN n USING (feed)
"""

EXPECTED_PER_DAY = {"traffic": 96, "air_quality": 96, "weather": 144, "energy": 96}


def completeness_check(spark: SparkSession, data_dir: str, start_day: str = "2025-03-01",
                       end_day: str = "2025-03-30", expected: dict | None = None) -> DataFrame:
    """Observed against expected readings per registered sensor and day, silent
    sensors and days included. Each registry row lists its days with a generator
    (no cross join); exact repeated feed rows count once."""
    expected = expected or EXPECTED_PER_DAY
    t = Tables(spark, data_dir)
    reg = t.registry().join(bounded_broadcast(t.sensor_types().select("sensor_type_id", "type_name")),
                            "sensor_type_id", "inner")
    days = reg.select("sensor_id", F.col("type_name").alias("sensor_type"), F.explode(
        F.sequence(F.lit(start_day).cast("date"), F.lit(end_day).cast("date"))).alias("date_day"))
    obs_parts = []
    for table in FEED_LABEL:
        f = t(table).distinct()
        ts = parse_timestamp("timestamp") if table == "air_feed" else F.col("timestamp")
        obs_parts.append(f.select(F.col(DEVICE_COL[table]).alias("sensor_id"), F.to_date(ts).alias("date_day")))
    obs = obs_parts[0]
    for p in obs_parts[1:]:
        obs = obs.unionByName(p)
    counts = obs.filter(F.col("sensor_id").isNotNull() & F.col("date_day").isNotNull()).groupBy(
        "sensor_id", "date_day").agg(F.count(F.lit(1)).alias("observed"))
    exp = F.lit(None).cast("long")
    for k, v in expected.items():
        exp = F.when(F.col("sensor_type") == k, F.lit(v)).otherwise(exp)
    j = days.join(counts, ["sensor_id", "date_day"], "left")
    j = j.withColumn("observed", F.coalesce("observed", F.lit(0)).cast("long")).withColumn("expected", exp.cast("long"))
    comp = F.col("observed") / F.col("expected")
    return j.select("sensor_id", "sensor_type", "date_day", "observed", "expected", comp.alias("completeness"),
                    F.coalesce(comp >= 0.9, F.lit(False)).alias("is_complete"))


COMPLETENESS_CHECK_SQL = f"""
WITH r AS (SELECT r.sensor_id, t.type_name AS sensor_type FROM sensor_registry r JOIN sensor_types t USING (sensor_type_id)),
d AS (SELECT r.*, unnest(generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY))::DATE AS date_day FROM r),
o AS (
  SELECT sensor_id, CAST(timestamp AS DATE) AS date_day FROM (SELECT DISTINCT * FROM traffic_feed)
  UNION ALL SELECT sensor_id, CAST({AIR_TS_SQL} AS DATE) FROM (SELECT DISTINCT * FROM air_feed)
  UNION ALL SELECT station_id, CAST(timestamp AS DATE) FROM (SELECT DISTINCT * FROM weather_feed)
  UNION ALL SELECT meter_id, CAST(timestamp AS DATE) FROM (SELECT DISTINCT * FROM energy_feed)
), c AS (SELECT sensor_id, date_day, count(*) AS observed FROM o WHERE sensor_id IS NOT NULL AND date_day IS NOT NULL GROUP BY 1, 2),
j AS (SELECT d.sensor_id, d.sensor_type, d.date_day, COALESCE(c.observed, 0) AS observed,
             CASE d.sensor_type WHEN 'traffic' THEN 96 WHEN 'air_quality' THEN 96 WHEN 'weather' THEN 144 WHEN 'energy' THEN 96 END AS expected
      FROM d LEFT JOIN c USING (sensor_id, date_day))
SELECT sensor_id, sensor_type, date_day, observed, expected, observed::DOUBLE / expected AS completeness,
       COALESCE(observed::DOUBLE / expected >= 0.9, false) AS is_complete FROM j
"""


def statistical_validation(spark: SparkSession, data_dir: str, base_start: str = "2025-03-01",
                           batch_start: str = "2025-03-22", batch_end: str = "2025-03-31") -> DataFrame:
    """Shift of a batch's mean, spread and null rate per measure against a baseline.
    Readings without a device id count as well."""
    t = Tables(spark, data_dir)
    long = long_readings(t, with_order=False, drop_null_values=False, need_device=False)
    ts = F.col("timestamp")
    period = (F.when((ts >= ts_literal(base_start)) & (ts < ts_literal(batch_start)), "base")
              .when((ts >= ts_literal(batch_start)) & (ts < ts_literal(batch_end)), "batch"))
    long = long.withColumn("_p", period).filter(F.col("_p").isNotNull())
    aggs = []
    for p in ("base", "batch"):
        v = F.when(F.col("_p") == p, F.col("value"))
        inp = F.col("_p") == p
        aggs += [F.avg(v).alias(f"{p}_mean"), F.stddev_samp(v).alias(f"{p}_std"),
                 F.try_divide(F.count_if(inp & F.col("value").isNull()), F.count_if(inp)).alias(f"{p}_null_rate")]
    g = long.groupBy(F.col("sensor_type").alias("feed"), F.col("measurement_type").alias("measure")).agg(*aggs)
    shift = F.when(F.col("base_std") != 0, (F.col("batch_mean") - F.col("base_mean")) / F.col("base_std"))
    ratio = F.try_divide(F.col("batch_std"), F.col("base_std"))
    flagged = (F.coalesce(F.abs(shift) > 3, F.lit(False)) | F.coalesce((ratio < 0.5) | (ratio > 2), F.lit(False))
               | F.coalesce(F.col("batch_null_rate") - F.col("base_null_rate") > 0.05, F.lit(False)))
    return g.select("feed", "measure", "base_mean", "base_std", "base_null_rate", "batch_mean", "batch_std",
                    "batch_null_rate", shift.alias("mean_shift"), flagged.alias("flagged"))


STATISTICAL_VALIDATION_SQL = f"""
WITH l AS ({_long_sql(False)}),
p AS (SELECT *, CASE WHEN timestamp >= TIMESTAMP '2025-03-01' AND timestamp < TIMESTAMP '2025-03-22' THEN 'base'
                     WHEN timestamp >= TIMESTAMP '2025-03-22' AND timestamp < TIMESTAMP '2025-03-31' THEN 'batch' END AS per FROM l),
g AS (SELECT sensor_type AS feed, measurement_type AS measure,
        avg(value) FILTER (WHERE per = 'base') AS base_mean, stddev_samp(value) FILTER (WHERE per = 'base') AS base_std,
        (count(*) FILTER (WHERE per = 'base' AND value IS NULL))::DOUBLE / NULLIF(count(*) FILTER (WHERE per = 'base'), 0) AS base_null_rate,
        avg(value) FILTER (WHERE per = 'batch') AS batch_mean, stddev_samp(value) FILTER (WHERE per = 'batch') AS batch_std,
        (count(*) FILTER (WHERE per = 'batch' AND value IS NULL))::DOUBLE / NULLIF(count(*) FILTER (WHERE per = 'batch'), 0) AS batch_null_rate
      FROM p WHERE per IS NOT NULL GROUP BY 1, 2)
SELECT feed, measure, base_mean, base_std, base_null_rate, batch_mean, batch_std, batch_null_rate,
       CASE WHEN base_std <> 0 THEN (batch_mean - base_mean) / base_std END AS mean_shift,
       COALESCE(abs(CASE WHEN base_std <> 0 THEN (batch_mean - base_mean) / base_std END) > 3, false)
       OR COALESCE(batch_std / NULLIF(base_std, 0) < 0.5 OR batch_std / NULLIF(base_std, 0) > 2, false)
       OR COALESCE(batch_null_rate - base_null_rate > 0.05, false) AS flagged
FROM g
"""


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys without a parent: feed device ids missing from the registry,
    registry zones missing from city_zones, registry types missing from sensor_types."""
    t = Tables(spark, data_dir)
    reg = t.registry()
    parts = []
    for table in FEED_LABEL:
        col = DEVICE_COL[table]
        o = referential_orphans(t(table).select(col), reg, col, "sensor_id")
        parts.append(o.groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("child_table"), F.lit(col).alias("fk_column"), "key_value", "n_rows"))
    z = referential_orphans(reg.select("zone_id"), t.zones(), "zone_id", "zone_id")
    parts.append(z.groupBy(F.col("zone_id").alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit("sensor_registry").alias("child_table"), F.lit("zone_id").alias("fk_column"),
                         "key_value", "n_rows"))
    ty = referential_orphans(reg.select("sensor_type_id"), t.sensor_types(), "sensor_type_id", "sensor_type_id")
    parts.append(ty.groupBy(F.col("sensor_type_id").cast("string").alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit("sensor_registry").alias("child_table"), F.lit("sensor_type_id").alias("fk_column"),
                         "key_value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_READINGS_SQL = """
SELECT 'traffic_feed' AS child_table, 'sensor_id' AS fk_column, sensor_id AS key_value, count(*) AS n_rows FROM traffic_feed
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensor_registry) GROUP BY 3
UNION ALL SELECT 'air_feed', 'sensor_id', sensor_id, count(*) FROM air_feed
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensor_registry) GROUP BY 3
UNION ALL SELECT 'weather_feed', 'station_id', station_id, count(*) FROM weather_feed
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT sensor_id FROM sensor_registry) GROUP BY 3
UNION ALL SELECT 'energy_feed', 'meter_id', meter_id, count(*) FROM energy_feed
WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT sensor_id FROM sensor_registry) GROUP BY 3
UNION ALL SELECT 'sensor_registry', 'zone_id', zone_id, count(*) FROM sensor_registry
WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM city_zones) GROUP BY 3
UNION ALL SELECT 'sensor_registry', 'sensor_type_id', CAST(sensor_type_id AS VARCHAR), count(*) FROM sensor_registry
WHERE sensor_type_id IS NOT NULL AND sensor_type_id NOT IN (SELECT sensor_type_id FROM sensor_types) GROUP BY 3
"""

GATE_COLS = ["sensor_id", "timestamp", "vehicle_count", "avg_speed", "congestion_level", "road_type",
             "failed_rules", "accepted"]


def gated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    known = t.registry().select(F.col("sensor_id").alias("_known")).distinct()
    tr = t.traffic().join(bounded_broadcast(known), F.col("sensor_id") == F.col("_known"), "left")
    return quality_gate(tr, traffic_gate_rules(F.col("_known"))).drop("_known")


def quality_gate_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split traffic rows into accepted and rejected, listing every failed rule. Rejected
    rows go to a quarantine table with their reasons; only accepted rows go on to the
    load table. Returns both, as stored."""
    base = _dir(spark, output_dir, "traffic_gate")
    g = gated_traffic(spark, data_dir).select(*GATE_COLS)
    write_parquet(g.filter(~F.col("accepted")), f"{base}/quarantine")
    write_parquet(g.filter(F.col("accepted")).drop("failed_rules", "accepted"), f"{base}/load")
    q = spark.read.parquet(f"{base}/quarantine")
    a = spark.read.parquet(f"{base}/load").withColumns({
        "failed_rules": F.array().cast("array<string>"), "accepted": F.lit(True)})
    return q.unionByName(a.select(*GATE_COLS))


def retention_purge(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31", keep_days: int = 14) -> DataFrame:
    """Store the traffic feed as a date-partitioned table in a fresh folder of the shared
    scratch area, then apply the retention policy to it: whole expired date partitions
    (and the partition of rows without a time) are deleted. Returns what remains."""
    keep_from = dt.date.fromisoformat(as_of) - dt.timedelta(days=keep_days)
    path = scratch_path(spark, "traffic_by_day")
    tr = Tables(spark, data_dir).traffic()
    write_partitioned(tr.withColumn("date_day", F.to_date("timestamp")), path, ["date_day"])
    removed = delete_expired_partitions(spark, path, "date_day", keep_from)
    log.info("retention removed %d partitions", len(removed))
    return spark.read.parquet(path).select(*TRAFFIC_COLS)


RETENTION_PURGE_SQL = """
SELECT * FROM traffic_feed WHERE CAST(timestamp AS DATE) >= DATE '2025-03-31' - INTERVAL 14 DAY
"""


def incremental_month_reload(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 3) -> DataFrame:
    """Build the month-partitioned traffic table in a fresh scratch folder, then reload
    one year-month into it, rewriting only that partition. Returns the reloaded month
    as stored."""
    tr = Tables(spark, data_dir).traffic().filter(F.col("timestamp").isNotNull()).withColumns(
        {"year": F.year("timestamp"), "month": F.month("timestamp")})
    path = scratch_path(spark, "traffic_by_month")
    write_partitioned(tr, path, ["year", "month"])
    fresh = tr.filter((F.col("year") == year) & (F.col("month") == month))
    overwrite_partitions(fresh, path, ["year", "month"])
    stored = spark.read.parquet(path)
    return stored.filter((F.col("year") == year) & (F.col("month") == month)).select(
        *TRAFFIC_COLS, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


INCREMENTAL_MONTH_RELOAD_SQL = """
SELECT *, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month
FROM traffic_feed WHERE year(timestamp) = 2025 AND month(timestamp) = 3
"""


def layout_compaction(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      files: int | None = None, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the traffic table compacted and clustered by sensor and time: range
    partitioned so the busiest sensor spreads over several files, sorted within files,
    bounded records per file. The rows are unchanged."""
    path = _dir(spark, output_dir, "traffic_compacted")
    compact_clustered(Tables(spark, data_dir).traffic(), path, ["sensor_id", "timestamp"],
                      target_files=files, max_records_per_file=max_records_per_file)
    return spark.read.parquet(path).select(*TRAFFIC_COLS)


LAYOUT_COMPACTION_SQL = "SELECT * FROM traffic_feed"


def _long_ordered_sql(extra: str = "") -> str:
    """Long readings with each row's file position (``file_row_number``) for reference SQL."""
    base = _long_sql()
    return base.replace(" AS value FROM ", f" AS value, file_row_number AS frn{extra} FROM ")


SENSOR_READINGS_FACT_ORDERED_SQL = f"""
WITH l AS ({_long_ordered_sql()}),
c AS (SELECT *, TRY_CAST(value AS DECIMAL(15,6)) AS dv FROM l),
d AS (SELECT *, row_number() OVER (PARTITION BY device_id, timestamp, measurement_type ORDER BY frn DESC) AS rn
      FROM c WHERE dv IS NOT NULL)
SELECT device_id AS sensor_id, sensor_type, timestamp, measurement_type, dv AS value,
       CASE measurement_type WHEN 'vehicle_count' THEN 'vehicles' WHEN 'avg_speed' THEN 'km/h'
         WHEN 'pm25' THEN 'ug/m3' WHEN 'pm10' THEN 'ug/m3' WHEN 'no2' THEN 'ug/m3' WHEN 'co' THEN 'mg/m3'
         WHEN 'temperature' THEN 'degC' WHEN 'humidity' THEN '%' WHEN 'wind_speed' THEN 'm/s'
         WHEN 'wind_direction' THEN 'deg' WHEN 'precipitation' THEN 'mm' WHEN 'pressure' THEN 'hPa'
         WHEN 'power_consumption' THEN 'kW' WHEN 'voltage' THEN 'V' WHEN 'current' THEN 'A'
         WHEN 'power_factor' THEN 'ratio' END AS unit,
       CAST(1 AS DECIMAL(3,2)) AS quality_score,
       CASE measurement_type
         WHEN 'avg_speed' THEN value < 0 OR value > 100
         WHEN 'pm25' THEN value < 0 OR value > 500
         WHEN 'temperature' THEN value < -50 OR value > 50
         WHEN 'humidity' THEN value < 0 OR value > 100
         WHEN 'wind_direction' THEN value < 0 OR value > 360
         WHEN 'power_factor' THEN value < 0 OR value > 1
         ELSE value < 0 END AS anomaly_flag
FROM d WHERE rn = 1
"""


QUALITY_GATE_REJECTS_SQL = """
SELECT t.sensor_id, t.timestamp, t.vehicle_count, t.avg_speed, t.congestion_level, t.road_type,
       list_filter([
         CASE WHEN t.sensor_id IS NULL THEN 'null_sensor_id' END,
         CASE WHEN t.timestamp IS NULL THEN 'null_timestamp' END,
         CASE WHEN t.timestamp < TIMESTAMP '2000-01-01' OR t.timestamp >= TIMESTAMP '2100-01-01' THEN 'timestamp_out_of_range' END,
         CASE WHEN t.sensor_id IS NOT NULL AND t.sensor_id NOT IN (SELECT sensor_id FROM sensor_registry) THEN 'unknown_sensor' END,
         CASE WHEN t.avg_speed IS NOT NULL AND NOT (t.avg_speed BETWEEN 0 AND 100) THEN 'bad_speed' END,
         CASE WHEN t.vehicle_count < 0 THEN 'bad_count' END,
         CASE WHEN t.congestion_level IS NOT NULL AND t.congestion_level NOT IN ('low', 'medium', 'high') THEN 'bad_congestion' END
       ], lambda x: x IS NOT NULL) AS failed_rules
FROM traffic_feed t
"""
QUALITY_GATE_REJECTS_SQL = f"SELECT *, len(failed_rules) = 0 AS accepted FROM ({QUALITY_GATE_REJECTS_SQL})"


def _quality_monitoring_sql() -> str:
    ranges = {"avg_speed": (0, 100), "vehicle_count": (0, None), "pm25": (0, 500), "temperature": (-50, 50),
              "humidity": (0, 100), "wind_direction": (0, 360), "power_factor": (0, 1)}
    specs = {"traffic": ("traffic_feed", "timestamp", {"vehicle_count": "vehicle_count", "avg_speed": "avg_speed"}),
             "air_quality": ("air_feed", AIR_TS_SQL, {m: m for m in MEASURES["air_quality"]}),
             "weather": ("weather_feed", "timestamp", {m: m for m in MEASURES["weather"]}),
             "energy": ("energy_feed", "timestamp", {"power_consumption": "power_consumption",
                                                    "voltage": "TRY_CAST(trim(voltage) AS DOUBLE)",
                                                    "current": "current", "power_factor": "power_factor"})}
    parts = []
    for label, (table, ts, cols) in specs.items():
        miss = " + ".join(f"CASE WHEN {e} IS NULL THEN 1 ELSE 0 END" for e in cols.values())
        outs = []
        for m, e in cols.items():
            lo, hi = ranges.get(m, (0, None))
            cond = f"{e} < {lo}" + (f" OR {e} > {hi}" if hi is not None else "")
            outs.append(f"CASE WHEN {e} IS NOT NULL AND ({cond}) THEN 1 ELSE 0 END")
        parts.append(f"SELECT '{label}' AS feed, CAST({ts} AS DATE) AS date_day, {len(cols)} AS k, {miss} AS mv, "
                     f"{' + '.join(outs)} AS ov FROM {table} WHERE {ts} IS NOT NULL")
    return f"""
WITH r AS ({" UNION ALL ".join(parts)}),
g AS (SELECT feed, date_day, count(*) AS rows, sum(k) AS total_values, sum(mv) AS missing_values, sum(ov) AS outlier_count
      FROM r GROUP BY 1, 2)
SELECT feed, date_day, rows, CAST(total_values AS BIGINT) AS total_values, CAST(missing_values AS BIGINT) AS missing_values,
       CAST(outlier_count AS BIGINT) AS outlier_count,
       CAST(CASE WHEN total_values = 0 THEN 0 ELSE round(greatest(0, 1 - 0.5 * missing_values::DECIMAL(38,12) / total_values
            - 0.3 * outlier_count::DECIMAL(38,12) / total_values), 2) END AS DECIMAL(3,2)) AS quality_score
FROM g
"""


QUALITY_MONITORING_SQL = _quality_monitoring_sql()
