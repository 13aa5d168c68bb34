"""Ingest, time parts, zone mapping, quality flags and first profiles of the raw feeds.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; ``*_SQL`` constants state the same result in plain SQL over the tables
(DuckDB dialect) and serve as independent checks in the tests.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.numeric import safe_numeric, to_number
from citysense.functions.timeparts import parse_timestamp, time_parts
from citysense.operators import profile as prof
from citysense.operators.joins import bounded_broadcast
from citysense.operators.quality import (
    ENERGY_RULES, WEATHER_RULES, air_quality_flags, cap_values, domain_rules, hash_sample, schema_mismatches,
    schema_validation, standardize_coordinates, traffic_flags)
from citysense.operators.zones import map_to_zones
from citysense.sources import schemas
from citysense.sources.readers import read_exact, read_with_schema, write_exact
from citysense.sources.sinks import write_partitioned
from citysense.sources.tables import FEED_LABEL, Tables, table_path
from citysense.session import prepare, scratch_path

log = logging.getLogger(__name__)

# Shared SQL fragment: the air feed's text time parsed by the known formats.
AIR_TS_SQL = ("COALESCE(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), "
              "try_strptime(timestamp, '%m/%d/%Y %H:%M:%S'), "
              "try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ'))")

TRAFFIC_COLS = ["sensor_id", "timestamp", "location_lat", "location_lon", "vehicle_count",
                "avg_speed", "congestion_level", "road_type"]


def zoned_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic readings with time parts, every containing zone and quality flags."""
    t = Tables(spark, data_dir)
    return (t.traffic()
            .withColumns(time_parts("timestamp"))
            .transform(lambda d: map_to_zones(d, t.zones(), mode="all"))
            .transform(traffic_flags))


def zoned_traffic_flags(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Enrich traffic readings and write them as Parquet partitioned by year and month.

    Returns the stored table. Without ``output_dir`` it goes to a fresh folder in
    the shared scratch area."""
    df = zoned_traffic(spark, data_dir)
    cols = df.columns
    out = output_dir or scratch_path(spark, "zoned_traffic")
    write_partitioned(df, out, ["year", "month"])
    return spark.read.parquet(out).select(*cols)


def valid_traffic_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How valid traffic varies by zone type and hour of day: mean vehicles and
    reading rows of readings whose speed and count are both valid."""
    df = zoned_traffic(spark, data_dir)
    return (df.filter(F.col("valid_speed") & F.col("valid_vehicle_count") & F.col("hour").isNotNull())
            .groupBy("zone_type", "hour")
            .agg(F.avg("vehicle_count").alias("avg_vehicles"), F.count(F.lit(1)).alias("readings")))


VALID_TRAFFIC_BY_ZONE_HOUR_SQL = """
SELECT z.zone_type, hour(t.timestamp) AS hour, avg(t.vehicle_count) AS avg_vehicles, count(*) AS readings
FROM traffic_feed t LEFT JOIN city_zones z
  ON t.location_lat BETWEEN z.lat_min AND z.lat_max AND t.location_lon BETWEEN z.lon_min AND z.lon_max
WHERE t.avg_speed BETWEEN 0 AND 100 AND t.vehicle_count >= 0 AND t.timestamp IS NOT NULL
GROUP BY 1, 2
"""


def zone_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned traffic reading rows per zone type (a row counts once per containing zone)."""
    t = Tables(spark, data_dir)
    zoned = map_to_zones(t.traffic().select("location_lat", "location_lon"), t.zones(), mode="all")
    return zoned.groupBy("zone_type").agg(F.count(F.lit(1)).alias("count"))


ZONE_TYPE_DISTRIBUTION_SQL = """
SELECT z.zone_type, count(*) AS count
FROM traffic_feed t LEFT JOIN city_zones z
  ON t.location_lat BETWEEN z.lat_min AND z.lat_max AND t.location_lon BETWEEN z.lon_min AND z.lon_max
GROUP BY 1
"""


def quality_flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    f = t.traffic().transform(traffic_flags)
    return f.agg(F.count_if("valid_speed").alias("valid_speed_count"),
                 F.count_if("valid_vehicle_count").alias("valid_vehicle_count_count"),
                 F.count(F.lit(1)).alias("total_records"))


QUALITY_FLAG_STATS_SQL = """
SELECT count(*) FILTER (WHERE avg_speed BETWEEN 0 AND 100) AS valid_speed_count,
       count(*) FILTER (WHERE vehicle_count >= 0) AS valid_vehicle_count_count,
       count(*) AS total_records
FROM traffic_feed
"""


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return (t.traffic().filter(F.col("timestamp").isNotNull())
            .groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.avg("vehicle_count").alias("avg_vehicles"), F.count(F.lit(1)).alias("readings")))


TRAFFIC_BY_HOUR_SQL = """
SELECT hour(timestamp) AS hour, avg(vehicle_count) AS avg_vehicles, count(*) AS readings
FROM traffic_feed WHERE timestamp IS NOT NULL GROUP BY 1
"""


def parsed_air(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    """Air rows with ``timestamp_text`` kept and ``timestamp`` parsed (null when unparseable)."""
    t = Tables(spark, data_dir)
    return (t.air(with_order).withColumnRenamed("timestamp", "timestamp_text")
            .withColumn("timestamp", parse_timestamp("timestamp_text")))


def air_quality_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    a = parsed_air(spark, data_dir).filter(F.col("timestamp").isNotNull())
    return (a.groupBy(F.dayofweek("timestamp").alias("day_of_week"))
            .agg(F.avg("pm25").alias("avg_pm25"), F.avg("no2").alias("avg_no2")))


AIR_QUALITY_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, avg(pm25) AS avg_pm25, avg(no2) AS avg_no2
FROM (SELECT *, {AIR_TS_SQL} AS ts FROM air_feed) WHERE ts IS NOT NULL GROUP BY 1
"""


def air_timestamp_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    a = parsed_air(spark, data_dir)
    return a.select("sensor_id", "timestamp_text", "timestamp", "pm25",
                    *[v.alias(k) for k, v in time_parts("timestamp").items()])


def zoned_air_flags(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The air feed with parsed times and their parts, every containing zone and validity flags,
    written by year and month like the traffic feed. Returns the stored table."""
    rows = (parsed_air(spark, data_dir).select(*schemas.AIR_QUALITY.fieldNames()).withColumns(time_parts("timestamp"))
            .transform(lambda d: map_to_zones(d, Tables(spark, data_dir).zones(), mode="all")).transform(air_quality_flags))
    out = output_dir or scratch_path(spark, "zoned_air")
    write_partitioned(rows, out, ["year", "month"])
    return spark.read.parquet(out).select(*rows.columns)


ZONED_AIR_FLAGS_SQL = f"""
SELECT sensor_id, ts AS timestamp, location_lat, location_lon, pm25, pm10, no2, co, temperature, humidity,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       COALESCE(dayofweek(ts) IN (0, 6), false) AS is_weekend, zone_id, zone_name, zone_type,
       sensor_id IS NULL AS has_missing_values, COALESCE(pm25 BETWEEN 0 AND 500, false) AS valid_pm25,
       COALESCE(temperature BETWEEN -50 AND 50, false) AS valid_temperature
FROM (SELECT *, {AIR_TS_SQL} AS ts FROM air_feed)
LEFT JOIN city_zones ON location_lat BETWEEN lat_min AND lat_max AND location_lon BETWEEN lon_min AND lon_max
"""


AIR_TIMESTAMP_PARSING_SQL = f"""
SELECT sensor_id, timestamp AS timestamp_text, ts AS timestamp, pm25,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       COALESCE(dayofweek(ts) IN (0, 6), false) AS is_weekend
FROM (SELECT *, {AIR_TS_SQL} AS ts FROM air_feed)
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, missing values and duplicates per dataset and column.

    Each dataset is read under its declared raw schema. Columns that don't have the expected
    type yet (the air feed's text times, the energy feed's text voltage) are logged before
    profiling; ``schema_validation_report`` has the details."""
    prepare(spark)
    names = {"traffic": "traffic_feed", "air_quality": "air_feed", "weather": "weather_feed",
             "energy": "energy_feed", "zones": "city_zones"}
    parts = []
    for dataset, table in names.items():
        df = read_with_schema(spark, table_path(data_dir, table), schemas.RAW[dataset], "parquet")
        mismatched = schema_mismatches(df, schemas.EXPECTED[dataset])
        if mismatched:
            log.warning("%s: columns differ from the declared schema: %s", dataset, mismatched)
        parts.append(prof.dataset_report(df, dataset))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "column_name", "rows", "n_columns", "null_count", "null_pct",
                      "duplicate_rows")


def compare_rows(left: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """One row per table of ``others``, by its ``name``: ``rows_left`` and ``rows_right``, then ``rows_missing``,
    rows of ``left`` without a partner in that table, and ``rows_extra``, the reverse. Repeated rows need as
    many partners; nulls equal nulls and NaN equals NaN. All tables are compared in one pass, so each row
    travels once however many tables there are."""
    tables = [left, *others.values()]
    marked = [t.select("*", *[F.lit(int(i == k)).alias(f"_n{i}") for i in range(len(tables))]) for k, t in enumerate(tables)]
    copies = (reduce(DataFrame.union, marked).groupBy(*[F.col(f"`{c}`") for c in left.columns])
              .agg(*[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(tables))]))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    surplus = lambda a, b: total(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    found = copies.agg(F.array(*[
        F.struct(F.lit(name).alias("name"), total("_n0").alias("rows_left"), total(f"_n{i}").alias("rows_right"),
                 surplus("_n0", f"_n{i}").alias("rows_missing"), surplus(f"_n{i}", "_n0").alias("rows_extra"))
        for i, name in enumerate(others, 1)]).alias("_found"))
    return found.select(F.inline("_found"))


def row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: how many rows of ``left`` have no partner in ``right``, and the reverse."""
    return compare_rows(left, {"right": right}).select("rows_missing", "rows_extra")


def feed_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the raw-format readers: write every feed as CSV and as JSON, read the files under the
    declared schema and count the rows that did not come back exactly."""
    t, base, parts = Tables(spark, data_dir), output_dir or scratch_path(spark, "round_trip"), []
    for table, label in FEED_LABEL.items():
        stored = t(table)
        back = {f: read_exact(spark, write_exact(stored, f"{base}/{label}.{f}", f), schemas.RAW[label], f) for f in ("csv", "json")}
        parts.append(compare_rows(stored, back).select(
            F.lit(label).alias("feed"), F.col("name").alias("format"), F.col("rows_left").alias("rows_stored"),
            F.col("rows_right").alias("rows_read"), "rows_missing", "rows_extra",
            ((F.col("rows_missing") == 0) & (F.col("rows_extra") == 0)).alias("lossless")))
    return reduce(DataFrame.union, parts)


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = [prof.numeric_summary(t(name), name) for name in FEED_LABEL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = [schema_validation(t(table), schemas.EXPECTED[label], label)
             for table, label in FEED_LABEL.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def voltage_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Tables(spark, data_dir).energy()
    return e.select("meter_id", "timestamp", F.col("voltage").alias("voltage_text"),
                    safe_numeric("voltage").alias("safe_voltage"),
                    to_number("voltage").alias("cast_voltage"))


VOLTAGE_TEXT_CLEANING_SQL = """
SELECT meter_id, timestamp, voltage AS voltage_text,
       CASE WHEN regexp_full_match(voltage, '[0-9.]+') THEN TRY_CAST(voltage AS DOUBLE) ELSE 0.0 END AS safe_voltage,
       TRY_CAST(trim(voltage) AS DOUBLE) AS cast_voltage
FROM energy_feed
"""


def standardized_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device positions as technicians wrote them, in decimal degrees."""
    reports = Tables(spark, data_dir)("position_reports")
    return standardize_coordinates(reports).select("report_id", "sensor_id", "latitude", "longitude")


def broadcast_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    roads = bounded_broadcast(t.road_classes().select("road_type", "capacity_per_hour", "speed_limit_kmh"))
    return (t.traffic().join(roads, "road_type", "inner")
            .select("sensor_id", "timestamp", "road_type", "vehicle_count", "avg_speed",
                    "capacity_per_hour", "speed_limit_kmh"))


BROADCAST_ZONE_ENRICHMENT_SQL = """
SELECT t.sensor_id, t.timestamp, t.road_type, t.vehicle_count, t.avg_speed, r.capacity_per_hour, r.speed_limit_kmh
FROM traffic_feed t JOIN road_classes r ON t.road_type = r.road_type
"""


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    roads = bounded_broadcast(t.road_classes().select("road_type", "capacity_per_hour"))
    return (t.traffic().join(roads, "road_type", "left")
            .select("sensor_id", "timestamp", "road_type", "vehicle_count",
                    F.try_divide(F.col("vehicle_count").cast("double"), F.col("capacity_per_hour")).alias("density")))


TRAFFIC_DENSITY_SQL = """
SELECT t.sensor_id, t.timestamp, t.road_type, t.vehicle_count,
       t.vehicle_count::DOUBLE / r.capacity_per_hour AS density
FROM traffic_feed t LEFT JOIN road_classes r ON t.road_type = r.road_type
"""


def capped_outliers(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return (t.traffic().select("sensor_id", "timestamp", "avg_speed")
            .transform(lambda d: cap_values(d, "avg_speed", lo, hi, "capped_speed")))


CAPPED_OUTLIERS_SQL = """
SELECT sensor_id, timestamp, avg_speed,
       CASE WHEN avg_speed IS NOT NULL THEN least(greatest(avg_speed, 0), 100) END AS capped_speed,
       COALESCE(avg_speed < 0 OR avg_speed > 100, false) AS treated
FROM traffic_feed
"""


def comfort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Tables(spark, data_dir).weather()
    T, RH = F.col("temperature"), F.col("humidity")
    return w.select("station_id", "timestamp",
                    (T - F.lit(0.55) * (F.lit(1) - RH / 100) * (T - F.lit(14.5))).alias("comfort"))


COMFORT_INDEX_SQL = """
SELECT station_id, timestamp, temperature - 0.55 * (1 - humidity / 100) * (temperature - 14.5) AS comfort
FROM weather_feed
"""

_FLAG_COLS = list(WEATHER_RULES) + list(ENERGY_RULES)


def domain_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    w = (t.weather().select(F.lit("weather").alias("feed"), F.col("station_id").alias("device_id"),
                            "timestamp", "humidity", "wind_direction", "wind_speed", "precipitation")
         .transform(lambda d: domain_rules(d, WEATHER_RULES, absent=list(ENERGY_RULES))))
    e = (t.energy().select(F.lit("energy").alias("feed"), F.col("meter_id").alias("device_id"),
                           "timestamp", "power_consumption", "power_factor")
         .transform(lambda d: domain_rules(d, ENERGY_RULES, absent=list(WEATHER_RULES))))
    cols = ["feed", "device_id", "timestamp", *_FLAG_COLS]
    return w.select(*cols).unionByName(e.select(*cols))


DOMAIN_RULE_FLAGS_SQL = """
SELECT 'weather' AS feed, station_id AS device_id, timestamp,
       COALESCE(humidity BETWEEN 0 AND 100, false) AS valid_humidity,
       COALESCE(wind_direction BETWEEN 0 AND 360, false) AS valid_wind_direction,
       COALESCE(wind_speed >= 0, false) AS valid_wind_speed,
       COALESCE(precipitation >= 0, false) AS valid_precipitation,
       NULL::BOOLEAN AS valid_power, NULL::BOOLEAN AS valid_power_factor
FROM weather_feed
UNION ALL
SELECT 'energy', meter_id, timestamp, NULL, NULL, NULL, NULL,
       COALESCE(power_consumption >= 0, false), COALESCE(power_factor BETWEEN 0 AND 1, false)
FROM energy_feed
"""


def hash_sample_readings(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    t = Tables(spark, data_dir).traffic()
    key = [F.col("sensor_id"), F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")]
    return hash_sample(t, key, fraction).select(*TRAFFIC_COLS)


HASH_SAMPLE_READINGS_SQL = """
SELECT sensor_id, timestamp, location_lat, location_lon, vehicle_count, avg_speed, congestion_level, road_type
FROM traffic_feed
WHERE ('0x' || substr(md5(COALESCE(sensor_id, '') || '|' || COALESCE(strftime(timestamp, '%Y-%m-%d %H:%M:%S'), '')), 1, 8))::UBIGINT
      < 0.05 * 4294967296.0
"""


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    specs = [("traffic_feed", t.traffic(), ["congestion_level", "road_type"]),
             ("energy_feed", t.energy(), ["building_type"]),
             ("sensor_registry", t.registry(), ["status"])]
    longs = [prof.to_long(df, cols, value_type="string").withColumn("table_name", F.lit(name))
             for name, df, cols in specs]
    long = longs[0]
    for x in longs[1:]:
        long = long.unionByName(x)
    return prof.category_cardinality(long)


CATEGORICAL_CARDINALITY_SQL = """
WITH long AS (
  SELECT 'traffic_feed' AS table_name, 'congestion_level' AS column_name, congestion_level AS value FROM traffic_feed
  UNION ALL SELECT 'traffic_feed', 'road_type', road_type FROM traffic_feed
  UNION ALL SELECT 'energy_feed', 'building_type', building_type FROM energy_feed
  UNION ALL SELECT 'sensor_registry', 'status', status FROM sensor_registry
), counts AS (
  SELECT table_name, column_name, value, count(*) AS k FROM long GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY k DESC, value) AS rn
  FROM counts WHERE value IS NOT NULL
)
SELECT c.table_name, c.column_name,
       count(c.value) AS n_distinct,
       max(CASE WHEN r.rn = 1 THEN r.value END) AS top_value,
       max(CASE WHEN r.rn = 1 THEN r.k END)::DOUBLE / sum(CASE WHEN c.value IS NOT NULL THEN c.k END) AS top_share,
       COALESCE(sum(CASE WHEN c.value IS NULL THEN c.k END), 0) AS null_rows
FROM counts c LEFT JOIN ranked r USING (table_name, column_name, value)
GROUP BY 1, 2
"""

# Numeric measures profiled by histogram (positions excluded; voltage is text).
HISTOGRAM_COLUMNS = {
    "traffic_feed": ["vehicle_count", "avg_speed"],
    "air_feed": ["pm25", "pm10", "no2", "co", "temperature", "humidity"],
    "weather_feed": ["temperature", "humidity", "wind_speed", "wind_direction", "precipitation", "pressure"],
    "energy_feed": ["power_consumption", "current", "power_factor"],
}


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    longs = [prof.to_long(t(name), cols).withColumn("feed", F.lit(name))
             for name, cols in HISTOGRAM_COLUMNS.items()]
    long = longs[0]
    for x in longs[1:]:
        long = long.unionByName(x)
    return prof.histograms(long)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir).traffic().filter(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    return prof.missing_patterns(t, "sensor_id", F.hour("timestamp"),
                                 ["vehicle_count", "avg_speed", "congestion_level"])


MISSING_PATTERNS_SQL = """
WITH base AS (SELECT * FROM traffic_feed WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (
  SELECT 'sensor' AS grouping, sensor_id, NULL::INTEGER AS hour, count(*) AS rows,
         count(*) FILTER (WHERE vehicle_count IS NULL) AS m1, count(*) FILTER (WHERE avg_speed IS NULL) AS m2,
         count(*) FILTER (WHERE congestion_level IS NULL) AS m3
  FROM base GROUP BY sensor_id
  UNION ALL
  SELECT 'hour', NULL, hour(timestamp)::INTEGER, count(*),
         count(*) FILTER (WHERE vehicle_count IS NULL), count(*) FILTER (WHERE avg_speed IS NULL),
         count(*) FILTER (WHERE congestion_level IS NULL)
  FROM base GROUP BY hour(timestamp)
)
SELECT grouping, sensor_id, hour, measure, rows, missing, missing::DOUBLE / rows AS missing_rate FROM (
  SELECT grouping, sensor_id, hour, 'vehicle_count' AS measure, rows, m1 AS missing FROM g
  UNION ALL SELECT grouping, sensor_id, hour, 'avg_speed', rows, m2 FROM g
  UNION ALL SELECT grouping, sensor_id, hour, 'congestion_level', rows, m3 FROM g)
"""



ZONED_TRAFFIC_FLAGS_SQL = """
SELECT t.sensor_id, t.timestamp, t.location_lat, t.location_lon, t.vehicle_count, t.avg_speed, t.congestion_level,
       t.road_type, CAST(year(t.timestamp) AS INTEGER) AS year, CAST(month(t.timestamp) AS INTEGER) AS month,
       CAST(day(t.timestamp) AS INTEGER) AS day, CAST(hour(t.timestamp) AS INTEGER) AS hour,
       CAST(dayofweek(t.timestamp) + 1 AS INTEGER) AS day_of_week, COALESCE(dayofweek(t.timestamp) IN (0, 6), false) AS is_weekend,
       z.zone_id, z.zone_name, z.zone_type, t.sensor_id IS NULL AS has_missing_values,
       COALESCE(t.avg_speed BETWEEN 0 AND 100, false) AS valid_speed, COALESCE(t.vehicle_count >= 0, false) AS valid_vehicle_count
FROM traffic_feed t LEFT JOIN city_zones z
  ON t.location_lat BETWEEN z.lat_min AND z.lat_max AND t.location_lon BETWEEN z.lon_min AND z.lon_max
"""


def _numeric_summary_sql() -> str:
    feeds = {"traffic_feed": ["location_lat", "location_lon", "vehicle_count", "avg_speed"],
             "air_feed": ["location_lat", "location_lon", "pm25", "pm10", "no2", "co", "temperature", "humidity"],
             "weather_feed": ["location_lat", "location_lon", "temperature", "humidity", "wind_speed", "wind_direction",
                              "precipitation", "pressure"],
             "energy_feed": ["location_lat", "location_lon", "power_consumption", "current", "power_factor"]}
    parts = [f"SELECT '{t}' AS feed, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
             f"stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM {t}"
             for t, cols in feeds.items() for c in cols]
    return " UNION ALL ".join(parts)


NUMERIC_COLUMN_SUMMARY_SQL = _numeric_summary_sql()


def _histogram_sql() -> str:
    parts = [f"SELECT '{t}' AS feed, '{c}' AS column_name, {c}::DOUBLE AS value FROM {t} WHERE {c} IS NOT NULL"
             for t, cols in HISTOGRAM_COLUMNS.items() for c in cols]
    return f"""
WITH v AS ({" UNION ALL ".join(parts)}),
s AS (SELECT feed, column_name, min(value) AS lo, max(value) AS hi, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2),
b AS (SELECT v.feed, v.column_name, CASE WHEN s.hi = s.lo THEN 1
             ELSE least(CAST(floor((v.value - s.lo) / ((s.hi - s.lo) / 10)) AS INTEGER) + 1, 10) END AS bucket
      FROM v JOIN s USING (feed, column_name))
SELECT b.feed, b.column_name, s.q1, s.median, s.q3, b.bucket, s.lo + (b.bucket - 1) * (s.hi - s.lo) / 10 AS bucket_low,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + b.bucket * (s.hi - s.lo) / 10 END AS bucket_high, count(*) AS n
FROM b JOIN s USING (feed, column_name) GROUP BY b.feed, b.column_name, s.q1, s.median, s.q3, b.bucket, s.lo, s.hi
"""


NUMERIC_HISTOGRAMS_SQL = _histogram_sql()


def _feed_quality_sql() -> str:
    names = {"traffic": "traffic_feed", "air_quality": "air_feed", "weather": "weather_feed",
             "energy": "energy_feed", "zones": "city_zones"}
    parts = []
    for dataset, table in names.items():
        cols = schemas.EXPECTED[dataset].fieldNames()
        counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n{i}" for i, c in enumerate(cols))
        stats = (f"(SELECT count(*) AS rows, {counts}, "
                 f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS d FROM {table})")
        for i, c in enumerate(cols):
            parts.append(f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, rows, CAST({len(cols)} AS INTEGER) "
                         f"AS n_columns, n{i} AS null_count, CASE WHEN rows > 0 THEN 100.0 * n{i} / rows END AS null_pct, "
                         f"rows - d AS duplicate_rows FROM {stats}")
    return " UNION ALL ".join(parts)


FEED_QUALITY_REPORT_SQL = _feed_quality_sql()


def _schema_validation_sql() -> str:
    tables = {"traffic": "traffic_feed", "air_quality": "air_feed", "weather": "weather_feed", "energy": "energy_feed"}
    duck_type = {"string": "VARCHAR", "double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT"}
    expected, bad = [], []
    for dataset, table in tables.items():
        for f in schemas.EXPECTED[dataset].fields:
            name = f.name
            etype = "timestamp" if f.dataType.simpleString().startswith("timestamp") else f.dataType.simpleString()
            expected.append(f"('{dataset}', '{name}', '{etype}')")
            text = f"CAST({name} AS VARCHAR)"
            if etype == "timestamp":
                conv = AIR_TS_SQL.replace("timestamp", text)
            elif etype == "string":
                conv = text
            else:
                conv = f"TRY_CAST(trim({text}) AS {duck_type[etype]})"
            bad.append(f"SELECT '{dataset}' AS dataset, '{name}' AS column_name, "
                       f"count(*) FILTER (WHERE {name} IS NOT NULL AND ({conv}) IS NULL) AS n FROM {table}")
    cases = " ".join(f"WHEN '{t}' THEN '{d}'" for d, t in tables.items())
    return f"""
WITH e(dataset, column_name, expected_type) AS (VALUES {", ".join(expected)}),
a AS (SELECT CASE table_name {cases} END AS dataset, column_name,
             CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                  WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
      FROM information_schema.columns WHERE table_name IN ({", ".join(f"'{t}'" for t in tables.values())})),
b AS ({" UNION ALL ".join(bad)}),
j AS (SELECT COALESCE(e.dataset, a.dataset) AS dataset, COALESCE(e.column_name, a.column_name) AS column_name,
             e.expected_type, a.actual_type,
             CASE WHEN e.expected_type IS NULL THEN 'extra' WHEN a.actual_type IS NULL THEN 'missing'
                  WHEN e.expected_type = a.actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
      FROM e FULL JOIN a ON a.dataset = e.dataset AND a.column_name = e.column_name)
SELECT j.dataset, j.column_name, j.expected_type, j.actual_type, j.status,
       CASE j.status WHEN 'type_mismatch' THEN b.n WHEN 'missing' THEN NULL ELSE 0 END AS bad_values
FROM j LEFT JOIN b ON b.dataset = j.dataset AND b.column_name = j.column_name
"""


SCHEMA_VALIDATION_REPORT_SQL = _schema_validation_sql()
