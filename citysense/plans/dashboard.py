"""Data behind dashboards: latest values, KPIs, history series, profiles, drill-downs,
top-k, approximate statistics and derived indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.functions.indices import aqi_columns
from citysense.functions.timeparts import epoch_seconds, ts_literal, valid_time
from citysense.operators.quality import standardize_units
from citysense.operators.readings import conformed_feed, long_readings
from citysense.operators.zones import map_to_zones
from citysense.plans.day_one import AIR_TS_SQL, parsed_air
from citysense.sources.tables import DEVICE_COL, FEED_LABEL, Tables


def latest_readings(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00") -> DataFrame:
    """Newest value per device and measure (ties: last in table order), with position."""
    t = Tables(spark, data_dir)
    long = long_readings(t, keep=("location_lat", "location_lon")).filter(
        F.col("timestamp") <= ts_literal(as_of))
    g = long.groupBy(F.col("device_id").alias("sensor_id"), F.col("measurement_type").alias("measure")).agg(
        F.max_by(F.struct("timestamp", "value", "location_lat", "location_lon"),
                 F.struct("timestamp", "_order")).alias("_r"))
    return g.select("sensor_id", "measure", "_r.timestamp", "_r.value", "_r.location_lat", "_r.location_lon")


def operations_kpis(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00",
                    hours: int = 24) -> DataFrame:
    """Operations numbers for the period [as_of - hours, as_of), from one aggregation over
    a union of the inputs (so no cross join of one-row results is needed)."""
    t = Tables(spark, data_dir)
    end = ts_literal(as_of)
    start = end - F.make_dt_interval(hours=F.lit(hours))
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    cols = ["kind", "device_id", "pm25", "speed", "vehicles", "kwh"]
    parts = []
    for table in FEED_LABEL:
        f = conformed_feed(t, table, with_order=False, keep=())
        f = f.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        label = FEED_LABEL[table]
        parts.append(f.select(
            F.lit("reading").alias("kind"), "device_id",
            (F.col("pm25") if label == "air_quality" else null_d).alias("pm25"),
            (F.col("avg_speed") if label == "traffic" else null_d).alias("speed"),
            (F.col("vehicle_count") if label == "traffic" else null_d).alias("vehicles"),
            null_d.alias("kwh")))
        if label == "energy":
            per_meter = (f.filter(F.col("device_id").isNotNull()).groupBy("device_id")
                         .agg((F.avg("power_consumption") * hours).alias("kwh")))
            parts.append(per_meter.select(F.lit("meter").alias("kind"), "device_id", null_d.alias("pm25"),
                                          null_d.alias("speed"), null_d.alias("vehicles"), "kwh"))
    reg = t.registry().filter(F.lower(F.trim("status")) == "active").select(
        F.lit("registry").alias("kind"), F.col("sensor_id").alias("device_id"), null_d.alias("pm25"),
        null_d.alias("speed"), null_d.alias("vehicles"), null_d.alias("kwh"))
    parts.append(reg)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p.select(*cols))
    reading = F.col("kind") == "reading"
    return u.agg(
        F.count_distinct(F.when(reading, F.col("device_id"))).alias("active_sensors"),
        F.count_if(F.col("kind") == "registry").alias("registered_active"),
        F.avg("pm25").alias("avg_pm25"), F.avg("speed").alias("avg_speed"),
        F.sum("vehicles").cast("long").alias("total_vehicles"), F.sum("kwh").alias("energy_kwh"))


OPERATIONS_KPIS_SQL = f"""
WITH p AS (SELECT TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 24 HOUR AS s, TIMESTAMP '2025-03-31 00:00:00' AS e),
tr AS (SELECT * FROM traffic_feed, p WHERE timestamp >= p.s AND timestamp < p.e),
ai AS (SELECT * FROM (SELECT sensor_id, {AIR_TS_SQL} AS ts, pm25 FROM air_feed), p WHERE ts >= p.s AND ts < p.e),
we AS (SELECT * FROM weather_feed, p WHERE timestamp >= p.s AND timestamp < p.e),
en AS (SELECT * FROM energy_feed, p WHERE timestamp >= p.s AND timestamp < p.e),
ids AS (SELECT sensor_id AS d FROM tr UNION ALL SELECT sensor_id FROM ai UNION ALL SELECT station_id FROM we
        UNION ALL SELECT meter_id FROM en)
SELECT (SELECT count(DISTINCT d) FROM ids) AS active_sensors,
       (SELECT count(*) FROM sensor_registry WHERE lower(trim(status)) = 'active') AS registered_active,
       (SELECT avg(pm25) FROM ai) AS avg_pm25, (SELECT avg(avg_speed) FROM tr) AS avg_speed,
       (SELECT CAST(sum(vehicle_count) AS BIGINT) FROM tr) AS total_vehicles,
       (SELECT sum(m * 24) FROM (SELECT avg(power_consumption) AS m FROM en WHERE meter_id IS NOT NULL GROUP BY meter_id)) AS energy_kwh
"""


def history_range_series(spark: SparkSession, data_dir: str, start: str = "2025-03-05 00:00:00",
                         end: str = "2025-03-12 00:00:00", grain_hours: int = 6) -> DataFrame:
    w = Tables(spark, data_dir).weather().filter(
        (F.col("timestamp") >= ts_literal(start)) & (F.col("timestamp") < ts_literal(end)))
    secs = grain_hours * 3600
    bucket = F.timestamp_seconds(F.floor(epoch_seconds("timestamp") / secs) * secs).cast("timestamp_ntz")
    return (w.groupBy(bucket.alias("bucket_start"))
            .agg(F.avg("temperature").alias("mean_temperature"), F.avg("humidity").alias("mean_humidity"),
                 F.sum("precipitation").alias("total_precipitation"), F.count(F.lit(1)).alias("n")))


HISTORY_RANGE_SERIES_SQL = """
SELECT to_timestamp(floor(epoch(timestamp) / 21600) * 21600)::TIMESTAMP AS bucket_start,
       avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
       sum(precipitation) AS total_precipitation, count(*) AS n
FROM weather_feed WHERE timestamp >= TIMESTAMP '2025-03-05 00:00:00' AND timestamp < TIMESTAMP '2025-03-12 00:00:00'
GROUP BY 1
"""


def temporal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traffic speed by hour, weekday, ISO week, month and weekday/weekend, in one
    long table from a single pass (each row is expanded into its five buckets)."""
    tr = Tables(spark, data_dir).traffic().filter(valid_time("timestamp") & F.col("avg_speed").isNotNull())
    ts = F.col("timestamp")
    dow = F.dayofweek(ts)
    buckets = F.array(
        F.struct(F.lit("hour").alias("grain"), F.hour(ts).cast("string").alias("bucket")),
        F.struct(F.lit("weekday").alias("grain"), dow.cast("string").alias("bucket")),
        F.struct(F.lit("week").alias("grain"), F.weekofyear(ts).cast("string").alias("bucket")),
        F.struct(F.lit("month").alias("grain"), F.month(ts).cast("string").alias("bucket")),
        F.struct(F.lit("daytype").alias("grain"),
                 F.when(dow.isin(1, 7), "weekend").otherwise("weekday").alias("bucket")))
    x = tr.select("avg_speed", F.inline(buckets))
    return x.groupBy("grain", "bucket").agg(F.avg("avg_speed").alias("mean_speed"), F.count(F.lit(1)).alias("n"))


TEMPORAL_PROFILE_SQL = """
WITH t AS (SELECT * FROM traffic_feed WHERE timestamp >= TIMESTAMP '2000-01-01' AND avg_speed IS NOT NULL)
SELECT 'hour' AS grain, CAST(hour(timestamp) AS VARCHAR) AS bucket, avg(avg_speed) AS mean_speed, count(*) AS n FROM t GROUP BY 2
UNION ALL SELECT 'weekday', CAST(dayofweek(timestamp) + 1 AS VARCHAR), avg(avg_speed), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'week', CAST(weekofyear(timestamp) AS VARCHAR), avg(avg_speed), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'month', CAST(month(timestamp) AS VARCHAR), avg(avg_speed), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'daytype', CASE WHEN dayofweek(timestamp) IN (0, 6) THEN 'weekend' ELSE 'weekday' END, avg(avg_speed), count(*) FROM t GROUP BY 2
"""


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: mean traffic count and speed, PM2.5, NO2 and power, total power and power
    per 1000 residents. A reading inside two zones counts for both."""
    t = Tables(spark, data_dir)
    null = F.lit(None).cast("double")
    names = ("vehicles", "speed", "pm25", "no2", "power")

    def shape(df, **cols):
        return df.select("location_lat", "location_lon", *[(cols[n].cast("double") if n in cols else null).alias(n)
                                                           for n in names])

    u = (shape(t.traffic(), vehicles=F.col("vehicle_count"), speed=F.col("avg_speed"))
         .unionByName(shape(parsed_air(spark, data_dir).filter(F.col("timestamp").isNotNull()),
                            pm25=F.col("pm25"), no2=F.col("no2")))
         .unionByName(shape(t.energy(), power=F.col("power_consumption"))))
    z = map_to_zones(u, t.zones(), mode="all").filter(F.col("zone_id").isNotNull())
    g = z.groupBy("zone_id").agg(F.avg("vehicles").alias("avg_vehicles"), F.avg("speed").alias("avg_speed"),
                                 F.avg("pm25").alias("avg_pm25"), F.avg("no2").alias("avg_no2"),
                                 F.avg("power").alias("avg_power"), F.sum("power").alias("total_power"))
    out = t.zones().select("zone_id", "population").join(g, "zone_id", "left")
    per = F.when(F.col("population") > 0, F.col("total_power") * 1000 / F.col("population"))
    return out.select("zone_id", "avg_vehicles", "avg_speed", "avg_pm25", "avg_no2", "avg_power", "total_power",
                      per.alias("power_per_1000"))


ZONE_FEATURES_SQL = f"""
WITH u AS (
  SELECT location_lat, location_lon, vehicle_count::DOUBLE AS vehicles, avg_speed AS speed, NULL::DOUBLE AS pm25,
         NULL::DOUBLE AS no2, NULL::DOUBLE AS power FROM traffic_feed
  UNION ALL SELECT location_lat, location_lon, NULL, NULL, pm25, no2, NULL FROM air_feed WHERE {AIR_TS_SQL} IS NOT NULL
  UNION ALL SELECT location_lat, location_lon, NULL, NULL, NULL, NULL, power_consumption FROM energy_feed
), g AS (
  SELECT z.zone_id, avg(vehicles) AS avg_vehicles, avg(speed) AS avg_speed, avg(pm25) AS avg_pm25, avg(no2) AS avg_no2,
         avg(power) AS avg_power, sum(power) AS total_power
  FROM u JOIN city_zones z ON u.location_lat BETWEEN z.lat_min AND z.lat_max AND u.location_lon BETWEEN z.lon_min AND z.lon_max
  GROUP BY 1
)
SELECT z.zone_id, avg_vehicles, avg_speed, avg_pm25, avg_no2, avg_power, total_power,
       CASE WHEN z.population > 0 THEN total_power * 1000 / z.population END AS power_per_1000
FROM city_zones z LEFT JOIN g USING (zone_id)
"""


def drill_down_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic count totals by city, zone type, zone and sensor (one rollup pass)."""
    t = Tables(spark, data_dir)
    tr = map_to_zones(t.traffic().filter(F.col("vehicle_count").isNotNull()), t.zones(), mode="lowest")
    g = tr.rollup("zone_type", "zone_id", "sensor_id").agg(
        F.sum("vehicle_count").cast("long").alias("total_vehicles"), F.count(F.lit(1)).alias("readings"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3))
    return g.select(level.cast("int").alias("level"), "zone_type", "zone_id", "sensor_id", "total_vehicles", "readings")


DRILL_DOWN_ROLLUP_SQL = f"""
WITH z AS (SELECT t.*, c.zone_type, c.zone_id FROM traffic_feed t
           LEFT JOIN city_zones c ON c.zone_id = (SELECT min(zone_id) FROM city_zones c2
             WHERE t.location_lat BETWEEN c2.lat_min AND c2.lat_max AND t.location_lon BETWEEN c2.lon_min AND c2.lon_max)
           WHERE t.vehicle_count IS NOT NULL)
SELECT 0 AS level, NULL::VARCHAR AS zone_type, NULL::VARCHAR AS zone_id, NULL::VARCHAR AS sensor_id,
       CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles, count(*) AS readings FROM z
UNION ALL SELECT 1, zone_type, NULL, NULL, CAST(sum(vehicle_count) AS BIGINT), count(*) FROM z GROUP BY zone_type
UNION ALL SELECT 2, zone_type, zone_id, NULL, CAST(sum(vehicle_count) AS BIGINT), count(*) FROM z GROUP BY zone_type, zone_id
UNION ALL SELECT 3, zone_type, zone_id, sensor_id, CAST(sum(vehicle_count) AS BIGINT), count(*) FROM z GROUP BY zone_type, zone_id, sensor_id
"""


def busiest_sensors_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sensors with the most vehicles counted; a distributed top-k (each task keeps
    its best k before the merge)."""
    vc = F.col("vehicle_count")
    tr = Tables(spark, data_dir).traffic().filter(F.col("sensor_id").isNotNull())
    tot = tr.groupBy("sensor_id").agg(F.coalesce(F.sum(F.when(vc >= 0, vc)), F.lit(0)).cast("long").alias("total_vehicles"))
    top = tot.orderBy(F.col("total_vehicles").desc(), F.col("sensor_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_vehicles").desc(), F.col("sensor_id")))
    return top.select(rank.cast("int").alias("rank"), "sensor_id", "total_vehicles")


BUSIEST_SENSORS_TOP_K_SQL = """
WITH t AS (SELECT sensor_id, CAST(COALESCE(sum(CASE WHEN vehicle_count >= 0 THEN vehicle_count END), 0) AS BIGINT) AS total_vehicles
           FROM traffic_feed WHERE sensor_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_vehicles DESC, sensor_id) AS INTEGER) AS rank, sensor_id, total_vehicles
FROM t ORDER BY total_vehicles DESC, sensor_id LIMIT 10
"""


def approx_distinct_devices(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting devices per registry zone and day (HyperLogLog++,
    mergeable partial sketches), with the exact row count."""
    t = Tables(spark, data_dir)
    parts = [conformed_feed(t, table, with_order=False).select("device_id", "timestamp") for table in FEED_LABEL]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    reg = t.registry().select(F.col("sensor_id").alias("device_id"), "zone_id")
    per_dev = u.groupBy("device_id", F.to_date("timestamp").alias("date_day")).agg(F.count(F.lit(1)).alias("_n"))
    j = per_dev.join(reg, "device_id", "left")
    return j.groupBy("zone_id", "date_day").agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"), F.sum("_n").cast("long").alias("n_rows"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate speed percentiles per road type and hour (Greenwald-Khanna summaries;
    rank error at most n / accuracy), with the exact count."""
    tr = Tables(spark, data_dir).traffic().filter(
        F.col("avg_speed").isNotNull() & F.col("road_type").isNotNull() & F.col("timestamp").isNotNull())
    g = tr.groupBy("road_type", F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_speed", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("road_type", F.col("hour").cast("int").alias("hour"), "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Tables(spark, data_dir).air()
    return a.select("sensor_id", F.col("timestamp").alias("timestamp_text"), "pm25", "no2",
                    *[v.alias(k) for k, v in aqi_columns().items()])


def _aqi_sql(col: str, bps) -> str:
    cases = " ".join(f"WHEN {col} >= {a} AND {col} <= {b} THEN {c} + ({d} - {c}) / ({b} - {a}) * ({col} - {a})"
                     for a, b, c, d in bps)
    return f"(CASE {cases} END)"


def _aqi_query() -> str:
    from citysense.functions.indices import NO2_BREAKPOINTS, PM25_BREAKPOINTS
    p = _aqi_sql("pm25", PM25_BREAKPOINTS)
    n = _aqi_sql("no2", NO2_BREAKPOINTS)
    return f"""
WITH s AS (SELECT sensor_id, timestamp AS timestamp_text, pm25, no2, {p} AS ip, {n} AS io FROM air_feed)
SELECT sensor_id, timestamp_text, pm25, no2, greatest(ip, io) AS aqi,
       CASE WHEN ip IS NULL AND io IS NULL THEN NULL WHEN io IS NULL THEN 'pm25' WHEN ip IS NULL THEN 'no2'
            WHEN ip >= io THEN 'pm25' ELSE 'no2' END AS dominant
FROM s
"""


AIR_QUALITY_INDEX_SQL = _aqi_query()


def energy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Tables(spark, data_dir).energy().filter(F.col("meter_id").isNotNull())
    pf = F.col("power_factor")
    base = e.groupBy("meter_id").agg(F.avg("power_consumption").alias("mean_power"),
                                     F.avg(F.when(pf.between(0, 1), pf)).alias("mean_pf"))
    bt = (e.filter(F.col("building_type").isNotNull())
          .groupBy("meter_id", F.lower(F.trim("building_type")).alias("bt")).agg(F.count(F.lit(1)).alias("_k"))
          .groupBy("meter_id").agg(F.min_by("bt", F.struct(-F.col("_k"), F.col("bt"))).alias("building_type")))
    j = base.join(bt, "meter_id", "left")
    type_mean = j.filter(F.col("building_type").isNotNull()).groupBy("building_type").agg(
        F.avg("mean_power").alias("_tm"))
    j = j.join(type_mean, "building_type", "left")
    return j.select("meter_id", "building_type", "mean_power", "mean_pf",
                    F.try_divide(F.col("mean_power"), F.col("_tm")).alias("relative_use"))


ENERGY_EFFICIENCY_SQL = """
WITH b AS (SELECT meter_id, avg(power_consumption) AS mean_power,
                  avg(CASE WHEN power_factor BETWEEN 0 AND 1 THEN power_factor END) AS mean_pf
           FROM energy_feed WHERE meter_id IS NOT NULL GROUP BY 1),
k AS (SELECT meter_id, lower(trim(building_type)) AS bt, count(*) AS n FROM energy_feed
      WHERE meter_id IS NOT NULL AND building_type IS NOT NULL GROUP BY 1, 2),
t AS (SELECT meter_id, arg_min(bt, (-n, bt)) AS building_type FROM k GROUP BY 1),
j AS (SELECT b.*, t.building_type FROM b LEFT JOIN t USING (meter_id)),
m AS (SELECT building_type, avg(mean_power) AS tm FROM j WHERE building_type IS NOT NULL GROUP BY 1)
SELECT meter_id, j.building_type, mean_power, mean_pf, CASE WHEN tm <> 0 THEN mean_power / tm END AS relative_use
FROM j LEFT JOIN m USING (building_type)
"""

# Source unit of each standardised measure (as sent by the devices) and the feed it belongs to.
DEFAULT_SOURCE_UNITS = {"avg_speed": "km/h", "temperature": "degC", "power_consumption": "kW"}
_STD_FEEDS = (("traffic_feed", "avg_speed"), ("weather_feed", "temperature"), ("energy_feed", "power_consumption"))


def standardized_units(spark: SparkSession, data_dir: str, source_units: dict | None = None) -> DataFrame:
    """Measures converted to km/h, degrees Celsius and kW through a unit table, with one
    device id column named sensor_id."""
    units = dict(DEFAULT_SOURCE_UNITS, **(source_units or {}))
    t = Tables(spark, data_dir)
    parts = []
    for table, measure in _STD_FEEDS:
        df = t(table).select(F.lit(FEED_LABEL[table]).alias("feed"),
                             F.col(DEVICE_COL[table]).alias("sensor_id"), "timestamp",
                             F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("value"))
        parts.append(df)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return standardize_units(u, "measure", "value", units).select(
        "feed", "sensor_id", "timestamp", "measure", "value", "unit")


STANDARDIZED_UNITS_SQL = """
SELECT 'traffic' AS feed, sensor_id, timestamp, 'avg_speed' AS measure, avg_speed AS value, 'km/h' AS unit FROM traffic_feed
UNION ALL SELECT 'weather', station_id, timestamp, 'temperature', temperature, 'degC' FROM weather_feed
UNION ALL SELECT 'energy', meter_id, timestamp, 'power_consumption', power_consumption, 'kW' FROM energy_feed
"""


def _latest_sql() -> str:
    from citysense.plans.warehouse import _long_ordered_sql
    long = _long_ordered_sql(", location_lat, location_lon")
    return f"""
WITH l AS ({long}),
d AS (SELECT *, row_number() OVER (PARTITION BY device_id, measurement_type ORDER BY timestamp DESC, frn DESC) AS rn
      FROM l WHERE timestamp <= TIMESTAMP '2025-03-31 00:00:00')
SELECT device_id AS sensor_id, measurement_type AS measure, timestamp, value, location_lat, location_lon FROM d WHERE rn = 1
"""


# Reference SQL; reads views exposing ``file_row_number``.
LATEST_READINGS_ORDERED_SQL = _latest_sql()
