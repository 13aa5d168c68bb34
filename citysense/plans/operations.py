"""Alerts, responses and city recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.functions.numeric import guarded_corr
from citysense.operators import alerts
from citysense.operators.readings import long_readings
from citysense.operators.sequence import dealt_by_block, time_block
from citysense.operators.timeseries import dedupe_last
from citysense.operators.zones import map_to_zones
from citysense.plans.network import ZONE_HOUR_CTE, zone_hour_feed_alignment
from citysense.sources.tables import Tables


def alert_readings(t: Tables, keep: Sequence[str] = ()) -> DataFrame:
    """One reading per device, metric and time (last in table order), non-null values,
    for the metrics some rule watches; only those measures are unpivoted. ``keep`` names
    further columns that every feed has. The watched
    (feed, metric) pairs come from the rule table, which is small by nature.

    The readings are dealt out by device and time block before they are deduplicated, and stay so
    (``_blk``): each travels once, for this step and for finding the episodes."""
    watched: dict[str, list[str]] = {}
    for r in t.alert_rules().select("sensor_type", "metric").distinct().collect():
        watched.setdefault(r.sensor_type, []).append(r.metric)
    deal = lambda rows: dealt_by_block(rows, ["device_id"], [F.col("timestamp")], time_block("timestamp"))
    long = long_readings(t, with_order=True, keep=keep, measures=watched, deal=deal).withColumnRenamed("measurement_type", "metric")
    return dedupe_last(long.select("device_id", "_blk", "sensor_type", "metric", "timestamp", "value", *keep, "_order"),
                       ["device_id", "_blk", "metric", "timestamp"], F.col("_order"), together=True)


def episodes_with_metric(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    rd = readings if readings is not None else alert_readings(t)
    ep = alerts.alert_episodes(rd, t.alert_rules())
    return ep.join(F.broadcast(t.alert_rules().select("rule_id", "metric")), "rule_id")


def threshold_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the alert rules, consecutive breaches of a device merged into one
    episode with its severity, span, length and peak value."""
    return episodes_with_metric(spark, data_dir).select(
        "rule_id", "device_id", "severity", "start_ts", "end_ts", "n_readings", "peak")


def anomaly_context(spark: SparkSession, data_dir: str, span_hours: int = 6) -> DataFrame:
    """Mean and count of the device's readings of the metric in the hours before each
    episode and after it."""
    t = Tables(spark, data_dir)
    rd = alert_readings(t)
    ep = episodes_with_metric(spark, data_dir, rd)
    return alerts.episode_context(ep, rd, span_hours)


def alert_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert episode, how many other devices of the zone saw the same in that hour: many
    point to an event in the city, none to a faulty device."""
    t = Tables(spark, data_dir)
    position = ["location_lat", "location_lon"]
    readings = map_to_zones(alert_readings(t, keep=position), t.zones(), mode="lowest").drop(*position)
    return alerts.corroboration(readings, t.alert_rules())


def response_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return alerts.fire_after_quiet(threshold_alert_episodes(spark, data_dir), t.alert_rules())


def _lowest_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    return map_to_zones(df, zones, mode="lowest").filter(F.col("zone_id").isNotNull())


def recommend_signal_timing(spark: SparkSession, data_dir: str, congested_below: float = 25.0) -> DataFrame:
    """Congested zone-hours of day (mean speed below the limit) and, per road type, its
    share of the flow as the suggested share of green time."""
    t = Tables(spark, data_dir)
    tr = _lowest_zone(t.traffic().filter(F.col("timestamp").isNotNull()), t.zones()).withColumn(
        "hour", F.hour("timestamp"))
    speed = tr.groupBy("zone_id", "hour").agg(F.avg("avg_speed").alias("_ms"))
    congested = speed.filter(F.col("_ms") < congested_below).select("zone_id", "hour")
    vc = F.col("vehicle_count")
    flows = (tr.filter(F.col("road_type").isNotNull() & (vc >= 0))
             .join(congested, ["zone_id", "hour"], "left_semi")
             .groupBy("zone_id", "hour", "road_type").agg(F.sum(vc).cast("long").alias("flow")))
    zh = Window.partitionBy("zone_id", "hour")
    share = F.try_divide(F.col("flow").cast("double"), F.sum("flow").over(zh))
    f = flows.withColumn("green_share", share)
    rank = F.row_number().over(zh.orderBy(F.col("green_share").desc(), F.col("road_type")))
    return f.select("zone_id", F.col("hour").cast("int").alias("hour"), "road_type", "flow", "green_share",
                    rank.cast("int").alias("rank"))


LOWEST_ZONE_SQL = ("(SELECT min(zone_id) FROM city_zones c WHERE {t}.location_lat BETWEEN c.lat_min AND c.lat_max "
                   "AND {t}.location_lon BETWEEN c.lon_min AND c.lon_max)")

RECOMMEND_SIGNAL_TIMING_SQL = f"""
WITH z AS (SELECT t.*, {LOWEST_ZONE_SQL.format(t='t')} AS zone_id, hour(t.timestamp) AS hour
           FROM traffic_feed t WHERE t.timestamp IS NOT NULL),
c AS (SELECT zone_id, hour FROM z WHERE zone_id IS NOT NULL GROUP BY 1, 2 HAVING avg(avg_speed) < 25),
f AS (SELECT z.zone_id, z.hour, road_type, sum(vehicle_count) AS flow FROM z JOIN c USING (zone_id, hour)
      WHERE road_type IS NOT NULL AND vehicle_count >= 0 GROUP BY 1, 2, 3),
s AS (SELECT *, flow::DOUBLE / sum(flow) OVER (PARTITION BY zone_id, hour) AS green_share FROM f)
SELECT zone_id, CAST(hour AS INTEGER) AS hour, road_type, CAST(flow AS BIGINT) AS flow, green_share,
       CAST(row_number() OVER (PARTITION BY zone_id, hour ORDER BY green_share DESC, road_type) AS INTEGER) AS rank FROM s
"""


def recommend_load_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    e = _lowest_zone(t.energy().filter(F.col("timestamp").isNotNull()), t.zones())
    prof = e.groupBy("zone_id", F.hour("timestamp").alias("h")).agg(F.avg("power_consumption").alias("kw"))
    prof = prof.filter(F.col("kw").isNotNull())
    g = prof.groupBy("zone_id").agg(
        F.min_by(F.struct("h", "kw"), F.struct(-F.col("kw"), F.col("h"))).alias("_p"),
        F.min_by(F.struct("h", "kw"), F.struct(F.col("kw"), F.col("h"))).alias("_t"))
    return g.select("zone_id", F.col("_p.h").cast("int").alias("peak_hour"), F.col("_p.kw").alias("peak_kw"),
                    F.col("_t.h").cast("int").alias("trough_hour"), F.col("_t.kw").alias("trough_kw"),
                    ((F.col("_p.kw") - F.col("_t.kw")) / 2).alias("shiftable_kw"))


RECOMMEND_LOAD_BALANCING_SQL = f"""
WITH z AS (SELECT e.*, {LOWEST_ZONE_SQL.format(t='e')} AS zone_id FROM energy_feed e WHERE e.timestamp IS NOT NULL),
p AS (SELECT zone_id, hour(timestamp) AS h, avg(power_consumption) AS kw FROM z WHERE zone_id IS NOT NULL GROUP BY 1, 2
      HAVING avg(power_consumption) IS NOT NULL)
SELECT zone_id, CAST(arg_min(h, (-kw, h)) AS INTEGER) AS peak_hour, max(kw) AS peak_kw,
       CAST(arg_min(h, (kw, h)) AS INTEGER) AS trough_hour, min(kw) AS trough_kw, (max(kw) - min(kw)) / 2 AS shiftable_kw
FROM p GROUP BY 1
"""


def recommend_air_actions(spark: SparkSession, data_dir: str, limit: float = 35.0, min_r: float = 0.5) -> DataFrame:
    al = zone_hour_feed_alignment(spark, data_dir)
    g = al.groupBy("zone_id").agg(
        F.try_divide(F.count_if(F.col("pm25") > limit), F.count("pm25")).alias("exceed_share"),
        F.count_if(F.col("vehicles").isNotNull() & F.col("pm25").isNotNull()).alias("_n"),
        guarded_corr("vehicles", "pm25").alias("_r"))
    g = g.withColumn("r", F.when(F.col("_n") >= 3, F.col("_r")))
    g = g.filter(F.col("exceed_share") > 0).withColumn(
        "action", F.when(F.col("r") >= min_r, "traffic_restriction").otherwise("monitor"))
    rank = F.row_number().over(Window.orderBy(F.col("exceed_share").desc(), F.col("zone_id")))
    return g.select("zone_id", "exceed_share", "r", "action", rank.cast("int").alias("rank"))


RECOMMEND_AIR_ACTIONS_SQL = ZONE_HOUR_CTE + """
, g AS (
  SELECT zone_id, (count(*) FILTER (WHERE pm25 > 35))::DOUBLE / NULLIF(count(pm25), 0) AS exceed_share,
         count(*) FILTER (WHERE vehicles IS NOT NULL AND pm25 IS NOT NULL) AS n,
         stddev_samp(vehicles) FILTER (WHERE vehicles IS NOT NULL AND pm25 IS NOT NULL) AS sx,
         stddev_samp(pm25) FILTER (WHERE vehicles IS NOT NULL AND pm25 IS NOT NULL) AS sy,
         covar_samp(vehicles, pm25) FILTER (WHERE vehicles IS NOT NULL AND pm25 IS NOT NULL) AS cv
  FROM al GROUP BY 1
), rr AS (SELECT zone_id, exceed_share, CASE WHEN n >= 3 AND sx > 0 AND sy > 0 THEN greatest(-1.0, least(1.0, cv / (sx * sy))) END AS r FROM g)
SELECT zone_id, exceed_share, r, CASE WHEN r >= 0.5 THEN 'traffic_restriction' ELSE 'monitor' END AS action,
       CAST(row_number() OVER (ORDER BY exceed_share DESC, zone_id) AS INTEGER) AS rank
FROM rr WHERE exceed_share > 0
"""


def recommend_emergency_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked for emergency response. Each zone gets the percent rank of its alert
    episodes (devices placed by registry zone), its population and its slowness (low
    mean road speed); the priority score is their mean."""
    t = Tables(spark, data_dir)
    reg = t.registry().select(F.col("sensor_id").alias("device_id"), "zone_id")
    ep = threshold_alert_episodes(spark, data_dir).join(reg, "device_id").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("alerts"))
    speed = _lowest_zone(t.traffic(), t.zones()).groupBy("zone_id").agg(F.avg("avg_speed").alias("mean_speed"))
    z = t.zones().select("zone_id", "population").join(ep, "zone_id", "left").join(speed, "zone_id", "left")
    z = z.withColumn("alerts", F.coalesce("alerts", F.lit(0)).cast("long"))
    w = Window.orderBy
    z = z.withColumns({
        "_pa": F.percent_rank().over(w(F.col("alerts"))),
        "_pp": F.percent_rank().over(w(F.coalesce(F.col("population"), F.lit(0)))),
        "_ps": F.percent_rank().over(w(F.coalesce(F.col("mean_speed"), F.lit(float("inf"))).desc())),
    })
    z = z.withColumn("priority_score", (F.col("_pa") + F.col("_pp") + F.col("_ps")) / 3)
    rank = F.row_number().over(Window.orderBy(F.col("priority_score").desc(), F.col("zone_id")))
    return z.select("zone_id", "alerts", "population", "mean_speed", "priority_score", rank.cast("int").alias("rank"))


# Reference SQL for the alert jobs; reads views exposing ``file_row_number``.
def _episodes_sql() -> str:
    from citysense.plans.warehouse import _long_ordered_sql
    return f"""
WITH l AS ({_long_ordered_sql()}),
d AS (SELECT *, row_number() OVER (PARTITION BY device_id, measurement_type, timestamp ORDER BY frn DESC) AS rn FROM l),
rd AS (SELECT device_id, sensor_type, measurement_type AS metric, timestamp, value FROM d WHERE rn = 1),
j AS (SELECT rd.*, r.rule_id, r.severity, greatest(r.lower_limit - rd.value, rd.value - r.upper_limit) AS dist
      FROM rd JOIN alert_rules r ON r.sensor_type = rd.sensor_type AND r.metric = rd.metric),
b AS (SELECT *, COALESCE(dist > 0, false) AS br FROM j),
p AS (SELECT *, COALESCE(lag(br) OVER (PARTITION BY rule_id, device_id ORDER BY timestamp), false) AS pbr FROM b),
s AS (SELECT *, sum(CASE WHEN br AND NOT pbr THEN 1 ELSE 0 END) OVER (PARTITION BY rule_id, device_id ORDER BY timestamp
        ROWS UNBOUNDED PRECEDING) AS ep FROM p),
eps AS (SELECT rule_id, device_id, any_value(severity) AS severity, any_value(metric) AS metric, min(timestamp) AS start_ts,
               max(timestamp) AS end_ts, count(*) AS n_readings, arg_max(value, (dist, timestamp)) AS peak
        FROM s WHERE br GROUP BY rule_id, device_id, ep)
"""


THRESHOLD_ALERT_EPISODES_ORDERED_SQL = _episodes_sql() + """
SELECT rule_id, device_id, severity, start_ts, end_ts, n_readings, peak FROM eps
"""

RESPONSE_TRIGGERS_ORDERED_SQL = _episodes_sql() + """
, q AS (SELECT e.*, r.quiet_minutes, r.action, lag(end_ts) OVER (PARTITION BY e.rule_id, e.device_id ORDER BY start_ts) AS pe
        FROM eps e JOIN alert_rules r USING (rule_id))
SELECT rule_id, device_id, start_ts, action FROM q
WHERE pe IS NULL OR epoch(start_ts) - epoch(pe) >= quiet_minutes * 60
"""

ANOMALY_CONTEXT_ORDERED_SQL = _episodes_sql() + """
, bf AS (SELECT e.rule_id, e.device_id, e.start_ts, avg(rd.value) AS mean_before, count(rd.value) AS n_before
         FROM eps e LEFT JOIN rd ON rd.device_id = e.device_id AND rd.metric = e.metric
           AND rd.timestamp >= e.start_ts - INTERVAL 6 HOUR AND rd.timestamp < e.start_ts
         GROUP BY 1, 2, 3),
af AS (SELECT e.rule_id, e.device_id, e.start_ts, avg(rd.value) AS mean_after, count(rd.value) AS n_after
       FROM eps e LEFT JOIN rd ON rd.device_id = e.device_id AND rd.metric = e.metric
         AND rd.timestamp > e.end_ts AND rd.timestamp <= e.end_ts + INTERVAL 6 HOUR
       GROUP BY 1, 2, 3)
SELECT rule_id, device_id, start_ts, mean_before, n_before, mean_after, n_after FROM bf JOIN af USING (rule_id, device_id, start_ts)
"""


def _alert_corroboration_sql() -> str:
    from citysense.plans.warehouse import _long_ordered_sql
    positions = _long_ordered_sql(", location_lat, location_lon")
    return _episodes_sql() + f"""
, places AS (SELECT device_id, measurement_type AS metric, timestamp, arg_max({{'location_lat': location_lat, 'location_lon': location_lon}}, frn) AS pos
        FROM ({positions}) GROUP BY ALL),
z AS (SELECT b.*, date_trunc('hour', b.timestamp) AS hour,
             (SELECT min(zone_id) FROM city_zones c WHERE pos.location_lat BETWEEN c.lat_min AND c.lat_max
              AND pos.location_lon BETWEEN c.lon_min AND c.lon_max) AS zone_id
      FROM b JOIN places USING (device_id, metric, timestamp)),
e AS (SELECT eps.rule_id, eps.device_id, eps.start_ts, z.zone_id, z.hour
      FROM eps JOIN z ON z.rule_id = eps.rule_id AND z.device_id = eps.device_id AND z.timestamp = eps.start_ts)
SELECT e.rule_id, e.device_id, e.start_ts, e.zone_id, count(DISTINCT o.device_id) AS n_peers,
       count(DISTINCT o.device_id) FILTER (WHERE o.br) AS n_confirming,
       count(DISTINCT o.device_id) FILTER (WHERE o.br) / nullif(count(DISTINCT o.device_id), 0) AS confirming_share
FROM e LEFT JOIN z o ON o.rule_id = e.rule_id AND o.zone_id = e.zone_id AND o.hour = e.hour AND o.device_id <> e.device_id
GROUP BY ALL
"""


ALERT_CORROBORATION_ORDERED_SQL = _alert_corroboration_sql()
