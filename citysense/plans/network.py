"""Sensor network jobs: nearby pairs, pair correlations, clusters, coverage, feed
alignment on the zone-hour grid, cross-feed correlations and the as-of weather join."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.functions.timeparts import hour_start, ts_literal
from citysense.operators import correlation as cor
from citysense.operators.near_pairs import near_pairs
from citysense.operators.quality import standardize_coordinates
from citysense.operators.sequence import carry_last, time_block
from citysense.operators.spatial import most_frequent_position, nearest, pairs_within, position_audit
from citysense.operators.zones import map_to_zones
from citysense.plans.day_one import AIR_TS_SQL, parsed_air
from citysense.plans.series import air_grid
from citysense.sources.tables import Tables


def nearby_sensor_pairs(spark: SparkSession, data_dir: str, max_km: float = 2.0) -> DataFrame:
    reg = Tables(spark, data_dir).registry()
    return pairs_within(reg, "sensor_id", "location_lat", "location_lon", max_km)


HAVERSINE_SQL = ("2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.location_lat - a.location_lat) / 2), 2) "
                 "+ cos(radians(a.location_lat)) * cos(radians(b.location_lat)) "
                 "* pow(sin(radians(b.location_lon - a.location_lon) / 2), 2))))")

NEARBY_SENSOR_PAIRS_SQL = f"""
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, {HAVERSINE_SQL} AS distance_km
FROM sensor_registry a JOIN sensor_registry b ON a.sensor_id < b.sensor_id
WHERE {HAVERSINE_SQL} <= 2.0
"""


def registry_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices against the positions that technicians reported, to find those counted in
    the wrong zone."""
    t = Tables(spark, data_dir)
    return position_audit(t.registry(), standardize_coordinates(t("position_reports")), t.zones())


def air_pairs(spark: SparkSession, data_dir: str, max_km: float = 2.0) -> DataFrame:
    """Nearby registry pairs whose both ids report in the air feed, with r of hourly PM2.5."""
    return _air_pairs(spark, data_dir, max_km, [0]).withColumn("r", F.col("r")[0])


def _air_pairs(spark: SparkSession, data_dir: str, max_km: float, lags: list[int]) -> DataFrame:
    t = Tables(spark, data_dir)
    reporting = t.registry().join(t.air().select("sensor_id").distinct(), "sensor_id", "left_semi")
    return near_pairs(reporting, air_grid(spark, data_dir), "sensor_id", "location_lat", "location_lon", max_km, "pm25_mean", lags)


AIR_PAIRS_CTE = f"""
WITH ids AS (SELECT DISTINCT sensor_id FROM air_feed WHERE sensor_id IS NOT NULL),
pairs AS (
  SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, {HAVERSINE_SQL} AS distance_km
  FROM sensor_registry a JOIN sensor_registry b ON a.sensor_id < b.sensor_id
  WHERE {HAVERSINE_SQL} <= 2.0 AND a.sensor_id IN (SELECT sensor_id FROM ids) AND b.sensor_id IN (SELECT sensor_id FROM ids)
), a AS (
  SELECT sensor_id, ts, pm25 FROM (SELECT sensor_id, {AIR_TS_SQL} AS ts, pm25 FROM air_feed)
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT sensor_id, date_trunc('hour', ts) AS hour_ts, avg(pm25) AS v FROM a GROUP BY 1, 2 HAVING avg(pm25) IS NOT NULL
), pr AS (
  SELECT p.sensor_a, p.sensor_b, count(*) AS n, stddev_samp(ga.v) AS sa, stddev_samp(gb.v) AS sb,
         covar_samp(ga.v, gb.v) AS cv
  FROM pairs p JOIN g ga ON ga.sensor_id = p.sensor_a JOIN g gb ON gb.sensor_id = p.sensor_b AND gb.hour_ts = ga.hour_ts
  GROUP BY 1, 2
), rp AS (
  SELECT p.*, CASE WHEN pr.n >= 24 AND pr.sa > 0 AND pr.sb > 0 THEN greatest(-1.0, least(1.0, pr.cv / (pr.sa * pr.sb))) END AS r
  FROM pairs p LEFT JOIN pr USING (sensor_a, sensor_b)
)
"""


def correlation_decay(spark: SparkSession, data_dir: str, band_km: float = 0.5) -> DataFrame:
    p = air_pairs(spark, data_dir).filter(F.col("r").isNotNull())
    return (p.groupBy(F.floor(F.col("distance_km") / band_km).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("r").alias("mean_r")))


CORRELATION_DECAY_SQL = AIR_PAIRS_CTE + """
SELECT CAST(floor(distance_km / 0.5) AS INTEGER) AS band, count(*) AS n_pairs, avg(r) AS mean_r
FROM rp WHERE r IS NOT NULL GROUP BY 1
"""


def zone_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = Tables(spark, data_dir).registry().filter(F.col("zone_id").isNotNull()).select("sensor_id", "zone_id")
    p = air_pairs(spark, data_dir).filter(F.col("r").isNotNull())
    p = (p.join(reg.withColumnRenamed("sensor_id", "sensor_a").withColumnRenamed("zone_id", "_za"), "sensor_a")
         .join(reg.withColumnRenamed("sensor_id", "sensor_b").withColumnRenamed("zone_id", "_zb"), "sensor_b"))
    p = p.select(F.least("_za", "_zb").alias("zone_a"), F.greatest("_za", "_zb").alias("zone_b"), "r")
    return (p.groupBy("zone_a", "zone_b").agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("r").alias("mean_r"))
            .withColumn("within", F.col("zone_a") == F.col("zone_b")))


ZONE_CORRELATIONS_SQL = AIR_PAIRS_CTE + """
, z AS (
  SELECT least(ra.zone_id, rb.zone_id) AS zone_a, greatest(ra.zone_id, rb.zone_id) AS zone_b, r
  FROM rp JOIN sensor_registry ra ON ra.sensor_id = rp.sensor_a JOIN sensor_registry rb ON rb.sensor_id = rp.sensor_b
  WHERE r IS NOT NULL AND ra.zone_id IS NOT NULL AND rb.zone_id IS NOT NULL
)
SELECT zone_a, zone_b, count(*) AS n_pairs, avg(r) AS mean_r, zone_a = zone_b AS within FROM z GROUP BY 1, 2
"""


def propagation_delay(spark: SparkSession, data_dir: str, max_lag: int = 6) -> DataFrame:
    lags = list(range(-max_lag, max_lag + 1))
    pairs = _air_pairs(spark, data_dir, 2.0, lags)
    # Sorted by largest r, then smallest lag, then the negative one.
    tried = F.array(*[F.struct((-F.col("r")[k]).alias("less"), F.lit(abs(lag)).alias("size"), F.lit(lag).alias("lag"))
                      for k, lag in enumerate(lags)])
    best = pairs.withColumn("_b", F.array_min(F.filter(tried, lambda x: x["less"].isNotNull()))).filter(F.col("_b").isNotNull())
    return best.select("sensor_a", "sensor_b", F.col("_b.lag").cast("int").alias("best_lag"), (-F.col("_b.less")).alias("best_r"))


def spatial_clusters(spark: SparkSession, data_dir: str, min_r: float = 0.7) -> DataFrame:
    t = Tables(spark, data_dir)
    verts = (t.air().select("sensor_id").filter(F.col("sensor_id").isNotNull()).distinct()
             .join(t.registry().select("sensor_id"), "sensor_id", "left_semi"))
    edges = air_pairs(spark, data_dir).filter(F.col("r") >= min_r).select("sensor_a", "sensor_b")
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    verts = verts.persist(StorageLevel.MEMORY_AND_DISK)
    return cor.connected_components(verts, edges, "sensor_id")


def sensor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    p = air_pairs(spark, data_dir).filter(F.col("r").isNotNull())
    e = cor.both_ends(p, ["r"])
    return e.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("degree"), F.sum(F.abs("r")).alias("influence"))


SENSOR_INFLUENCE_SQL = AIR_PAIRS_CTE + """
, e AS (SELECT sensor_a AS sensor_id, r FROM rp WHERE r IS NOT NULL UNION ALL SELECT sensor_b, r FROM rp WHERE r IS NOT NULL)
SELECT sensor_id, count(*) AS degree, sum(abs(r)) AS influence FROM e GROUP BY 1
"""


def redundant_sensors(spark: SparkSession, data_dir: str, max_km: float = 1.0, min_r: float = 0.9) -> DataFrame:
    p = air_pairs(spark, data_dir).filter((F.col("distance_km") <= max_km) & (F.col("r") >= min_r))
    e = cor.both_ends(p, ["r", "distance_km"])
    best = e.groupBy("sensor_id").agg(F.min_by(F.struct("partner", "r", "distance_km"),
                                               F.struct(-F.col("r"), F.col("partner"))).alias("_b"))
    return best.select("sensor_id", F.col("_b.partner").alias("substitute"), F.col("_b.r").alias("r"),
                       F.col("_b.distance_km").alias("distance_km"))


REDUNDANT_SENSORS_SQL = AIR_PAIRS_CTE + """
, e AS (SELECT sensor_a AS sensor_id, sensor_b AS partner, r, distance_km FROM rp WHERE distance_km <= 1.0 AND r >= 0.9
        UNION ALL SELECT sensor_b, sensor_a, r, distance_km FROM rp WHERE distance_km <= 1.0 AND r >= 0.9)
SELECT sensor_id, arg_min(partner, (-r, partner)) AS substitute, arg_min(r, (-r, partner)) AS r,
       arg_min(distance_km, (-r, partner)) AS distance_km FROM e GROUP BY 1
"""


def critical_sensors(spark: SparkSession, data_dir: str, max_km: float = 2.0) -> DataFrame:
    t = Tables(spark, data_dir)
    typed = t.registry().join(t.sensor_types().select("sensor_type_id", "type_name"), "sensor_type_id")
    cand = typed.filter(F.col("zone_id").isNotNull())
    per_zone = cand.groupBy("zone_id", "type_name").agg(F.count(F.lit(1)).alias("_k"))
    pairs = pairs_within(typed, "sensor_id", "location_lat", "location_lon", max_km, extra=("type_name",))
    same = pairs.filter(F.col("type_name_a") == F.col("type_name_b"))
    has_nb = (same.select(F.col("sensor_a").alias("sensor_id"))
              .unionByName(same.select(F.col("sensor_b").alias("sensor_id"))).distinct()
              .withColumn("_nb", F.lit(True)))
    j = cand.join(per_zone, ["zone_id", "type_name"]).join(has_nb, "sensor_id", "left")
    out = j.select("sensor_id", "type_name", "zone_id", (F.col("_k") == 1).alias("only_in_zone"),
                   F.col("_nb").isNull().alias("isolated"))
    return out.filter(F.col("only_in_zone") | F.col("isolated"))


CRITICAL_SENSORS_SQL = f"""
WITH t AS (SELECT r.*, s.type_name FROM sensor_registry r JOIN sensor_types s USING (sensor_type_id)),
c AS (SELECT * FROM t WHERE zone_id IS NOT NULL),
k AS (SELECT zone_id, type_name, count(*) AS n FROM c GROUP BY 1, 2),
nb AS (SELECT DISTINCT a.sensor_id FROM t a JOIN t b ON a.sensor_id <> b.sensor_id AND a.type_name = b.type_name
       WHERE {HAVERSINE_SQL} <= 2.0)
SELECT c.sensor_id, c.type_name, c.zone_id, k.n = 1 AS only_in_zone, nb.sensor_id IS NULL AS isolated
FROM c JOIN k USING (zone_id, type_name) LEFT JOIN nb USING (sensor_id)
WHERE k.n = 1 OR nb.sensor_id IS NULL
"""


def coverage_gaps(spark: SparkSession, data_dir: str, reach_km: float = 1.0) -> DataFrame:
    t = Tables(spark, data_dir)
    zones = t.zones().filter(F.col("population").isNotNull()).select(
        "zone_id", "population", ((F.col("lat_min") + F.col("lat_max")) / 2).alias("clat"),
        ((F.col("lon_min") + F.col("lon_max")) / 2).alias("clon"))
    air = (t.registry().join(t.sensor_types().filter(F.col("type_name") == "air_quality")
                             .select("sensor_type_id"), "sensor_type_id", "left_semi"))
    nn = nearest(zones, ["zone_id"], "clat", "clon", air, "sensor_id", "location_lat", "location_lon",
                 start_km=reach_km)
    z = zones.join(nn, "zone_id", "left").filter(F.col("nearest_km").isNull() | (F.col("nearest_km") > reach_km))
    w = Window.orderBy(F.col("population").desc(), F.col("zone_id"))
    return z.select("zone_id", "population", "nearest_km", F.row_number().over(w).cast("int").alias("rank"))


COVERAGE_GAPS_SQL = """
WITH z AS (SELECT zone_id, population, (lat_min + lat_max) / 2 AS clat, (lon_min + lon_max) / 2 AS clon
           FROM city_zones WHERE population IS NOT NULL),
a AS (SELECT r.* FROM sensor_registry r JOIN sensor_types s USING (sensor_type_id) WHERE s.type_name = 'air_quality'),
d AS (SELECT z.zone_id, min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(a.location_lat - z.clat) / 2), 2)
        + cos(radians(z.clat)) * cos(radians(a.location_lat)) * pow(sin(radians(a.location_lon - z.clon) / 2), 2))))) AS nearest_km
      FROM z LEFT JOIN a ON true GROUP BY 1),
u AS (SELECT z.zone_id, z.population, d.nearest_km FROM z JOIN d USING (zone_id) WHERE d.nearest_km IS NULL OR d.nearest_km > 1.0)
SELECT zone_id, population, nearest_km, CAST(row_number() OVER (ORDER BY population DESC, zone_id) AS INTEGER) AS rank FROM u
"""


def missingness_correlation(spark: SparkSession, data_dir: str, max_km: float = 2.0,
                            start: str = "2025-03-01 00:00:00", end: str = "2025-03-31 00:00:00") -> DataFrame:
    """Phi coefficient of hourly 'no speed reported' flags for nearby traffic sensors.

    Only observed hours are compared: with n span hours, a and b missing counts m_a, m_b
    and both-missing count m_ab = n - o_a - o_b + o_ab (o = observed hours), phi is the
    Pearson correlation of the two 0/1 series."""
    t = Tables(spark, data_dir).traffic().filter(F.col("sensor_id").isNotNull())
    n_hours = _hours_between(start, end)
    pos = most_frequent_position(t, "sensor_id")
    obs = (t.filter(F.col("avg_speed").isNotNull() & (F.col("timestamp") >= ts_literal(start))
                    & (F.col("timestamp") < ts_literal(end)))
           .select("sensor_id", hour_start("timestamp").alias("hour_ts")).distinct())
    j = near_pairs(pos, obs, "sensor_id", "location_lat", "location_lon", max_km)
    n = F.lit(float(n_hours))
    oa_, ob_, oab = (F.col(c).cast("double") for c in ("n_a", "n_b", "n_hours"))
    ma, mb = n - oa_, n - ob_
    mab = n - oa_ - ob_ + oab
    den = F.sqrt(ma * (n - ma) * mb * (n - mb))
    phi = F.when(den > 0, (n * mab - ma * mb) / den)
    return j.select("sensor_a", "sensor_b", "distance_km", phi.alias("phi"))


def _hours_between(start: str, end: str) -> int:
    import datetime as dt
    a = dt.datetime.fromisoformat(start)
    b = dt.datetime.fromisoformat(end)
    return int((b - a).total_seconds() // 3600)


# Zone-hour alignment: the four feeds' means per lowest containing zone and hour.
ALIGN_MEASURES = ("vehicles", "speed", "pm25", "no2", "temperature", "precipitation", "power")


def zone_hour_feed_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone and hour in which any feed has a reading: mean traffic count and
    speed, PM2.5 and NO2, weather temperature and precipitation, and power."""
    t = Tables(spark, data_dir)
    null = F.lit(None).cast("double")

    def shape(df, **cols):
        return df.select("location_lat", "location_lon", hour_start("timestamp").alias("hour_ts"),
                         *[(cols[m].cast("double") if m in cols else null).alias(m) for m in ALIGN_MEASURES])

    tr = shape(t.traffic(), vehicles=F.col("vehicle_count"), speed=F.col("avg_speed"))
    ai = shape(parsed_air(spark, data_dir), pm25=F.col("pm25"), no2=F.col("no2"))
    we = shape(t.weather(), temperature=F.col("temperature"), precipitation=F.col("precipitation"))
    en = shape(t.energy(), power=F.col("power_consumption"))
    allr = tr.unionByName(ai).unionByName(we).unionByName(en).filter(F.col("hour_ts").isNotNull())
    zoned = map_to_zones(allr, t.zones(), mode="lowest").filter(F.col("zone_id").isNotNull())
    return zoned.groupBy("zone_id", "hour_ts").agg(*[F.avg(m).alias(m) for m in ALIGN_MEASURES])


ZONE_HOUR_CTE = f"""
WITH r AS (
  SELECT location_lat, location_lon, date_trunc('hour', timestamp) AS hour_ts, vehicle_count::DOUBLE AS vehicles, avg_speed AS speed,
         NULL::DOUBLE AS pm25, NULL::DOUBLE AS no2, NULL::DOUBLE AS temperature, NULL::DOUBLE AS precipitation, NULL::DOUBLE AS power FROM traffic_feed
  UNION ALL SELECT location_lat, location_lon, date_trunc('hour', {AIR_TS_SQL}), NULL, NULL, pm25, no2, NULL, NULL, NULL FROM air_feed
  UNION ALL SELECT location_lat, location_lon, date_trunc('hour', timestamp), NULL, NULL, NULL, NULL, temperature, precipitation, NULL FROM weather_feed
  UNION ALL SELECT location_lat, location_lon, date_trunc('hour', timestamp), NULL, NULL, NULL, NULL, NULL, NULL, power_consumption FROM energy_feed
), z AS (
  SELECT r.*, (SELECT min(zone_id) FROM city_zones c WHERE r.location_lat BETWEEN c.lat_min AND c.lat_max
                AND r.location_lon BETWEEN c.lon_min AND c.lon_max) AS zone_id
  FROM r WHERE hour_ts IS NOT NULL
), al AS (
  SELECT zone_id, hour_ts, avg(vehicles) AS vehicles, avg(speed) AS speed, avg(pm25) AS pm25, avg(no2) AS no2,
         avg(temperature) AS temperature, avg(precipitation) AS precipitation, avg(power) AS power
  FROM z WHERE zone_id IS NOT NULL GROUP BY 1, 2
)
"""
ZONE_HOUR_FEED_ALIGNMENT_SQL = ZONE_HOUR_CTE + "SELECT * FROM al"

CROSS_PAIRS = (("vehicles", "pm25"), ("vehicles", "no2"), ("temperature", "power"),
               ("precipitation", "vehicles"), ("precipitation", "speed"))


def cross_sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cor.named_correlations(zone_hour_feed_alignment(spark, data_dir), CROSS_PAIRS)


def _corr_sql(x: str, y: str, src: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 3 AND stddev_samp({x}) FILTER (WHERE {both}) > 0 "
            f"AND stddev_samp({y}) FILTER (WHERE {both}) > 0 THEN greatest(-1.0, least(1.0, "
            f"covar_samp({x}, {y}) FILTER (WHERE {both}) / (stddev_samp({x}) FILTER (WHERE {both}) "
            f"* stddev_samp({y}) FILTER (WHERE {both})))) END AS r FROM {src}")


CROSS_SENSOR_CORRELATIONS_SQL = ZONE_HOUR_CTE + " UNION ALL ".join(_corr_sql(x, y, "al") for x, y in CROSS_PAIRS)

AIR_MEASURES = ("pm25", "pm10", "no2", "co", "temperature", "humidity")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cor.correlation_long(Tables(spark, data_dir).air(), AIR_MEASURES)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    _corr_sql(x, y, "air_feed") for x in AIR_MEASURES for y in AIR_MEASURES if x != y)


def asof_weather_frame(spark: SparkSession, data_dir: str, tolerance_hours: float = 2.0,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest weather of the nearest station at or before each traffic reading.

    Traffic rows and the weather rows of their station are put in one sequence per
    station ordered by time (weather first on equal times, then table order); the last
    weather reading is carried forward along it. The carry runs per (station, time
    block), so a station serving many sensors does not serialise on one task.
    ``keep`` names further traffic columns to carry along."""
    t = Tables(spark, data_dir)
    w = t.weather(with_order=True).filter(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    stations = most_frequent_position(w, "station_id")
    tr = t.traffic(with_order=True).filter(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull())
    nn = nearest(tr, ["location_lat", "location_lon"], "location_lat", "location_lon",
                 stations, "station_id", "location_lat", "location_lon", start_km=2.0)
    tr = tr.join(nn.select("location_lat", "location_lon", F.col("nearest_id").alias("station_id")),
                 ["location_lat", "location_lon"], "left")
    wx = F.struct(F.col("timestamp").alias("weather_ts"), "temperature", "precipitation")
    wx_type = w.select(wx).schema[0].dataType
    extra = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None)
    extra_type = tr.select(extra.alias("x")).schema[0].dataType
    seq = (w.select("station_id", "timestamp", F.lit(0).alias("_kind"), "_order", wx.alias("_wx"),
                    F.lit(None).cast("string").alias("sensor_id"), F.lit(None).cast(extra_type).alias("_extra"))
           .unionByName(tr.filter(F.col("station_id").isNotNull()).select(
               "station_id", "timestamp", F.lit(1).alias("_kind"), "_order",
               F.lit(None).cast(wx_type).alias("_wx"), "sensor_id", extra.cast(extra_type).alias("_extra"))))
    order = [F.col("timestamp"), F.col("_kind"), F.col("_order")]
    carried = carry_last(seq, ["station_id"], order, time_block("timestamp", 6 * 3600), F.col("_wx"),
                         "_last", include_current=True)
    hits = carried.filter(F.col("_kind") == 1)
    fresh = (F.col("_last.weather_ts") >= F.col("timestamp") - F.make_dt_interval(
        mins=F.lit(int(tolerance_hours * 60))))
    res = hits.select("sensor_id", "timestamp", "station_id", "_extra", F.when(fresh, F.col("_last")).alias("_w"))
    matched = res.select("sensor_id", "timestamp", "station_id", F.col("_w.weather_ts").alias("weather_ts"),
                         F.col("_w.temperature").alias("temperature"),
                         F.col("_w.precipitation").alias("precipitation"),
                         *[F.col(f"_extra.{c}").alias(c) for c in keep])
    no_station = tr.filter(F.col("station_id").isNull()).select(
        "sensor_id", "timestamp", "station_id", F.lit(None).cast("timestamp_ntz").alias("weather_ts"),
        F.lit(None).cast("double").alias("temperature"), F.lit(None).cast("double").alias("precipitation"),
        *[F.col(c) for c in keep])
    return matched.unionByName(no_station)


def asof_weather_join(spark: SparkSession, data_dir: str, tolerance_hours: float = 2.0) -> DataFrame:
    """Each located traffic reading with its nearest station's latest weather within
    the tolerance (weather columns null when there is none)."""
    return asof_weather_frame(spark, data_dir, tolerance_hours).select(
        "sensor_id", "timestamp", "station_id", "weather_ts", "temperature", "precipitation")


MISSINGNESS_CORRELATION_SQL = f"""
WITH pc AS (SELECT sensor_id, location_lat, location_lon, count(*) AS k FROM traffic_feed
            WHERE sensor_id IS NOT NULL AND location_lat IS NOT NULL AND location_lon IS NOT NULL GROUP BY 1, 2, 3),
pos AS (SELECT sensor_id, arg_min(location_lat, (-k, location_lat, location_lon)) AS location_lat,
               arg_min(location_lon, (-k, location_lat, location_lon)) AS location_lon FROM pc GROUP BY 1),
pairs AS (SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, {HAVERSINE_SQL} AS distance_km
          FROM pos a JOIN pos b ON a.sensor_id < b.sensor_id WHERE {HAVERSINE_SQL} <= 2.0),
hrs AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-30 23:00:00', INTERVAL 1 HOUR)) AS h),
obs AS (SELECT DISTINCT sensor_id, date_trunc('hour', timestamp) AS h FROM traffic_feed
        WHERE sensor_id IS NOT NULL AND avg_speed IS NOT NULL AND timestamp >= TIMESTAMP '2025-03-01' AND timestamp < TIMESTAMP '2025-03-31'),
f AS (SELECT p.sensor_id, hrs.h, CASE WHEN o.sensor_id IS NULL THEN 1.0 ELSE 0.0 END AS m
      FROM pos p CROSS JOIN hrs LEFT JOIN obs o ON o.sensor_id = p.sensor_id AND o.h = hrs.h),
c AS (SELECT pr.sensor_a, pr.sensor_b, any_value(pr.distance_km) AS distance_km, stddev_pop(fa.m) AS sa, stddev_pop(fb.m) AS sb,
             covar_pop(fa.m, fb.m) AS cv
      FROM pairs pr JOIN f fa ON fa.sensor_id = pr.sensor_a JOIN f fb ON fb.sensor_id = pr.sensor_b AND fb.h = fa.h
      GROUP BY 1, 2)
SELECT sensor_a, sensor_b, distance_km, CASE WHEN sa > 0 AND sb > 0 THEN cv / (sa * sb) END AS phi FROM c
"""
