"""Time-series jobs: deduplication, hourly grids, lags, rolling frames, gap filling,
gaps, outages and reporting regularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.functions.timeparts import epoch_seconds, ts_literal, valid_time
from citysense.operators import timeseries as ts
from citysense.operators.joins import bounded_broadcast
from citysense.operators.quantiles import exact_quantiles
from citysense.operators.sequence import runs, time_block, with_previous
from citysense.plans.day_one import AIR_TS_SQL, parsed_air
from citysense.session import scratch_path
from citysense.sources.tables import FEED_LABEL, DEVICE_COL, Tables, order_col

TRAFFIC_MEASURES = ["vehicle_count", "avg_speed", "congestion_level", "road_type"]


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One traffic reading per sensor and time: the copy last in table order, with the
    number of copies seen."""
    t = Tables(spark, data_dir).traffic(with_order=True).filter(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    d = ts.dedupe_last(t.select("sensor_id", "timestamp", *TRAFFIC_MEASURES, "_order"),
                       ["sensor_id", "timestamp"], order_col(), count_col="copies")
    return d.select("sensor_id", "timestamp", *TRAFFIC_MEASURES, "copies")


def deduped_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir).traffic(with_order=True).filter(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    return ts.dedupe_last(t.select("sensor_id", "timestamp", *TRAFFIC_MEASURES, "_order"),
                          ["sensor_id", "timestamp"], order_col())


def air_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly PM2.5 grid per air sensor."""
    a = parsed_air(spark, data_dir)
    return ts.hourly_grid(a, "sensor_id", "timestamp", "pm25")


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_grid(spark, data_dir)


# Dense hourly PM2.5 grid per air sensor, as a CTE prefix for the checks below.
AIR_GRID_CTE = f"""
WITH a AS (
  SELECT sensor_id, ts, pm25 FROM (SELECT sensor_id, {AIR_TS_SQL} AS ts, pm25 FROM air_feed)
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
), agg AS (
  SELECT sensor_id, date_trunc('hour', ts) AS hour_ts, avg(pm25) AS pm25_mean, count(*) AS n FROM a GROUP BY 1, 2
), span AS (
  SELECT sensor_id, min(hour_ts) AS lo, max(hour_ts) AS hi FROM agg GROUP BY 1
), grid AS (
  SELECT s.sensor_id, g.hour_ts, agg.pm25_mean, COALESCE(agg.n, 0) AS n
  FROM (SELECT sensor_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM span) g
  JOIN span s USING (sensor_id)
  LEFT JOIN agg ON agg.sensor_id = g.sensor_id AND agg.hour_ts = g.hour_ts
)
"""

HOURLY_GRID_SQL = AIR_GRID_CTE + "SELECT sensor_id, hour_ts, pm25_mean, n FROM grid"

LAGS = (1, 6, 12, 24, 168)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ts.lag_features(air_grid(spark, data_dir).drop("n"), "sensor_id", "pm25_mean", LAGS)
    return g.select("sensor_id", "hour_ts", "pm25_mean", *[f"lag_{k}" for k in LAGS])


LAG_FEATURES_SQL = AIR_GRID_CTE + "SELECT sensor_id, hour_ts, pm25_mean, " + ", ".join(
    f"lag(pm25_mean, {k}) OVER (PARTITION BY sensor_id ORDER BY hour_ts) AS lag_{k}" for k in LAGS) + " FROM grid"

WIDTHS = (6, 12, 24, 48)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ts.rolling_stats(air_grid(spark, data_dir).drop("n"), "sensor_id", "pm25_mean", WIDTHS)
    cols = [f"{s}_{w}" for w in WIDTHS for s in ("mean", "std", "min", "max")]
    return g.select("sensor_id", "hour_ts", *cols)


def _frame(w: int) -> str:
    return (f"OVER (PARTITION BY sensor_id ORDER BY hour_ts "
            f"RANGE BETWEEN INTERVAL {w - 1} HOUR PRECEDING AND CURRENT ROW)")


ROLLING_STATS_SQL = AIR_GRID_CTE + "SELECT sensor_id, hour_ts, " + ", ".join(
    f"avg(pm25_mean) {_frame(w)} AS mean_{w}, stddev_samp(pm25_mean) {_frame(w)} AS std_{w}, "
    f"min(pm25_mean) {_frame(w)} AS min_{w}, max(pm25_mean) {_frame(w)} AS max_{w}" for w in WIDTHS) + " FROM grid"


def rolling_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ts.rolling_percentiles(air_grid(spark, data_dir).drop("n"), "sensor_id", "pm25_mean", 24)
    return g.select("sensor_id", "hour_ts", "p25_24", "p50_24", "p75_24")


ROLLING_PERCENTILES_SQL = AIR_GRID_CTE + (
    "SELECT sensor_id, hour_ts, "
    f"quantile_cont(pm25_mean, 0.25) {_frame(24)} AS p25_24, "
    f"quantile_cont(pm25_mean, 0.5) {_frame(24)} AS p50_24, "
    f"quantile_cont(pm25_mean, 0.75) {_frame(24)} AS p75_24 FROM grid")


def seasonal_naive_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ts.seasonal_naive_fill(air_grid(spark, data_dir).drop("n"), "sensor_id", "pm25_mean")
    return g.select("sensor_id", "hour_ts", "pm25_mean", "filled", "method")


SEASONAL_NAIVE_FILL_SQL = AIR_GRID_CTE + """
, prior AS (
  SELECT *, last(pm25_mean IGNORE NULLS) OVER (PARTITION BY sensor_id, hour(hour_ts) ORDER BY hour_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM grid)
SELECT sensor_id, hour_ts, pm25_mean, COALESCE(pm25_mean, p) AS filled,
       CASE WHEN pm25_mean IS NOT NULL THEN 'observed' WHEN p IS NOT NULL THEN 'seasonal' ELSE 'none' END AS method
FROM prior
"""


def critical_backfill(spark: SparkSession, data_dir: str, limit_hours: int = 3,
                      constant: float = 35.0) -> DataFrame:
    g = ts.backfill_within(air_grid(spark, data_dir).drop("n"), "sensor_id", "pm25_mean",
                           limit_hours, constant)
    return g.select("sensor_id", "hour_ts", "filled", "method")


CRITICAL_BACKFILL_SQL = AIR_GRID_CTE + """
, nxt AS (
  SELECT *, first(pm25_mean IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY hour_ts
            ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS nx FROM grid)
SELECT sensor_id, hour_ts, COALESCE(pm25_mean, nx, 35.0) AS filled,
       CASE WHEN pm25_mean IS NOT NULL THEN 'observed' WHEN nx IS NOT NULL THEN 'backfill' ELSE 'constant' END AS method
FROM nxt
"""

def traffic_order():
    return [F.col("timestamp"), F.col("_order")]


def interpolated_speeds(spark: SparkSession, data_dir: str, max_gap_minutes: float = 60.0) -> DataFrame:
    d = deduped_traffic(spark, data_dir)
    return ts.interpolate_linear(d, "sensor_id", "timestamp", "avg_speed", traffic_order(),
                                 max_gap_minutes * 60.0, "filled_speed")


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted linear fill of missing traffic speeds across gaps under one hour."""
    return interpolated_speeds(spark, data_dir).select(
        "sensor_id", "timestamp", "avg_speed", "filled_speed", "filled_flag")


def forward_fill_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deduped_traffic(spark, data_dir)
    f = ts.forward_fill(d, "sensor_id", "timestamp", "congestion_level", traffic_order(), "filled_level")
    return f.select("sensor_id", "timestamp", "congestion_level", "filled_level")


def missing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: coverage, and raw against interpolated mean speed."""
    f = interpolated_speeds(spark, data_dir)
    g = f.groupBy("sensor_id", F.to_date("timestamp").alias("date_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("avg_speed").alias("_nn"),
        F.avg("avg_speed").alias("raw_mean"),
        F.avg("filled_speed").alias("filled_mean"))
    return g.select("sensor_id", "date_day", "rows", (F.col("_nn") / F.col("rows")).alias("coverage"),
                    "raw_mean", "filled_mean", (F.col("filled_mean") - F.col("raw_mean")).alias("diff"))


def missing_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether missing speed data is acceptable per sensor and which treatment fits."""
    t = Tables(spark, data_dir).traffic().filter(F.col("sensor_id").isNotNull())
    rates = t.groupBy("sensor_id").agg(
        (F.count_if(F.col("avg_speed").isNull()) / F.count(F.lit(1))).alias("missing_rate"))
    obs = t.filter(F.col("avg_speed").isNotNull() & valid_time("timestamp")).select("sensor_id", "timestamp")
    iv = with_previous(obs, ["sensor_id"], [F.col("timestamp")], time_block("timestamp"),
                       ["timestamp"], prefix="prev_")
    gaps = iv.groupBy("sensor_id").agg(
        F.max((epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")) / 60.0).alias("longest_gap_minutes"))
    r = rates.join(gaps, "sensor_id", "left")
    mr, gap = F.col("missing_rate"), F.col("longest_gap_minutes")
    strategy = (F.when(mr == 0, "none")
                .when((mr <= 0.05) & F.coalesce(gap < 60, F.lit(False)), "interpolate")
                .when(mr <= 0.10, "seasonal").otherwise("exclude"))
    return r.select("sensor_id", "missing_rate", "longest_gap_minutes", strategy.alias("strategy"),
                    (strategy != "exclude").alias("acceptable"))


MISSING_STRATEGY_SQL = """
WITH r AS (SELECT sensor_id, count(*) FILTER (WHERE avg_speed IS NULL)::DOUBLE / count(*) AS missing_rate
           FROM traffic_feed WHERE sensor_id IS NOT NULL GROUP BY 1),
o AS (SELECT sensor_id, timestamp, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS p
      FROM traffic_feed WHERE sensor_id IS NOT NULL AND avg_speed IS NOT NULL AND timestamp >= TIMESTAMP '2000-01-01'),
g AS (SELECT sensor_id, max(epoch(timestamp) - epoch(p)) / 60.0 AS longest_gap_minutes FROM o GROUP BY 1),
j AS (SELECT r.sensor_id, missing_rate, longest_gap_minutes,
             CASE WHEN missing_rate = 0 THEN 'none'
                  WHEN missing_rate <= 0.05 AND COALESCE(longest_gap_minutes < 60, false) THEN 'interpolate'
                  WHEN missing_rate <= 0.10 THEN 'seasonal' ELSE 'exclude' END AS strategy
      FROM r LEFT JOIN g USING (sensor_id))
SELECT sensor_id, missing_rate, longest_gap_minutes, strategy, strategy <> 'exclude' AS acceptable FROM j
"""


def temporal_gaps(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30.0) -> DataFrame:
    w = Tables(spark, data_dir).weather().filter(F.col("station_id").isNotNull())
    iv = ts.intervals(w, ["station_id"], "timestamp")
    return (iv.filter(F.col("interval_s") > max_gap_minutes * 60.0)
            .select("station_id", F.col("prev_timestamp").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"), (F.col("interval_s") / 60.0).alias("gap_minutes")))


TEMPORAL_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station_id, timestamp FROM weather_feed WHERE station_id IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT station_id, lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM d)
SELECT station_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 60.0 AS gap_minutes
FROM l WHERE (epoch(gap_end) - epoch(gap_start)) / 60.0 > 30
"""


def extended_outages(spark: SparkSession, data_dir: str, min_hours: float = 6.0,
                     as_of: str = "2025-03-31 00:00:00") -> DataFrame:
    """Outages of at least ``min_hours``: from a reading to the next one, or to ``as_of``
    after the last reading (still open). Reported, not filled."""
    w = (Tables(spark, data_dir).weather()
         .filter(F.col("station_id").isNotNull() & (F.col("timestamp") < ts_literal(as_of)))
         .select("station_id", "timestamp").distinct())
    nxt = with_previous(w, ["station_id"], [F.col("timestamp")], time_block("timestamp"),
                        ["timestamp"], prefix="next_", reverse=True)
    end = F.coalesce(F.col("next_timestamp"), ts_literal(as_of))
    out = nxt.select("station_id", F.col("timestamp").alias("outage_start"), end.alias("outage_end"),
                     F.col("next_timestamp").isNull().alias("open"))
    out = out.withColumn("hours", (epoch_seconds("outage_end") - epoch_seconds("outage_start")) / 3600.0)
    return out.filter(F.col("hours") >= min_hours).select(
        "station_id", "outage_start", "outage_end", "hours", "open")


EXTENDED_OUTAGES_SQL = """
WITH d AS (SELECT DISTINCT station_id, timestamp FROM weather_feed
           WHERE station_id IS NOT NULL AND timestamp < TIMESTAMP '2025-03-31 00:00:00'),
l AS (SELECT station_id, timestamp AS outage_start,
             lead(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS nx FROM d),
o AS (SELECT station_id, outage_start, COALESCE(nx, TIMESTAMP '2025-03-31 00:00:00') AS outage_end, nx IS NULL AS open FROM l)
SELECT station_id, outage_start, outage_end, (epoch(outage_end) - epoch(outage_start)) / 3600.0 AS hours, open
FROM o WHERE (epoch(outage_end) - epoch(outage_start)) / 3600.0 >= 6
"""


def feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, device_id, timestamp) of all four feeds, air text times parsed."""
    t = Tables(spark, data_dir)
    parts = []
    for table, label in FEED_LABEL.items():
        if table == "air_feed":
            df = parsed_air(spark, data_dir)
        else:
            df = t(table)
        parts.append(df.select(F.lit(label).alias("feed"), F.col(DEVICE_COL[table]).alias("device_id"),
                               "timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def irregular_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    d = feed_times(spark, data_dir).filter(F.col("device_id").isNotNull() & valid_time("timestamp"))
    st = ts.interval_stats(ts.intervals(d, ["feed", "device_id"], "timestamp"), ["feed", "device_id"])
    return (st.filter(F.col("n_timestamps") >= 3)
            .select("feed", "device_id", "n_intervals", "mean_interval_s", "std_interval_s", "cv",
                    F.coalesce(F.col("cv") > 1.0, F.lit(False)).alias("irregular")))


IRREGULAR_REPORTING_SQL = f"""
WITH t AS (
  SELECT 'traffic' AS feed, sensor_id AS device_id, timestamp FROM traffic_feed
  UNION ALL SELECT 'air_quality', sensor_id, {AIR_TS_SQL} FROM air_feed
  UNION ALL SELECT 'weather', station_id, timestamp FROM weather_feed
  UNION ALL SELECT 'energy', meter_id, timestamp FROM energy_feed
), d AS (SELECT DISTINCT feed, device_id, timestamp FROM t
         WHERE device_id IS NOT NULL AND timestamp >= TIMESTAMP '2000-01-01'),
i AS (SELECT feed, device_id, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY feed, device_id ORDER BY timestamp)) AS iv FROM d),
s AS (SELECT feed, device_id, count(iv) AS n_intervals, avg(iv) AS mean_interval_s, stddev_samp(iv) AS std_interval_s,
             count(*) AS n FROM i GROUP BY 1, 2)
SELECT feed, device_id, n_intervals, mean_interval_s, std_interval_s, std_interval_s / mean_interval_s AS cv,
       COALESCE(std_interval_s / mean_interval_s > 1.0, false) AS irregular
FROM s WHERE n >= 3
"""


def stuck_value_runs(spark: SparkSession, data_dir: str, min_length: int = 3) -> DataFrame:
    """Runs of at least ``min_length`` consecutive equal non-null speeds per sensor.
    Exact repeated rows count once (the first copy in table order)."""
    t = Tables(spark, data_dir).traffic(with_order=True).filter(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    cols = ["sensor_id", "timestamp", "location_lat", "location_lon", *TRAFFIC_MEASURES]
    uniq = t.groupBy(*cols).agg(F.min("_order").alias("_order"))
    r = runs(uniq, ["sensor_id"], traffic_order(), time_block("timestamp"), "avg_speed", "timestamp")
    return (r.filter(F.col("run_length") >= min_length)
            .select("sensor_id", "value", "run_start", "run_end", "run_length"))


def rate_of_change_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Tables(spark, data_dir).energy(with_order=True).filter(
        F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("power_consumption").isNotNull())
    d = ts.dedupe_last(e.select("meter_id", "timestamp", "power_consumption", "_order"),
                       ["meter_id", "timestamp"], order_col())
    p = with_previous(d, ["meter_id"], [F.col("timestamp")], time_block("timestamp"),
                      ["timestamp", "power_consumption"], prefix="prev_")
    hours = (epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")) / 3600.0
    diff = F.col("power_consumption") - F.col("prev_power_consumption")
    return p.select(
        "meter_id", "timestamp", "power_consumption",
        F.col("prev_power_consumption").alias("prev_value"), diff.alias("diff"),
        F.when(F.col("prev_power_consumption") != 0,
               F.lit(100.0) * diff / F.col("prev_power_consumption")).alias("pct_change"),
        F.try_divide(diff, hours).alias("per_hour"), hours.alias("_hours"))


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_of_change_frame(spark, data_dir).drop("_hours")


def outliers_rate(spark: SparkSession, data_dir: str, limit_per_hour: float = 200.0) -> DataFrame:
    r = rate_of_change_frame(spark, data_dir)
    return (r.filter((F.col("_hours") * 3600.0 >= 1.0) & (F.abs("per_hour") > limit_per_hour))
            .select("meter_id", "timestamp", "power_consumption", "per_hour"))


def energy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Tables(spark, data_dir).energy()
    return ts.hourly_grid(e, "meter_id", "timestamp", "power_consumption", mean_col="value", count_col=None)


def trend_crossover(spark: SparkSession, data_dir: str, short: int = 6, long: int = 48) -> DataFrame:
    g = energy_grid(spark, data_dir)

    def fr(w: int):
        return Window.partitionBy("meter_id").orderBy(ts.hour_index("hour_ts")).rangeBetween(-(w - 1), 0)

    g = g.withColumns({"short_mean": F.avg("value").over(fr(short)),
                       "long_mean": F.avg("value").over(fr(long))})
    g = g.withColumn("signal", F.signum(F.col("short_mean") - F.col("long_mean")).cast("int"))
    prev = F.last("signal", ignorenulls=True).over(
        Window.partitionBy("meter_id").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1))
    g = g.withColumn("_prev", prev)
    cross = F.coalesce((F.col("signal") != F.col("_prev")) & (F.col("signal") != 0) & (F.col("_prev") != 0),
                       F.lit(False))
    return g.select("meter_id", "hour_ts", "short_mean", "long_mean", "signal", cross.alias("crossover"))


ENERGY_GRID_CTE = """
WITH agg AS (
  SELECT meter_id, date_trunc('hour', timestamp) AS hour_ts, avg(power_consumption) AS value
  FROM energy_feed WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
), span AS (SELECT meter_id, min(hour_ts) AS lo, max(hour_ts) AS hi FROM agg GROUP BY 1),
grid AS (
  SELECT g.meter_id, g.hour_ts, agg.value
  FROM (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM span) g
  LEFT JOIN agg ON agg.meter_id = g.meter_id AND agg.hour_ts = g.hour_ts
)
"""

TREND_CROSSOVER_SQL = ENERGY_GRID_CTE + """
, m AS (
  SELECT meter_id, hour_ts,
    avg(value) OVER (PARTITION BY meter_id ORDER BY hour_ts RANGE BETWEEN INTERVAL 5 HOUR PRECEDING AND CURRENT ROW) AS short_mean,
    avg(value) OVER (PARTITION BY meter_id ORDER BY hour_ts RANGE BETWEEN INTERVAL 47 HOUR PRECEDING AND CURRENT ROW) AS long_mean
  FROM grid
), s AS (SELECT *, CAST(sign(short_mean - long_mean) AS INTEGER) AS signal FROM m),
p AS (SELECT *, last(signal IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY hour_ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s)
SELECT meter_id, hour_ts, short_mean, long_mean, signal,
       COALESCE(signal <> prev AND signal <> 0 AND prev <> 0, false) AS crossover FROM p
"""


# Reference SQL for the order-dependent jobs above. "Table order" is each row's
# position in its file, so these read views that expose it as ``file_row_number``
# (DuckDB: read_parquet(path, file_row_number = true)).
DEDUPED_TRAFFIC_CTE = """
WITH d AS (
  SELECT *, count(*) OVER (PARTITION BY sensor_id, timestamp) AS copies,
         row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY file_row_number DESC) AS rn
  FROM traffic_feed WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
), dd AS (SELECT * FROM d WHERE rn = 1)
"""

DEDUPE_READINGS_ORDERED_SQL = DEDUPED_TRAFFIC_CTE + """
SELECT sensor_id, timestamp, vehicle_count, avg_speed, congestion_level, road_type, copies FROM dd
"""

INTERPOLATED_SPEEDS_CTE = DEDUPED_TRAFFIC_CTE + """
, o AS (
  SELECT *,
    last_value(CASE WHEN avg_speed IS NOT NULL THEN timestamp END IGNORE NULLS) OVER wp AS t0,
    last_value(avg_speed IGNORE NULLS) OVER wp AS v0,
    first_value(CASE WHEN avg_speed IS NOT NULL THEN timestamp END IGNORE NULLS) OVER wn AS t1,
    first_value(avg_speed IGNORE NULLS) OVER wn AS v1
  FROM dd
  WINDOW wp AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wn AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), f AS (
  SELECT *, COALESCE(avg_speed IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AND epoch(t1) - epoch(t0) < 3600, false) AS filled_flag
  FROM o
), fs AS (
  SELECT *, CASE WHEN avg_speed IS NOT NULL THEN avg_speed
                 WHEN filled_flag THEN v0 + (v1 - v0) * (epoch(timestamp) - epoch(t0)) / (epoch(t1) - epoch(t0)) END AS filled_speed
  FROM f
)
"""

INTERPOLATE_SHORT_GAPS_ORDERED_SQL = INTERPOLATED_SPEEDS_CTE + """
SELECT sensor_id, timestamp, avg_speed, filled_speed, filled_flag FROM fs
"""

MISSING_IMPACT_ORDERED_SQL = INTERPOLATED_SPEEDS_CTE + """
SELECT sensor_id, CAST(timestamp AS DATE) AS date_day, count(*) AS rows, count(avg_speed)::DOUBLE / count(*) AS coverage,
       avg(avg_speed) AS raw_mean, avg(filled_speed) AS filled_mean, avg(filled_speed) - avg(avg_speed) AS diff
FROM fs GROUP BY 1, 2
"""

FORWARD_FILL_CONGESTION_ORDERED_SQL = DEDUPED_TRAFFIC_CTE + """
SELECT sensor_id, timestamp, congestion_level,
       COALESCE(congestion_level, last_value(congestion_level IGNORE NULLS) OVER (
         PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS filled_level
FROM dd
"""

STUCK_VALUE_RUNS_ORDERED_SQL = """
WITH u AS (
  SELECT sensor_id, timestamp, location_lat, location_lon, vehicle_count, avg_speed, congestion_level, road_type,
         min(file_row_number) AS r
  FROM traffic_feed WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), s AS (SELECT *, lag(avg_speed) OVER (PARTITION BY sensor_id ORDER BY timestamp, r) AS pv FROM u),
g AS (SELECT *, sum(CASE WHEN avg_speed IS NOT NULL AND (pv IS NULL OR pv <> avg_speed) THEN 1 ELSE 0 END)
        OVER (PARTITION BY sensor_id ORDER BY timestamp, r ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT sensor_id, any_value(avg_speed) AS value, min(timestamp) AS run_start, max(timestamp) AS run_end,
       count(*) AS run_length
FROM g WHERE avg_speed IS NOT NULL GROUP BY sensor_id, run HAVING count(*) >= 3
"""

RATE_CTE = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, timestamp ORDER BY file_row_number DESC) AS rn
  FROM energy_feed WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL AND power_consumption IS NOT NULL
), l AS (
  SELECT meter_id, timestamp, power_consumption, lag(power_consumption) OVER w AS prev_value, lag(timestamp) OVER w AS pt
  FROM d WHERE rn = 1 WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp)
), r AS (
  SELECT meter_id, timestamp, power_consumption, prev_value, power_consumption - prev_value AS diff,
         CASE WHEN prev_value <> 0 THEN 100.0 * (power_consumption - prev_value) / prev_value END AS pct_change,
         (power_consumption - prev_value) / ((epoch(timestamp) - epoch(pt)) / 3600.0) AS per_hour,
         epoch(timestamp) - epoch(pt) AS secs
  FROM l
)
"""

RATE_OF_CHANGE_ORDERED_SQL = RATE_CTE + """
SELECT meter_id, timestamp, power_consumption, prev_value, diff, pct_change, per_hour FROM r
"""

OUTLIERS_RATE_ORDERED_SQL = RATE_CTE + """
SELECT meter_id, timestamp, power_consumption, per_hour FROM r WHERE secs >= 1 AND abs(per_hour) > 200
"""


# Power above this many times the meter's median was sent in watts instead of kilowatts.
WATTS_ABOVE_MEDIANS = 100


def daily_energy_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy used per meter and day in kWh, and the part of it that is estimated across gaps of an
    hour or more."""
    power = F.col("power_consumption")
    usable = (F.col("meter_id").isNotNull() & valid_time("timestamp") & (power >= 0) & (power < float("inf")))
    feed = Tables(spark, data_dir).energy(with_order=True).filter(usable)
    path = scratch_path(spark, "power-readings")
    ts.dedupe_last(feed.select("meter_id", "timestamp", "power_consumption", "_order"), ["meter_id", "timestamp"],
                   order_col()).drop("_order").write.parquet(path)
    readings = spark.read.parquet(path)
    medians = exact_quantiles(readings, ["meter_id"], "power_consumption", [0.5]).select("meter_id", F.col("quantiles")[0].alias("_median"))
    watts = (F.col("_median") > 0) & (power > WATTS_ABOVE_MEDIANS * F.col("_median"))
    in_kw = (readings.join(bounded_broadcast(medians), "meter_id")
             .withColumn("power_consumption", F.when(watts, power / 1000).otherwise(power)).drop("_median"))
    return ts.daily_integral(in_kw, "meter_id", "timestamp", "power_consumption").select(
        "meter_id", "date_day", "hours", F.col("total").alias("kwh"), F.col("estimated").alias("estimated_kwh"))


DAILY_ENERGY_CONSUMPTION_ORDERED_SQL = """
WITH d AS (SELECT meter_id, timestamp AS t, arg_max(power_consumption, file_row_number) AS p FROM energy_feed
           WHERE meter_id IS NOT NULL AND timestamp >= TIMESTAMP '2000-01-01' AND isfinite(power_consumption) AND power_consumption >= 0
           GROUP BY ALL),
m AS (SELECT meter_id, median(p) AS m FROM d GROUP BY ALL),
k AS (SELECT meter_id, t, CASE WHEN m > 0 AND p > 100 * m THEN p / 1000 ELSE p END AS p FROM d JOIN m USING (meter_id)),
s AS (SELECT meter_id, t AS t1, p AS p1, lag(t) OVER w AS t0, lag(p) OVER w AS p0 FROM k WINDOW w AS (PARTITION BY meter_id ORDER BY t)),
x AS (SELECT *, unnest(generate_series(date_trunc('day', t0), date_trunc('day', t1), INTERVAL 1 DAY)) AS day FROM s WHERE t0 IS NOT NULL),
c AS (SELECT *, epoch(greatest(t0, day)) AS a, epoch(least(t1, day + INTERVAL 1 DAY)) AS b, epoch(t0) AS e0, epoch(t1) AS e1 FROM x),
e AS (SELECT *, (b - a) / 3600 AS hours, (b - a) / 3600 * (p0 + (p1 - p0) * ((a + b) / 2 - e0) / (e1 - e0)) AS kwh FROM c WHERE b > a)
SELECT meter_id, CAST(day AS DATE) AS date_day, sum(hours) AS hours, sum(kwh) AS kwh,
       coalesce(sum(kwh) FILTER (WHERE e1 - e0 >= 3600), 0) AS estimated_kwh
FROM e GROUP BY ALL
"""
