"""How well forecasts would have done: successive test weeks, each predicted by simple rules and by a
model that was trained only on the time before it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.functions.timeparts import valid_time
from citysense.operators.ml import fit_linear, predict_linear
from citysense.operators.timeseries import hour_index
from citysense.plans.network import ZONE_HOUR_CTE, zone_hour_feed_alignment
from citysense.session import scratch_path

TARGETS = ("vehicles", "pm25", "power")
WEEKS = (dt.date(2025, 3, 10), dt.date(2025, 3, 17), dt.date(2025, 3, 24))
MODELS = ("last_value", "day_before", "learned")
INPUTS = ("last_value", "day_before", "usual", "usual_at_origin")


def forecast_cases(series: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Every value with what was known ``horizon`` hours before it.

    ``series`` is (target, zone_id, hour_ts, value), at most one row per hour. Adds the value at the origin
    and the one 24 hours before the target hour, both of which must be there, and what is usual at the two
    hours of day: the mean of all earlier days. Horizons are at most 24 hours."""
    hours = Window.partitionBy("target", "zone_id").orderBy("_hour")
    days = Window.partitionBy("target", "zone_id", F.pmod("_hour", F.lit(24))).orderBy("_hour")
    known = series.withColumn("_hour", hour_index("hour_ts")).withColumns({
        "usual": F.avg("value").over(days.rowsBetween(Window.unboundedPreceding, -1)),
        "_usual_now": F.avg("value").over(days.rowsBetween(Window.unboundedPreceding, 0))})
    ago = lambda column, h: F.max(column).over(hours.rangeBetween(-h, -h))  # one row at most
    origins = F.array(*[F.struct(F.lit(h).alias("horizon"), ago("value", h).alias("last_value"),
                                 ago("_usual_now", h).alias("usual_at_origin")) for h in horizons])
    return (known.withColumns({"day_before": ago("value", 24), "_origins": origins}).filter(F.col("day_before").isNotNull())
            .select("target", "zone_id", "hour_ts", F.col("value").alias("actual"), "day_before", "usual", F.inline("_origins"))
            .filter(F.col("last_value").isNotNull()))


def backtest(cases: DataFrame, weeks: Sequence[dt.date]) -> DataFrame:
    """Each model's predictions for the cases of each test week, with the actual value.

    The learned model of a week, target and horizon is fitted to the cases before the week. Without any,
    it predicts the value of the day before."""
    group = ["target", "horizon", "week_start"]
    start = F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week_start")
    by_week = cases.select("*", start)
    models = fit_linear(by_week.filter(F.col("hour_ts") < F.col("week_start")), group, INPUTS, "actual")
    tested = by_week.filter((F.col("hour_ts") >= F.col("week_start")) & (F.col("hour_ts") < F.date_add("week_start", 7)))
    learned = F.coalesce(predict_linear(INPUTS), F.col("day_before"))
    return (tested.join(F.broadcast(models), group, "left").withColumn("learned", learned)
            .unpivot([*group, "zone_id", "hour_ts", "actual"], list(MODELS), "model", "prediction"))


def forecast_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None, weeks: Sequence[dt.date] = WEEKS,
                      horizons: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Errors of three forecasts of traffic, air quality and energy use, per test week and horizon. All
    predictions are stored under ``output_dir``."""
    base = output_dir or scratch_path(spark, "backtest")
    zone_hours = zone_hour_feed_alignment(spark, data_dir).filter(valid_time("hour_ts"))
    series = zone_hours.unpivot(["zone_id", "hour_ts"], list(TARGETS), "target", "value").filter(F.col("value").isNotNull())
    forecast_cases(series, horizons).write.parquet(f"{base}/cases")
    backtest(spark.read.parquet(f"{base}/cases"), weeks).write.parquet(f"{base}/predictions")

    error = F.col("prediction") - F.col("actual")
    found = spark.read.parquet(f"{base}/predictions").groupBy("target", "week_start", "horizon", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
    every = spark.createDataFrame([(t, w, h, m) for t in TARGETS for w in weeks for h in horizons for m in MODELS],
                                  "target string, week_start date, horizon int, model string")
    return (every.join(found, every.columns, "left")
            .select(*every.columns, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "rmse"))


# Errors of the two simple forecasts, over the zone-hour means.
SIMPLE_FORECAST_ERRORS_SQL = ZONE_HOUR_CTE + """
, v AS (SELECT target, zone_id, hour_ts, value FROM (UNPIVOT al ON vehicles, pm25, power INTO NAME target VALUE value)
        WHERE hour_ts >= TIMESTAMP '2000-01-01'),
c AS (SELECT a.target, w.week_start, h.horizon, a.value, o.value AS last_value, d.value AS day_before
      FROM v a CROSS JOIN (SELECT unnest([DATE '2025-03-10', DATE '2025-03-17', DATE '2025-03-24']) AS week_start) w
      CROSS JOIN (SELECT unnest([1, 3, 6]) AS horizon) h
      JOIN v o ON o.target = a.target AND o.zone_id = a.zone_id AND o.hour_ts = a.hour_ts - h.horizon * INTERVAL 1 HOUR
      JOIN v d ON d.target = a.target AND d.zone_id = a.zone_id AND d.hour_ts = a.hour_ts - INTERVAL 24 HOUR
      WHERE a.hour_ts >= w.week_start AND a.hour_ts < w.week_start + INTERVAL 7 DAY),
p AS (SELECT * FROM (UNPIVOT c ON last_value, day_before INTO NAME model VALUE prediction))
SELECT target, week_start, CAST(horizon AS INTEGER) AS horizon, model, count(*) AS n, avg(abs(prediction - value)) AS mae,
       sqrt(avg((prediction - value) ** 2)) AS rmse
FROM p GROUP BY ALL
"""
