"""Backtests of forecasts: simple rules against SQL, and what the learned model may know."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from citysense.plans.backtest import SIMPLE_FORECAST_ERRORS_SQL, backtest, forecast_backtest, forecast_cases
from compare import assert_same
from conftest import duck, folder

START = dt.datetime(2025, 3, 1)
WEEK = dt.date(2025, 3, 8)


@pytest.fixture(scope="module")
def errors(spark):
    return forecast_backtest(spark, folder("sf0.01")).persist()


def test_simple_forecasts_match_sql(errors):
    assert errors.count() == 81
    simple = errors.filter((F.col("model") != "learned") & (F.col("n") > 0))
    assert_same(simple, duck("sf0.01"), f"SELECT target, week_start, horizon, model, n, mae, rmse FROM ({SIMPLE_FORECAST_ERRORS_SQL})")


def test_learned_forecast_has_the_lowest_error(errors):
    total = errors.filter(F.col("target") != "power").groupBy("target", "horizon", "model").agg(
        (F.sum(F.col("n") * F.col("mae")) / F.sum("n")).alias("mae"))
    best = total.groupBy("target", "horizon").agg(F.min_by("model", "mae").alias("best")).collect()
    assert len(best) == 6 and {r.best for r in best} == {"learned"}


def hourly(spark, days, level=lambda hour: 0.0):
    rows = [("vehicles", "z", START + dt.timedelta(hours=h), 100 + 50 * math.sin(h * math.pi / 12) + h % 7 + level(h)) for h in range(24 * days)]
    return spark.createDataFrame(rows, "target string, zone_id string, hour_ts timestamp_ntz, value double")


def predictions(series):
    rows = backtest(forecast_cases(series, [3]), [WEEK]).collect()
    return {(r.hour_ts, r.model): r.prediction for r in rows}


def test_predictions_use_nothing_after_their_origin(spark):
    changed_from = 24 * 9 + 5  # within the test week
    before, after = predictions(hourly(spark, 15)), predictions(hourly(spark, 15, lambda h: 1000.0 if h >= changed_from else 0.0))
    assert len(before) == 3 * 24 * 7
    first_affected = START + dt.timedelta(hours=changed_from + 3)
    same = [k for k in before if k[0] < first_affected]
    assert same and all(before[k] == after[k] for k in same)
    assert before[first_affected, "learned"] != after[first_affected, "learned"]


def test_without_earlier_cases_the_day_before_is_repeated(spark):
    series = hourly(spark, 15).filter(F.col("hour_ts") >= F.lit(str(WEEK)).cast("timestamp_ntz"))
    found = predictions(series)
    assert found and all(found[hour, "learned"] == found[hour, "day_before"] for hour, _ in found)
    assert predictions(series.limit(0)) == {}
