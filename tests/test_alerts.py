"""Alert episodes and their context stay right, and in proportion to the readings, on busy devices."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citysense.operators import alerts, sequence
from citysense.operators.sequence import dealt_by_block, time_block

T0 = dt.datetime(2025, 3, 1)
RULES = "rule_id long, sensor_type string, metric string, lower_limit double, upper_limit double, severity string"


def _readings(spark, n=600):
    rnd = random.Random(4)
    times = sorted(rnd.sample(range(0, 40 * 3600, 900), 100)) + [40 * 3600 + s for s in range(n)]
    rows = [(f"d{k}", "air_quality", "pm25", T0 + dt.timedelta(seconds=s), float(rnd.randint(0, 20)), i)
            for k in range(2) for i, s in enumerate(times)]
    return spark.createDataFrame(rows, "device_id string, sensor_type string, metric string, timestamp timestamp_ntz, value double, _order long")


def test_context_of_episodes_matches_brute_force_without_joining_readings(spark):
    readings = _readings(spark)
    rules = spark.createDataFrame([(1, "air_quality", "pm25", None, 15.0, "warning"), (2, "air_quality", "pm25", 2.0, None, "info")], RULES)
    episodes = alerts.alert_episodes(readings, rules).withColumn("metric", F.lit("pm25"))
    kept = spark.createDataFrame(episodes.collect(), episodes.schema)
    got = alerts.episode_context(kept, readings, 6)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    span, rows, want = dt.timedelta(hours=6), readings.collect(), []
    for e in kept.collect():
        own = [r for r in rows if r.device_id == e.device_id]
        sides = ([r.value for r in own if e.start_ts - span <= r.timestamp < e.start_ts],
                 [r.value for r in own if e.end_ts < r.timestamp <= e.end_ts + span])
        want.append((e.rule_id, e.device_id, e.start_ts, *[x for s in sides for x in (sum(s) / len(s) if s else None, len(s))]))
    assert len(want) > 50
    for a, b in zip(sorted(map(tuple, got.collect()), key=lambda r: r[:3]), sorted(want, key=lambda r: r[:3]), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


@pytest.mark.parametrize("limit", [1_000_000, 50])
def test_dealt_readings_give_the_same_episodes_without_moving_again(spark, monkeypatch, limit):
    monkeypatch.setattr(sequence, "BLOCK_ROWS", limit)
    readings = _readings(spark)
    rules = spark.createDataFrame([(1, "air_quality", "pm25", None, 15.0, "warning")], RULES)
    dealt = dealt_by_block(readings, ["device_id"], [F.col("timestamp")], time_block("timestamp"))
    counted = dealt.groupBy("device_id", "_blk", "metric", "timestamp").agg(F.max_by("value", "_order"))
    exchanges = [x for x in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert sum("REPARTITION_BY_NUM" in x for x in exchanges) == 1 and not any("timestamp#" in x for x in exchanges)
    whole, again = alerts.alert_episodes(readings, rules), alerts.alert_episodes(dealt, rules)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, again.collect()))
