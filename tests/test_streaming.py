"""Streaming jobs on a small made-up message log: restart recovery, redelivery,
malformed quarantine, late data and sliding windows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from citysense.streaming import pipelines as sp
from citysense.streaming.messages import LOG_SCHEMA

B0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def _msg(offset, minute, sensor, metric, value, seq, ts_minute=None):
    # made-up broker messages for the test
    ts = B0 + dt.timedelta(minutes=minute if ts_minute is None else ts_minute)
    payload = {"sensor_id": sensor, "sensor_type": "air_quality", "ts": ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
               "metric": metric, "value": value, "unit": "ug/m3", "seq": seq}
    return (0, offset, "city.air", sensor, json.dumps(payload), B0 + dt.timedelta(minutes=minute, seconds=5))


def _log():
    rows = [_msg(i, i * 10, "AQ-1" if i % 2 else "AQ-2", "pm25", 10.0 + i, 100 + i) for i in range(24)]
    rows.append(_msg(24, 240, "AQ-1", "pm25", "12.5", 300, ts_minute=239))            # numeric text
    rows.append((0, 25, "city.air", "AQ-1", rows[3][4], B0 + dt.timedelta(minutes=241)))  # redelivery
    rows.append((0, 26, "city.air", "AQ-1", '{"sensor_id":"AQ-1","sens', B0 + dt.timedelta(minutes=242)))  # truncated
    rows.append((0, 27, "city.air", "AQ-2", None, B0 + dt.timedelta(minutes=243)))          # null payload
    rows.append(_msg(28, 250, "AQ-2", "pm25", 99.0, 400, ts_minute=10))                   # hours late
    rows.append(_msg(29, 260, "AQ-2", "pm25", 55.0, 401, ts_minute=255))                  # on time
    return rows


def _write(spark, rows, path):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _run_all(spark, log_dir, p):
    sp.run(sp.start_quarantine(sp.read_log_stream(spark, log_dir), p["quarantine"], p["quarantine_ckpt"]))
    sp.run(sp.start_clean_log(sp.read_log_stream(spark, log_dir), p["clean"], p["clean_ckpt"]))
    sp.run(sp.start_readings_upsert(sp.read_clean_stream(spark, p["clean"]), p["readings"], p["readings_ckpt"]))


def test_restart_neither_loses_nor_doubles(spark, tmp_path):
    rows = _log()
    half, rest = rows[:13], rows[13:]
    log_a = str(tmp_path / "log_a")
    p = sp.paths(str(tmp_path / "restart"))
    _write(spark, half, log_a)
    _run_all(spark, log_a, p)
    _write(spark, rest[:10], log_a)
    _write(spark, rest[10:], log_a)
    _run_all(spark, log_a, p)
    restarted = sorted(map(tuple, sp.readings_table(spark, p["readings"]).collect()))

    log_b = str(tmp_path / "log_b")
    q = sp.paths(str(tmp_path / "once"))
    _write(spark, half, log_b)
    _write(spark, rest[:10], log_b)
    _write(spark, rest[10:], log_b)
    _run_all(spark, log_b, q)
    once = sorted(map(tuple, sp.readings_table(spark, q["readings"]).collect()))
    assert restarted == once
    keys = [(r[0], r[2], r[3]) for r in once]
    assert len(keys) == len(set(keys))
    values = {(r[0], r[2]): r[4] for r in once}
    assert values[("AQ-1", B0 + dt.timedelta(minutes=239))] == 12.5
    assert values[("AQ-2", B0 + dt.timedelta(minutes=255))] == 55.0
    bad = spark.read.parquet(os.path.join(p["quarantine"], "batch=*"))
    assert sorted(r.msg_offset for r in bad.collect()) == [26, 27]


def test_windows_count_each_message_once(spark, tmp_path):
    rows = _log()
    log = str(tmp_path / "log")
    _write(spark, rows[:13], log)
    _write(spark, rows[13:], log)
    p = sp.paths(str(tmp_path / "w"))
    sp.run(sp.start_clean_log(sp.read_log_stream(spark, log), p["clean"], p["clean_ckpt"]))
    sp.run(sp.start_window_partials(sp.read_clean_stream(spark, p["clean"]), p["partials"], p["partials_ckpt"]))
    clean = spark.read.parquet(p["clean"])
    w = sp.window_aggregates(spark, p["partials"], clean)
    # windows are emitted only once the watermark, an hour behind the last event, has passed their end
    closed = sp.window_aggregates(spark, p["partials"])
    last = clean.agg(F.max("timestamp")).first()[0]
    assert 0 < closed.count() < w.count()
    assert closed.agg(F.max("window_end")).first()[0] <= last - dt.timedelta(hours=1)
    # batch windows over exactly the messages the clean stage kept
    want = (clean.groupBy(F.window("event_time", "15 minutes", "5 minutes").alias("w"), "sensor_type", "metric")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("k"), F.max("reading").alias("hi"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("s"), "n", "k", "hi"))
    got = w.select(F.col("window_start").alias("s"), F.col("n_messages").alias("n"),
                   F.col("n_sensors").alias("k"), F.col("max_value").alias("hi"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # a 15-minute window sliding by 5 minutes holds every message three times
    assert w.agg(F.sum("n_messages")).first()[0] == 3 * clean.count()
    assert clean.filter(F.col("msg_offset") == 25).count() == 0  # the redelivery


def test_delivery_log_and_enriched_readings_survive_a_restart(spark, tmp_path):
    rows = _log()
    zones = spark.createDataFrame([("Z1", "Centre", "mixed", 0.0, 1.0, 0.0, 1.0), ("Z2", "East", "mixed", 0.0, 1.0, 1.0, 2.0)],
                                  "zone_id string, zone_name string, zone_type string, lat_min double, lat_max double, lon_min double, lon_max double")
    # made-up positions: on the edge of both zones, outside, and without a longitude
    for i, place in enumerate([{"lat": 0.5, "lon": 1.0}, {"lat": 7, "lon": 7}, {"lat": 0.5, "lon": None}]):
        rows[i] = (*rows[i][:4], json.dumps({**json.loads(rows[i][4]), **place}), rows[i][5])
    log, p = str(tmp_path / "log"), sp.paths(str(tmp_path / "out"))
    for part in (rows[20:], rows[:20]):  # the later messages arrive first
        _write(spark, part, log)
        sp.run(sp.start_delivery_log(sp.read_log_stream(spark, log), p["delivery"], p["delivery_ckpt"]))
        sp.run(sp.start_enriched_readings(sp.read_log_stream(spark, log), zones, p["enriched"], p["enriched_ckpt"]))
    assert [tuple(r)[2:] for r in sp.delivery_report(spark, p["delivery"]).collect()] == [(30, 2, 1, 1, 26)]
    found = spark.read.parquet(p["enriched"])
    assert sorted((r["msg_offset"], r["zone_id"] or "") for r in found.filter("msg_offset < 3").collect()) == [(0, "Z1"), (0, "Z2"), (1, ""), (2, "")]
    assert found.count() == 29 and found.filter("not valid_value").count() == 0
