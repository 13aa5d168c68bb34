"""Held-out accuracy and brute-force checks of jobs whose results are not fixed exactly:
approximate sketches, models and forecasts, on the sf0.01 tables."""

import math

import numpy as np
import pytest

from citysense.plans import dashboard
from citysense.plans.day_one import AIR_TS_SQL
from conftest import duck, folder

SF = "sf0.01"


def test_approx_distinct_devices_within_five_percent(spark):
    got = {(r.zone_id, r.date_day): (r.approx_devices, r.n_rows)
           for r in dashboard.approx_distinct_devices(spark, folder(SF)).collect()}
    sql = f"""
    WITH u AS (SELECT sensor_id AS d, timestamp AS ts FROM traffic_feed
               UNION ALL SELECT sensor_id, {AIR_TS_SQL} FROM air_feed
               UNION ALL SELECT station_id, timestamp FROM weather_feed
               UNION ALL SELECT meter_id, timestamp FROM energy_feed)
    SELECT r.zone_id, CAST(u.ts AS DATE) AS day, count(DISTINCT u.d) AS n, count(*) AS rows
    FROM u LEFT JOIN sensor_registry r ON r.sensor_id = u.d
    WHERE u.d IS NOT NULL AND u.ts IS NOT NULL GROUP BY 1, 2"""
    want = duck(SF).execute(sql).fetchall()
    assert len(got) == len(want)
    for zone, day, n, rows in want:
        approx, n_rows = got[(zone, day)]
        assert n_rows == rows and abs(approx - n) <= 0.05 * n


def test_approx_speed_quantiles_rank_error(spark):
    res = dashboard.approx_speed_quantiles(spark, folder(SF)).collect()
    vals = duck(SF).execute("""SELECT road_type, hour(timestamp) AS h, list(avg_speed ORDER BY avg_speed) FROM traffic_feed
        WHERE avg_speed IS NOT NULL AND road_type IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2""").fetchall()
    by = {(r, h): v for r, h, v in vals}
    for r in res:
        v = by[(r.road_type, r.hour)]
        assert r.n == len(v)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks, "returned value is not in the group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))
