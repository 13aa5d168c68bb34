"""Series of nearby devices compared in tiles, against a plain calculation per pair."""

import datetime as dt
import itertools

import numpy as np
import pytest

from citysense.functions.geo import haversine_py
from citysense.operators import near_pairs
from citysense.plans import network
from conftest import folder

START = dt.datetime(2025, 3, 1)


def made_up_city():
    """Invented devices around a cell corner: gaps, constant, short, empty and equal series."""
    random = np.random.default_rng(3)
    common = random.normal(20, 5, 60)
    points, series = [], {}
    for k in range(24):
        name = f"s{k:02d}"
        points.append((name, 51.2 + float(random.uniform(-0.02, 0.02)), 4.4 + float(random.uniform(-0.03, 0.03))))
        values = common + random.normal(0, k / 3, 60)
        if k == 5:
            values[:] = 7.1
        if k in (6, 7):
            values = common.copy()
        if k == 10:
            values[:30] = 3.3
        hours = [h for h in range(60) if random.random() < 0.9 and k != 8 and (k != 9 or h < 20) and (k != 11 or h < 30)]
        series[name] = {h: float(values[h]) for h in hours}
    return points, series


def plain_r(a, b, lag):
    hours = [h for h in a if h + lag in b]
    x, y = np.array([a[h] for h in hours]), np.array([b[h + lag] for h in hours])
    if len(hours) < 24 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("tile", [3, 500])
def test_pairs_equal_a_plain_calculation(spark, monkeypatch, tile):
    monkeypatch.setattr(near_pairs, "TILE_DEVICES", tile)
    points, series = made_up_city()
    pts = spark.createDataFrame([*points, ("nowhere", None, 4.4)], "sensor_id string, lat double, lon double")
    rows = [(s, START + dt.timedelta(hours=h), v) for s, known in series.items() for h, v in known.items()]
    grid = spark.createDataFrame([*rows, ("s08", START, None)], "sensor_id string, hour_ts timestamp_ntz, v double")
    near = {(a, b) for (a, *at), (b, *to) in itertools.combinations(points, 2) if haversine_py(*at, *to) <= 2}
    lags = [-2, 0, 1]

    found = near_pairs.near_pairs(pts, grid, "sensor_id", "lat", "lon", 2.0, "v", lags).collect()
    assert len(found) == len(near) and {(r.sensor_a, r.sensor_b) for r in found} == near
    for r in found:
        assert r.r == pytest.approx([plain_r(series[r.sensor_a], series[r.sensor_b], lag) for lag in lags], abs=1e-9)

    counted = near_pairs.near_pairs(pts, grid.filter("v is not null"), "sensor_id", "lat", "lon", 2.0).collect()
    assert {(r.sensor_a, r.sensor_b): (r.n_a, r.n_b, r.n_hours) for r in counted} == {
        (a, b): (len(series[a]), len(series[b]), len(series[a].keys() & series[b].keys())) for a, b in near}


def test_clusters_follow_the_correlated_pairs(spark):
    linked = network.air_pairs(spark, folder("sf0.01")).filter("r >= 0.7").collect()
    found = {r.sensor_id: (r.cluster_id, r.cluster_size) for r in network.spatial_clusters(spark, folder("sf0.01")).collect()}
    group = {s: s for s in found}
    for r in linked:
        low, high = sorted((group[r.sensor_a], group[r.sensor_b]))
        group = {s: low if g == high else g for s, g in group.items()}
    assert found == {s: (g, list(group.values()).count(g)) for s, g in group.items()}
