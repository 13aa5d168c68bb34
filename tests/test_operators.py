"""Property and hand-computed checks of the operators on small rows built here,
including odd rows: nulls, repeats, edge and corner points, hot keys."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from citysense.functions.numeric import quality_score, safe_numeric, to_number
from citysense.functions.timeparts import parse_timestamp
from citysense.operators import correlation as cor
from citysense.operators import iforest
from citysense.operators import sequence
from citysense.operators.quality import hash_sample
from citysense.operators.sequence import carry_last, member_runs, runs, time_block, with_previous
from citysense.operators.timeseries import interpolate_linear
from citysense.operators.zones import map_to_zones

T0 = dt.datetime(2025, 3, 1)


def zones_df(spark):
    # two tiles sharing an edge, and an overlay covering both
    rows = [("Z01", "a", "residential", 51.0, 51.1, 4.0, 4.1, 10),
            ("Z02", "b", "commercial", 51.0, 51.1, 4.1, 4.2, 20),
            ("Z90", "c", "district", 50.95, 51.05, 4.05, 4.15, None)]
    return spark.createDataFrame(rows, "zone_id string, zone_name string, zone_type string, lat_min double, "
                                       "lat_max double, lon_min double, lon_max double, population int")


def test_zone_mapping_equals_theta_join(spark):
    zones = zones_df(spark)
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(50.9, 51.2), rnd.uniform(3.95, 4.25)) for i in range(300)]
    pts += [(900, 51.05, 4.1), (901, 51.1, 4.1), (902, 51.0, 4.0), (903, None, 4.1), (904, 51.05, None)]
    df = spark.createDataFrame(pts, "id int, location_lat double, location_lon double")
    got = sorted((r.id, r.zone_id) for r in map_to_zones(df, zones, mode="all").collect())
    naive = df.join(zones, (F.col("location_lat").between(F.col("lat_min"), F.col("lat_max")))
                    & (F.col("location_lon").between(F.col("lon_min"), F.col("lon_max"))), "left")
    want = sorted((r.id, r.zone_id) for r in naive.collect())
    assert got == want
    edge = [z for i, z in got if i == 901]
    assert edge == ["Z01", "Z02"]
    lowest = {r.id: r.zone_id for r in map_to_zones(df, zones, mode="lowest").collect()}
    assert lowest[900] == "Z01" and lowest[903] is None and len(lowest) == df.count()


def _series(spark, n_keys=3, n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        for i in range(n if k == 0 else n // 10):  # key 0 is hot
            t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
            v = rnd.choice([None, 1.0, 1.0, 2.0, float(rnd.randint(0, 5))])
            rows.append((f"k{k}", t, i, v))
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, pos int, v double")


@pytest.fixture(params=[1_000_000, 10])
def block_rows(request, monkeypatch):
    """Blocks as they are, and with a limit that divides most of them."""
    monkeypatch.setattr(sequence, "BLOCK_ROWS", request.param)


def test_with_previous_matches_plain_lag(spark, block_rows):
    df = _series(spark)
    order = [F.col("ts"), F.col("pos")]
    got = with_previous(df, ["key"], order, time_block("ts", 3600), ["v", "pos"], prefix="p_")
    w = Window.partitionBy("key").orderBy("ts", "pos")
    want = df.withColumn("p_v", F.lag("v").over(w)).withColumn("p_pos", F.lag("pos").over(w))
    a = sorted(tuple(r) for r in got.select("key", "pos", "p_v", "p_pos").collect())
    b = sorted(tuple(r) for r in want.select("key", "pos", "p_v", "p_pos").collect())
    assert a == b
    got_r = with_previous(df, ["key"], order, time_block("ts", 3600), ["pos"], prefix="n_", reverse=True)
    want_r = df.withColumn("n_pos", F.lead("pos").over(w))
    assert sorted(tuple(r) for r in got_r.select("key", "pos", "n_pos").collect()) == \
        sorted(tuple(r) for r in want_r.select("key", "pos", "n_pos").collect())


def test_carry_last_matches_last_ignorenulls(spark, block_rows):
    df = _series(spark, seed=3)
    order = [F.col("ts"), F.col("pos")]
    got = carry_last(df, ["key"], order, time_block("ts", 7200), F.col("v"), "c")
    w = Window.partitionBy("key").orderBy("ts", "pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("c", F.last("v", ignorenulls=True).over(w))
    assert sorted(tuple(r) for r in got.select("key", "pos", "c").collect()) == \
        sorted(tuple(r) for r in want.select("key", "pos", "c").collect())
    got_r = carry_last(df, ["key"], order, time_block("ts", 7200), F.col("v"), "c", reverse=True)
    wr = Window.partitionBy("key").orderBy(F.col("ts").desc(), F.col("pos").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    want_r = df.withColumn("c", F.last("v", ignorenulls=True).over(wr))
    assert sorted(tuple(r) for r in got_r.select("key", "pos", "c").collect()) == \
        sorted(tuple(r) for r in want_r.select("key", "pos", "c").collect())


def test_runs_match_brute_force(spark, block_rows):
    df = _series(spark, seed=5)
    got = runs(df, ["key"], [F.col("ts"), F.col("pos")], time_block("ts", 3600), "v", "ts")
    got = sorted((r.key, r.run_start, r.run_length) for r in got.collect())
    rows = sorted(df.collect(), key=lambda r: (r.key, r.ts, r.pos))
    want, cur = [], None
    for r in rows:
        if r.v is not None and cur and cur[0] == r.key and cur[3] == r.v:
            cur[2] += 1
        else:
            if cur:
                want.append((cur[0], cur[1], cur[2]))
            cur = [r.key, r.ts, 1, r.v] if r.v is not None else None
    if cur:
        want.append((cur[0], cur[1], cur[2]))
    assert got == sorted(want)


def test_member_runs_match_runs(spark, block_rows):
    df = _series(spark, seed=9)
    order = [F.col("ts"), F.col("pos")]
    flag = F.col("v") >= 2.0
    a = runs(df, ["key"], order, time_block("ts", 3600), "v", "ts", member=flag)
    b = member_runs(df, ["key"], order, time_block("ts", 5400), flag,
                    [F.min("ts").alias("run_start"), F.count(F.lit(1)).alias("run_length")])
    assert sorted((r.key, r.run_start, r.run_length) for r in a.collect()) == \
        sorted((r.key, r.run_start, r.run_length) for r in b.collect())


def test_interpolation_matches_plain_windows_in_fewer_exchanges(spark, block_rows):
    df = _series(spark, seed=13).dropDuplicates(["key", "ts"]).withColumn("v", F.when(F.rand(4) < 0.6, F.col("v")))
    df = spark.createDataFrame(df.collect(), df.schema)
    got = interpolate_linear(df, "key", "ts", "v", [F.col("ts")], 3600, "filled")
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 6
    rows = sorted(df.collect(), key=lambda r: (r.key, r.ts))
    want = []
    for i, r in enumerate(rows):
        near = [next((x for x in side if x.key == r.key and x.v is not None), None) for side in (rows[i - 1::-1] if i else [], rows[i + 1:])]
        filled = r.v
        if r.v is None and all(near) and near[1].ts - near[0].ts < dt.timedelta(hours=1):
            filled = near[0].v + (near[1].v - near[0].v) * ((r.ts - near[0].ts) / (near[1].ts - near[0].ts))
        want.append((r.key, r.ts, filled and round(filled, 9), r.v is None and filled is not None))
    assert sorted((r.key, r.ts, r.filled and round(r.filled, 9), r.filled_flag) for r in got.collect()) == want
    assert any(flag for *_, flag in want)


def test_hash_sample_does_not_depend_on_partitioning(spark):
    rows = [(f"s{i % 7}", T0 + dt.timedelta(minutes=i)) for i in range(2000)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp_ntz")
    key = [F.col("sensor_id"), F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")]
    a = sorted(map(tuple, hash_sample(df, key, 0.1).collect()), key=str)
    b = sorted(map(tuple, hash_sample(df.repartition(13), key, 0.1).collect()), key=str)
    assert a == b and 100 < len(a) < 320


def test_connected_components(spark):
    v = spark.createDataFrame([(x,) for x in "abcdefg"], "sensor_id string")
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("e", "f")], "sensor_a string, sensor_b string")
    got = {r.sensor_id: (r.cluster_id, r.cluster_size) for r in cor.connected_components(v, e).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 2), "f": ("e", 2),
                   "g": ("g", 1)}


def test_isolation_forest_ranks_planted_points_first(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(3000)]
    rows += [(10_000 + i, 8.0 + i, -8.0) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    forest, psi = iforest.fit_forest(df, ["x", "y"], 50, 256, 1, key=F.col("id"))
    s = iforest.score(df, ["x", "y"], forest, psi).orderBy(F.col("score").desc()).limit(5).collect()
    assert {r.id for r in s} == {10_000 + i for i in range(5)}
    assert all(0 < r.score < 1 for r in s)


def test_scalar_rules(spark):
    # made-up raw texts covering the strict numeric rule and plain conversion
    rows = [("231.0",), ("1.2.3",), ("-5",), ("2.3e2",), (" 229.8",), ("231.0V",), ("",), (None,), ("n/a",)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r.s, r.c) for r in df.select(safe_numeric("t").alias("s"), to_number("t").alias("c")).collect()]
    assert got == [(231.0, 231.0), (None, None), (0.0, -5.0), (0.0, 230.0), (0.0, 229.8), (0.0, None),
                   (0.0, None), (0.0, None), (0.0, None)]
    ts = spark.createDataFrame([("2025-03-01 10:00:00",), ("03/02/2025 11:30:00",), ("2025-03-03T12:00:00.000Z",),
                                ("yesterday",), ("0000-00-00 00:00:00",), (None,)], "t string")
    parsed = [r.p for r in ts.select(parse_timestamp("t").alias("p")).collect()]
    assert parsed == [dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 2, 11, 30), dt.datetime(2025, 3, 3, 12),
                      None, None, None]
    q = spark.createDataFrame([(0, 0, 0), (1, 10, 0), (3, 10, 3), (10, 10, 10), (1, 200, 1)],
                              "m long, t long, o long")
    scores = [r.s for r in q.select(quality_score("m", "t", "o").alias("s")).collect()]
    assert [float(x) for x in scores] == [0.0, 0.95, 0.76, 0.2, 1.0]
