"""Invariants of the cleaning and loading jobs, and reruns that must change nothing."""

import datetime as dt
import re

from pyspark.sql import functions as F
from citysense.plans import etl, warehouse
from citysense.sources.schemas import RAW, VALID_RANGES
from citysense.sources.tables import FEED_LABEL
from conftest import folder


def test_lineage_invariants(spark):
    df = etl.clean_feeds_lineage(spark, folder("odd"))
    rows = df.collect()
    assert rows
    for r in rows:
        if not r.methods:
            assert r.cleaned_value == r.original_value or (r.cleaned_value is None and r.original_value is None)
        if "interpolated" in r.methods:
            assert r.original_value is None and r.cleaned_value is not None
        if r.cleaned_value is not None:
            lo, hi = VALID_RANGES.get(r.measure, (0.0, None))
            assert r.cleaned_value >= lo and (hi is None or r.cleaned_value <= hi)
        assert r.changed == (not (r.original_value == r.cleaned_value
                                  or (r.original_value is None and r.cleaned_value is None)))
    keys = [(r.feed, r.sensor_id, r.timestamp, r.measure) for r in rows]
    assert len(keys) == len(set(keys))


def test_lineage_fills_all_measures_where_whole_rows_were_dealt(spark, tmp_path):
    # readings made up for the test: power in watts, then a short gap in two measures across a block's end
    start = dt.datetime(2025, 3, 1, 5, 50)
    energy = [("EM-1", 2000.0, 4.0), ("EM-1", None, None), ("EM-1", 4.0, 8.0)]
    for table, label in FEED_LABEL.items():
        names = RAW[label].fieldNames()
        rows = [{"meter_id": d, "timestamp": start + dt.timedelta(minutes=10 * i), "power_consumption": p, "current": c}
                for i, (d, p, c) in enumerate(energy)] if label == "energy" else []
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW[label]).write.parquet(str(tmp_path / f"{table}.parquet"))
    df = etl.clean_feeds_lineage(spark, str(tmp_path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"device_id"}
    got = {(r.measure, r.timestamp.minute): (r.cleaned_value, r.methods) for r in df.collect()}
    assert len(got) == 12
    assert got["power_consumption", 50] == (2.0, ["unit_converted"])
    assert got["power_consumption", 0] == (3.0, ["interpolated"]) and got["current", 0] == (6.0, ["interpolated"])


def test_readings_fact_rerun_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "fact")
    a = sorted(map(tuple, warehouse.sensor_readings_fact(spark, folder("sf0.001"), output_dir=out).collect()), key=str)
    b = sorted(map(tuple, warehouse.sensor_readings_fact(spark, folder("sf0.001"), output_dir=out).collect()), key=str)
    assert a == b and len(a) > 0
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter(F.col("reason").isNull()).count() == 0


def test_second_load_changes_nothing_and_counts_balance(spark):
    odd = folder("odd")
    replay = {r["sensor_type"]: r for r in warehouse.warehouse_upsert_replay(spark, odd).collect()}
    balance = {r["feed"]: r for r in warehouse.warehouse_reconciliation(spark, odd).collect()}
    feed_rows = {"traffic": "traffic_feed", "air_quality": "air_feed", "weather": "weather_feed", "energy": "energy_feed"}
    for feed, table in feed_rows.items():
        r, b = replay[feed], balance[feed]
        assert r.rows_first == r.rows_second == b.fact_rows > 0
        assert r.rows_added == r.rows_removed == r.rows_changed == 0
        assert r.quarantined_first == r.quarantined_second == b.quarantined_rows > 0
        assert b.feed_rows == spark.read.parquet(f"{odd}/{table}.parquet").count()
        assert b.balanced and b.superseded_values > 0


def test_changes_between_versions(spark):
    row = lambda i, v: (f"s{i}", "traffic", None, "avg_speed", v)
    kind = "sensor_id string, sensor_type string, timestamp timestamp_ntz, measurement_type string, value double"
    table = lambda rows: spark.createDataFrame(rows, kind).withColumn("timestamp", F.lit("2025-03-01").cast("timestamp_ntz"))
    found = warehouse.upsert_changes(table([row(1, 1.0), row(2, None), row(3, 3.0)]), table([row(2, None), row(3, 4.0), row(4, 1.0)]))
    assert sorted((r.sensor_id, r.change) for r in found.collect()) == [("s1", "removed"), ("s3", "changed"), ("s4", "added")]
