"""Jobs keep the readings that lack an id or a position, reject what their tables cannot hold,
and write large partitions with several tasks."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from citysense.functions.numeric import guarded_corr
from citysense.plans import warehouse
from citysense.sources.sinks import write_partitioned
from conftest import folder


def test_oversized_value_is_left_out_of_aggregates(spark, tmp_path):
    for name in os.listdir(folder("sf0.001")):
        if name != "weather_feed.parquet":
            os.symlink(f"{folder('sf0.001')}/{name}", tmp_path / name)
    feed = pq.read_table(f"{folder('sf0.001')}/weather_feed.parquet")
    # A made-up pressure beyond decimal(15,6), added to one otherwise real row.
    extra = feed.slice(0, 1).to_pylist()[0] | {"station_id": "made-up", "timestamp": dt.datetime(2025, 3, 5), "pressure": 1e12}
    pq.write_table(pa.concat_tables([feed, pa.Table.from_pylist([extra], feed.schema)]), tmp_path / "weather_feed.parquet")
    for job in (warehouse.warehouse_hourly_aggregates, warehouse.warehouse_daily_aggregates):
        rows = job(spark, str(tmp_path)).filter("metric_name = 'pressure'")
        assert rows.agg(F.sum("count_readings")).first()[0] == feed.num_rows - feed["pressure"].null_count - sum(
            1 for r in feed.select(["station_id", "timestamp", "pressure"]).to_pylist()
            if r["pressure"] is not None and (r["station_id"] is None or r["timestamp"] is None))


def test_series_constant_up_to_rounding_has_no_correlation(spark):
    rows = [(0.1 + 0.2 if i % 2 else 0.3, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, y double")
    assert df.agg(guarded_corr("x", "y")).first()[0] is None
    assert df.agg(guarded_corr("y", "y")).first()[0] > 0.999


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64KB")
    try:
        df = spark.range(0, 200_000, 1, 8).select("id", F.rand(1).alias("x"), F.lit("2025-03").alias("month"))
        path = write_partitioned(df, str(tmp_path / "t"), ["month"])
    finally:
        spark.conf.set(key, before)
    files = [f for f in os.listdir(f"{path}/month=2025-03") if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(path).agg(F.count("id"), F.sum("id")).first() == (200_000, 199_999 * 100_000)
