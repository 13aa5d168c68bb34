"""Loading the message log day by day into a readings table and its hourly statistics.

Each load writes the dates it touches into a folder of its own and ends with one small record that
names the folder and these dates. Only then do readers see it: a date's rows come from the latest
recorded load that touched the date. A load that fails leaves no record and is simply run again, and
dates that a load doesn't touch are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.timeparts import hour_start, ts_literal
from citysense.session import scratch_path
from citysense.sources.sinks import write_partitioned
from citysense.sources.tables import Tables
from citysense.streaming.messages import decode

KEYS = ["sensor_id", "ts", "metric"]
# Of several messages for a key the highest counts, compared in this order; a missing seq is lowest.
ORDER = ["seq", "broker_time", "msg_partition", "msg_offset"]
SCHEMAS = {
    "readings": ("sensor_id string, ts timestamp_ntz, metric string, value double, seq long, broker_time timestamp_ntz, "
                 "msg_partition long, msg_offset long"),
    "hours": "metric string, hour_ts timestamp_ntz, mean double, minimum double, maximum double, readings long",
}
TIMES = {"readings": "ts", "hours": "hour_ts"}
RECORD = ("load_no long, load_date date, folder string, days array<date>, n_messages long, readings_added long, "
          "readings_changed long, hours_added long, hours_restated long")


def load_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per finished load; none before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "loads"))
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(RECORD).parquet(path.toString()) if there else spark.createDataFrame([], RECORD)


def read_loaded(spark: SparkSession, table_dir: str, table: str, days: list[dt.date] | None = None) -> DataFrame:
    """The ``readings`` or ``hours`` table as of the last finished load, or only some dates of it."""
    newest: dict[dt.date, str] = {}
    for load in sorted(load_records(spark, table_dir).select("load_no", "folder", "days").collect()):
        newest |= {day: load.folder for day in load.days}
    paths = [os.path.join(table_dir, folder, table, f"date_day={day}") for day, folder in newest.items()
             if days is None or day in days]
    stored = spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[table])
    return stored.withColumn("date_day", F.to_date(TIMES[table]))


def arrived_on(messages: DataFrame, day: dt.date) -> DataFrame:
    """The messages that the broker received on a date."""
    return messages.filter((F.col("broker_time") >= ts_literal(str(day))) & (F.col("broker_time") < ts_literal(str(day + dt.timedelta(days=1)))))


def load(messages: DataFrame, load_date: dt.date, table_dir: str) -> None:
    """Load messages and record it under ``load_date``. Loading the same messages again changes nothing."""
    spark = messages.sparkSession
    folder = f"load={load_date}-{uuid.uuid4().hex[:8]}"
    path = lambda name: os.path.join(table_dir, folder, name)
    good = decode(messages).filter("well_formed").select(
        "sensor_id", F.col("timestamp").alias("ts"), "metric", F.col("reading").alias("value"), *ORDER)
    (good.groupBy(*KEYS).agg(F.max(F.struct(*ORDER, "value")).alias("_new"), F.count(F.lit(1)).alias("_n"))
     .withColumn("date_day", F.to_date("ts")).write.parquet(path("arrived")))
    arrived_rows = spark.read.parquet(path("arrived"))
    n_messages, days = arrived_rows.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.collect_set("date_day")).first()
    report = {"readings_added": 0, "readings_changed": 0, "hours_added": 0, "hours_restated": 0}
    if days:
        stored = read_loaded(spark, table_dir, "readings", days)
        both = (arrived_rows.select(*KEYS, "date_day", "_new", F.lit(None).cast("struct<value:double>").alias("_old"))
                .unionByName(stored.select(*KEYS, "date_day", F.struct(*ORDER, "value").cast(arrived_rows.schema["_new"].dataType).alias("_new"),
                                           F.struct("value").alias("_old"))))
        merged = both.groupBy(*KEYS, "date_day").agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
        write_partitioned(merged.select(*KEYS, "_new.value", *[f"_new.{c}" for c in ORDER], F.col("_old").isNull().alias("added"),
                                        (F.col("_old").isNotNull() & ~F.col("_old.value").eqNullSafe(F.col("_new.value"))).alias("changed"),
                                        "date_day"), path("readings"), ["date_day"])
        merged = spark.read.parquet(path("readings"))
        by_hour = merged.groupBy("metric", hour_start("ts").alias("hour_ts"), "date_day").agg(
            F.avg("value").alias("mean"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
            F.count(F.lit(1)).alias("readings"), F.count_if("added").alias("added"), F.count_if("changed").alias("changed"))
        affected = by_hour.filter((F.col("added") > 0) | (F.col("changed") > 0))
        others = read_loaded(spark, table_dir, "hours", days).join(affected, ["metric", "hour_ts"], "left_anti")
        write_partitioned(affected.unionByName(others, allowMissingColumns=True), path("hours"), ["date_day"])
        first = F.col("added") == F.col("readings")
        report = spark.read.parquet(path("hours")).filter(F.col("added").isNotNull()).agg(
            F.coalesce(F.sum("added"), F.lit(0)).alias("readings_added"), F.coalesce(F.sum("changed"), F.lit(0)).alias("readings_changed"),
            F.count_if(first).alias("hours_added"), F.count_if(~first).alias("hours_restated")).first().asDict()
    number = load_records(spark, table_dir).count()
    spark.createDataFrame([(number, load_date, folder, days, n_messages, *report.values())], RECORD).coalesce(1).write.mode("append").parquet(
        os.path.join(table_dir, "loads"))


def load_new_days(messages: DataFrame, table_dir: str) -> DataFrame:
    """Load every date of the log that has no finished load yet, in order, and return the records of all loads."""
    spark = messages.sparkSession
    days = messages.select(F.to_date("broker_time").alias("load_date")).distinct()
    for (day,) in days.join(load_records(spark, table_dir), "load_date", "left_anti").orderBy("load_date").collect():
        load(arrived_on(messages, day), day, table_dir)
    return load_records(spark, table_dir)


def daily_incremental_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What each daily load of the message log added and what its late messages changed. With an
    ``output_dir`` of an earlier run, only new dates are loaded."""
    loads = load_new_days(Tables(spark, data_dir)("gateway_messages"), output_dir or scratch_path(spark, "daily-load"))
    return loads.select("load_date", "n_messages", "readings_added", "readings_changed", "hours_added", "hours_restated")
