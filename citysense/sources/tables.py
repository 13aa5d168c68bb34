"""Loading the city tables from a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Feeds can
carry repeats and re-sent corrections whose meaning depends on arrival order, so
``load`` can attach ``_order``: a sortable (file, row index) pair that identifies
where a row sits in the stored table, independent of how Spark splits the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.session import prepare

FEEDS = ("traffic_feed", "air_feed", "weather_feed", "energy_feed")

# Feed name used in reports, and the device id column of each feed.
FEED_LABEL = {
    "traffic_feed": "traffic",
    "air_feed": "air_quality",
    "weather_feed": "weather",
    "energy_feed": "energy",
}
DEVICE_COL = {
    "traffic_feed": "sensor_id",
    "air_feed": "sensor_id",
    "weather_feed": "station_id",
    "energy_feed": "meter_id",
}

ORDER_COL = "_order"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read a table; ``with_order`` adds ``_order``, the row's place in the stored table.

    That is (file path, row index), whatever the number of files, so feeds can be combined."""
    prepare(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if with_order:
        order = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        df = df.withColumn(ORDER_COL, order)
    return df


def order_col() -> Column:
    return F.col(ORDER_COL)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def __call__(self, name: str, with_order: bool = False) -> DataFrame:
        return load(self.spark, self.data_dir, name, with_order)

    def traffic(self, with_order: bool = False) -> DataFrame:
        return self("traffic_feed", with_order)

    def air(self, with_order: bool = False) -> DataFrame:
        return self("air_feed", with_order)

    def weather(self, with_order: bool = False) -> DataFrame:
        return self("weather_feed", with_order)

    def energy(self, with_order: bool = False) -> DataFrame:
        return self("energy_feed", with_order)

    def zones(self) -> DataFrame:
        return self("city_zones")

    def registry(self) -> DataFrame:
        return self("sensor_registry")

    def sensor_types(self) -> DataFrame:
        return self("sensor_types")

    def road_classes(self) -> DataFrame:
        return self("road_classes")

    def alert_rules(self) -> DataFrame:
        return self("alert_rules")

    def calendar(self) -> DataFrame:
        return self("city_calendar")

    def messages(self) -> DataFrame:
        return self("feed_messages")
