"""Round trips through the raw formats and the table maintenance writers."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citysense.functions.geo import LATITUDE, LONGITUDE, to_decimal_degrees
from citysense.plans.day_one import compare_rows, row_differences
from citysense.sources import schemas
from citysense.sources.readers import read_csv, read_exact, read_json, read_with_schema, write_csv, write_exact
from citysense.sources.sinks import compact_clustered, delete_expired_partitions, files_for, overwrite_partitions
from citysense.sources.tables import Tables
from conftest import folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_and_json_round_trip_under_declared_schema(spark, tmp_path):
    tr = Tables(spark, folder("odd")).traffic()
    write_csv(tr, str(tmp_path / "csv"))
    back = read_with_schema(spark, str(tmp_path / "csv"), schemas.TRAFFIC, "csv")
    assert back.schema == schemas.TRAFFIC
    assert _rows(back) == _rows(tr)
    tr.write.json(str(tmp_path / "json"))
    assert _rows(read_json(spark, str(tmp_path / "json"), schemas.TRAFFIC)) == _rows(tr)
    inferred = read_csv(spark, str(tmp_path / "csv"))
    assert inferred.count() == tr.count()


def test_partition_overwrite_touches_only_its_partitions(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "m int, v string")
    path = str(tmp_path / "t")
    overwrite_partitions(df, path, ["m"])
    overwrite_partitions(spark.createDataFrame([(2, "B")], "m int, v string"), path, ["m"])
    assert _rows(spark.read.parquet(path).select("m", "v")) == [(1, "a"), (2, "B"), (3, "c")]


def test_retention_deletes_whole_old_partitions(spark, tmp_path):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2025, 3, d), d) for d in (1, 10, 20)] + [(None, 0)], "date_day date, v int")
    path = str(tmp_path / "r")
    df.write.partitionBy("date_day").parquet(path)
    removed = delete_expired_partitions(spark, path, "date_day", dt.date(2025, 3, 10))
    assert sorted(removed) == ["2025-03-01", "__HIVE_DEFAULT_PARTITION__"]
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [10, 20]


def test_compaction_keeps_rows_and_sorts_files(spark, tmp_path):
    tr = Tables(spark, folder("odd")).traffic()
    path = str(tmp_path / "c")
    compact_clustered(tr, path, ["sensor_id", "timestamp"], target_files=4, max_records_per_file=5000)
    back = spark.read.parquet(path)
    assert _rows(back) == _rows(tr)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 4 + tr.count() // 5000 + 1
    per_file = back.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("sensor_id").alias("lo"), F.max("sensor_id").alias("hi")).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi is None or b.lo is None or a.hi <= b.lo


def test_compaction_gives_each_task_about_one_file(spark, tmp_path):
    path = str(tmp_path / "c")
    compact_clustered(spark.range(30_000).withColumn("k", F.xxhash64("id")), path, ["k"], max_records_per_file=3000)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    tasks = {f.split("-")[1] for f in files}
    assert spark.read.parquet(path).count() == 30_000
    assert len(tasks) >= 10 and len(files) <= len(tasks) + 3


def test_coordinates_to_decimal_degrees(spark):
    # made-up coordinate texts
    place = 51 + 13 / 60 + 40.75 / 3600
    latitudes = {"51.230671": 51.230671, " 51.230671 N ": 51.230671, "51.23067n": 51.23067, "51.5S": -51.5, "-51.5": -51.5, "90": 90.0, "51 N": 51.0,
                 "51°13'40.75\"N": place, "51° 13′ 40.75″ N": place, "51 13 40.75 n": place, "51:13:40.75": place, "-51:13:40.75": -place,
                 "51°30'00\"N": 51.5, "51°13'40.75\" s": -place, "0 0 0": 0.0}
    rejected = ["-51.5 S", "51.5 E", "90.0001", "90:00:01", "51:60:00", "51:10:60", "51.5:10:10", "51:10.5:10", "51:13", "4,3712", "n/a", "", " ", None,
                "51.5 N 4", "+51.5", "51.", ".5", "1e1", "NaN", "51°"]
    texts = [*latitudes, *rejected]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in df.select("i", to_decimal_degrees("t", LATITUDE).alias("d")).orderBy("i").collect()]
    assert got[len(latitudes):] == [None] * len(rejected)
    assert all(abs(g - w) < 1e-12 for g, w in zip(got, latitudes.values()))
    longitudes = spark.createDataFrame([("179:59:59.9W",), ("181",), ("4 N",)], "t string")
    assert [r.d and round(r.d, 4) for r in longitudes.select(to_decimal_degrees("t", LONGITUDE).alias("d")).collect()] == [-180.0, None, None]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_are_lossless(spark, tmp_path, file_format):
    # deliberately awkward values, made up for the test
    texts = [None, "", " ", " a ", "a,b", '"', '\\"', "\\", "\\N", "\\n", "\n", "\r\n", "\r", "a\\\nb", "'", "é 你 \u2028", "null", "NaN", "#x", "\t"]
    numbers = [None, 0.1 + 0.2, float("nan"), float("inf"), -1e-300, 5e-324, 1.7976931348623157e308]
    times = [None, dt.datetime(1970, 1, 1), dt.datetime(2025, 3, 1, 1, 2, 3, 456789)]
    rows = [(t, numbers[i % 7], times[i % 3], i if i % 4 else None) for i, t in enumerate(texts * 2)] + [(None,) * 4] * 3
    df = spark.createDataFrame(rows, "t string, d double, at timestamp_ntz, n int")
    path = write_exact(df, str(tmp_path / "out"), file_format)
    back = read_exact(spark, path, df.schema, file_format)
    assert back.count() == len(rows)
    assert tuple(row_differences(df, back).first()) == (0, 0)
    assert tuple(row_differences(df, back.filter("n is not null or t is not null").union(df.limit(2))).first()) == (4, 1)


def test_tables_are_compared_in_one_pass(spark):
    left, less, more = (spark.createDataFrame(rows, "a int, b string") for rows in (
        [(1, "x"), (1, "x"), (None, None)], [(1, "x")], [(None, None), (1, "x"), (1, "x"), (2, None)]))
    found = compare_rows(left, {"less": less, "more": more})
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(a") == 1
    assert sorted(map(tuple, found.collect())) == [("less", 3, 1, 2, 0), ("more", 3, 4, 0, 1)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_files_are_compressed(spark, tmp_path, file_format):
    path = write_exact(spark.range(20_000).selectExpr("id", "'the same text' AS t"), str(tmp_path / "out"), file_format)
    size = sum(f.stat().st_size for f in Path(path).glob("part-*"))
    assert 0 < size < 20_000 * len("the same text")


def test_file_count_follows_the_size(spark):
    traffic = Tables(spark, folder("sf0.001")).traffic()
    assert files_for(traffic) == 1 and files_for(traffic, file_bytes=10_000) > 3
    assert files_for(spark.createDataFrame([(1,)] * 10, "a int").rdd.toDF(), file_records=4) == 3
