"""Components of long chains, and scores on the border between two roundings."""

from decimal import Decimal

from pyspark.sql import functions as F

from citysense.functions.numeric import quality_score
from citysense.operators.correlation import connected_components


def test_a_long_chain_is_one_component(spark):
    sensors = spark.createDataFrame([(f"s{i:03}",) for i in range(302)], "sensor_id string")
    chain = spark.createDataFrame([(f"s{i:03}", f"s{i + 1:03}") for i in range(299)], "sensor_a string, sensor_b string")
    rows = connected_components(sensors, chain).collect()
    assert {(r["cluster_id"], r["cluster_size"]) for r in rows} == {("s000", 300), ("s300", 1), ("s301", 1)}


def test_quality_score_rounds_half_up(spark):
    row = spark.range(1).select(quality_score(F.lit(2), F.lit(20), F.lit(1)).alias("score")).first()
    assert row["score"] == Decimal("0.94")
