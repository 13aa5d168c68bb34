"""Loading the readings fact: the last copy of a reading wins, and feed rows travel whole."""

import datetime as dt

from citysense.plans import warehouse
from citysense.sources.schemas import MEASURES
from citysense.sources.tables import DEVICE_COL, FEED_LABEL

T = dt.datetime(2025, 3, 2, 8)


def _feeds(spark, folder):
    """Made-up feeds: device "x" reports twice at one time in each, its measures first 1, then 2 or null."""
    for table, label in FEED_LABEL.items():
        time = "string" if table == "air_feed" else "timestamp_ntz"
        rows = [("x", str(T) if table == "air_feed" else T, *[None if v == 2 and i else v for i, _ in enumerate(MEASURES[label])]) for v in (1.0, 2.0)]
        columns = ", ".join([f"{DEVICE_COL[table]} string", f"timestamp {time}", *[f"{m} double" for m in MEASURES[label]]])
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_last_known_value_of_each_measure_is_loaded(spark, tmp_path):
    rows = warehouse.sensor_readings_fact(spark, _feeds(spark, tmp_path)).collect()
    got = {r.measurement_type: float(r.value) for r in rows}
    assert len(rows) == len(got) == len({m for ms in MEASURES.values() for m in ms})
    last = {m: 2.0 if i == 0 else 1.0 for label in ("air_quality", "energy", "traffic", "weather") for i, m in enumerate(MEASURES[label])}
    assert got == last


def test_feed_rows_are_moved_before_their_measures_are_split(spark, tmp_path):
    plan = warehouse.fact_rows(spark, _feeds(spark, tmp_path))[0]._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and plan.index("Generate inline") < plan.index("Exchange hashpartitioning") and "Expand" not in plan
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]
