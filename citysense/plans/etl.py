"""Batch cleaning and loading jobs: the day-two cleaning job with per-value lineage,
and the batch ETL that gates, conforms and upserts typed fact tables."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citysense.functions.numeric import quality_score
from citysense.functions.timeparts import ts_literal
from citysense.operators import timeseries as ts
from citysense.operators.joins import bounded_broadcast
from citysense.operators.quality import quality_gate
from citysense.operators.readings import conformed_feed
from citysense.operators.sequence import dealt_by_block, time_block
from citysense.operators.upsert import read_table, upsert
from citysense.session import run_folder, scratch_path
from citysense.sources.schemas import MEASURES, VALID_RANGES
from citysense.sources.sinks import write_parquet
from citysense.sources.tables import DEVICE_COL, FEED_LABEL, Tables

# Readings above this many kW are taken to have been sent in watts.
WATT_SUSPECT_KW = 1000.0


def clean_feeds_lineage(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00",
                        max_gap_minutes: float = 60.0) -> DataFrame:
    """Day-two cleaning of all feeds, one row per value with its lineage.

    Steps per feed: keep the last copy per device and time (table order); unpivot to
    one row per measure; convert power sent in watts to kW; fill null values by
    time-weighted interpolation across gaps shorter than ``max_gap_minutes``; cap values
    to their valid range. Each row records the original and cleaned value, whether it
    changed, the methods applied, a quality score and the processing time."""
    t = Tables(spark, data_dir)
    parts = []
    for table, label in FEED_LABEL.items():
        f = conformed_feed(t, table, with_order=True).filter(
            F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
        # Whole rows are dealt out once; they are deduplicated and filled where they are, and split into measures last.
        f = dealt_by_block(f, ["device_id"], [F.col("timestamp")], time_block("timestamp"))
        d = ts.dedupe_last(f, ["device_id", "_blk", "timestamp"], F.col("_order"), count_col="copies", together=True)
        measures = list(MEASURES[label])
        d = d.withColumns({f"_converted_{m}": F.when(F.col(m) > WATT_SUSPECT_KW, F.col(m) / 1000.0).otherwise(F.col(m))
                           if m == "power_consumption" else F.col(m) for m in measures})
        d = ts.interpolate_columns(d, "device_id", "timestamp", {f"_converted_{m}": (f"_filled_{m}", f"_flag_{m}") for m in measures},
                                   [F.col("timestamp"), F.col("_order")], max_gap_minutes * 60.0)
        parts.append(d.select("device_id", "sensor_type", "timestamp", "copies", F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("original_value"), F.col(f"_filled_{m}").alias("_filled"),
                     F.col(f"_flag_{m}").alias("filled_flag")) for m in measures]))))
    filled = parts[0]
    for p in parts[1:]:
        filled = filled.unionByName(p)
    watts = (F.col("measure") == "power_consumption") & (F.col("original_value") > WATT_SUSPECT_KW)
    v = F.col("_filled")
    lo_expr, hi_expr = F.lit(None).cast("double"), F.lit(None).cast("double")
    for m in set(sum((list(x) for x in MEASURES.values()), [])):
        lo, hi = VALID_RANGES.get(m, (0.0, None))
        lo_expr = F.when(F.col("measure") == m, F.lit(lo)).otherwise(lo_expr)
        hi_expr = F.when(F.col("measure") == m, F.lit(hi)).otherwise(hi_expr)
    below = v < F.coalesce(lo_expr, v)
    above = v > F.coalesce(hi_expr, v)
    capped = F.when(below, lo_expr).when(above, hi_expr).otherwise(v)
    out = filled.withColumns({"_watts": F.coalesce(watts, F.lit(False)),
                              "_capped": F.coalesce(below | above, F.lit(False)),
                              "cleaned_value": capped})
    methods = F.array_compact(F.array(
        F.when(F.col("copies") > 1, F.lit("deduplicated")),
        F.when(F.col("filled_flag"), F.lit("interpolated")),
        F.when(F.col("_watts"), F.lit("unit_converted")),
        F.when(F.col("_capped"), F.lit("capped"))))
    score = (F.when(F.col("cleaned_value").isNull(), 0.0).when(F.col("filled_flag"), 0.5)
             .when(F.col("_watts") | F.col("_capped"), 0.7).otherwise(1.0)).cast("decimal(3,2)")
    return out.select(
        F.col("sensor_type").alias("feed"), F.col("device_id").alias("sensor_id"), "timestamp", "measure",
        "original_value", "cleaned_value",
        (~F.col("original_value").eqNullSafe(F.col("cleaned_value"))).alias("changed"),
        methods.alias("methods"), score.alias("quality_score"), ts_literal(as_of).alias("processed_at"))


# Typed fact tables: column -> decimal type (others keep their type).
TYPED = {
    "traffic_feed": {"vehicle_count": "int", "avg_speed": "decimal(5,2)"},
    "air_feed": {"pm25": "decimal(8,3)", "pm10": "decimal(8,3)", "no2": "decimal(8,3)", "co": "decimal(8,4)",
                 "temperature": "decimal(5,2)", "humidity": "decimal(5,2)"},
    "weather_feed": {"temperature": "decimal(5,2)", "humidity": "decimal(5,2)", "wind_speed": "decimal(5,2)",
                     "wind_direction": "decimal(5,2)", "precipitation": "decimal(6,3)", "pressure": "decimal(7,2)"},
    "energy_feed": {"power_consumption": "decimal(10,3)", "voltage": "decimal(6,2)", "current": "decimal(8,3)",
                    "power_factor": "decimal(4,3)"},
}
EXTRA_COLS = {"traffic_feed": ("congestion_level", "road_type"),
              "energy_feed": ("building_type",)}


def batch_etl_typed_facts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          as_of: str = "2025-03-31 00:00:00") -> DataFrame:
    """Validate each feed, quarantine bad rows with reasons, conform the rest to the
    typed fact tables (decimal measures, quality score, created_at) and upsert them by
    device and time (the last copy in table order wins). Returns one summary row per
    feed: input, accepted and rejected rows and rows in the table afterwards; the
    same figures and the run time are appended to a run log. Quarantine and summary go
    to a folder per run, so a rerun into the same output folder adds a run and leaves
    the typed tables unchanged."""
    started = time.time()
    base = output_dir or scratch_path(spark, "typed_facts")
    run = run_folder()
    t = Tables(spark, data_dir)
    known = bounded_broadcast(t.registry().select(F.col("sensor_id").alias("_known")).distinct())
    summaries = []
    for table, label in FEED_LABEL.items():
        dev = DEVICE_COL[table]
        f = conformed_feed(t, table, with_order=True, keep=EXTRA_COLS.get(table, ()))
        f = f.join(known, F.col("device_id") == F.col("_known"), "left")
        rules = [("null_device", F.col("device_id").isNull()),
                 ("bad_timestamp", F.col("timestamp").isNull()
                  | (F.col("timestamp") < ts_literal("2000-01-01 00:00:00"))),
                 ("unknown_device", F.col("device_id").isNotNull() & F.col("_known").isNull())]
        for c, typ in TYPED[table].items():
            rules.append((f"overflow_{c}", F.col(c).isNotNull() & F.col(c).try_cast(typ).isNull()))
        # The feed is read and checked once; what follows reads the checked rows.
        observed = Observation(f"gate_{label}")
        checked = scratch_path(spark, f"checked_{label}")
        write_parquet(quality_gate(f, rules).drop("_known").observe(
            observed, F.count(F.lit(1)).alias("input_rows"), F.count_if("accepted").alias("accepted_rows")), checked)
        g = spark.read.parquet(checked)
        write_parquet(g.filter(~F.col("accepted")).select(
            F.lit(label).alias("feed"), "device_id", "timestamp", "failed_rules", "_order"),
            f"{base}/quarantine/{run}/{label}")
        ok = g.filter(F.col("accepted"))
        checks = []
        for m in MEASURES[label]:
            lo, hi = VALID_RANGES.get(m, (0.0, None))
            c = F.col(m)
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (c < lo)
            if hi is not None:
                bad = bad | (c > hi)
            checks.append((c.isNull().cast("int"), (c.isNotNull() & bad).cast("int")))
        missing = sum((a for a, _ in checks), F.lit(0))
        outl = sum((b for _, b in checks), F.lit(0))
        typed = ok.select(
            F.col("device_id").alias(dev), "timestamp",
            *[F.col(c).try_cast(TYPED[table][c]).alias(c) if c in TYPED[table] else F.col(c)
              for c in list(MEASURES[label]) + list(EXTRA_COLS.get(table, ())) if c not in (dev, "timestamp")],
            quality_score(missing, F.lit(len(checks)), outl).alias("quality_score"),
            ts_literal(as_of).alias("created_at"), F.to_date("timestamp").alias("date_day"), F.col("_order"))
        upsert(spark, f"{base}/{label}", typed, [dev, "timestamp"], order_col="_order", partition_by=["date_day"])
        stored = read_table(spark, f"{base}/{label}")
        counts = observed.get
        summaries.append((label, counts["input_rows"], counts["accepted_rows"], counts["input_rows"] - counts["accepted_rows"], stored.count()))
    out = spark.createDataFrame(summaries, "feed string, input_rows long, accepted_rows long, rejected_rows long, table_rows long").coalesce(1)
    write_parquet(out, f"{base}/summary/{run}")
    result = spark.read.parquet(f"{base}/summary/{run}")
    log = result.withColumns({"run_at": F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)),
                              "seconds": F.lit(time.time() - started)})
    write_parquet(log, f"{base}/run_log", mode="append")
    return result.select("feed", "input_rows", "accepted_rows", "rejected_rows", "table_rows")
