"""Threshold alerts: breach episodes, their context and the responses they trigger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysense.operators.joins import bounded_broadcast
from citysense.operators.sequence import member_runs, time_block, with_previous
from citysense.functions.timeparts import epoch_seconds, hour_start


def breach_distance(value, lower, upper):
    """How far a value lies outside [lower, upper] (null limits unchecked); positive on breach."""
    below = F.when(lower.isNotNull(), lower - value)
    above = F.when(upper.isNotNull(), value - upper)
    return F.greatest(below, above)


def against_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings with each rule that watches them, their ``_dist`` outside its limits and ``_breach``."""
    r = bounded_broadcast(rules.select("rule_id", "sensor_type", "metric", "lower_limit", "upper_limit",
                                       "severity"))
    dist = breach_distance(F.col("value"), F.col("lower_limit"), F.col("upper_limit"))
    return (readings.join(r, ["sensor_type", "metric"]).withColumn("_dist", dist)
            .withColumn("_breach", F.coalesce(F.col("_dist") > 0, F.lit(False))))


def alert_episodes(readings: DataFrame, rules: DataFrame, block_seconds: int = 6 * 3600,
                   first: Sequence[str] = ()) -> DataFrame:
    """Per rule and device, maximal runs of consecutive breaching readings.

    ``readings`` is (device_id, sensor_type, metric, timestamp, value, _order) with one
    row per device, metric and time; ``rules`` is the rule table. Returns rule_id,
    device_id, severity, start_ts, end_ts, n_readings, peak (the most extreme value) and the
    columns ``first`` of the episode's first reading."""
    ep = member_runs(against_rules(readings, rules), ["rule_id", "device_id"], [F.col("timestamp"), F.col("_order")],
                     time_block("timestamp", block_seconds), F.col("_breach"),
                     [F.first("severity").alias("severity"), F.min("timestamp").alias("start_ts"),
                      F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("n_readings"),
                      F.max_by("value", F.struct("_dist", "timestamp")).alias("peak"),
                      *[F.min_by(c, "timestamp").alias(c) for c in first]])
    return ep.select("rule_id", "device_id", "severity", "start_ts", "end_ts", "n_readings", "peak", *first)


def corroboration(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per episode, the other devices of its zone with a reading in the clock hour of its start
    (``n_peers``) and those of them that broke the same rule in that hour (``n_confirming``).

    ``readings`` also has zone_id; an episode without a zone has no peers. Devices are counted once
    per rule, zone and hour. The episode's own device is always among them, and in breach, so it is
    taken off both counts and devices never have to be joined with each other."""
    place = ["rule_id", "zone_id", "_hour"]
    seen = (against_rules(readings.filter(F.col("zone_id").isNotNull()), rules)
            .groupBy("rule_id", "zone_id", hour_start("timestamp").alias("_hour"), "device_id")
            .agg(F.max("_breach").alias("_breach"))
            .groupBy(*place).agg(F.count(F.lit(1)).alias("_devices"), F.count_if("_breach").alias("_breaching")))
    episodes = alert_episodes(readings, rules, first=["zone_id"]).withColumn("_hour", hour_start("start_ts"))
    others = lambda c: F.coalesce(F.col(c) - 1, F.lit(0)).cast("long")
    return (episodes.join(seen, place, "left")
            .select("rule_id", "device_id", "start_ts", "zone_id", others("_devices").alias("n_peers"),
                    others("_breaching").alias("n_confirming"))
            .withColumn("confirming_share", F.try_divide("n_confirming", "n_peers")))


def episode_context(episodes: DataFrame, readings: DataFrame, span_hours: int = 6) -> DataFrame:
    """Mean and count of the device's readings of the rule's metric in the span hours
    before each episode start and after its end.

    Time is cut into blocks of the span, so each of these stretches is the end of one block and the
    start of the next. Both are running totals at a mark set among the block's readings. Readings are
    never joined with episodes, whose pairs would grow with the square of a busy device's rate."""
    span = span_hours * 3600
    start, end = epoch_seconds("start_ts"), epoch_seconds("end_ts")
    block = lambda at: F.floor(at / span).cast("long")

    def mark(side: str, at, shift: int, place: int, later: bool):
        """A mark ``shift`` spans from ``at``, just before (-1) or after (1) a reading of that time."""
        return F.struct(F.lit(side).alias("_side"), (at + shift * span).alias("_t"), (block(at) + shift).alias("_b"),
                        F.lit(place).alias("_place"), F.lit(later).alias("_later"))

    marks = episodes.select("rule_id", "device_id", "metric", "start_ts", F.inline(F.array(
        mark("before", start, -1, -1, True), mark("before", start, 0, -1, False),
        mark("after", end, 0, 1, True), mark("after", end, 1, 1, False))))
    t = epoch_seconds("timestamp")
    rows = readings.select("device_id", "metric", t.alias("_t"), block(t).alias("_b"), F.lit(0).alias("_place"), "value")
    blocks = Window.partitionBy("device_id", "metric", "_b")
    past = (Window.unboundedPreceding, Window.currentRow)
    earlier = blocks.orderBy("_t", "_place").rowsBetween(*past)
    later = blocks.orderBy(F.col("_t").desc(), F.col("_place").desc()).rowsBetween(*past)
    total = lambda w: F.struct(F.sum("value").over(w).alias("sum"), F.count("value").over(w).alias("n"))
    found = (rows.unionByName(marks, allowMissingColumns=True).withColumns({"_earlier": total(earlier), "_after": total(later)})
             .filter(F.col("_side").isNotNull()).withColumn("_total", F.when(F.col("_later"), F.col("_after")).otherwise(F.col("_earlier"))))
    of = lambda side, field: F.sum(F.when(F.col("_side") == side, F.col(f"_total.{field}")))
    return found.groupBy("rule_id", "device_id", "start_ts").agg(*[c for side in ("before", "after") for c in (
        F.try_divide(of(side, "sum"), of(side, "n")).alias(f"mean_{side}"), of(side, "n").alias(f"n_{side}"))])


def fire_after_quiet(episodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Episodes that fire: the first per rule and device, or starting at least the
    rule's quiet period after the end of the previous episode (fired or not)."""
    r = bounded_broadcast(rules.select("rule_id", "quiet_minutes", "action"))
    e = episodes.join(r, "rule_id")
    p = with_previous(e, ["rule_id", "device_id"], [F.col("start_ts")], time_block("start_ts", 7 * 86400),
                      ["end_ts"], prefix="prev_")
    gap = epoch_seconds("start_ts") - epoch_seconds("prev_end_ts")
    fires = F.col("prev_end_ts").isNull() | (gap >= F.col("quiet_minutes") * 60)
    return p.filter(fires).select("rule_id", "device_id", "start_ts", "action")
