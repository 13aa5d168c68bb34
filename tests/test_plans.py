"""Physical plan checks: pruning and pushdown reach the scan, zone mapping is a
broadcast hash join on grid cells, per-device sequences are split by time block,
and no job falls back to a cartesian product or a row-at-a-time Python UDF."""

import pytest

from citysense.plans import dashboard, day_one, network, series, warehouse
from conftest import folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark):
    p = plan(day_one.traffic_by_hour(spark, folder("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,vehicle_count:int>" in p
    assert "PushedFilters: [IsNotNull(timestamp)]" in p


def test_zone_mapping_is_a_broadcast_equi_join(spark):
    p = plan(day_one.zone_type_distribution(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_sequences_partition_by_device_and_block(spark):
    p = plan(series.interpolate_short_gaps(spark, folder("sf0.001")))
    assert "hashpartitioning(sensor_id#" in p and "_blk" in p


@pytest.mark.parametrize("job", [
    day_one.valid_traffic_by_zone_hour, series.rolling_stats,
    network.correlation_decay, network.missingness_correlation, warehouse.completeness_check,
    warehouse.current_sensor_status, dashboard.zone_features, dashboard.operations_kpis,
])
def test_no_cartesian_or_python_rows(spark, job):
    p = plan(job(spark, folder("sf0.001")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p


@pytest.mark.parametrize("job", [network.missingness_correlation, network.propagation_delay, network.redundant_sensors, network.sensor_influence, network.correlation_decay, network.air_pairs, network.zone_correlations])
def test_device_pairs_are_compared_without_joining_their_hours(spark, job):
    assert "FlatMapGroupsInArrow" in plan(job(spark, folder("sf0.001")))
