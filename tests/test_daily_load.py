"""Daily loads of the message log, on made-up messages."""

import datetime as dt
import json

import pytest

from citysense.plans import daily_load
from citysense.plans.daily_load import arrived_on, load, load_new_days, read_loaded

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 3, 4)]


def message(offset, day, sensor, ts, value, seq):
    body = value if isinstance(value, str) else json.dumps(
        {"sensor_id": sensor, "sensor_type": "traffic", "ts": ts, "metric": "avg_speed", "value": value, "seq": seq})
    return (0, offset, "readings", sensor, body, dt.datetime.combine(DAYS[day], dt.time(9)) + dt.timedelta(seconds=offset))


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        message(0, 0, "a", "2025-03-01T08:00:00Z", 10.0, 5),
        message(1, 0, "b", "2025-03-01T08:30:00Z", 20.0, None),
        message(2, 1, "a", "2025-03-01T08:00:00Z", 11.0, 4),     # older than what is stored
        message(3, 1, "b", "2025-03-01T08:30:00Z", 30.0, None),  # later without seq: replaces
        message(4, 1, "a", "2025-03-01T07:00:00Z", 12.0, 1),     # late, in an hour without readings
        message(5, 2, "a", None, "{broken", None),
        message(6, 3, "a", "2025-03-01T08:45:00Z", 40.0, 9),
        message(7, 3, "a", "2025-03-04T08:00:00Z", 50.0, 10),
        message(8, 3, "a", "2025-03-04T08:00:00Z", 50.0, 10),
    ], "msg_partition long, msg_offset long, topic string, msg_key string, value string, broker_time timestamp_ntz")


def contents(spark, path):
    return {name: sorted(map(tuple, read_loaded(spark, path, name).collect())) for name in ("readings", "hours")}


def reports(loads):
    return [tuple(r) for r in loads.orderBy("load_no").select(
        "load_date", "n_messages", "readings_added", "readings_changed", "hours_added", "hours_restated").collect()]


EXPECTED = [(DAYS[0], 2, 2, 0, 1, 0), (DAYS[1], 3, 1, 1, 1, 1), (DAYS[2], 0, 0, 0, 0, 0), (DAYS[3], 3, 2, 0, 1, 1)]


def test_daily_loads_report_late_changes_and_equal_a_single_load(spark, log, tmp_path):
    assert reports(load_new_days(log, str(tmp_path / "daily"))) == EXPECTED
    load(log, DAYS[0], str(tmp_path / "once"))
    daily = contents(spark, str(tmp_path / "daily"))
    assert daily == contents(spark, str(tmp_path / "once"))
    assert [r[3] for r in daily["readings"]] == [12.0, 10.0, 40.0, 50.0, 30.0]
    load(arrived_on(log, DAYS[1]), DAYS[1], str(tmp_path / "daily"))
    assert contents(spark, str(tmp_path / "daily")) == daily
    assert reports(daily_load.load_records(spark, str(tmp_path / "daily")))[-1] == (DAYS[1], 3, 0, 0, 0, 0)


def test_failed_load_is_resumed(spark, log, tmp_path, monkeypatch):
    write = daily_load.write_partitioned
    def failing(df, path, by):
        if path.endswith("hours") and str(DAYS[1]) in path:
            raise OSError("storage unavailable")
        return write(df, path, by)
    monkeypatch.setattr(daily_load, "write_partitioned", failing)
    with pytest.raises(OSError):
        load_new_days(log, str(tmp_path))
    monkeypatch.undo()
    assert reports(load_new_days(log, str(tmp_path))) == EXPECTED
