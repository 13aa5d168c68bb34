import os
import tempfile

import duckdb
import pytest

from citysense.session import build_session

TABLES = ["traffic_feed", "air_feed", "weather_feed", "energy_feed", "feed_messages",
          "sensor_registry", "city_zones", "sensor_types", "road_classes", "alert_rules",
          "city_calendar"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citysense-test-")
    s = build_session("local[8]", 8, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


def duck_for(path: str, ordered: bool = False):
    """DuckDB views over the tables of a folder; ``ordered`` adds each row's position
    in its file as ``file_row_number``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    opt = ", file_row_number = true" if ordered else ""
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet'{opt})")
    return con


_CONS = {}


def duck(name: str, ordered: bool = False):
    key = (name, ordered)
    if key not in _CONS:
        _CONS[key] = duck_for(folder(name), ordered)
    return _CONS[key]
