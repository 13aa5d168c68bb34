"""Declared schemas of the raw feeds and reference tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRAFFIC = _schema(
    ("sensor_id", S), ("timestamp", TS), ("location_lat", D), ("location_lon", D),
    ("vehicle_count", I), ("avg_speed", D), ("congestion_level", S), ("road_type", S))

AIR_QUALITY = _schema(
    ("sensor_id", S), ("timestamp", TS), ("location_lat", D), ("location_lon", D),
    ("pm25", D), ("pm10", D), ("no2", D), ("co", D), ("temperature", D), ("humidity", D))

WEATHER = _schema(
    ("station_id", S), ("timestamp", TS), ("location_lat", D), ("location_lon", D),
    ("temperature", D), ("humidity", D), ("wind_speed", D), ("wind_direction", D),
    ("precipitation", D), ("pressure", D))

ENERGY = _schema(
    ("meter_id", S), ("timestamp", TS), ("building_type", S), ("location_lat", D),
    ("location_lon", D), ("power_consumption", D), ("voltage", D), ("current", D),
    ("power_factor", D))

ZONES = _schema(
    ("zone_id", S), ("zone_name", S), ("zone_type", S), ("lat_min", D), ("lat_max", D),
    ("lon_min", D), ("lon_max", D), ("population", I))

# Expected raw schema of each dataset, keyed by the dataset's report name.
EXPECTED = {
    "traffic": TRAFFIC,
    "air_quality": AIR_QUALITY,
    "weather": WEATHER,
    "energy": ENERGY,
    "zones": ZONES,
}



def _as_text(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, S if f.name == column else f.dataType) for f in schema])


# Schemas under which the raw datasets are read: as the devices send them, with the air
# feed's times and the energy feed's voltages still text.
RAW = EXPECTED | {"air_quality": _as_text(AIR_QUALITY, "timestamp"), "energy": _as_text(ENERGY, "voltage")}

# Numeric measures of each feed (voltage arrives as text and is converted).
MEASURES = {
    "traffic": ("vehicle_count", "avg_speed"),
    "air_quality": ("pm25", "pm10", "no2", "co", "temperature", "humidity"),
    "weather": ("temperature", "humidity", "wind_speed", "wind_direction", "precipitation", "pressure"),
    "energy": ("power_consumption", "voltage", "current", "power_factor"),
}

# Unit of each measure in the long readings table.
UNITS = {
    "vehicle_count": "vehicles", "avg_speed": "km/h",
    "pm25": "ug/m3", "pm10": "ug/m3", "no2": "ug/m3", "co": "mg/m3",
    "temperature": "degC", "humidity": "%", "wind_speed": "m/s", "wind_direction": "deg",
    "precipitation": "mm", "pressure": "hPa",
    "power_consumption": "kW", "voltage": "V", "current": "A", "power_factor": "ratio",
}

# Valid ranges per measure, bounds inclusive; None means unbounded. Measures not
# listed must be non-negative.
VALID_RANGES = {
    "avg_speed": (0.0, 100.0),
    "vehicle_count": (0.0, None),
    "pm25": (0.0, 500.0),
    "temperature": (-50.0, 50.0),
    "humidity": (0.0, 100.0),
    "wind_direction": (0.0, 360.0),
    "power_factor": (0.0, 1.0),
}


def valid_range(measure: str):
    return VALID_RANGES.get(measure, (0.0, None))
