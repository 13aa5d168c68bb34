"""Mapping positions to city zones (point-in-box with inclusive bounds).

A plain theta join compares every reading with every zone. Instead each zone is
listed under the grid cells its box touches, the cells are grouped into one row
per cell holding that cell's zones sorted by zone_id, and readings look up their
own cell by equality. The per-cell table is small and bounded by the zone table,
so it is broadcast after a size check and the reading side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.functions.geo import cell_of
from citysense.operators.joins import bounded_broadcast

ZONE_FIELDS = ("zone_id", "zone_name", "zone_type")
DEFAULT_CELL_DEG = 0.05


def zone_cells(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per grid cell with the sorted array of zones whose box touches it."""
    fields = list(ZONE_FIELDS) + [c for c in extra if c not in ZONE_FIELDS]
    z = zones.select(
        *fields, "lat_min", "lat_max", "lon_min", "lon_max",
        F.explode(F.sequence(cell_of("lat_min", cell_deg), cell_of("lat_max", cell_deg))).alias("_lat_cell"),
    ).withColumn(
        "_lon_cell",
        F.explode(F.sequence(cell_of("lon_min", cell_deg), cell_of("lon_max", cell_deg))))
    box = F.struct(*[F.col(c) for c in fields], "lat_min", "lat_max", "lon_min", "lon_max")
    return z.groupBy("_lat_cell", "_lon_cell").agg(F.array_sort(F.collect_list(box)).alias("_zones"))


def _inside(lat: Column, lon: Column):
    return lambda z: ((lat >= z["lat_min"]) & (lat <= z["lat_max"])
                      & (lon >= z["lon_min"]) & (lon <= z["lon_max"]))


def map_to_zones(df: DataFrame, zones: DataFrame, lat_col: str = "location_lat",
                 lon_col: str = "location_lon", mode: str = "all",
                 cell_deg: float = DEFAULT_CELL_DEG, extra: tuple[str, ...] = ()) -> DataFrame:
    """Append zone_id, zone_name, zone_type (and ``extra`` zone columns).

    mode="all": one output row per containing zone (an edge point gives two rows,
    a corner four); a row in no zone, or with a null position, appears once with
    null zone columns. mode="lowest": exactly one row per input row, carrying the
    containing zone with the smallest zone_id.
    """
    fields = list(ZONE_FIELDS) + [c for c in extra if c not in ZONE_FIELDS]
    cells = bounded_broadcast(zone_cells(zones, cell_deg, tuple(fields)))
    lat, lon = F.col(lat_col), F.col(lon_col)
    probe = df.withColumns({"_lat_cell": cell_of(lat, cell_deg), "_lon_cell": cell_of(lon, cell_deg)})
    joined = probe.join(cells, ["_lat_cell", "_lon_cell"], "left")
    hits = F.filter(F.col("_zones"), _inside(lat, lon))
    base_cols = [c for c in df.columns]
    if mode == "lowest":
        out = joined.withColumn("_zone", F.try_element_at(hits, F.lit(1)))
    elif mode == "all":
        out = joined.withColumn("_zone", F.explode_outer(hits))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.select(*base_cols, *[F.col("_zone")[c].alias(c) for c in fields])
