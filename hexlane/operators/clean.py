"""Cleaning: keep report rows of period days, place them in study areas, apply validity."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.operators.dims import areas_dim, envelope_filter, in_box, in_period_days
from hexlane.sources.raw import REPORT_NAMES

MMSI_MIN, MMSI_MAX = 100_000_000, 999_999_999
SOG_MAX = 40.0


#: What each value must be; null or NaN fails.
RULES = {
    "latitude": lambda: F.col("latitude").between(-90.0, 90.0),
    "longitude": lambda: F.col("longitude").between(-180.0, 180.0),
    "sog": lambda: F.col("sog").between(0.0, SOG_MAX),
    "mmsi": lambda: F.col("mmsi").between(MMSI_MIN, MMSI_MAX),
}


def is_valid() -> Column:
    """Validity rule: position on the globe, sog in [0, 40], nine-digit MMSI."""
    return reduce(and_, [rule() for rule in RULES.values()])


def assign_areas(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per raw row and study area whose closed box holds the point.

    Overlapping areas duplicate a row. Areas are looked up by the one-degree square of the
    point, so a report meets only the areas near it, however many there are. The box around
    all areas is also applied as a literal filter, so that Parquet statistics can skip row
    groups far from them.
    """
    dim = areas_dim(areas)
    lon, lat = F.col("longitude"), F.col("latitude")
    squares = dim.withColumn("_x", F.explode(F.sequence(F.floor("min_lon"), F.floor("max_lon"))))
    squares = squares.withColumn("_y", F.explode(F.sequence(F.floor("min_lat"), F.floor("max_lat"))))
    near = raw.where(envelope_filter(lon, lat, dim)).withColumns({"_x": F.floor(lon), "_y": F.floor(lat)}).join(squares.alias("a"), ["_x", "_y"])
    return near.where(in_box(lon, lat, {k: F.col(f"a.{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")})).drop("_x", "_y")


def clean_reports(raw: DataFrame, areas: DataFrame, periods: DataFrame, keep_resolution: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Clean typed reports per area and file day (the ingest output rows), with ``more`` columns of ``raw``."""
    placed = assign_areas(in_period_days(raw, periods), areas).where(is_valid())
    cols = ["area", "date", *REPORT_NAMES, *more]
    if keep_resolution:
        cols.append("resolution")
    return placed.select(*cols)
