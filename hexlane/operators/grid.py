"""Hexagon grid aggregates of clean reports per study area and period.

Every grid carries the same exact metrics: distinct vessels, pings (repeats
included), exact median speed and mean speed. Vessels and medians are aggregated
apart: together they would need a list of speeds for every vessel in every cell.
Apart, speeds are first counted by value, and as they have one decimal, a cell
has a few hundred counts at most, however many reports it gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.functions.cells import cell_hex, latlng_to_cell
from hexlane.operators.dims import with_category, with_periods

AREA_PERIOD = ("area", "period")
CELL_KEY = ("area", "period", "cell")
METRIC_NAMES = ("vessels", "pings", "median_sog", "avg_sog")
#: What grids and tracks read of each indexed report.
GRID_INPUTS = ("area", "date", "cell", "mmsi", "base_date_time", "sog", "vessel_type")


def _vessel_metrics() -> list[Column]:
    return [F.count_distinct("mmsi").alias("vessels"), F.avg("sog").alias("avg_sog")]


def _speed_metrics() -> list[Column]:
    """Pings and median speed from how many ``reports`` had each ``sog``."""
    return [F.sum("reports").alias("pings"), F.percentile("sog", F.lit(0.5), F.col("reports")).alias("median_sog")]


def _joined(vessels: DataFrame, speeds: DataFrame, keys: list[str]) -> DataFrame:
    """Both halves of a grid side by side; null is a key like any other."""
    seen = vessels.select(*[F.col(k).alias(f"_{k}") for k in keys], "vessels", "avg_sog")
    return speeds.join(seen, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).select(*keys, *METRIC_NAMES)


def grid_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The four metrics for each group of ``keys``."""
    vessels = rows.groupBy(*keys).agg(*_vessel_metrics())
    speeds = rows.groupBy(*keys, "sog").agg(F.count("*").alias("reports")).groupBy(*keys).agg(*_speed_metrics())
    return _joined(vessels, speeds, list(keys))


def index_reports(clean: DataFrame) -> DataFrame:
    """Add the H3 ``cell`` of each clean report at its area's resolution.

    ``clean`` must carry a ``resolution`` column (see ``clean_reports``).
    """
    return clean.withColumn(
        "cell", latlng_to_cell(F.col("latitude"), F.col("longitude"), F.col("resolution"))
    )


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("bigint")


def grid_cells(indexed: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per area, period and occupied cell with the four metrics."""
    g = grid_by(with_periods(indexed, periods), *CELL_KEY)
    return g.select(*CELL_KEY, cell_hex(F.col("cell")).alias("cell_hex"), *METRIC_NAMES)


def grid_cells_by_type(indexed: DataFrame, periods: DataFrame, type_codes: DataFrame) -> DataFrame:
    """One row per area, period, cell and vessel category."""
    rows = with_category(with_periods(indexed, periods), type_codes)
    g = grid_by(rows, *CELL_KEY, "category")
    return g.select(*CELL_KEY, cell_hex(F.col("cell")).alias("cell_hex"), "category", *METRIC_NAMES)


def grid_cells_by_hour(indexed: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per area, period, cell and hour of day (null hour is its own group)."""
    rows = with_periods(indexed, periods).withColumn("hour", hour_of(F.col("base_date_time")))
    g = grid_by(rows, *CELL_KEY, "hour")
    return g.select(*CELL_KEY, cell_hex(F.col("cell")).alias("cell_hex"), "hour", *METRIC_NAMES)


def grid_sets(indexed: DataFrame, periods: DataFrame, type_codes: DataFrame) -> DataFrame:
    """The all-traffic and per-category grids in one table.

    ``_gid`` is 1 for all-traffic rows (category null) and 0 for per-category rows. Callers
    stage ``indexed``, which is read for vessels and for speeds, and the result if they
    read both grids (see ``hexlane.session.stage``).
    """
    rows = with_category(with_periods(indexed, periods), type_codes)
    sets, keys = [list(CELL_KEY), [*CELL_KEY, "category"]], [*CELL_KEY, "category"]
    group = F.grouping_id().alias("_gid")
    vessels = rows.groupingSets(sets, *keys).agg(*_vessel_metrics(), group)
    reports = rows.groupBy(*keys, "sog").agg(F.count("*").alias("reports"))
    speeds = reports.groupingSets(sets, *keys).agg(*_speed_metrics(), group)
    return _joined(vessels, speeds, [*keys, "_gid"]).withColumn("cell_hex", cell_hex(F.col("cell")))


def split_grid_sets(g: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = g.where(F.col("_gid") == 1).select(*CELL_KEY, "cell_hex", *METRIC_NAMES)
    by_type = g.where(F.col("_gid") == 0).select(*CELL_KEY, "cell_hex", "category", *METRIC_NAMES)
    return cells, by_type
