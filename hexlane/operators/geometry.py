"""Cell geometry columns: hex id, resolution, centre, boundary, outline text, parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.functions.cells import cell_boundary, cell_centre, cell_hex, cell_parent, cell_resolution, ring_wkt
from hexlane.operators.reports import top_k


def cell_geometry(cells: DataFrame, parent_res: int = 6) -> DataFrame:
    """One row per distinct cell id with its geometry."""
    d = cells.select("cell").distinct()
    c = d.select(
        "cell", cell_hex(F.col("cell")).alias("cell_hex"), cell_resolution(F.col("cell")).alias("res"),
        cell_centre(F.col("cell")).alias("_c"), cell_boundary(F.col("cell")).alias("boundary"),
        cell_parent(F.col("cell"), parent_res).alias("parent"),
    )
    return c.select(
        "cell", "cell_hex", "res", F.col("_c.lat").alias("lat"), F.col("_c.lng").alias("lng"),
        "boundary", ring_wkt(F.col("boundary")).alias("wkt"), "parent",
    )


def with_centre(df: DataFrame, digits: int | None = None) -> DataFrame:
    c = df.withColumn("_c", cell_centre(F.col("cell")))
    lat, lng = F.col("_c.lat"), F.col("_c.lng")
    if digits is not None:
        lat, lng = F.round(lat, digits), F.round(lng, digits)
    return c.withColumn("lat", lat).withColumn("lng", lng).drop("_c")


def top_cells_located(cells: DataFrame, k: int = 20) -> DataFrame:
    """Top cells by vessels with centres; the centre is computed only for the kept rows."""
    t = top_k(cells, k, [F.col("vessels").desc(), F.col("cell").asc()])
    t = with_centre(t, 5)
    return t.select("area", "period", "rank", "cell", "cell_hex", "vessels", "pings", "median_sog", "avg_sog", "lat", "lng")


def top_commercial_located(by_type: DataFrame, k: int = 20) -> DataFrame:
    from hexlane.operators.dims import is_commercial

    rows = by_type.where(is_commercial(F.col("category")))
    t = top_k(rows, k, [F.col("category").asc(), F.col("vessels").desc(), F.col("cell").asc()])
    t = with_centre(t, 5)
    return t.select(
        "area", "period", "rank", "category", "cell", "cell_hex", "vessels", "pings", "median_sog", "avg_sog", "lat", "lng"
    )
