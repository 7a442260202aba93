"""Spatial joins between hexagon cells and chart polygons, and polygon clipping.

Polygons are cut up before they meet any cell: each edge goes to the square tiles that it
passes, and each tile whose corner lies inside a polygon is noted as such. A cell then meets
only the edges in its own tiles. If none of them is near, the cell lies wholly inside or
outside, which follows from the tile's corner and the edges between that corner and the cell.
So no task ever holds a whole outline, however many points it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlane.functions.cells import cell_boundary, cell_centre, cell_hex, cell_parent
from hexlane.operators.classify import ANCHORED
from hexlane.operators.dims import areas_dim

#: Edge of the tiles in degrees; no round number, so that tile lines don't run along outlines.
TILE_DEG = 0.0497311
#: What tells one polygon from another.
SHAPE = ("feature_id", "part", "shape")
HARBOR_DISTANCE = 0.008
DISTANCE_SLACK = 1e-9


def _coords(rings: Column):
    lons = F.transform(rings, lambda r: F.transform(r, lambda p: p["lon"]))
    lats = F.transform(rings, lambda r: F.transform(r, lambda p: p["lat"]))
    return lons, lats


def _to_rings(lons, lats):
    return [np.column_stack([np.asarray(a, dtype=np.float64), np.asarray(b, dtype=np.float64)]) for a, b in zip(lons, lats)]


def _sides(ring: Column) -> Column:
    """The sides of a ring, the one that closes it included, as structs of two points."""
    turned = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, turned, lambda a, b: F.struct(
        a["lon"].alias("x0"), a["lat"].alias("y0"), b["lon"].alias("x1"), b["lat"].alias("y1")))


def cell_footprints(cells: DataFrame) -> DataFrame:
    """Distinct cells with the sides and the bounding box of their hexagon, and one of its corners."""
    d = cells.select("cell").distinct().withColumn("ring", cell_boundary(F.col("cell")))
    lons = F.transform(F.col("ring"), lambda p: p["lon"])
    lats = F.transform(F.col("ring"), lambda p: p["lat"])
    return d.select(
        "cell", _sides(F.col("ring")).alias("sides"), lons[0].alias("px"), lats[0].alias("py"),
        F.array_min(lons).alias("c_min_lon"), F.array_min(lats).alias("c_min_lat"),
        F.array_max(lons).alias("c_max_lon"), F.array_max(lats).alias("c_max_lat"),
    )


def _tile(x: Column) -> Column:
    return F.floor(x / TILE_DEG)


def _x_at(y: Column) -> Column:
    """Where the edge, or its extension, passes latitude ``y``."""
    return F.col("x0") + (y - F.col("y0")) * (F.col("x1") - F.col("x0")) / (F.col("y1") - F.col("y0"))


def _polygon_edges(polygons: DataFrame) -> DataFrame:
    """One row per edge; a polygon that is delivered repeatedly counts once."""
    shapes = polygons.select("feature_id", "part", "rings", F.xxhash64("rings").alias("shape")).dropDuplicates(list(SHAPE))
    rings = shapes.select(*SHAPE, F.explode("rings").alias("ring")).where(F.size("ring") > 1)
    return rings.select(*SHAPE, F.explode(_sides(F.col("ring"))).alias("e")).select(*SHAPE, "e.*")


def _edge_tiles(edges: DataFrame, reach: float) -> DataFrame:
    """Each edge in every tile that has a point within ``reach`` of it, both ways."""
    low, high = F.least("y0", "y1"), F.greatest("y0", "y1")
    rows = edges.withColumn("ty", F.explode(F.sequence(_tile(low - reach), _tile(high + reach))))
    inside = lambda y: F.least(F.greatest(y, low), high)
    level = F.col("y0") == F.col("y1")
    a = F.when(level, F.col("x0")).otherwise(_x_at(inside(F.col("ty") * TILE_DEG - reach)))
    b = F.when(level, F.col("x1")).otherwise(_x_at(inside((F.col("ty") + 1) * TILE_DEG + reach)))
    return rows.withColumn("tx", F.explode(F.sequence(_tile(F.least(a, b) - reach), _tile(F.greatest(a, b) + reach))))


def _inner_tiles(edges: DataFrame) -> DataFrame:
    """Tiles whose south-western corner lies inside a polygon.

    Along each row of corners, edges are counted by the tile in which they pass; corners
    after an odd number of them are inside.
    """
    low, high = F.least("y0", "y1"), F.greatest("y0", "y1")
    rows = edges.where(low < high).withColumn("ty", F.explode(F.sequence(_tile(low), _tile(high))))
    line = F.col("ty") * TILE_DEG
    passed = rows.where((low <= line) & (line < high)).groupBy(*SHAPE, "ty", _tile(_x_at(line)).alias("tx")).agg(F.count("*").alias("n"))
    along = Window.partitionBy(*SHAPE, "ty").orderBy("tx")
    so_far = F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, 0))
    runs = passed.select(*SHAPE, "ty", "tx", (so_far % 2).alias("inside"), F.lead("tx").over(along).alias("until"))
    return runs.where("inside = 1 AND until IS NOT NULL").select(*SHAPE, "ty", F.explode(F.sequence(F.col("tx") + 1, F.col("until"))).alias("tx"))


def _near_side(side: Column, reach: float) -> Column:
    """Whether a side of the hexagon comes within ``reach`` of the edge."""
    e = {c: F.col(c) for c in ("x0", "y0", "x1", "y1")}

    def close(x: Column, y: Column, s) -> Column:
        dx, dy = s["x1"] - s["x0"], s["y1"] - s["y0"]
        square = dx * dx + dy * dy
        t = F.when(square > 0, ((x - s["x0"]) * dx + (y - s["y0"]) * dy) / square).otherwise(0.0)
        t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
        return F.hypot(x - s["x0"] - t * dx, y - s["y0"] - t * dy) <= reach

    def apart(s, o) -> Column:
        """Whether the ends of ``o`` lie on different sides of ``s``."""
        turn = lambda x, y: (s["x1"] - s["x0"]) * (y - s["y0"]) - (s["y1"] - s["y0"]) * (x - s["x0"])
        return (turn(o["x0"], o["y0"]) > 0) != (turn(o["x1"], o["y1"]) > 0)

    ends = [close(o[f"x{i}"], o[f"y{i}"], s) for s, o in ((side, e), (e, side)) for i in (0, 1)]
    return (apart(side, e) & apart(e, side)) | ends[0] | ends[1] | ends[2] | ends[3]


def _holds_start(sides: Column) -> Column:
    """Whether the edge begins inside the hexagon."""
    x, y = F.col("x0"), F.col("y0")
    passes = lambda s: ((s["y0"] > y) != (s["y1"] > y)) & (x < s["x0"] + (y - s["y0"]) * (s["x1"] - s["x0"]) / (s["y1"] - s["y0"]))
    return F.size(F.filter(sides, passes)) % 2 == 1


def _crossings() -> Column:
    """How often the edge crosses the way from the tile's corner north, then east or west, to the cell's corner."""
    x, y, px, py = F.col("tx") * TILE_DEG, F.col("ty") * TILE_DEG, F.col("px"), F.col("py")
    y_at = F.col("y0") + (x - F.col("x0")) * (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))
    north = F.when((F.col("x0") > x) != (F.col("x1") > x), ((y_at > y) != (y_at > py)).cast("int")).otherwise(0)
    east = F.when((F.col("y0") > py) != (F.col("y1") > py), ((_x_at(py) > x) != (_x_at(py) > px)).cast("int")).otherwise(0)
    return north + east


def cell_polygon_pairs(cells: DataFrame, polygons: DataFrame, distance: float = 0.0) -> DataFrame:
    """(cell, feature_id, part) pairs whose shapes lie within ``distance`` (0 = meet)."""
    reach = distance + DISTANCE_SLACK
    edges, cell = _polygon_edges(polygons), cell_footprints(cells)
    home = (F.col("tx") == _tile(F.col("px"))) & (F.col("ty") == _tile(F.col("py")))
    tiled = cell.withColumn("tx", F.explode(F.sequence(_tile(F.col("c_min_lon")), _tile(F.col("c_max_lon")))))
    tiled = tiled.withColumn("ty", F.explode(F.sequence(_tile(F.col("c_min_lat")), _tile(F.col("c_max_lat")))))
    boxes_near = (
        (F.least("x0", "x1") - reach <= F.col("c_max_lon")) & (F.greatest("x0", "x1") + reach >= F.col("c_min_lon"))
        & (F.least("y0", "y1") - reach <= F.col("c_max_lat")) & (F.greatest("y0", "y1") + reach >= F.col("c_min_lat")))
    near = boxes_near & (F.exists("sides", lambda s: _near_side(s, reach)) | _holds_start(F.col("sides")))
    key = ["cell", *SHAPE]
    met = tiled.join(_edge_tiles(edges, reach), ["tx", "ty"]).select(
        *key, near.alias("near"), F.when(home, _crossings()).otherwise(0).alias("crossings"))
    corners = cell.select("cell", _tile(F.col("px")).alias("tx"), _tile(F.col("py")).alias("ty")).join(_inner_tiles(edges), ["tx", "ty"])
    found = met.where("near OR crossings > 0").unionByName(corners.select(*key, F.lit(False).alias("near"), F.lit(1).alias("crossings")))
    sure = found.groupBy(*key).agg(F.max("near").alias("near"), F.sum("crossings").alias("crossings"))
    return sure.where("near OR crossings % 2 = 1").select("cell", "feature_id", "part").distinct()


def anchored_commercial(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("stratum") == "commercial") & (F.col("label") == ANCHORED))


def cells_in_polygons(cells: DataFrame, polygons: DataFrame) -> DataFrame:
    """Cells whose footprint meets at least one polygon, with the number of features met."""
    pairs = cell_polygon_pairs(cells, polygons, 0.0)
    n = pairs.groupBy("cell").agg(F.count_distinct("feature_id").alias("n_polygons"))
    return cells.select("area", "period", "cell", "cell_hex").join(n, "cell").select(
        "area", "period", "cell", "cell_hex", "n_polygons"
    )


def cells_near_polygons(cells: DataFrame, polygons: DataFrame, distance: float = HARBOR_DISTANCE) -> DataFrame:
    pairs = cell_polygon_pairs(cells, polygons, distance).select("cell").distinct()
    return cells.select("area", "period", "cell", "cell_hex").join(pairs, "cell", "left_semi")


def cells_outside(cells: DataFrame, *matched: DataFrame) -> DataFrame:
    out = cells.select("area", "period", "cell", "cell_hex", "pings")
    for m in matched:
        out = out.join(m.select("area", "period", "cell"), ["area", "period", "cell"], "left_anti")
    return out


def anchorage_agreement(anchored: DataFrame, in_anch: DataFrame, near_harbor: DataFrame) -> DataFrame:
    key = ["area", "period", "cell"]
    a = anchored.select(*key)
    a = a.join(in_anch.select(*key, F.lit(True).alias("_in")), key, "left")
    a = a.join(near_harbor.select(*key, F.lit(True).alias("_near")), key, "left")
    inside = F.coalesce(F.col("_in"), F.lit(False))
    near = F.coalesce(F.col("_near"), F.lit(False))
    return a.groupBy("area", "period").agg(
        F.count("*").alias("anchored"),
        F.count_if(inside).alias("charted_anchorage"),
        F.count_if(~inside & near).alias("berth_harbor"),
        F.count_if(~inside & ~near).alias("neither"),
    )


def residual_clusters(outside: DataFrame, parent_res: int = 6) -> DataFrame:
    """Uncharted anchored cells grouped by their coarser parent cell."""
    g = outside.withColumn("_p", cell_parent(F.col("cell"), parent_res)).groupBy("area", "period", "_p").agg(
        F.count("*").alias("cells"), F.round(F.avg("pings"), 0).alias("avg_pings")
    )
    c = g.withColumn("_c", cell_centre(F.col("_p")))
    return c.select(
        "area", "period", cell_hex(F.col("_p")).alias("parent"), "cells", "avg_pings",
        F.round(F.col("_c.lat"), 3).alias("lat"), F.round(F.col("_c.lng"), 3).alias("lng"),
    )


def ports_in_area(chart_rows: DataFrame, areas: DataFrame) -> DataFrame:
    ports = chart_rows.where((F.col("layer") == "port") & (F.col("geom_type") == "Point"))
    a = areas_dim(areas).alias("a")
    j = ports.join(
        a,
        F.col("lon").between(F.col("a.min_lon"), F.col("a.max_lon")) & F.col("lat").between(F.col("a.min_lat"), F.col("a.max_lat")),
    )
    p = F.col("properties")
    return j.select(
        "area", "feature_id", p["PORT_NAME"].alias("port_name"), p["COUNTRY"].alias("country"),
        p["INDEX_NO"].alias("index_no"), "lon", "lat",
    )


_CLIP = T.StructType([
    T.StructField("meets", T.BooleanType()),
    T.StructField("area_deg2", T.DoubleType()),
    T.StructField("lons", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("lats", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


@F.pandas_udf(_CLIP)
def _clip(lons: pd.Series, lats: pd.Series, x0: pd.Series, y0: pd.Series, x1: pd.Series, y1: pd.Series) -> pd.DataFrame:
    from hexlane.functions.planar import clip_ring_to_box, ring_area, shapes_meet

    meets, areas, out_lons, out_lats = [], [], [], []
    for rl, rt, a, b, c, d in zip(lons, lats, x0, y0, x1, y1):
        rings = _to_rings(rl, rt)
        box = (a, b, c, d)
        box_ring = np.array([[a, b], [c, b], [c, d], [a, d], [a, b]])
        m = shapes_meet(rings, [box_ring])
        clipped = [clip_ring_to_box(r, box) for r in rings]
        keep = [clipped[0]] + [r for r in clipped[1:] if len(r) >= 3] if clipped and clipped[0] else []
        area = ring_area(keep[0]) - sum(ring_area(r) for r in keep[1:]) if keep else 0.0
        closed = [list(r) + [r[0]] for r in keep]
        meets.append(bool(m))
        areas.append(max(area, 0.0))
        out_lons.append([[p[0] for p in r] for r in closed])
        out_lats.append([[p[1] for p in r] for r in closed])
    return pd.DataFrame({"meets": meets, "area_deg2": areas, "lons": out_lons, "lats": out_lats})


def clip_polygons(polygons: DataFrame, areas: DataFrame) -> DataFrame:
    """Polygons cut to each area's closed box, keeping those that meet it."""
    a = areas_dim(areas).select(
        "area", F.col("min_lon").alias("a_x0"), F.col("min_lat").alias("a_y0"),
        F.col("max_lon").alias("a_x1"), F.col("max_lat").alias("a_y1"),
    )
    j = polygons.join(
        a,
        (F.col("min_lon") <= F.col("a_x1")) & (F.col("max_lon") >= F.col("a_x0"))
        & (F.col("min_lat") <= F.col("a_y1")) & (F.col("max_lat") >= F.col("a_y0")),
    )
    lons, lats = _coords(F.col("rings"))
    c = j.withColumn("_r", _clip(lons, lats, F.col("a_x0"), F.col("a_y0"), F.col("a_x1"), F.col("a_y1")))
    c = c.where(F.col("_r.meets"))
    rings = F.transform(
        F.arrays_zip(F.col("_r.lons").alias("x"), F.col("_r.lats").alias("y")),
        lambda r: F.transform(F.arrays_zip(r["x"].alias("lon"), r["y"].alias("lat")), lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))),
    )
    return c.select("area", "feature_id", "part", F.col("_r.area_deg2").alias("clipped_area"), rings.alias("rings"))
