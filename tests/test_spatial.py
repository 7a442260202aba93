"""The tiled cell-polygon joins against an all-pairs brute force, and chart parsing."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexlane.functions import h3core, planar
from hexlane.functions.cells import cell_boundary
from hexlane.operators import spatial as spa
from hexlane.plans import catalog
from hexlane.sources import geojson as gj
from hexlane.sources.tables import Tables


def _rings(rows):
    return [np.array([[p["lon"], p["lat"]] for p in ring], float) for ring in rows]


@pytest.mark.parametrize("layer,distance", [("anchorage", 0.0), ("harbor", 0.008)])
def test_tiled_join_equals_brute_force(spark, sf001, layer, distance):
    t = Tables(spark, sf001)
    polys = gj.merge_layers(gj.read_chart_features(t.chart_features), (layer,))
    # every occupied cell of one area-period, not only anchored ones, to exercise many pairs
    cells = catalog.grid_periods(spark, sf001).where("period = 'mar_2025'")
    got = {(r["cell"], r["feature_id"], r["part"]) for r in spa.cell_polygon_pairs(cells, polys, distance).collect()}
    cell_ids = np.array([r["cell"] for r in cells.select("cell").distinct().collect()], dtype=np.int64)
    lats, lngs = h3core.cell_to_boundary(cell_ids)
    expected = set()
    for p in polys.collect():
        shape = _rings(p["rings"])
        for c, la, ln in zip(cell_ids, lats, lngs):
            hexagon = [np.column_stack([ln, la])]
            if planar.shape_distance(hexagon, shape) <= distance + 1e-9:
                expected.add((int(c), p["feature_id"], p["part"]))
    assert got == expected
    assert len(expected) > 0


def test_chart_features_parse(spark, odd):
    rows = gj.read_chart_features(Tables(spark, odd).chart_features)
    assert rows.where("geom_type = 'Point' AND (lon IS NULL OR rings IS NOT NULL)").count() == 0
    assert rows.where("geom_type = 'Polygon' AND (rings IS NULL OR lon IS NOT NULL)").count() == 0
    props = rows.where(F.col("layer") == "anchorage").select(F.map_keys("properties").alias("k")).collect()
    assert any("SHAPE.AREA" in r["k"] for r in props)
    raw = Tables(spark, odd).chart_features.where(F.col("feature_json").contains('"geometry":null')).count()
    assert rows.select("feature_id").distinct().count() <= Tables(spark, odd).chart_features.count() - raw


def test_anchorage_agreement_partitions_anchored_cells(spark, sf001):
    got = catalog.anchorage_agreement(spark, sf001).collect()
    assert got and all(r["charted_anchorage"] + r["berth_harbor"] + r["neither"] == r["anchored"] for r in got)


def test_clip_polygons_laws(spark, sf001):
    clipped = catalog.clip_polygons(spark, sf001).collect()
    areas = {r["area"]: r for r in Tables(spark, sf001).study_areas.collect()}
    assert clipped
    for r in clipped:
        a = areas[r["area"]]
        box_area = (a["max_lon"] - a["min_lon"]) * (a["max_lat"] - a["min_lat"])
        assert 0 <= r["clipped_area"] <= box_area + 1e-12
        for ring in r["rings"]:
            for p in ring:
                assert a["min_lon"] - 1e-9 <= p["lon"] <= a["max_lon"] + 1e-9
                assert a["min_lat"] - 1e-9 <= p["lat"] <= a["max_lat"] + 1e-9


def test_geojson_round_trip(spark, sf001, tmp_path):
    df = catalog.clip_polygons(spark, sf001)
    lines = gj.write_geojson(df, str(tmp_path / "out")).collect()
    feats = [json.loads(r["feature"]) for r in lines]
    assert len(feats) == df.count()
    src = {(r["area"], r["feature_id"], r["part"]): r for r in df.collect()}
    for f in feats:
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Polygon"
        k = (f["properties"]["area"], f["properties"]["feature_id"], f["properties"]["part"])
        ring0 = [[p["lon"], p["lat"]] for p in src[k]["rings"][0]]
        assert f["geometry"]["coordinates"][0] == ring0
        assert f["properties"]["clipped_area"] == pytest.approx(src[k]["clipped_area"])


def test_geojson_of_map_layer_and_of_points_beside_polygons(spark, sf0001, tmp_path):
    cells = spark.createDataFrame([(613766443554570239, "a\nb"), (613766432542425087, None)], "cell long, label string")
    layer = cells.withColumn("boundary", cell_boundary(F.col("cell")))
    outlines = {r.cell: [[p.lon, p.lat] for p in r.boundary] for r in layer.collect()}
    lines = [json.loads(r.feature) for r in gj.write_geojson(layer, str(tmp_path / "layer")).collect()]
    assert {f["properties"]["cell"]: f["geometry"]["coordinates"] for f in lines} == {c: [[*ring, ring[0]]] for c, ring in outlines.items()}
    assert {f["properties"]["label"] for f in lines} == {"a\nb", None}

    charts = gj.read_chart_features(Tables(spark, sf0001).chart_features)
    lines = [json.loads(r.feature) for r in gj.write_geojson(charts, str(tmp_path / "charts")).collect()]
    shapes = lambda r: [[[p.lon, p.lat] for p in ring] for ring in r.rings] if r.rings else [r.lon, r.lat]
    expected = {(r.feature_id, r.part): (r.geom_type, shapes(r)) for r in charts.collect()}
    found = {(f["properties"]["feature_id"], f["properties"]["part"]): (f["geometry"]["type"], f["geometry"]["coordinates"]) for f in lines}
    assert found == expected and len({kind for kind, _ in found.values()}) == 2
    with pytest.raises(ValueError):
        gj.geojson_features(cells)


def test_cells_and_outlines_of_many_shapes(spark):
    rnd = np.random.default_rng(3)

    def ring(x, y, radius, n):
        turn = np.linspace(0, 2 * np.pi, n, endpoint=False)
        wide = radius * rnd.uniform(0.5, 1, n)
        return [(float(a), float(b)) for a, b in zip(x + wide * np.cos(turn), y + wide * np.sin(turn), strict=True)]

    shapes = [[ring(*rnd.uniform(0, 0.4, 2), r, n)] for r, n in ((0.3, 9), (0.3, 400), (0.1, 5), (0.02, 7), (0.001, 4), (0.0001, 3))]
    shapes.append([ring(0.2, 0.2, 0.35, 50), ring(0.2, 0.2, 0.15, 30)])  # with a hole
    shapes.append([[(0.05, 0.05), (0.25, 0.05), (0.25, 0.3), (0.05, 0.3), (0.05, 0.05)], [(0.1, 0.1)]])  # closed, and a ring of one point
    rows = [(str(i), 0, [[{"lon": x, "lat": y} for x, y in r] for r in rings]) for i, rings in enumerate(shapes)]
    polygons = spark.createDataFrame(rows + rows[:2], "feature_id string, part int, rings array<array<struct<lon:double,lat:double>>>")
    ids = np.unique(h3core.latlng_to_cell(rnd.uniform(-0.1, 0.6, 900), rnd.uniform(-0.1, 0.6, 900), 8))
    cells = spark.createDataFrame([(int(c),) for c in ids], "cell long")
    lats, lngs = h3core.cell_to_boundary(ids)
    for distance in (0.0, 0.008):
        found = [(r["cell"], r["feature_id"]) for r in spa.cell_polygon_pairs(cells, polygons, distance).collect()]
        expected = {
            (int(c), str(i)) for c, la, ln in zip(ids, lats, lngs, strict=True) for i, rings in enumerate(shapes)
            if planar.shape_distance([np.column_stack([ln, la])], [np.array(r) for r in rings]) <= distance + 1e-9}
        assert len(found) == len(set(found)) and set(found) == expected and {i for _, i in found} >= {"0", "1", "6", "7"}
