"""Physical plan checks: filters reach the scan, dimensions are broadcast, no cartesian products."""

from hexlane.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_broadcast_and_no_cartesian_product(spark, sf001):
    for q in (catalog.classify_cells, catalog.ingest_funnel, catalog.cells_in_anchorages):
        plan = _plan(q(spark, sf001))
        assert "CartesianProduct" not in plan
        assert "Broadcast" in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = catalog.top_cells(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reports_meet_only_the_areas_near_them(spark):
    from hexlane.operators.clean import assign_areas

    grid = [(f"{x}/{y}", x / 2, y / 2, x / 2 + 0.75, y / 2 + 0.5) for x in range(-20, 20) for y in range(-20, 20)]
    areas = spark.createDataFrame([(*a, None) for a in grid], "area string, min_lon double, min_lat double, max_lon double, max_lat double, resolution int")
    points = [(x / 4, y / 4) for x in range(-42, 43, 3) for y in range(-42, 43)] + [(float("nan"), 1.0), (None, 1.0)]
    placed = assign_areas(spark.createDataFrame(points, "longitude double, latitude double"), areas)
    assert "NestedLoop" not in placed._jdf.queryExecution().executedPlan().toString()
    expected = sorted((x, y, a) for x, y in points[:-2] for a, w, s, e, n in grid if w <= x <= e and s <= y <= n)
    assert sorted((r.longitude, r.latitude, r.area) for r in placed.collect()) == expected and len(expected) > 3000
