"""Quarantine, raster levels, lane directions, berths and voyages, against plain computations."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from hexlane.operators import lanes
from hexlane.operators.dims import areas_dim, in_box, in_period_days
from hexlane.plans import catalog, inputs
from hexlane.sources.raw import file_day
from hexlane.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_quarantine_and_clean_reports_make_up_all(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    rejected = catalog.quarantine_reports(spark, root).cache()
    raw = inputs.raw(t).select("file_path", "mmsi", "latitude", "longitude", "sog")
    limits = {"latitude": (-90, 90), "longitude": (-180, 180), "mmsi": (100_000_000, 999_999_999), "sog": (0, 40)}

    def reasons(r):
        return tuple(n for n, (a, b) in limits.items() if r[n] is None or not a <= r[n] <= b)

    expected = Counter((r.file_path, reasons(r)) for r in raw.collect() if reasons(r))
    assert Counter((r.file_path, tuple(r.reasons)) for r in rejected.collect()) == expected
    left = raw.exceptAll(rejected.select(*raw.columns)).withColumn("date", file_day(F.col("file_path")))
    box = areas_dim(t.study_areas)
    placed = in_period_days(left, t.study_periods).join(box, in_box(F.col("longitude"), F.col("latitude"), box))
    assert placed.count() == catalog.ingest_reports(spark, root).count()
    for r in rejected.limit(200).collect():
        original = json.loads(r.original.replace("NaN", "null"))
        assert original["file_path"] == r.file_path and ("MMSI" in original or original["mmsi"] == r.mmsi)
    rejected.unpersist()


def test_raster_levels(spark, sf0001):
    t = Tables(spark, sf0001)
    rasters = {r.raster_id: r for r in t.transit_rasters.collect()}
    stored = [
        r for r in t.transit_pixels.collect()
        if r.value > 0 and r.value != rasters[r.raster_id].nodata and r.row < rasters[r.raster_id].n_rows and r.col < rasters[r.raster_id].n_cols]
    expected = defaultdict(list)
    for i, raster in rasters.items():
        level = 1
        while max(raster.n_rows, raster.n_cols) > 1 << (level - 1):
            for p in stored:
                if p.raster_id == i:
                    expected[i, level, p.row >> level, p.col >> level].append(p.value)
            level += 1
    found = {(r.raster_id, r.level, r.row, r.col): r for r in catalog.raster_overviews(spark, sf0001).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert (found[key].pixels, found[key].highest) == (len(values), max(values)) and found[key].total == pytest.approx(sum(values))


def test_courses_meet_at_north(spark):
    courses = {1: [350.0, 10.0], 2: [0.0, 180.0], 3: [45.0, 45.0, 360.0, -1.0, None, float("nan")], 4: [90.0, 270.0, 90.0]}
    rows = [("a", "p", cell, cog) for cell, each in courses.items() for cog in each]
    found = {r.cell: r for r in lanes.lane_directions(
        spark.createDataFrame(rows, "area string, period string, cell long, cog double"),
        spark.createDataFrame([("a", "p", c) for c in (1, 2, 3, 4, 5)], "area string, period string, cell long")).collect()}
    assert found.keys() == {1, 2, 3, 4} and found[3].reports == 2
    assert min(found[1].course, 360 - found[1].course) == pytest.approx(0, abs=1e-6) and found[1].one_way == pytest.approx(math.cos(math.radians(10)), abs=1e-6)
    assert found[2].course is None and found[2].one_way == 0 and found[2].along_axis == 1
    assert found[3].course == pytest.approx(45) and found[3].one_way == 1
    assert found[4].course == pytest.approx(90) and found[4].one_way == pytest.approx(1 / 3, abs=1e-6) and found[4].along_axis == 1


def test_lanes_and_berths(spark, sf0001):
    labelled = {(r.area, r.period, r.cell): r.label for r in catalog.classify_cells(spark, sf0001).where("stratum = 'commercial'").collect()}
    t = Tables(spark, sf0001)
    status, heading = defaultdict(Counter), Counter()
    for r in inputs.in_periods(inputs.indexed(t), t).where("vessel_type BETWEEN 70 AND 89").select("area", "period", "cell", "status", "cog").collect():
        key = (r.area, r.period, r.cell)
        status[key][r.status] += 1
        heading[key] += r.cog is not None and 0 <= r.cog < 360
    found = {(r.area, r.period, r.cell): r.reports for r in catalog.lane_directions(spark, sf0001).collect()}
    assert found == {k: heading[k] for k, label in labelled.items() if label == "shipping lane" and heading[k]}

    zones = defaultdict(list)
    for r in catalog.label_zones(spark, sf0001).where("stratum = 'commercial' AND label = 'anchored/moored'").collect():
        zones[r.area, r.period, r.zone_id].append((r.area, r.period, r.cell))
    charted = [{(r.area, r.period, r.cell) for r in q(spark, sf0001).collect()} for q in (catalog.cells_in_anchorages, catalog.cells_near_harbors)]
    rows = {(r.area, r.period, r.zone_id): tuple(r)[3:] for r in catalog.split_berths(spark, sf0001).collect()}
    assert rows.keys() == zones.keys() and len({r[0] for r in rows.values()}) > 1
    for key, cells in zones.items():
        at_anchor, moored = (sum(status[c][code] for c in cells) for code in (1, 5))
        kind = "berth" if moored > at_anchor else "anchorage" if at_anchor > moored else "unclear"
        assert rows[key] == (kind, len(cells), at_anchor, moored, *(len(set(cells) & c) for c in charted))


def test_voyages(spark, sf0001):
    tracks = defaultdict(list)
    for r in catalog.vessel_dwell(spark, sf0001).collect():
        tracks[r.area, r.period, r.mmsi].append((r.arrived_at, r.left_at, r.zone_id))
    expected = defaultdict(list)
    for (area, period, mmsi), visits in tracks.items():
        visits.sort()
        for a, b in zip(visits, visits[1:], strict=False):
            expected[area, period, a[2], b[2]].append((mmsi, (b[0] - a[1]).total_seconds() / 3600))
    found = {(r.area, r.period, r.from_zone, r.to_zone): r for r in catalog.zone_voyages(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and found
    for key, legs in expected.items():
        assert (found[key].voyages, found[key].vessels) == (len(legs), len({m for m, _ in legs}))
        assert found[key].median_hours == pytest.approx(median(h for _, h in legs))


def test_visits_stage_only_what_they_read(spark, sf0001, monkeypatch):
    staged, stage = {}, catalog.stage

    def watched(df, name):
        staged[name] = df.columns
        return stage(df, name)

    monkeypatch.setattr(catalog, "stage", watched)
    catalog.anchorage_occupancy(spark, sf0001)
    assert staged["indexed-reports"] == ["area", "date", "cell", "mmsi", "base_date_time", "sog", "vessel_type"]


def test_voyages_find_zones_without_moving_tracks(spark, sf0001, capsys):
    """Zones are few, so every task can hold them; a track's points stay where they are."""
    catalog.zone_voyages(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
