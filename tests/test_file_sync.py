"""Sync with the landing folder, daily summaries and releases, against runs from scratch and plain computations."""

from __future__ import annotations

import glob
import os
from collections import defaultdict
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hexlane.operators import summaries
from hexlane.operators.dims import period_days
from hexlane.plans import catalog, file_sync, inputs, jobs, releases
from hexlane.sources.tables import Tables

TABLES = ("ais_reports", "ais_reports_legacy", "landing_files", "file_registry", "study_areas", "study_periods", "ship_type_codes")


def same_rows(a, b):
    """Means may differ in their last digit, as sums are added in any order."""
    a, b = (df.select(*[F.round(n, 9).alias(n) if t == "double" else n for n, t in a.dtypes]) for df in (a, b))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def tables(spark, root, **changed):
    t = Tables(spark, root)
    return SimpleNamespace(**{name: getattr(t, name) for name in TABLES} | changed)


def written_files(path):
    return set(glob.glob(f"{path}/area=*/date=*/*.parquet"))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_first_sync(spark, request, folder, tmp_path):
    root, layout = request.getfixturevalue(folder), jobs.Layout(str(tmp_path))
    t = Tables(spark, root)
    rows = {r.file_path: r for r in file_sync.sync(spark, t, layout).collect()}
    kinds = {r.file_path: r.kind for r in catalog.schema_audit(spark, root).collect()}
    hashes = {r.file_path: r for r in catalog.file_integrity(spark, root).collect()}
    raw = inputs.raw(t)
    counts = {r.file_path: r["count"] for r in raw.groupBy("file_path").count().collect()}
    assert rows.keys() == kinds.keys() and {r.status for r in rows.values()} == {"accepted", "hash mismatch", "unknown layout"}
    for path, r in rows.items():
        status = "hash mismatch" if hashes[path].status == "mismatch" else "unknown layout" if kinds[path] == "unknown" else "accepted"
        assert (r.status, r.sha256, r.rows_raw) == (status, hashes[path].sha256, counts.get(path, 0))
        assert r.rows_clean == 0 or status == "accepted"
    refused = [p for p, r in rows.items() if r.status != "accepted"]
    accepted = tables(spark, root, **{n: getattr(t, n).where(~F.col("file_path").isin(refused)) for n in ("ais_reports", "ais_reports_legacy")})
    clean = jobs.read_clean(spark, layout)
    assert same_rows(inputs.clean(accepted), clean) and clean.count() == sum(r.rows_clean for r in rows.values()) > 0


def test_later_syncs_equal_a_first_one(spark, sf0001, tmp_path):
    layout, t = jobs.Layout(str(tmp_path / "kept")), Tables(spark, sf0001)
    paths = [r.file_path for r in t.landing_files.where("file_path LIKE '%2025-03%'").orderBy("file_path").limit(6).collect()]
    late, changed, resent, refused = paths[0], paths[1], paths[2], paths[3]
    file_sync.sync(spark, tables(spark, sf0001, landing_files=t.landing_files.where(F.col("file_path") != late)), layout)
    before = written_files(layout.clean)

    # made up: other bytes and fewer rows for one file, one that is gone, and a registry entry that no longer fits
    landing = t.landing_files.where(F.col("file_path") != resent).withColumn(
        "content", F.when(F.col("file_path") == changed, F.lit("other").cast("binary")).otherwise(F.col("content")))
    entries = spark.createDataFrame([(10_000, f"{refused} {'0' * 64}"), (10_001, f"{changed} {'0' * 64}")], "line_no long, line string")
    registry = t.file_registry.select("line_no", "line").unionByName(entries.where(F.col("line_no") == 10_000))
    registry = registry.where(~F.col("line").startswith(changed))
    areas = t.study_areas.orderBy("area").limit(3)
    now = tables(spark, sf0001, landing_files=landing, file_registry=registry)
    ledger = file_sync.sync(spark, now, layout)
    touched = {p.split("ais-")[1][:10] for p in (late, changed, resent, refused)}
    kept = {f for f in before if f.split("date=")[1][:10] not in touched}
    assert kept and kept <= written_files(layout.clean)
    assert all(not os.path.exists(f) for f in before - kept)

    for i, state in enumerate((now, tables(spark, sf0001, landing_files=landing, file_registry=registry, study_areas=areas))):
        fresh = jobs.Layout(str(tmp_path / f"fresh{i}"))
        expected = file_sync.sync(spark, state, fresh)
        ledger = file_sync.sync(spark, state, layout)
        assert same_rows(expected, ledger)
        assert same_rows(jobs.read_clean(spark, fresh), jobs.read_clean(spark, layout))
        for a, b in zip(file_sync.read_summaries(spark, fresh), file_sync.read_summaries(spark, layout), strict=True):
            assert same_rows(a, b)
    unchanged = written_files(layout.clean)
    file_sync.sync(spark, state, layout)
    assert written_files(layout.clean) == unchanged


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_periods_and_weeks_from_summaries(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    indexed = inputs.indexed(t).select("area", "date", "cell", "mmsi", "sog").cache()
    vessels, speeds = summaries.day_vessels(indexed), summaries.day_speeds(indexed)
    grid = catalog.grid_periods(spark, root)
    assert same_rows(grid, summaries.grid_of_periods(vessels, speeds, t.study_periods))

    month = summaries.rolling_grid(vessels, speeds, period_days(t.study_periods), days=31).where("date = '2025-03-31'").drop("date")
    march = grid.where("period = 'mar_2025'").select(*month.columns)
    assert not march.isEmpty() and same_rows(march, month)

    days = [r.date for r in period_days(t.study_periods).collect()]
    reports = defaultdict(list)
    for r in indexed.collect():
        for day in days:
            if 0 <= (day - r.date).days < 7:
                reports[r.area, day, r.cell].append((r.mmsi, r.sog))
    found = {(r.area, r.date, r.cell): r for r in catalog.rolling_week_grid(spark, root).collect()}
    assert found.keys() == reports.keys()
    for key, rows in reports.items():
        speeds_here = [s for _, s in rows]
        r = found[key]
        assert (r.vessels, r.pings) == (len({m for m, _ in rows}), len(rows))
        assert r.median_sog == pytest.approx(median(speeds_here)) and r.avg_sog == pytest.approx(sum(speeds_here) / len(rows))
    indexed.unpersist()


def test_release_changes(spark, sf0001):
    changes = catalog.publish_release(spark, sf0001).collect()
    assert {r.change for r in changes} == {"added", "changed"}
    new = {(r.area, r.period, r.stratum, r.cell): (r.label, r.vessels, r.pings) for r in catalog.classify_cells(spark, sf0001).collect()}
    for r in changes:
        key = (r.area, r.period, r.stratum, r.cell)
        assert new[key] == (r.new_label, r.new_vessels, r.new_pings) != (r.old_label, r.old_vessels, r.old_pings)
    assert catalog.publish_release(spark, sf0001, cutoff="2030-01-01 00:00:00").isEmpty()


def test_changes_name_both_sides(spark):
    schema = "area string, period string, stratum string, cell long, label string, vessels long, pings long"
    old = spark.createDataFrame([("a", "p", "all", 1, "x", 1, 1), ("a", "p", "all", 2, "x", 1, 1), ("a", "p", "all", 3, "x", 1, 1)], schema)
    new = spark.createDataFrame([("a", "p", "all", 1, "x", 1, 1), ("a", "p", "all", 2, "y", 1, 1), ("a", "q", "all", 3, "x", 1, 1)], schema)
    found = {(r.period, r.cell): (r.change, r.old_label, r.new_label) for r in releases.cell_changes(old, new).collect()}
    assert found == {("p", 2): ("changed", "x", "y"), ("p", 3): ("removed", "x", None), ("q", 3): ("added", None, "x")}


def test_readers_never_see_part_of_a_release(spark, tmp_path):
    root = str(tmp_path / "cells")
    assert releases.read(spark, root) is None
    first = releases.publish(spark.range(5), root)
    fails = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        releases.publish(fails, root)
    assert releases.history(spark, root) == [first] and releases.read(spark, root).count() == 5
    second = releases.publish(spark.range(7), root)
    assert releases.history(spark, root) == [first, second]
    assert releases.read(spark, root).count() == 7 and releases.read(spark, root, first).count() == 5


def test_forced_rerun_after_reports_are_gone(spark, sf0001, tmp_path):
    layout, t = jobs.Layout(str(tmp_path / "run")), Tables(spark, sf0001)
    periods = {"period_a": "mar_2025", "period_b": "apr_2025"}
    jobs.run_all(spark, t, layout, **periods)
    march = lambda df: df.where("file_path LIKE '%ais-2025-03%'")
    areas = [r.area for r in t.study_areas.select("area").orderBy("area").collect()]
    box = t.study_areas.where(F.col("area") == areas[0]).first()
    outside = ~(F.col("longitude").between(box.min_lon, box.max_lon) & F.col("latitude").between(box.min_lat, box.max_lat))
    left = tables(
        spark, sf0001, ais_reports=march(t.ais_reports).where(outside), ais_reports_legacy=t.ais_reports_legacy.limit(0),
        landing_files=t.landing_files)
    labelled = jobs.run_all(spark, left, layout, force=True, **periods)
    fresh = jobs.Layout(str(tmp_path / "fresh"))
    assert same_rows(jobs.run_all(spark, left, fresh, **periods), labelled)
    assert labelled.where("period = 'apr_2025'").isEmpty() and labelled.where(F.col("area") == areas[0]).isEmpty()
    for name in jobs.GRID_SCHEMAS:
        assert same_rows(jobs.read_grid(spark, fresh, name), jobs.read_grid(spark, layout, name))
    layer = spark.read.parquet(layout.layer("classification"))
    assert layer.where(F.col("area") == areas[0]).isEmpty() and not layer.isEmpty()
