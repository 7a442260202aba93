"""Writing jobs: reruns are no-ops, force replaces only its partitions, restarts finish the rest."""

import datetime as dt
import hashlib
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hexlane.plans import catalog, jobs
from hexlane.sources.tables import Tables


@pytest.fixture()
def layout(tmp_path):
    return jobs.Layout(str(tmp_path / "run"))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ingest_matches_plan_and_rerun_is_noop(spark, request, folder, layout):
    sf0001 = request.getfixturevalue(folder)
    t = Tables(spark, sf0001)
    first = jobs.ingest(spark, t, layout, on_unknown="skip").count()
    assert first > 0
    clean = jobs.read_clean(spark, layout)
    expected = catalog.ingest_reports(spark, sf0001)
    assert clean.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(clean.select(*expected.columns)).count() == 0
    ledger_rows = spark.read.parquet(layout.run_ledger).count()
    assert jobs.ingest(spark, t, layout, on_unknown="skip").count() == 0
    assert spark.read.parquet(layout.run_ledger).count() == ledger_rows


def test_restart_finishes_missing_days_without_duplicates(spark, sf0001, layout):
    t = Tables(spark, sf0001)
    some = [dt.date(2025, 3, d) for d in range(1, 8)]
    jobs.ingest(spark, t, layout, days=some, on_unknown="skip")   # a run stopped after a week
    jobs.ingest(spark, t, layout, on_unknown="skip")              # the restart
    clean = jobs.read_clean(spark, layout)
    expected = catalog.ingest_reports(spark, sf0001)
    assert clean.count() == expected.count()
    ledger = spark.read.parquet(layout.run_ledger)
    assert ledger.groupBy("area", "date").count().where("count > 1").count() == 0


def test_force_replaces_only_its_partitions(spark, sf0001, layout):
    t = Tables(spark, sf0001)
    jobs.ingest(spark, t, layout, on_unknown="skip")
    before = jobs.read_clean(spark, layout).groupBy("area", "date").count().collect()
    day = dt.date(2025, 3, 2)
    redone = jobs.ingest(spark, t, layout, force=True, days=[day], on_unknown="skip")
    assert {r["date"] for r in redone.collect()} == {day}
    after = jobs.read_clean(spark, layout).groupBy("area", "date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_grid_and_classify_skip_done_work(spark, sf0001, layout):
    t = Tables(spark, sf0001)
    jobs.ingest(spark, t, layout, on_unknown="skip")
    assert jobs.grid(spark, t, layout)
    assert jobs.classify(spark, t, layout)
    assert jobs.grid(spark, t, layout) == [] and jobs.classify(spark, t, layout) == []
    got = jobs.read_classified(spark, layout)
    expected = catalog.classify_cells(spark, sf0001)
    key = ["area", "period", "stratum", "cell", "vessels", "pings", "label"]
    assert got.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert expected.select(*key).exceptAll(got.select(*key)).count() == 0
    ledger = spark.read.parquet(layout.class_ledger)
    assert ledger.count() == expected.groupBy("area", "period", "stratum", "label").count().count()


def tables(spark, folder, **changed):
    """The tables of a folder, some of them replaced."""
    t = Tables(spark, folder)
    names = ("ais_reports", "ais_reports_legacy", "landing_files", "study_areas", "study_periods", "ship_type_codes")
    return SimpleNamespace(**{n: getattr(t, n) for n in names} | changed)


def test_forced_rerun_clears_days_without_rows(spark, sf0001, layout):
    day = dt.date(2025, 3, 2)
    t = tables(spark, sf0001)
    jobs.ingest(spark, t, layout, days=[day, dt.date(2025, 3, 3)], on_unknown="skip")
    before = jobs.read_clean(spark, layout).where(F.col("date") != day).count()
    assert jobs.read_clean(spark, layout).where(F.col("date") == day).count() > 0
    gone = tables(spark, sf0001, ais_reports=t.ais_reports.where("file_path NOT LIKE '%2025-03-02%'"))
    assert jobs.ingest(spark, gone, layout, force=True, days=[day], on_unknown="skip").where("rows_clean = 0").count() == t.study_areas.count()
    after = jobs.read_clean(spark, layout)
    assert after.where(F.col("date") == day).count() == 0 and after.count() == before


def test_a_bad_file_leaves_out_only_itself(spark, sf0001, layout):
    """A day with a good and a bad file, and one that only came as a second delivery."""
    t = tables(spark, sf0001)
    day, resent = "2025-03-02", "2025-03-03"
    files = t.landing_files
    bad = files.where(F.col("file_name") == f"ais-{day}.csv.zst").withColumns({
        "file_path": F.concat(F.col("file_path"), F.lit(".bad")), "header": F.lit("a,b")})
    only_resent = t.ais_reports.withColumn("file_path", F.replace("file_path", F.lit(f"{resent}.csv"), F.lit(f"{resent}-resend.csv")))
    renamed = files.withColumns({c: F.replace(c, F.lit(f"{resent}.csv"), F.lit(f"{resent}-resend.csv")) for c in ("file_path", "file_name")})
    changed = tables(spark, sf0001, landing_files=renamed.unionByName(bad), ais_reports=only_resent)
    jobs.ingest(spark, changed, layout, days=[dt.date.fromisoformat(d) for d in (day, resent)], on_unknown="skip")
    got = {r["date"].isoformat(): r["count"] for r in jobs.read_clean(spark, layout).groupBy("date").count().collect()}
    plan = catalog.ingest_reports(spark, sf0001).where(F.col("date").isin(day, resent)).groupBy("date").count().collect()
    assert got == {r["date"].isoformat(): r["count"] for r in plan} and len(got) == 2


def test_stops_between_writes_are_made_good(spark, sf0001, layout, monkeypatch):
    t = Tables(spark, sf0001)
    jobs.ingest(spark, t, layout, on_unknown="skip")
    write = jobs.write_partitions

    def stop_at(path):
        def stopping(df, to, keys):
            if to == path:
                raise InterruptedError(to)
            write(df, to, keys)
        monkeypatch.setattr(jobs, "write_partitions", stopping)

    stop_at(layout.grid("cells_by_hour"))
    with pytest.raises(InterruptedError):
        jobs.grid(spark, t, layout)
    monkeypatch.setattr(jobs, "write_partitions", write)
    assert jobs.grid(spark, t, layout) and jobs._exists(spark, layout.grid("cells_by_hour"))
    monkeypatch.setattr(jobs.cls, "class_counts", lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
    with pytest.raises(InterruptedError):
        jobs.classify(spark, t, layout)
    monkeypatch.undo()
    assert jobs.classify(spark, t, layout)
    ledger = spark.read.parquet(layout.class_ledger)
    assert ledger.select("area", "period").distinct().count() == jobs.read_classified(spark, layout).select("area", "period").distinct().count()


def test_one_area_keeps_the_others_layers(spark, sf0001, layout):
    t = Tables(spark, sf0001)
    jobs.run_all(spark, t, layout, period_a="mar_2025", period_b="apr_2025")
    areas = {r.area for r in spark.read.parquet(layout.layer("speed")).select("area").distinct().collect()}
    one = sorted(areas)[0]
    jobs.run_all(spark, t, layout, period_a="mar_2025", period_b="apr_2025", area=one)
    assert {r.area for r in spark.read.parquet(layout.layer("speed")).select("area").distinct().collect()} == areas and len(areas) > 1


def test_registry_lists_every_file_by_path(spark, sf0001, layout):
    t = Tables(spark, sf0001)
    jobs.write_registry(t, layout)
    lines = sorted(r.value for r in spark.read.text(layout.registry).collect())
    assert lines == sorted(f"{r.file_path} {hashlib.sha256(r.content).hexdigest()}" for r in t.landing_files.collect())


def test_only_periods_to_be_done_are_gridded(spark, sf0001, layout, monkeypatch):
    """Days shared with another period don't have its grid computed, which would be thrown away."""
    t, seen, grids_of = Tables(spark, sf0001), [], jobs.grids_of

    def watched(reports, tables):
        seen.extend(r["period"] for r in tables.study_periods.collect())
        return grids_of(reports, tables)

    monkeypatch.setattr(jobs, "grids_of", watched)
    jobs.ingest(spark, t, layout, on_unknown="skip")
    jobs.grid(spark, t, layout, periods=["apr_2025"])
    assert seen == ["apr_2025"]
    assert {r["period"] for r in jobs.read_grid(spark, layout, "cells").select("period").distinct().collect()} == {"apr_2025"}
