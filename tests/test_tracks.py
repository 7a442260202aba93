"""Passages, visits, occupancy, zone histories and pooled totals against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hexlane.operators import reports as rep
from hexlane.operators import tracks as trk
from hexlane.operators import zones as zon
from hexlane.plans import catalog, inputs
from hexlane.operators.dims import with_category
from hexlane.sources.tables import Tables

START = dt.datetime(2025, 3, 1, 20)


def made_up_reports(seed: int):
    """Random tracks over a few cells that go past midnight, with repeats and missing times."""
    rnd = random.Random(seed)
    rows = []
    for mmsi in (1, 2, 3):
        time, cell = START, 10
        for _ in range(150):
            time += dt.timedelta(minutes=rnd.choice([5, 20, 300, 2000]), microseconds=rnd.randrange(10))
            cell = cell if rnd.random() < 0.6 else rnd.randrange(10, 15)
            rows.append(("a", dt.date(2025, 3, 5), mmsi, time, cell))
    rows += rows[:40] + [(*r[:4], 12) for r in rows[50:70]] + [("a", dt.date(2025, 3, 5), 1, None, 11)]
    rnd.shuffle(rows)
    return rows


def runs_of(rows, place):
    """(mmsi, place, times) of each longest run of successive times in one place."""
    at = defaultdict(dict)
    for _, _, mmsi, time, cell in rows:
        if time:
            at[mmsi][time] = min(cell, at[mmsi].get(time, cell))
    for mmsi, track in at.items():
        for where, run in groupby(sorted(track), key=lambda t: place(track[t])):
            yield mmsi, where, list(run)


@pytest.fixture()
def points(spark):
    rows = made_up_reports(4)
    reports = spark.createDataFrame(rows, "area string, date date, mmsi long, base_date_time timestamp_ntz, cell long")
    periods = spark.createDataFrame([("p", dt.date(2025, 3, 1), dt.date(2025, 3, 9))], "period string, start_date date, end_date date")
    return rows, trk.track_points(reports, periods)


def test_passages(points):
    rows, at = points
    passages, vessels = defaultdict(int), defaultdict(set)
    for mmsi, cell, _ in runs_of(rows, lambda c: c):
        passages[cell] += 1
        vessels[cell].add(mmsi)
    got = {r.cell: (r.passages, r.vessels) for r in trk.cell_passages(at).collect()}
    assert got == {c: (n, len(vessels[c])) for c, n in passages.items()}


def test_visits_and_occupancy(spark, points):
    rows, at = points
    zone = {10: 10, 11: 10, 13: 13}
    zones = spark.createDataFrame([("a", "p", c, z) for c, z in zone.items()], "area string, period string, cell long, zone_id long")
    visits = [(z, m, run[0], run[-1], (run[-1] - run[0]).total_seconds(), len(run)) for m, z, run in runs_of(rows, zone.get) if z]
    found = trk.vessel_dwell(at, zones)
    assert sorted(tuple(r)[2:] for r in found.collect()) == sorted(visits)

    there, came, left = defaultdict(set), defaultdict(int), defaultdict(int)
    hour_of = lambda t: t.replace(minute=0, second=0, microsecond=0)
    for z, mmsi, first, last, *_ in visits:
        came[z, hour_of(first)] += 1
        left[z, hour_of(last)] += 1
        hour = hour_of(first)
        while hour <= last:
            there[z, hour].add(mmsi)
            hour += dt.timedelta(hours=1)
    got = {(r.zone_id, r.hour): (r.vessels, r.arrivals, r.departures) for r in trk.anchorage_occupancy(found).collect()}
    assert got == {k: (len(v), came[k], left[k]) for k, v in there.items()}


def test_zone_histories(spark):
    lane = "shipping lane"
    members = {"x": {1: [1, 2], 5: [5, 6], 8: [8], 20: [20, 21, 22], 40: [40, 41]}, "y": {2: [2, 3, 5], 20: [20], 22: [22], 30: [30], 40: [40, 41]}}
    zones = [("a", p, "all", lane, c, z) for p, by in members.items() for z, cells in by.items() for c in cells]
    zones += [("b", "x", "all", lane, 1, 1), ("a", "x", "all", "maneuvering/harbor", 9, 9)]
    table = spark.createDataFrame(zones, "area string, period string, stratum string, label string, cell long, zone_id long")
    got = {tuple(r)[3:] for r in zon.zone_persistence(table, table, "x", "y").select(
        "area", "stratum", "label", "group_id", F.concat_ws(",", "zones_a"), F.concat_ws(",", "zones_b"), "cells_a", "cells_b", "shared_cells", "change").collect()}
    assert got == {
        (1, "1,5", "2", 4, 3, 2, "merged"), (8, "8", "", 1, 0, 0, "vanished"), (20, "20", "20,22", 3, 2, 2, "split"),
        (30, "", "30", 0, 1, 0, "appeared"), (40, "40", "40", 2, 2, 2, "persisted")}


def test_pooled_totals(spark, sf0001):
    t = Tables(spark, sf0001)
    reports = with_category(inputs.in_periods(inputs.indexed(t), t), t.ship_type_codes).select("area", "period", "category", "mmsi").toPandas()
    grid = inputs.by_type(t).toPandas()
    got = catalog.pooled_reports(spark, sf0001).toPandas()
    levels = [["area", "period", "category"], ["area", "category"], ["period", "category"], ["category"]]
    expected = 0
    for by in levels:
        pooled = [c for c in ("area", "period") if c not in by]
        part = got[got[pooled].isna().all(axis=1) & got[by].notna().all(axis=1)].set_index(by).sort_index()
        sums, vessels = grid.groupby(by)["pings"].agg(["size", "sum"]), reports.groupby(by)["mmsi"].nunique()
        assert part["cells"].tolist() == sums["size"].tolist() and part["pings"].tolist() == sums["sum"].tolist()
        assert part["vessels"].tolist() == vessels.tolist()
        assert (part["med_sog"] - grid.groupby(by)["median_sog"].mean()).abs().max() <= 0.05 + 1e-9
        expected += len(sums)
    assert len(got) == expected
    hours = rep.pooled_hours(inputs.by_hour(t)).agg(F.sum("pings")).first()[0]
    assert hours == grid["pings"].sum()


def test_tracks_keep_their_number_of_tasks(spark, capsys):
    """Small rows in the shuffle grow in memory, so that merging tasks by size would fill it."""
    points = spark.createDataFrame([], "area string, period string, mmsi long, cell long, first timestamp_ntz, last timestamp_ntz, times long")
    trk.merge_runs(points, "cell").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_each_track_is_sorted_once_per_step(spark, capsys):
    """Runs inside a day and runs at its edges come from the same pass over the points."""
    points = spark.createDataFrame([], "area string, period string, mmsi long, cell long, first timestamp_ntz, last timestamp_ntz, times long")
    zones = spark.createDataFrame([], "area string, period string, cell long, zone_id long")
    trk.vessel_dwell(points, zones).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
