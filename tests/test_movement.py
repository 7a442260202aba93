"""Jumps between reports, the gate sweep and new areas, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hexlane.operators import classify as cls
from hexlane.plans import jobs
from hexlane.sources.tables import Tables


def test_gate_sweep(spark):
    rnd = random.Random(2)
    cells = [("a", "p", "all", i, rnd.randrange(1, 60), rnd.randrange(1, 900), rnd.uniform(0, 12)) for i in range(21)]
    strata = spark.createDataFrame(cells, "area string, period string, stratum string, cell long, vessels long, pings long, median_sog double")

    def labels(level):
        v, p = (np.round(np.percentile([c[i] for c in cells], level * 100), 6) for i in (4, 5))
        named = defaultdict(set)
        for c in cells:
            named["anchored/moored" if c[6] < 1 and c[5] >= p else "" if c[4] < v else "shipping lane" if c[6] >= 6 else "maneuvering/harbor"].add(c[3])
        return named, v, p

    rows = cls.gate_sweep(strata).collect()
    assert len(rows) == 15
    for r in rows:
        (named, v, p), usual = labels(r.level), labels(0.9)[0][r.label]
        own = named[r.label]
        assert (r.vessels_gate, r.pings_gate, r.cells, r.out_of_band) == (v, p, len(own), not 5 <= len(own) <= 500)
        assert r.jaccard == (len(own & usual) / len(own | usual) if own | usual else None)


def test_new_areas_leave_earlier_ones_alone(spark, sf0001, tmp_path):
    t, layout = Tables(spark, sf0001), jobs.Layout(str(tmp_path / "run"))
    jobs.run_all(spark, t, layout, period_a="mar_2025", period_b="apr_2025", area=t.study_areas.first().area)
    state = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "run" / "cells_classified").rglob("*.parquet")}
    before = state()
    out = jobs.add_areas(spark, t, layout, t.new_areas, t.global_reports)
    assert {r.area for r in out.select("area").distinct().collect()} <= {r.area for r in t.new_areas.collect()}
    assert before and before.items() <= state().items()
    pings = {(r.area, r.period): r[2] for r in out.where("stratum = 'all'").groupBy("area", "period").sum("pings").collect()}
    days = jobs.period_calendar(t.study_periods)
    clean = jobs.read_clean(spark, layout).join(t.new_areas.select("area"), "area", "left_semi").join(days, "date")
    assert pings == {(r.area, r.period): r["count"] for r in clean.groupBy("area", "period").count().collect()} and pings
