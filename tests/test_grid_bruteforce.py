"""Grid, strata, gates and labels against a brute-force pandas computation.

The pandas side reads the clean rows from the reference SQL, indexes them with
the same H3 arithmetic (checked separately against published vectors) and
aggregates with plain pandas group-bys, so it checks the Spark aggregation,
period expansion, category fallback, commercial blend, gates and label rule.
"""

import numpy as np
import pandas as pd
import pytest

from hexlane.functions import h3core
from hexlane.operators import reference_sql as R
from hexlane.operators.grid import grid_by
from hexlane.plans import catalog

from conftest import assert_same_rows, duck

FALLBACK = [(1, 19, "Reserved"), (20, 29, "WIG"), (30, 39, "Special craft"), (40, 49, "High-speed craft"),
            (50, 59, "Special craft"), (60, 69, "Passenger"), (70, 79, "Cargo"), (80, 89, "Tanker"), (90, 99, "Other")]


def _category(code, lookup):
    if pd.isna(code):
        return "Not available"
    code = int(code)
    if code in lookup:
        return lookup[code]
    for lo, hi, name in FALLBACK:
        if lo <= code <= hi:
            return name
    return "Unknown"


def report_rows(root):
    """Clean reports in each of their periods, with cell and category."""
    con = duck(root)
    clean = con.sql(R.INGEST_REPORTS_SQL).df()
    areas = con.sql("SELECT area, COALESCE(resolution, 8) AS resolution FROM study_areas").df()
    periods = con.sql("SELECT * FROM study_periods").df()
    lookup = dict(con.sql("SELECT code, category FROM ship_type_codes").fetchall())
    clean = clean.merge(areas, on="area")
    clean["cell"] = h3core.latlng_to_cell(clean["latitude"].to_numpy(), clean["longitude"].to_numpy(), clean["resolution"].to_numpy())
    clean["date"] = pd.to_datetime(clean["date"])
    parts = []
    for p in periods.itertuples():
        m = (clean["date"] >= pd.Timestamp(p.start_date)) & (clean["date"] <= pd.Timestamp(p.end_date))
        parts.append(clean[m].assign(period=p.period))
    rows = pd.concat(parts, ignore_index=True)
    rows["category"] = [_category(v, lookup) for v in rows["vessel_type"]]
    return rows


def grids(rows):
    """All-traffic cells, cells by category, and labelled cells of both strata."""

    def metrics(keys):
        g = rows.groupby(keys, dropna=False)
        return g.agg(vessels=("mmsi", "nunique"), pings=("mmsi", "size"), median_sog=("sog", "median"), avg_sog=("sog", "mean")).reset_index()

    cells = metrics(["area", "period", "cell"])
    by_type = metrics(["area", "period", "cell", "category"])
    com = by_type[by_type["category"].str.lower().isin(["cargo", "tanker"])].copy()
    com["wm"] = com["median_sog"] * com["pings"]
    com["wa"] = com["avg_sog"] * com["pings"]
    com = com.groupby(["area", "period", "cell"]).agg(vessels=("vessels", "sum"), pings=("pings", "sum"), wm=("wm", "sum"), wa=("wa", "sum")).reset_index()
    com["median_sog"] = com["wm"] / com["pings"]
    com["avg_sog"] = com["wa"] / com["pings"]
    strata = pd.concat([cells.assign(stratum="all"), com.drop(columns=["wm", "wa"]).assign(stratum="commercial")], ignore_index=True)
    gates = strata.groupby(["area", "period", "stratum"]).agg(
        vessels_gate=("vessels", lambda s: np.percentile(s.astype(float), 90)),
        pings_gate=("pings", lambda s: np.percentile(s.astype(float), 90)),
    ).reset_index()
    s = strata.merge(gates, on=["area", "period", "stratum"])
    label = np.where((s["median_sog"] < 1.0) & (s["pings"] >= s["pings_gate"]), "anchored/moored",
             np.where((s["median_sog"] >= 6.0) & (s["vessels"] >= s["vessels_gate"]), "shipping lane",
             np.where(s["vessels"] >= s["vessels_gate"], "maneuvering/harbor", "unclassified")))
    s["label"] = label
    return cells, by_type, s


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    return spark, root, grids(report_rows(root))


def test_grid_cells(case):
    spark, root, (cells, _, _) = case
    got = catalog.grid_periods(spark, root).toPandas()
    assert_same_rows(got, cells, ["area", "period", "cell", "vessels", "pings", "median_sog", "avg_sog"])
    assert (got["cell_hex"] == [format(int(c), "x") for c in got["cell"]]).all()


def test_grid_by_type(case):
    spark, root, (_, by_type, _) = case
    got = catalog.grid_cells_by_type(spark, root).toPandas()
    assert_same_rows(got, by_type, ["area", "period", "cell", "category", "vessels", "pings", "median_sog", "avg_sog"])


def test_classified_cells(case):
    spark, root, (_, _, strata) = case
    got = catalog.classify_cells(spark, root).toPandas()
    cols = ["area", "period", "stratum", "cell", "vessels", "pings", "median_sog", "avg_sog", "label"]
    assert_same_rows(got, strata, cols, tol=1e-9)
    assert set(got["label"]) <= {"anchored/moored", "shipping lane", "maneuvering/harbor", "unclassified"}


def test_grid_laws(spark, sf001):
    cells = catalog.grid_periods(spark, sf001)
    hours = catalog.grid_cells_by_hour(spark, sf001)
    types = catalog.grid_cells_by_type(spark, sf001)
    a = cells.groupBy("area", "period").sum("pings").toPandas().set_index(["area", "period"]).sort_index()
    b = hours.groupBy("area", "period").sum("pings").toPandas().set_index(["area", "period"]).sort_index()
    c = types.groupBy("area", "period").sum("pings").toPandas().set_index(["area", "period"]).sort_index()
    assert a.equals(b) and a.equals(c)
    assert cells.where("vessels < 1 OR vessels > pings").count() == 0


def test_medians_keep_no_speeds_per_vessel(spark, capsys):
    reports = spark.createDataFrame([], "area string, period string, cell long, mmsi long, sog double")
    grid_by(reports, "area", "period", "cell").explain()
    medians = [line for line in capsys.readouterr().out.splitlines() if "percentile(" in line]
    assert medians and not [line for line in medians if "mmsi#" in line]


def test_grid_by_counts_null_groups_and_unknown_speeds(spark):
    rows = [(None, 1, 2.0), (None, 1, 4.0), (None, 2, None), (3, None, None), (3, 7, 5.0), (4, 7, None)]
    found = grid_by(spark.createDataFrame(rows, "hour long, mmsi long, sog double"), "hour").collect()
    assert {tuple(r) for r in found} == {(None, 2, 3, 3.0, 3.0), (3, 1, 2, 5.0, 5.0), (4, 1, 1, None, None)}
