"""Reports, comparisons, map layers and checks against plain pandas computations.

What each query should return is computed here from the brute-force grid, whose own
agreement with the library is tested elsewhere, and not with the query's helpers.
"""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from hexlane.functions import h3core
from hexlane.plans import catalog

from conftest import assert_same_rows, duck
from test_grid_bruteforce import grids, report_rows

AP = ["area", "period"]
A, B = "mar_2025", "apr_2025"
ACTIVE = ["shipping lane", "anchored/moored", "maneuvering/harbor"]


def half_up(values, digits):
    """Round halves away from zero; a mean that misses a half by a sum's rounding error counts as a half."""
    unit = Decimal(1).scaleb(-digits)
    return [None if pd.isna(v) else float(Decimal(repr(round(float(v), 9))).quantize(unit, ROUND_HALF_UP)) for v in values]


class World:
    def __init__(self, root):
        self.root = root
        self.rows = report_rows(root)
        self.cells, self.by_type, self.strata = grids(self.rows)
        hour = pd.to_datetime(self.rows["base_date_time"]).dt.hour
        self.by_hour = self.rows.assign(hour=hour).groupby([*AP, "cell", "hour"], dropna=False).agg(
            vessels=("mmsi", "nunique"), pings=("mmsi", "size"), median_sog=("sog", "median"), avg_sog=("sog", "mean")).reset_index()
        self.commercial = self.strata[self.strata["stratum"] == "commercial"]
        self.labels = self.strata.loc[self.strata["stratum"] == "all", [*AP, "cell", "label"]]
        self.cargo_tanker = self.by_type[self.by_type["category"].isin(["Cargo", "Tanker"])]


@pytest.fixture(scope="module")
def world(sf0001):
    return World(sf0001)


def by_hour(w):
    return w.by_hour


def grid_totals(w):
    return w.cells.groupby(AP).agg(cells=("cell", "size"), vessel_cell_pairs=("vessels", "sum"), total_pings=("pings", "sum")).reset_index()


def category_totals(w):
    g = w.by_type.groupby([*AP, "category"]).agg(cells=("cell", "size"), pings=("pings", "sum"), med_sog=("median_sog", "mean")).reset_index()
    return g.assign(med_sog=half_up(g["med_sog"], 1))


def diurnal_profile(w):
    g = w.by_hour.groupby([*AP, "hour"], dropna=False).agg(pings=("pings", "sum"), active_cells=("cell", "size")).reset_index()
    known = g[g["hour"].notna()].groupby(AP)["pings"]
    ratio = (known.max() / known.min()).rename("peak_trough").reset_index()
    return g.merge(ratio, on=AP, how="left")


def class_sanity(w):
    active = w.commercial[w.commercial["label"].isin(ACTIVE)].groupby(AP).size()
    out = []
    for (area, period, stratum), g in w.strata.groupby([*AP, "stratum"]):
        for label in ACTIVE:
            n = int((g["label"] == label).sum())
            out.append((area, period, stratum, label, n, n < 5 or n > 500, int(active.get((area, period), 0))))
    return pd.DataFrame(out, columns=[*AP, "stratum", "label", "cells", "out_of_band", "commercial_active"])


def class_counts(w):
    g = w.strata.groupby([*AP, "stratum", "label"]).agg(cells=("cell", "size"), vessels_gate=("vessels_gate", "first"), pings_gate=("pings_gate", "first"))
    return g.reset_index()


def ranked(rows, order, ascending, k):
    rows = rows.sort_values(order, ascending=ascending)
    rows = rows.assign(rank=rows.groupby(AP).cumcount() + 1)
    return rows[rows["rank"] <= k]


def rounded_speeds(rows):
    return rows.assign(med_sog=half_up(rows["median_sog"], 1), avg_sog=half_up(rows["avg_sog"], 1)).drop(columns="median_sog")


def located(rows):
    lat, lng = h3core.cell_to_latlng(rows["cell"].to_numpy())
    return rows.assign(lat=half_up(lat, 5), lng=half_up(lng, 5))


def top_cells(w):
    return rounded_speeds(ranked(w.cells, ["vessels", "cell"], [False, True], 10))


def top_cells_located(w):
    return located(ranked(w.cells, ["vessels", "cell"], [False, True], 20))


def top_commercial_by_type(w):
    return rounded_speeds(ranked(w.cargo_tanker, ["vessels", "cell", "category"], [False, True, True], 20))


def top_commercial_located(w):
    return located(ranked(w.cargo_tanker, ["category", "vessels", "cell"], [True, False, True], 20))


def top_commercial_cells(w):
    g = w.cargo_tanker.groupby([*AP, "cell"]).agg(cargo_tanker_vessels=("vessels", "sum"), pings=("pings", "sum")).reset_index()
    return ranked(g, ["cargo_tanker_vessels", "cell"], [False, True], 20)


def temporal_diff(w):
    found = {p: {(r.area, r.cell): r.vessels for r in w.cells[w.cells["period"] == p].itertuples()} for p in (A, B)}
    areas = {a for a, _ in found[A]} & {a for a, _ in found[B]}
    keys = sorted(k for k in found[A].keys() | found[B].keys() if k[0] in areas)
    both = [(*k, found[A].get(k, 0), found[B].get(k, 0)) for k in keys]
    return pd.DataFrame([(*r, r[2] - r[3]) for r in both], columns=["area", "cell", "vessels_a", "vessels_b", "diff"])


def layer_diff(w):
    d = temporal_diff(w)
    vmax = d.groupby("area")["diff"].transform(lambda s: np.percentile(s.abs().astype(float), 98) or 1.0)
    return d[["area", "cell", "diff"]].assign(vmax=vmax, t=(0.5 + d["diff"] / (2 * vmax)).clip(0, 1))


def label_sets(w):
    keys = w.strata.groupby(["area", "stratum", "label", "period"])["cell"].agg(set)
    return lambda *key: keys.get(key, set())


def label_stability(w):
    cells, out = label_sets(w), []
    for key in w.strata[w.strata["period"].isin([A, B])][["area", "stratum", "label"]].drop_duplicates().itertuples(index=False, name=None):
        a, b = cells(*key, A), cells(*key, B)
        out.append((*key, len(a), len(b), len(a & b), len(a & b) / len(a | b)))
    return pd.DataFrame(out, columns=["area", "stratum", "label", "cells_a", "cells_b", "both", "jaccard"])


def period_label_changes(w):
    of = {p: w.strata[w.strata["period"] == p].set_index(["area", "stratum", "cell"])["label"] for p in (A, B)}
    both = pd.DataFrame({"label_a": of[A], "label_b": of[B]}).fillna("absent").reset_index()
    return both.groupby(["area", "stratum", "label_a", "label_b"]).size().rename("cells").reset_index()


def label_by_hour(w):
    g = w.by_hour.merge(w.labels, on=[*AP, "cell"]).groupby([*AP, "label", "hour"], dropna=False)
    return g.agg(cells=("cell", "size"), pings=("pings", "sum")).reset_index()


def label_composition(w):
    g = w.by_type.merge(w.labels, on=[*AP, "cell"]).groupby([*AP, "label", "category"])
    g = g.agg(cells=("cell", "size"), pings=("pings", "sum"), vessel_cells=("vessels", "sum")).reset_index()
    return g.assign(share=g["pings"] / g.groupby([*AP, "label"])["pings"].transform("sum"))


def parent_rollup(w):
    rows = w.rows.assign(parent=h3core.cell_to_parent(w.rows["cell"].to_numpy(), 6))
    g = rows.groupby([*AP, "parent"])
    return g.agg(child_cells=("cell", "nunique"), vessels=("mmsi", "nunique"), pings=("mmsi", "size"), median_sog=("sog", "median")).reset_index()


def anchor_share(w):
    rows = w.rows[w.rows["vessel_type"].between(70, 89)]
    g = rows.assign(rest=rows["status"].isin([1, 5])).groupby([*AP, "cell"]).agg(pings=("mmsi", "size"), at_rest=("rest", "sum")).reset_index()
    return g.assign(anchor_share=g["at_rest"] / g["pings"])


def status_crosscheck(w):
    shares = anchor_share(w)[[*AP, "cell", "anchor_share"]]
    return w.commercial[[*AP, "cell", "label", "vessels", "median_sog"]].merge(shares, on=[*AP, "cell"], how="left")


def status_verdict(w):
    g = status_crosscheck(w).groupby([*AP, "label"]).agg(
        cells=("cell", "size"), mean_anchor_share=("anchor_share", "mean"), median_anchor_share=("anchor_share", "median")).reset_index()
    return g.assign(**{c: half_up(g[c], 3) for c in ("mean_anchor_share", "median_anchor_share")})


def gate_boundary(w):
    g = w.commercial[w.commercial["median_sog"] < 1].groupby([*AP, "label"])["pings"]
    out = g.agg(cells="size", min_pings="min", max_pings="max", avg_pings="mean").reset_index()
    return out.assign(avg_pings=half_up(out["avg_pings"], 0))


def ramp(t):
    """Three colours at 0, 0.5 and 1, and straight lines between them."""
    channels = [(13, 204, 240), (8, 71, 249), (135, 120, 33)]
    return {f"color_{c}": np.rint(np.interp(t, [0, 0.5, 1], stops)).astype(int) for c, stops in zip("rgb", channels)}


def layer_speed(w):
    rows = w.cells[w.cells["median_sog"].notna()]
    return rows[[*AP, "cell"]].assign(**ramp(rows["median_sog"].clip(upper=15) / 15))


def layer_density(w):
    out = []
    for layer, rows in (("commercial", w.commercial[w.commercial["label"] != "unclassified"]), ("all", w.cells)):
        vmax = rows.groupby(AP)["vessels"].transform("max")
        out.append(rows[[*AP, "cell", "vessels"]].assign(layer=layer, vmax=vmax, **ramp(np.log1p(rows["vessels"]) / np.log1p(vmax))))
    return pd.concat(out)


def layer_classification(w):
    colours = {"shipping lane": (86, 180, 233), "anchored/moored": (213, 94, 0), "maneuvering/harbor": (240, 228, 66)}
    rows = w.commercial[w.commercial["label"].isin(colours)]
    out = rows[[*AP, "cell", "label", "vessels", "pings"]].assign(med_sog=half_up(rows["median_sog"], 1))
    return out.assign(**{f"color_{c}": [colours[x][i] for x in rows["label"]] for i, c in enumerate("rgb")})


def sample_raster(w):
    con = duck(w.root)
    rasters = con.sql("SELECT * FROM transit_rasters ORDER BY raster_id").df()
    pixels = {(p, r, c): v for p, r, c, v in con.sql('SELECT raster_id, "row", col, value FROM transit_pixels').fetchall()}
    out = w.commercial[[*AP, "cell", "label"]].copy()
    lat, lng = h3core.cell_to_latlng(out["cell"].to_numpy())
    found = []
    for x, y in zip(6378137 * np.radians(lng), 6378137 * np.log(np.tan(np.pi / 4 + np.radians(lat) / 2))):
        hit = (None, None)
        for r in rasters.itertuples():
            col, row = int((x - r.origin_x) // r.pixel_width), int((y - r.origin_y) // r.pixel_height)
            if 0 <= col < r.n_cols and 0 <= row < r.n_rows:
                hit = (r.raster_id, pixels.get((r.raster_id, row, col)))
                break
        found.append(hit)
    # a covering raster without the pixel gives no value; whether its id is named is not checked
    return out.assign(value=[v for _, v in found])


def transit_by_label(w):
    g = sample_raster(w).assign(value=lambda d: d["value"].astype(float)).groupby([*AP, "label"])
    out = g.agg(n=("cell", "size"), median_transit=("value", "median")).reset_index()
    return out.assign(median_transit=np.trunc(out["median_transit"]))


CASES = [
    by_hour, grid_totals, category_totals, diurnal_profile, class_sanity, class_counts, top_cells, top_cells_located, top_commercial_by_type,
    top_commercial_located, top_commercial_cells, temporal_diff, layer_diff, label_stability, period_label_changes, label_by_hour,
    label_composition, parent_rollup, anchor_share, status_crosscheck, status_verdict, gate_boundary, layer_speed, layer_density,
    layer_classification, sample_raster, transit_by_label,
]


@pytest.mark.parametrize("expected", CASES, ids=lambda f: f.__name__)
def test_report(spark, world, expected):
    query = catalog.grid_cells_by_hour if expected is by_hour else getattr(catalog, expected.__name__)
    want = expected(world)
    assert len(want)
    got = query(spark, world.root).toPandas()
    assert_same_rows(got, want, [c for c in want.columns if c in got.columns])


def test_chart_checks_split_the_anchored_cells(spark, sf001):
    w = World(sf001)
    anchored = w.commercial[w.commercial["label"] == "anchored/moored"]
    key = [*AP, "cell"]
    of = lambda query: set(query(spark, sf001).select(*key).toPandas().itertuples(index=False, name=None))
    inside, near = of(catalog.cells_in_anchorages), of(catalog.cells_near_harbors)
    at = list(anchored[key].itertuples(index=False, name=None))
    kind = np.array(["charted_anchorage" if k in inside else "berth_harbor" if k in near else "neither" for k in at])
    assert set(kind) == {"charted_anchorage", "berth_harbor", "neither"}

    counts = pd.crosstab([anchored["area"], anchored["period"]], kind).reset_index()
    counts["anchored"] = counts[["charted_anchorage", "berth_harbor", "neither"]].sum(axis=1)
    assert_same_rows(catalog.anchorage_agreement(spark, sf001).toPandas(), counts)

    outside = anchored[kind == "neither"]
    assert_same_rows(catalog.cells_outside_charts(spark, sf001).toPandas(), outside[[*key, "pings"]])

    parents = outside.assign(parent=h3core.cell_to_parent(outside["cell"].to_numpy(), 6))
    clusters = parents.groupby([*AP, "parent"]).agg(cells=("cell", "size"), avg_pings=("pings", "mean")).reset_index()
    lat, lng = h3core.cell_to_latlng(clusters["parent"].to_numpy())
    clusters = clusters.assign(parent=[format(p, "x") for p in clusters["parent"]], avg_pings=half_up(clusters["avg_pings"], 0), lat=half_up(lat, 3), lng=half_up(lng, 3))
    assert_same_rows(catalog.residual_clusters(spark, sf001).toPandas(), clusters)
