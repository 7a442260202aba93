"""Boundary cases of the operators on small rows built by the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexlane.functions import planar
from hexlane.operators import classify as cls
from hexlane.operators import layers as lay
from hexlane.operators.clean import clean_reports
from hexlane.operators.dims import with_category
from hexlane.sources.raw import REPORT_COLUMNS, legacy_reports

AREAS = "area string, min_lon double, min_lat double, max_lon double, max_lat double, resolution int"
PERIODS = "period string, start_date date, end_date date"
RAW = ", ".join(f"{n} {t}" for n, t in REPORT_COLUMNS) + ", file_path string, date date"


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict(mmsi=366000001, base_date_time=dt.datetime(2025, 3, 1, 10), longitude=-97.0, latitude=27.5, sog=5.0,
                    cog=1.0, heading=1, vessel_type=70, status=0, length=1, width=1, draft=1.0, transceiver="A",
                    file_path="x/ais-2025-03-01.csv.zst", date=dt.date(2025, 3, 1))
        base.update(r)
        full.append(tuple(base[n] for n, _ in REPORT_COLUMNS) + (base["file_path"], base["date"]))
    return spark.createDataFrame(full, RAW)


def test_validity_and_box_edges(spark):
    areas = spark.createDataFrame([("a", -98.0, 27.0, -96.0, 28.0, None), ("b", -97.0, 27.5, -96.5, 28.0, 9)], AREAS)
    periods = spark.createDataFrame([("p", dt.date(2025, 3, 1), dt.date(2025, 3, 31))], PERIODS)
    raw = _raw(spark, [
        dict(sog=0.0), dict(sog=40.0), dict(sog=-0.1), dict(sog=40.1), dict(sog=float("nan")), dict(sog=None),
        dict(mmsi=12345678), dict(mmsi=1234567890), dict(mmsi=None),
        dict(longitude=-98.0, latitude=27.0),            # corner of a, inside (closed box)
        dict(longitude=-96.0, latitude=28.0),            # opposite corner of a
        dict(longitude=-95.9),                           # outside every box
        dict(date=dt.date(2025, 4, 1)),                  # file day outside the period
    ])
    out = clean_reports(raw, areas, periods).groupBy("area").count().orderBy("area").collect()
    # rows 0, 1 and the two corners are valid in a; rows 0 and 1 also lie in b (point -97.0, 27.5 is b's corner)
    assert [(r["area"], r["count"]) for r in out] == [("a", 4), ("b", 2)]


def test_category_fallback(spark):
    codes = spark.createDataFrame([(0, "Not available (default)", "Not available"), (70, "Cargo ship, all", "Cargo")], "code bigint, label string, category string")
    df = spark.createDataFrame([(None,), (0,), (8,), (39,), (76,), (-1,), (107,), (70,)], "vessel_type bigint")
    got = {r["vessel_type"]: r["category"] for r in with_category(df, codes).collect()}
    assert got == {None: "Not available", 0: "Not available", 8: "Reserved", 39: "Special craft", 76: "Cargo", -1: "Unknown", 107: "Unknown", 70: "Cargo"}
    named = {r["vessel_type"]: r["category"] for r in with_category(df, codes, name_unknown=True).collect()}
    assert named[-1] == "Unknown (code -1)" and named[107] == "Unknown (code 107)" and named[8] == "Reserved"


def test_commercial_blend_counts_twice(spark):
    rows = [("a", "p", 1, "1", "Cargo", 3, 30, 2.0, 2.0), ("a", "p", 1, "1", "Tanker", 2, 10, 10.0, 6.0), ("a", "p", 1, "1", "Passenger", 9, 99, 0.0, 0.0)]
    bt = spark.createDataFrame(rows, "area string, period string, cell bigint, cell_hex string, category string, vessels bigint, pings bigint, median_sog double, avg_sog double")
    r = cls.commercial_stratum(bt).collect()[0]
    assert (r["vessels"], r["pings"], r["median_sog"], r["avg_sog"], r["stratum"]) == (5, 40, 4.0, 3.0, "commercial")


def test_gates_and_labels(spark):
    rows = [("a", "p", "all", i, str(i), v, v, m, m) for i, (v, m) in enumerate([(1, 0.5), (2, 6.0), (10, 1.0)])]
    strata = spark.createDataFrame(rows, "area string, period string, stratum string, cell bigint, cell_hex string, vessels bigint, pings bigint, median_sog double, avg_sog double")
    g = cls.activity_gates(strata).collect()[0]
    assert g["vessels_gate"] == pytest.approx(8.4) and g["pings_gate"] == pytest.approx(8.4) and g["n_cells"] == 3
    lab = {r["cell"]: r["label"] for r in cls.label_cells(strata, cls.activity_gates(strata)).collect()}
    # median exactly 1.0 is not anchored; the busy cell passes only the vessel gate
    assert lab == {0: "unclassified", 1: "unclassified", 2: "maneuvering/harbor"}
    one = strata.where("cell = 1")
    assert cls.label_cells(one, cls.activity_gates(one)).collect()[0]["label"] == "shipping lane"  # exactly 6.0, own gates


def test_ramp_and_label_colours(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (1.0,), (-3.0,), (7.0,)], "t double")
    got = [tuple(r) for r in df.select(*lay.ramp(F.col("t"))).collect()]
    assert got == [(13, 8, 135), (108, 40, 128), (240, 249, 33), (13, 8, 135), (240, 249, 33)]
    lab = spark.createDataFrame([("shipping lane",), ("other",)], "label string")
    assert [tuple(r) for r in lab.select(*lay.label_color(F.col("label"))).collect()] == [(86, 180, 233), (70, 74, 92)]


def test_layer_diff_identical_periods_give_vmax_one(spark):
    diff = spark.createDataFrame([("a", 1, "1", 0), ("a", 2, "2", 0)], "area string, cell bigint, cell_hex string, diff bigint")
    rows = lay.layer_diff(diff).collect()
    assert all(r["vmax"] == 1.0 and r["t"] == 0.5 for r in rows)


def test_planar_predicates():
    square = [np.array([[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]], float)]
    with_hole = square + [np.array([[0.5, 0.5], [1.5, 0.5], [1.5, 1.5], [0.5, 1.5], [0.5, 0.5]], float)]
    touching = [np.array([[2, 0], [3, 0], [3, 1], [2, 1]], float)]
    in_hole = [np.array([[0.9, 0.9], [1.1, 0.9], [1.1, 1.1], [0.9, 1.1]], float)]
    far = [np.array([[5, 5], [6, 5], [6, 6], [5, 6]], float)]
    assert planar.shapes_meet(touching, square)
    assert not planar.shapes_meet(in_hole, with_hole)
    assert planar.shapes_meet(in_hole, square)
    assert planar.shape_distance(far, square) == pytest.approx(np.hypot(3, 3))
    clipped = planar.clip_ring_to_box(square[0], (1.0, 1.0, 3.0, 3.0))
    assert planar.ring_area(clipped) == pytest.approx(1.0)


def test_legacy_text_casts(spark):
    names = ["MMSI", "BaseDateTime", "LAT", "LON", "SOG", "COG", "Heading", "VesselName", "IMO", "CallSign", "VesselType", "Status", "Length", "Width", "Draft", "Cargo", "TransceiverClass", "file_path"]
    row = ("366000001", "2025-03-01T10:11:12", "27.5", "-97.0", "NaN", "", "511", "n", None, None, "70", "x", "1", "2", "3.5", None, "B", "f")
    df = spark.createDataFrame([row], ", ".join(f"{n} string" for n in names))
    r = legacy_reports(df).collect()[0]
    assert r["mmsi"] == 366000001 and r["latitude"] == 27.5 and r["longitude"] == -97.0
    assert r["base_date_time"] == dt.datetime(2025, 3, 1, 10, 11, 12)
    assert np.isnan(r["sog"]) and r["cog"] is None and r["status"] is None and r["heading"] == 511


def test_chart_properties_keep_their_json_text():
    from hexlane.sources.geojson import properties_map

    got = properties_map('{"type":"Feature","properties":{"FID":1,"SHAPE.AREA":22591498.59,"INFORM":null,"OBJNAM":"Anchorage B1","ok":true,"n":{"k":[1,2.50]}},"geometry":null}')
    assert got == {"FID": "1", "SHAPE.AREA": "22591498.59", "INFORM": None, "OBJNAM": "Anchorage B1", "ok": "true", "n": '{"k":[1,2.50]}'}
    assert properties_map('{"type":"Feature","properties":null,"geometry":null}') == {}
