"""Close encounters, transit counts and the table of latest positions, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from hexlane.plans import releases
from hexlane.streaming import positions

START = dt.datetime(2025, 3, 1, 22)
REPORT = "mmsi long, base_date_time timestamp_ntz, longitude double, latitude double, sog double"


def km(a, b):
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def plane(lon, lat):
    return 6378137 * math.radians(lon), 6378137 * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def test_latest_positions_survive_late_reports_and_restarts(spark, tmp_path):
    rnd = random.Random(6)
    schema = "mmsi long, base_date_time timestamp_ntz, longitude double, latitude double, sog double, cog double, heading long, vessel_type long, status long, length long, width long, draft double, transceiver string, file_path string"
    landing, out = str(tmp_path / "landing"), str(tmp_path / "positions")
    rows = []
    for _ in range(5):
        some = [
            (rnd.choice([None, 5, *range(200000000, 200000009)]), rnd.choice([None, *[START + dt.timedelta(minutes=rnd.randrange(30))] * 9]), rnd.uniform(3, 4),
             rnd.choice([50.0, 91.0]), rnd.choice([None, 2.0, 99.0]), None, None, None, 1, None, None, None, "A", "ais-2025-03-01.csv.zst")
            for _ in range(60)]
        rows += some
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(landing)
        reports = spark.readStream.schema(schema).parquet(landing)
        positions.start_latest_positions(reports, None, out, out + "-checkpoint", available_now=True).awaitTermination()
    best = {}
    for mmsi, time, lon, lat, sog, *_ in rows:
        if mmsi and mmsi > 5 and time and lat <= 90:
            best[mmsi] = max(best.get(mmsi, (dt.datetime.min,)), (time, -lon, lat, sog or -1))
    found = positions.current_positions(spark, out).collect()
    assert {r.mmsi: (r.seen_at, -r.longitude, r.latitude, r.sog or -1) for r in found} == best and len(found) == len(best) == 9
    assert len(releases.history(spark, out)) == positions.KEPT
