"""Map-layer tables: colours, scales and outlines behind each map, ready for export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.functions.cells import cell_boundary
from hexlane.operators.classify import ANCHORED, LANE, MANEUVERING, UNCLASSIFIED
from hexlane.operators.reports import round_half_up

# Label colours (r, g, b) and the colour of any other label.
LABEL_COLORS = {
    LANE: (86, 180, 233),
    ANCHORED: (213, 94, 0),
    MANEUVERING: (240, 228, 66),
}
DEFAULT_COLOR = (70, 74, 92)
# Three-stop colour ramp at t = 0, 0.5 and 1.
RAMP_STOPS = ((13, 8, 135), (204, 71, 120), (240, 249, 33))
SPEED_CAP = 15.0


def ramp(t: Column) -> list[Column]:
    """Ramp colour channels of t (clamped to [0, 1]), rounded half to even."""
    tc = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    lo, mid, hi = RAMP_STOPS
    out = []
    for ch in range(3):
        first = F.lit(float(lo[ch])) + (F.lit(float(mid[ch] - lo[ch]))) * (tc / 0.5)
        second = F.lit(float(mid[ch])) + (F.lit(float(hi[ch] - mid[ch]))) * ((tc - 0.5) / 0.5)
        v = F.when(tc <= 0.5, first).otherwise(second)
        out.append(F.bround(v, 0).cast("int"))
    return out


def label_color(label: Column) -> list[Column]:
    out = []
    for ch in range(3):
        expr = None
        for lab, rgb in LABEL_COLORS.items():
            expr = F.when(label == lab, F.lit(rgb[ch])) if expr is None else expr.when(label == lab, F.lit(rgb[ch]))
        out.append(expr.otherwise(F.lit(DEFAULT_COLOR[ch])).cast("int"))
    return out


def layer_classification(classified: DataFrame) -> DataFrame:
    rows = classified.where((F.col("stratum") == "commercial") & (F.col("label") != UNCLASSIFIED))
    r, g, b = label_color(F.col("label"))
    return rows.select(
        "area", "period", "cell", "cell_hex", "label",
        r.alias("color_r"), g.alias("color_g"), b.alias("color_b"),
        "vessels", "pings", round_half_up(F.col("median_sog"), 1).alias("med_sog"),
        cell_boundary(F.col("cell")).alias("boundary"),
    )


def _density(rows: DataFrame, layer: str) -> DataFrame:
    vmax = rows.groupBy("area", "period").agg(F.max("vessels").alias("vmax"))
    j = rows.join(vmax, ["area", "period"])
    denom = F.log1p(F.col("vmax").cast("double"))
    t = F.log1p(F.col("vessels").cast("double")) / F.when(denom == 0, F.lit(1.0)).otherwise(denom)
    r, g, b = ramp(t)
    return j.select(
        "area", "period", F.lit(layer).alias("layer"), "cell", "cell_hex", "vessels", "vmax",
        r.alias("color_r"), g.alias("color_g"), b.alias("color_b"),
    )


def layer_density(classified: DataFrame, cells: DataFrame) -> DataFrame:
    commercial = classified.where((F.col("stratum") == "commercial") & (F.col("label") != UNCLASSIFIED))
    cols = ["area", "period", "cell", "cell_hex", "vessels"]
    return _density(commercial.select(*cols), "commercial").unionByName(_density(cells.select(*cols), "all"))


def layer_speed(cells: DataFrame) -> DataFrame:
    rows = cells.where(F.col("median_sog").isNotNull())
    t = F.least(F.col("median_sog"), F.lit(SPEED_CAP)) / SPEED_CAP
    r, g, b = ramp(t)
    return rows.select(
        "area", "period", "cell", "cell_hex", round_half_up(F.col("median_sog"), 1).alias("med_sog"),
        r.alias("color_r"), g.alias("color_g"), b.alias("color_b"),
    )


DIFF_QUANTILE = 0.98


def layer_diff(diff: DataFrame) -> DataFrame:
    """Diverging scale for a period difference: t = 0.5 + diff / (2 vmax), clamped."""
    q = diff.groupBy("area").agg(F.percentile(F.abs(F.col("diff")).cast("double"), F.lit(DIFF_QUANTILE)).alias("_q"))
    j = diff.join(q, "area")
    vmax = F.when(F.col("_q") == 0, F.lit(1.0)).otherwise(F.col("_q"))
    t = F.least(F.greatest(F.lit(0.5) + F.col("diff") / (F.lit(2.0) * vmax), F.lit(0.0)), F.lit(1.0))
    return j.select("area", "cell", "cell_hex", "diff", vmax.alias("vmax"), t.alias("t"))
