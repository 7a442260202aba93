"""Two-gate classification of grid cells into lanes, anchorages and harbor cells.

Gates are linearly interpolated 0.90 quantiles of vessels and pings over the
occupied cells of one area, period and stratum; they are aggregated per group
and joined back as a small table, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.operators.dims import is_commercial
from hexlane.operators.grid import CELL_KEY, METRIC_NAMES

GATE_KEY = ("area", "period", "stratum")
LANE = "shipping lane"
ANCHORED = "anchored/moored"
MANEUVERING = "maneuvering/harbor"
UNCLASSIFIED = "unclassified"
ACTIVE_LABELS = (LANE, ANCHORED, MANEUVERING)
ALL_LABELS = (*ACTIVE_LABELS, UNCLASSIFIED)

# Shipped thresholds: both quantile levels 0.90, anchored below 1 knot, lanes from 6 knots.
VESSELS_QUANTILE = 0.90
PINGS_QUANTILE = 0.90
ANCHOR_SOG_MAX = 1.0
LANE_SOG_MIN = 6.0


def commercial_stratum(by_type: DataFrame) -> DataFrame:
    """Blend cargo and tanker rows of a cell: summed counts, ping-weighted speeds.

    A vessel reporting both categories counts twice; the blended median is a
    weighted mean of medians, not the median of pooled reports.
    """
    rows = by_type.where(is_commercial(F.col("category")))
    pings = F.sum("pings")
    g = rows.groupBy(*CELL_KEY, "cell_hex").agg(
        F.sum("vessels").alias("vessels"),
        pings.alias("pings"),
        F.try_divide(F.sum(F.col("median_sog") * F.col("pings")), pings).alias("median_sog"),
        F.try_divide(F.sum(F.col("avg_sog") * F.col("pings")), pings).alias("avg_sog"),
    )
    return g.select(*CELL_KEY, "cell_hex", *METRIC_NAMES, F.lit("commercial").alias("stratum"))


def stack_strata(cells: DataFrame, commercial: DataFrame) -> DataFrame:
    """All-traffic cells as stratum 'all' stacked on the commercial stratum."""
    return cells.withColumn("stratum", F.lit("all")).unionByName(commercial)


def activity_gates(strata: DataFrame, vessels_q: float = VESSELS_QUANTILE, pings_q: float = PINGS_QUANTILE) -> DataFrame:
    """Per area, period and stratum: quantile gates of vessels and pings, and the cell count."""
    return strata.groupBy(*GATE_KEY).agg(
        F.percentile(F.col("vessels").cast("double"), F.lit(vessels_q)).alias("vessels_gate"),
        F.percentile(F.col("pings").cast("double"), F.lit(pings_q)).alias("pings_gate"),
        F.count("*").alias("n_cells"),
    )


def label_expr(anchor_sog_max: float = ANCHOR_SOG_MAX, lane_sog_min: float = LANE_SOG_MIN):
    """The ordered two-gate rule; the first matching branch wins."""
    return (
        F.when((F.col("median_sog") < anchor_sog_max) & (F.col("pings") >= F.col("pings_gate")), F.lit(ANCHORED))
        .when((F.col("median_sog") >= lane_sog_min) & (F.col("vessels") >= F.col("vessels_gate")), F.lit(LANE))
        .when(F.col("vessels") >= F.col("vessels_gate"), F.lit(MANEUVERING))
        .otherwise(F.lit(UNCLASSIFIED))
    )


def label_cells(strata: DataFrame, gates: DataFrame, anchor_sog_max: float = ANCHOR_SOG_MAX, lane_sog_min: float = LANE_SOG_MIN) -> DataFrame:
    """Join each stratum cell to its gates and apply the rule."""
    g = gates.select(*GATE_KEY, "vessels_gate", "pings_gate")
    j = strata.join(g, list(GATE_KEY))
    return j.select(
        "area", "period", "stratum", "cell", "cell_hex", *METRIC_NAMES,
        label_expr(anchor_sog_max, lane_sog_min).alias("label"),
    )


def classify(cells: DataFrame, by_type: DataFrame, **thresholds) -> tuple[DataFrame, DataFrame]:
    """Classified cells and the gates used, from the two grids."""
    strata = stack_strata(cells, commercial_stratum(by_type))
    gates = activity_gates(strata)
    return label_cells(strata, gates, **thresholds), gates


def class_counts(classified: DataFrame, gates: DataFrame, ran_at=None) -> DataFrame:
    """Class ledger rows: cells per area, period, stratum and label, with the gates."""
    counts = classified.groupBy(*GATE_KEY, "label").agg(F.count("*").alias("cells"))
    j = counts.join(gates.select(*GATE_KEY, "vessels_gate", "pings_gate"), list(GATE_KEY))
    ts = F.current_timestamp() if ran_at is None else F.lit(ran_at).cast("timestamp")
    return j.select(ts.alias("ran_at"), *GATE_KEY, "label", "cells", "vessels_gate", "pings_gate")


CLASS_BAND = (5, 500)


def class_sanity(classified: DataFrame, band: tuple[int, int] = CLASS_BAND) -> DataFrame:
    """Active labels per area, period and stratum whose cell count leaves the band (zeros included)."""
    spark = classified.sparkSession
    labels = spark.createDataFrame([(lab,) for lab in ACTIVE_LABELS], "label string")
    groups = classified.select(*GATE_KEY).distinct()
    frame = groups.crossJoin(labels)
    counts = classified.where(F.col("label").isin(*ACTIVE_LABELS)).groupBy(*GATE_KEY, "label").agg(F.count("*").alias("n"))
    j = frame.join(counts, [*GATE_KEY, "label"], "left").withColumn("cells", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    commercial = (
        classified.where((F.col("stratum") == "commercial") & F.col("label").isin(*ACTIVE_LABELS))
        .groupBy("area", "period").agg(F.count("*").alias("commercial_active"))
    )
    j = j.join(commercial, ["area", "period"], "left")
    lo, hi = band
    return j.select(
        *GATE_KEY, "label", "cells",
        ((F.col("cells") < lo) | (F.col("cells") > hi)).alias("out_of_band"),
        F.coalesce(F.col("commercial_active"), F.lit(0)).cast("bigint").alias("commercial_active"),
    )


SWEEP_LEVELS = (0.80, 0.85, 0.90, 0.95, 0.99)


def gate_sweep(strata: DataFrame, levels: tuple[float, ...] = SWEEP_LEVELS, band: tuple[int, int] = CLASS_BAND) -> DataFrame:
    """How many cells each active label gets as both gates move, and how far they are those of the shipped level.

    One row per area, period, stratum, level and active label, labels without cells
    included. ``jaccard`` compares the label's cells with those at the shipped level.
    """
    every = sorted({*levels, VESSELS_QUANTILE})
    at = F.array(*[F.lit(q) for q in every])
    gates = strata.groupBy(*GATE_KEY).agg(
        F.percentile(F.col("vessels").cast("double"), at).alias("v"), F.percentile(F.col("pings").cast("double"), at).alias("p"))
    # gates are integers or lie between two; rounding takes away the error of the level's binary form
    gates = gates.select(*GATE_KEY, F.posexplode(F.arrays_zip("v", "p")).alias("i", "g")).select(
        *GATE_KEY, F.element_at(at, F.col("i") + 1).alias("level"), F.round("g.v", 6).alias("vessels_gate"), F.round("g.p", 6).alias("pings_gate"))
    shipped = gates.where(F.col("level") == VESSELS_QUANTILE).select(*GATE_KEY, F.struct("vessels_gate", "pings_gate").alias("_shipped"))
    labelled = strata.join(shipped, list(GATE_KEY)).select(
        *GATE_KEY, "median_sog", "vessels", "pings", F.col("_shipped.vessels_gate"), F.col("_shipped.pings_gate"))
    labelled = labelled.withColumn("_usual", label_expr()).drop("vessels_gate", "pings_gate").join(gates, list(GATE_KEY)).withColumn("_label", label_expr())
    label = F.explode(F.array(*[F.lit(x) for x in ACTIVE_LABELS])).alias("label")
    key = [*GATE_KEY, "level", "label"]
    own = F.explode(F.array_distinct(F.array("_label", "_usual"))).alias("label")
    counts = labelled.select(*GATE_KEY, "level", own, "_label", "_usual").groupBy(*key).agg(
        F.count_if(F.col("_label") == F.col("label")).alias("cells"),
        (F.count_if((F.col("_label") == F.col("label")) & (F.col("_usual") == F.col("label"))) / F.count("*")).alias("jaccard"))
    frame = gates.where(F.col("level").isin(*levels)).select("*", label)
    cells = F.coalesce("cells", F.lit(0)).cast("bigint")
    return frame.join(counts, key, "left").select(
        *key, "vessels_gate", "pings_gate", cells.alias("cells"), ((cells < band[0]) | (cells > band[1])).alias("out_of_band"), "jaccard")
