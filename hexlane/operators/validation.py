"""Checks of the labels against the ships' own navigation status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.operators.classify import ANCHOR_SOG_MAX
from hexlane.operators.reports import round_half_up

AT_REST_STATUS = (1, 5)  # at anchor, moored
CARGO_TANKER_CODES = (70, 89)


def anchor_share(indexed_in_periods: DataFrame) -> DataFrame:
    """Per area, period and cell: share of cargo and tanker reports whose status is at anchor or moored."""
    lo, hi = CARGO_TANKER_CODES
    rows = indexed_in_periods.where(F.col("vessel_type").between(lo, hi))
    g = rows.groupBy("area", "period", "cell").agg(
        F.count("*").alias("pings"), F.count_if(F.col("status").isin(*AT_REST_STATUS)).alias("at_rest")
    )
    return g.select("area", "period", "cell", "pings", "at_rest", (F.col("at_rest") / F.col("pings")).alias("anchor_share"))


def status_crosscheck(classified: DataFrame, shares: DataFrame) -> DataFrame:
    """Commercial cells with their label and anchor share."""
    c = classified.where(F.col("stratum") == "commercial").select(
        "area", "period", "cell", "cell_hex", "label", "vessels", "median_sog"
    )
    return c.join(shares.select("area", "period", "cell", "anchor_share"), ["area", "period", "cell"], "left")


def status_verdict(crosscheck: DataFrame) -> DataFrame:
    return crosscheck.groupBy("area", "period", "label").agg(
        F.count("*").alias("cells"),
        round_half_up(F.avg("anchor_share"), 3).alias("mean_anchor_share"),
        round_half_up(F.median("anchor_share"), 3).alias("median_anchor_share"),
    )


def gate_boundary(classified: DataFrame, anchor_sog_max: float = ANCHOR_SOG_MAX) -> DataFrame:
    """For slow commercial cells: cell counts and ping range per label."""
    rows = classified.where((F.col("stratum") == "commercial") & (F.col("median_sog") < anchor_sog_max))
    return rows.groupBy("area", "period", "label").agg(
        F.count("*").alias("cells"), F.min("pings").alias("min_pings"), F.max("pings").alias("max_pings"),
        round_half_up(F.avg("pings"), 0).alias("avg_pings"),
    )


def validation_summary(verdict: DataFrame, agreement: DataFrame, transit: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per area and period combining the status, chart and raster checks.

    Commercial cell counts per active label; the mean anchor share of anchored
    and of lane cells (anchored cells should be high, lanes low); the share of
    anchored cells confirmed by a charted anchorage or a nearby harbor; and the
    median sampled transit count of lane and anchored cells (lanes should be high).
    """
    from hexlane.operators.classify import ANCHORED, LANE, MANEUVERING

    c = classified.where(F.col("stratum") == "commercial").groupBy("area", "period").agg(
        F.count("*").alias("commercial_cells"),
        F.count_if(F.col("label") == LANE).alias("lane_cells"),
        F.count_if(F.col("label") == ANCHORED).alias("anchored_cells"),
        F.count_if(F.col("label") == MANEUVERING).alias("maneuvering_cells"),
    )
    v = verdict.groupBy("area", "period").agg(
        F.max(F.when(F.col("label") == ANCHORED, F.col("mean_anchor_share"))).alias("anchored_mean_anchor_share"),
        F.max(F.when(F.col("label") == LANE, F.col("mean_anchor_share"))).alias("lane_mean_anchor_share"),
    )
    a = agreement.select(
        "area", "period", "charted_anchorage", "berth_harbor", "neither",
        round_half_up(F.try_divide((F.col("charted_anchorage") + F.col("berth_harbor")).cast("double"), F.col("anchored").cast("double")), 3).alias("chart_confirmed_share"),
    )
    tr = transit.groupBy("area", "period").agg(
        F.max(F.when(F.col("label") == LANE, F.col("median_transit"))).alias("lane_median_transit"),
        F.max(F.when(F.col("label") == ANCHORED, F.col("median_transit"))).alias("anchored_median_transit"),
    )
    out = c.join(v, ["area", "period"], "left").join(a, ["area", "period"], "left").join(tr, ["area", "period"], "left")
    for col in ("charted_anchorage", "berth_harbor", "neither"):
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(0)).cast("bigint"))
    return out
