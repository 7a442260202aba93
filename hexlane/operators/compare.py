"""Comparisons between periods and label-level breakdowns of the classified grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.functions.cells import cell_hex, cell_parent
from hexlane.operators.classify import ACTIVE_LABELS, UNCLASSIFIED


def temporal_diff(cells: DataFrame, period_a: str, period_b: str) -> DataFrame:
    """Per area and cell of either period: vessels in each (0 when absent) and a - b.

    Areas lacking either period give no rows.
    """
    a = cells.where(F.col("period") == period_a).select("area", "cell", F.col("vessels").alias("vessels_a"))
    b = cells.where(F.col("period") == period_b).select("area", "cell", F.col("vessels").alias("vessels_b"))
    both_areas = a.select("area").distinct().join(b.select("area").distinct(), "area")
    j = a.join(b, ["area", "cell"], "full").join(both_areas, "area", "left_semi")
    va = F.coalesce(F.col("vessels_a"), F.lit(0)).cast("bigint")
    vb = F.coalesce(F.col("vessels_b"), F.lit(0)).cast("bigint")
    return j.select("area", "cell", cell_hex(F.col("cell")).alias("cell_hex"), va.alias("vessels_a"), vb.alias("vessels_b"), (va - vb).alias("diff"))


def _pair_labels(classified: DataFrame, period_a: str, period_b: str) -> DataFrame:
    key = ["area", "stratum", "cell"]
    a = classified.where(F.col("period") == period_a).select(*key, F.col("label").alias("label_a"))
    b = classified.where(F.col("period") == period_b).select(*key, F.col("label").alias("label_b"))
    return a.join(b, key, "full")


def label_stability(classified: DataFrame, period_a: str, period_b: str) -> DataFrame:
    """Jaccard overlap of each label's cell set between two periods, per area and stratum."""
    p = _pair_labels(classified, period_a, period_b)
    own = F.array_distinct(F.array_compact(F.array("label_a", "label_b")))
    x = p.withColumn("label", F.explode(own))
    in_a = F.coalesce(F.col("label_a") == F.col("label"), F.lit(False))
    in_b = F.coalesce(F.col("label_b") == F.col("label"), F.lit(False))
    g = x.groupBy("area", "stratum", "label").agg(
        F.count_if(in_a).alias("cells_a"), F.count_if(in_b).alias("cells_b"),
        F.count_if(in_a & in_b).alias("both"), F.count("*").alias("_either"),
    )
    return g.select("area", "stratum", "label", "cells_a", "cells_b", "both", (F.col("both") / F.col("_either")).alias("jaccard"))


def period_label_changes(classified: DataFrame, period_a: str, period_b: str) -> DataFrame:
    """Cross-tabulation of each cell's label in two periods ('absent' when missing)."""
    p = _pair_labels(classified, period_a, period_b)
    return p.groupBy(
        "area", "stratum",
        F.coalesce(F.col("label_a"), F.lit("absent")).alias("label_a"),
        F.coalesce(F.col("label_b"), F.lit("absent")).alias("label_b"),
    ).agg(F.count("*").alias("cells"))


def _all_stratum_labels(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("stratum") == "all").select("area", "period", "cell", "label")


def label_by_hour(by_hour: DataFrame, classified: DataFrame) -> DataFrame:
    j = by_hour.join(_all_stratum_labels(classified), ["area", "period", "cell"])
    return j.groupBy("area", "period", "label", "hour").agg(F.count("*").alias("cells"), F.sum("pings").alias("pings"))


def label_composition(by_type: DataFrame, classified: DataFrame) -> DataFrame:
    j = by_type.join(_all_stratum_labels(classified), ["area", "period", "cell"])
    g = j.groupBy("area", "period", "label", "category").agg(
        F.count("*").alias("cells"), F.sum("pings").alias("pings"), F.sum("vessels").alias("vessel_cells")
    )
    tot = g.groupBy("area", "period", "label").agg(F.sum("pings").alias("_tot"))
    return g.join(tot, ["area", "period", "label"]).select(
        "area", "period", "label", "category", "cells", "pings", "vessel_cells",
        (F.col("pings") / F.col("_tot")).alias("share"),
    )


def parent_rollup(indexed_in_periods: DataFrame, parent_res: int = 6) -> DataFrame:
    """Clean reports re-aggregated onto coarser parent cells (distinct vessels over the parent)."""
    rows = indexed_in_periods.withColumn("parent", cell_parent(F.col("cell"), parent_res))
    return rows.groupBy("area", "period", "parent").agg(
        F.count_distinct("cell").alias("child_cells"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count("*").alias("pings"),
        F.median("sog").alias("median_sog"),
    )


def active(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("label") != UNCLASSIFIED)


__all__ = ["ACTIVE_LABELS"]
