"""Zones: connected sets of neighbouring cells that carry the same active label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.functions.cells import cell_centre, cell_neighbours
from hexlane.operators.classify import ANCHORED, LANE, UNCLASSIFIED
from hexlane.operators.components import connected_components
from hexlane.session import stage

ZONE_KEY = ["area", "period", "stratum", "label"]


def _edges(nodes: DataFrame) -> DataFrame:
    nb = nodes.select(*ZONE_KEY, "cell", F.explode(cell_neighbours(F.col("cell"))).alias("nbr"))
    other = nodes.select(*ZONE_KEY, F.col("cell").alias("nbr"))
    return nb.join(other, [*ZONE_KEY, "nbr"]).select(*ZONE_KEY, F.col("cell").alias("src"), F.col("nbr").alias("dst"))


def connected_zones(nodes: DataFrame) -> DataFrame:
    """(ZONE_KEY, cell, zone_id) where zone_id is the smallest cell id of the component."""
    e = _edges(nodes).select(*ZONE_KEY, F.col("src").alias("u"), F.col("dst").alias("v"))
    found = connected_components(e, tuple(ZONE_KEY)).withColumnsRenamed({"node": "cell", "component": "zone_id"})
    out = nodes.select(*ZONE_KEY, "cell").join(found, [*ZONE_KEY, "cell"], "left")
    return out.select(*ZONE_KEY, "cell", F.coalesce(F.col("zone_id"), F.col("cell")).alias("zone_id"))


def label_zones(classified: DataFrame) -> DataFrame:
    """Each active cell with its zone: smallest member id, member count and summed pings."""
    nodes = stage(classified.where(F.col("label") != UNCLASSIFIED).select(*ZONE_KEY, "cell", "pings"), "zone-nodes")
    z = connected_zones(nodes.select(*ZONE_KEY, "cell"))
    j = z.join(nodes, [*ZONE_KEY, "cell"])
    size = j.groupBy(*ZONE_KEY, "zone_id").agg(F.count("*").alias("zone_cells"), F.sum("pings").alias("zone_pings"))
    return j.join(size, [*ZONE_KEY, "zone_id"]).select(
        "area", "period", "stratum", "label", "cell", "zone_id", "zone_cells", "zone_pings"
    )


def zone_summary(zones: DataFrame, classified: DataFrame) -> DataFrame:
    j = zones.join(classified.select("area", "period", "stratum", "cell", "vessels"), ["area", "period", "stratum", "cell"])
    j = j.withColumn("_c", cell_centre(F.col("cell")))
    return j.groupBy("area", "period", "stratum", "zone_id").agg(
        F.first("label").alias("label"), F.count("*").alias("cells"), F.max("zone_pings").alias("pings"),
        F.max("vessels").alias("max_vessels"),
        F.min("_c.lat").alias("min_lat"), F.max("_c.lat").alias("max_lat"),
        F.min("_c.lng").alias("min_lng"), F.max("_c.lng").alias("max_lng"),
    ).select(
        "area", "period", "stratum", "zone_id", "label", "cells", "pings",
        "max_vessels", "min_lat", "max_lat", "min_lng", "max_lng",
    )


def zone_persistence(zones: DataFrame, classified: DataFrame, period_a: str, period_b: str) -> DataFrame:
    """Lane and anchorage zones of two periods matched by shared cells, and what became of them.

    Zones that share a cell belong together, however long the chain: a group is a
    component of all cells that lie in one zone in either period. Areas without cells
    in one of the periods are left out, as nothing can be said about their zones.
    """
    both = classified.where(F.col("period").isin(period_a, period_b)).groupBy("area").agg(F.count_distinct("period").alias("n")).where("n = 2")
    key = ["area", "stratum", "label"]
    members = stage(
        zones.where(F.col("label").isin(LANE, ANCHORED) & F.col("period").isin(period_a, period_b)).join(both, "area", "left_semi")
        .select(*key, "period", "cell", "zone_id"), "zone-members")
    groups = connected_components(members.select(*key, F.col("cell").alias("u"), F.col("zone_id").alias("v")), tuple(key))
    zone_in = lambda period: F.max(F.when(F.col("period") == period, F.col("zone_id")))
    cells = members.groupBy(*key, "cell").agg(zone_in(period_a).alias("a"), zone_in(period_b).alias("b"))
    cells = cells.join(groups.withColumnRenamed("node", "cell"), [*key, "cell"], "left")
    out = cells.groupBy(*key, F.coalesce("component", "cell").alias("group_id")).agg(
        F.sort_array(F.collect_set("a")).alias("zones_a"), F.sort_array(F.collect_set("b")).alias("zones_b"),
        F.count("a").alias("cells_a"), F.count("b").alias("cells_b"), F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("shared_cells"))
    a, b = F.size("zones_a"), F.size("zones_b")
    change = (
        F.when(a == 0, "appeared").when(b == 0, "vanished").when((a == 1) & (b == 1), "persisted")
        .when(b == 1, "merged").when(a == 1, "split").otherwise("rearranged"))
    return out.withColumn("change", change)


def split_berths(zones: DataFrame, reports: DataFrame, in_anchorages: DataFrame, near_harbors: DataFrame) -> DataFrame:
    """Tell berths from anchorages by what the ships in each anchored zone say of themselves.

    ``reports`` have their ``period`` and ``cell``. A zone is a berth where more reports say
    moored than at anchor. The charts' view, as numbers of cells, stands beside the verdict
    and doesn't affect it.
    """
    key = ["area", "period", "cell"]
    statuses = reports.groupBy(*key).agg(F.count_if(F.col("status") == 1).alias("at_anchor"), F.count_if(F.col("status") == 5).alias("moored"))
    marked = lambda df, name: df.select(*key, F.lit(1).alias(name)).distinct()
    cells = zones.join(statuses, key, "left").join(marked(in_anchorages, "in_anchorage"), key, "left").join(marked(near_harbors, "near_harbor"), key, "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    found = cells.groupBy("area", "period", "zone_id").agg(
        F.count("*").alias("zone_cells"), total("at_anchor").alias("at_anchor"), total("moored").alias("moored"),
        total("in_anchorage").alias("anchorage_cells"), total("near_harbor").alias("harbor_cells"))
    kind = F.when(F.col("moored") > F.col("at_anchor"), "berth").when(F.col("at_anchor") > F.col("moored"), "anchorage").otherwise("unclear")
    return found.select("area", "period", "zone_id", kind.alias("kind"), "zone_cells", "at_anchor", "moored", "anchorage_cells", "harbor_cells")
