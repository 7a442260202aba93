"""Connected components of a graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., 2014) turn the
graph into one star per component, centred on its smallest node, whatever the
length of its chains. Each round is aggregates and joins over edges, written as
a table in the shared work folder, which cuts the lineage and survives lost
executors. The rounds end when a round changes no edge: then every component
is a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.session import new_work_dir, release


def _large_star(e: DataFrame, within: list[str]) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = e.unionByName(e.select(*within, F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(*within, "u").agg(F.min("v").alias("m")).select(*within, "u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, [*within, "u"]).select(*within, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame, within: list[str]) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them; every edge has u > v."""
    low = e.groupBy(*within, "u").agg(F.min("v").alias("m"))
    moved = e.join(low, [*within, "u"]).where("v > m").select(*within, F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select(*within, "u", F.col("m").alias("v"))).distinct()


def edge_state(e: DataFrame, within: list[str]) -> tuple:
    """Number of distinct edges, and two hashes that tell whether any of them has changed.

    Hashes are combined bit by bit, so no number of edges overflows them.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), *within, "u", "v")) for seed in (1, 2)]
    return tuple(e.agg(F.count("*"), *marks).first())


def _write(e: DataFrame, within: list[str], name: str) -> tuple[DataFrame, str, tuple]:
    spark = e.sparkSession
    path = new_work_dir(spark, name)
    e.write.parquet(path)
    out = spark.read.parquet(path)
    return out, path, edge_state(out, within)


def connected_components(edges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(``within``, node, component) for every node that has an edge to another one.

    ``edges`` holds columns ``u`` and ``v`` in either order, repeated or not; edges
    from a node to itself and edges with a null end are ignored. Graphs that differ
    in the ``within`` columns are separate. ``component`` is the smallest node that
    can be reached.
    """
    keys = list(within)
    spark = edges.sparkSession
    start = edges.where("u <> v").select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    e, path, state = _write(start, keys, "edges")
    while state[0]:
        new, new_path, new_state = _write(_small_star(_large_star(e, keys), keys), keys, "edges")
        release(spark, path)
        done, (e, path, state) = new_state == state, (new, new_path, new_state)
        if done:
            break
    centres = e.select(*keys, F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return e.select(*keys, F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
