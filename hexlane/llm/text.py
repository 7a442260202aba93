"""Word rules and order helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.session import stage

#: ASCII white space; a word is a longest run of anything else.
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double") / float(1 << 53)


def running_totals(df: DataFrame, order: list[str], totals: list[str]) -> DataFrame:
    """Add ``row_no`` (from 0) and, for each name in ``totals``, ``<name>_before``: its sum over all earlier rows.

    The rows are dealt out by range and written once, so that no task sees them all:
    each range counts its own rows, and only one row of sums for each range is
    gathered to find what lies before it. Nulls come first; ``order`` must be unique.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    held = stage(ranged, "ranged")
    sums = held.groupBy("_range").agg(F.count("*").alias("_n"), *[F.sum(c).alias(f"_{c}") for c in totals])
    names = {"_n": "_start", **{f"_{c}": f"_start_{c}" for c in totals}}
    earlier = "OVER (ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts = sums.select("_range", *[F.expr(f"coalesce(sum({a}) {earlier}, 0)").alias(b) for a, b in names.items()])
    by = ", ".join(order)
    here = f"OVER (PARTITION BY _range ORDER BY {by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    out = held.join(starts, "_range").withColumns(
        {"row_no": F.expr(f"_start + row_number() OVER (PARTITION BY _range ORDER BY {by}) - 1")}
        | {f"{c}_before": F.expr(f"_start_{c} + coalesce(sum({c}) {here}, 0)") for c in totals}
    )
    return out.drop("_range", *names.values())
