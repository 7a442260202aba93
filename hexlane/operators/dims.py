"""Study areas, study periods and the ship type lookup as small dimension tables.

Joins with them carry no broadcast hint: Spark broadcasts a table that is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.functions.cells import DEFAULT_RESOLUTION

def areas_dim(areas: DataFrame) -> DataFrame:
    """Study areas with the effective grid resolution (default 8)."""
    return areas.select(
        "area",
        F.col("min_lon").cast("double").alias("min_lon"),
        F.col("min_lat").cast("double").alias("min_lat"),
        F.col("max_lon").cast("double").alias("max_lon"),
        F.col("max_lat").cast("double").alias("max_lat"),
        F.coalesce(F.col("resolution").cast("int"), F.lit(DEFAULT_RESOLUTION)).alias("resolution"),
    )


def in_box(lon: Column, lat: Column, box) -> Column:
    """Closed-box test; ``box`` is a Row or a DataFrame holding the box columns."""
    return lon.between(box["min_lon"], box["max_lon"]) & lat.between(box["min_lat"], box["max_lat"])


def envelope_filter(lon: Column, lat: Column, areas: DataFrame) -> Column:
    """Whether a point lies in the box around all areas, as literals that reach the scan."""
    box = areas.agg(*[f(c).alias(c) for f, c in ((F.min, "min_lon"), (F.min, "min_lat"), (F.max, "max_lon"), (F.max, "max_lat"))]).first()
    return in_box(lon, lat, {k: F.lit(v) for k, v in box.asDict().items()})


def period_calendar(periods: DataFrame) -> DataFrame:
    """One row per (period, date) for every day of every period."""
    return periods.select(
        "period",
        F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("date"),
    )


def period_days(periods: DataFrame) -> DataFrame:
    """Distinct days covered by any period, with the count of periods holding each."""
    return period_calendar(periods).groupBy("date").agg(F.count("*").alias("n_periods"))


def in_period_days(dated: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows whose ``date`` lies in some study period."""
    return dated.join(period_calendar(periods).select("date"), "date", "left_semi")


def with_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Repeat each dated row once per period whose inclusive range holds its date.

    The period calendar is expanded to (period, date) rows so the join is a
    broadcast hash join on ``date`` rather than a nested-loop range join.
    """
    cal = period_calendar(periods)
    return df.join(cal, "date")


CATEGORY_FALLBACK = (
    (1, 19, "Reserved"),
    (20, 29, "WIG"),
    (30, 39, "Special craft"),
    (40, 49, "High-speed craft"),
    (50, 59, "Special craft"),
    (60, 69, "Passenger"),
    (70, 79, "Cargo"),
    (80, 89, "Tanker"),
    (90, 99, "Other"),
)


def fallback_category(code: Column) -> Column:
    """Category of a type code missing from the lookup, by code range."""
    expr = F.when(code.isNull(), F.lit("Not available"))
    for lo, hi, name in CATEGORY_FALLBACK:
        expr = expr.when(code.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("Unknown"))


def with_category(df: DataFrame, type_codes: DataFrame, name_unknown: bool = False) -> DataFrame:
    """Add ``category`` (and ``type_label``) from the lookup, falling back to code ranges.

    With ``name_unknown`` a code outside the lookup and outside 1-99 is spelled
    'Unknown (code N)'.
    """
    lookup = type_codes.select(
        F.col("code").alias("_code"), F.col("label").alias("type_label"), F.col("category").alias("_lookup_category")
    )
    joined = df.join(lookup, df["vessel_type"] == lookup["_code"], "left")
    fb = fallback_category(F.col("vessel_type"))
    if name_unknown:
        fb = F.when(
            F.col("vessel_type").isNotNull() & ~F.col("vessel_type").between(1, 99),
            F.concat(F.lit("Unknown (code "), F.col("vessel_type").cast("string"), F.lit(")")),
        ).otherwise(fb)
    return joined.withColumn("category", F.coalesce(F.col("_lookup_category"), fb)).drop("_code", "_lookup_category")


def is_commercial(category: Column) -> Column:
    return F.lower(category).isin("cargo", "tanker")
