"""Approximate quick-look aggregates for previews; they never feed the labels.

Distinct counts use HyperLogLog++ and quantiles use Spark's bounded-error
percentile sketch, so each group keeps a fixed-size summary however many
reports it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.operators.classify import GATE_KEY, PINGS_QUANTILE, VESSELS_QUANTILE
from hexlane.operators.dims import with_periods

DISTINCT_RSD = 0.03
QUANTILE_ACCURACY = 10_000


def approx_cell_traffic(indexed: DataFrame, periods: DataFrame) -> DataFrame:
    rows = with_periods(indexed, periods)
    return rows.groupBy("area", "period", "cell").agg(
        F.count("*").alias("pings"),
        F.greatest(F.approx_count_distinct("mmsi", DISTINCT_RSD), F.lit(1)).cast("bigint").alias("vessels_approx"),
        F.percentile_approx("sog", 0.5, QUANTILE_ACCURACY).alias("median_sog_approx"),
        F.avg("sog").alias("avg_sog"),
    )


def approx_activity_gates(strata: DataFrame) -> DataFrame:
    return strata.groupBy(*GATE_KEY).agg(
        F.percentile_approx(F.col("vessels").cast("double"), VESSELS_QUANTILE, QUANTILE_ACCURACY).alias("vessels_gate_approx"),
        F.percentile_approx(F.col("pings").cast("double"), PINGS_QUANTILE, QUANTILE_ACCURACY).alias("pings_gate_approx"),
        F.count("*").alias("n_cells"),
    )


def approx_daily_fleet(clean: DataFrame) -> DataFrame:
    return clean.groupBy("area", "date").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.when(F.col("transceiver") == "A", F.col("mmsi")), DISTINCT_RSD).alias("class_a_approx"),
        F.approx_count_distinct(F.when(F.col("transceiver") == "B", F.col("mmsi")), DISTINCT_RSD).alias("class_b_approx"),
    )
