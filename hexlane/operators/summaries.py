"""Daily summaries of clean reports that merge exactly over any range of days.

Distinct vessels and medians can't be added up from finished daily figures. A summary
therefore keeps what they are made of: for each area, day and cell the vessels seen, and
how many reports had each speed. Both are far smaller than the reports, as ships report
every few minutes and speeds have one decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexlane.functions.cells import cell_hex
from hexlane.operators.dims import period_calendar
from hexlane.operators.grid import METRIC_NAMES

DAY_CELL = ("area", "date", "cell")


def day_vessels(indexed: DataFrame) -> DataFrame:
    """The vessels that reported from each cell on each day."""
    return indexed.select(*DAY_CELL, "mmsi").distinct()


def day_speeds(indexed: DataFrame) -> DataFrame:
    """How many reports of each cell and day had each speed."""
    return indexed.groupBy(*DAY_CELL, "sog").agg(F.count("*").alias("reports"))


def _speed_metrics() -> list[Column]:
    reports = F.sum("reports")
    return [
        reports.alias("pings"), F.percentile("sog", F.lit(0.5), F.col("reports")).alias("median_sog"),
        (F.sum(F.col("sog") * F.col("reports")) / reports).alias("avg_sog")]


def grid_of_periods(vessels: DataFrame, speeds: DataFrame, periods: DataFrame) -> DataFrame:
    """The grid of each period, with the rows and columns that counting its reports would give."""
    days, key = period_calendar(periods), ["area", "period", "cell"]
    seen = vessels.join(days, "date").groupBy(*key).agg(F.count_distinct("mmsi").alias("vessels"))
    merged = speeds.join(days, "date").groupBy(*key).agg(*_speed_metrics())
    return seen.join(merged, key).select(*key, cell_hex(F.col("cell")).alias("cell_hex"), *METRIC_NAMES)


def rolling_grid(vessels: DataFrame, speeds: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """Traffic per cell over the last ``days`` days, for each date of ``dates``.

    A vessel counts once in a window. Each day it is seen stands for the windows from that
    day until it is seen next, so that windows are counted without comparing vessels.
    """
    again = F.lead("date").over(Window.partitionBy("area", "cell", "mmsi").orderBy("date"))
    until = F.least(F.date_add("date", days - 1), F.date_sub(again, 1))
    spans = vessels.withColumn("until", until)
    wanted = dates.select("date").distinct()
    key = ["area", "date", "cell"]
    on_days = lambda df, to: df.withColumn("date", F.explode(F.sequence("date", to))).join(wanted, "date", "left_semi")
    seen = on_days(spans, F.col("until")).groupBy(*key).agg(F.count("*").alias("vessels"))
    merged = on_days(speeds, F.date_add("date", days - 1)).groupBy(*key, "sog").agg(F.sum("reports").alias("reports"))
    return seen.join(merged.groupBy(*key).agg(*_speed_metrics()), key).select(*key, *METRIC_NAMES)
