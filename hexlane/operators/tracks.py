"""Vessel tracks over the grid: passages through cells, visits to anchored zones, occupancy by hour.

A track is a vessel's distinct report times in one area and period, each with one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexlane.operators.dims import with_periods
from hexlane.session import spread

TRACK_KEY = ("area", "period", "mmsi")


def track_points(indexed: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per track and report time; of several cells at one time the smallest counts."""
    timed = with_periods(indexed.where(F.col("base_date_time").isNotNull()), periods)
    at = timed.groupBy(*TRACK_KEY, F.col("base_date_time").alias("first")).agg(F.min("cell").alias("cell"))
    return at.withColumns({"last": F.col("first"), "times": F.lit(1).cast("bigint")})


def merge_runs(pieces: DataFrame, place: str) -> DataFrame:
    """Join successive pieces of a track that lie in the same place.

    ``pieces`` holds ``TRACK_KEY``, ``place``, ``first``, ``last`` and ``times``, and so does
    the result. Runs are found within each day; only the first and last run of a day can
    go on in another one, so only these meet in one task per vessel. A station that
    sends a large share of all reports is thus spread over its days.
    """
    return _across_days(_day_runs(pieces, place), place)


def _day_runs(pieces: DataFrame, place: str) -> DataFrame:
    """The runs of each day, and whether each is an ``edge``: the day's first or last one."""
    day = [*TRACK_KEY, "day"]
    by_time = Window.partitionBy(*day).orderBy("first")
    moved = ~F.col(place).eqNullSafe(F.lag(place).over(by_time))
    outermost = F.lag("first").over(by_time).isNull() | F.lead("first").over(by_time).isNull()
    runs = spread(pieces.withColumn("day", F.to_date("first")), 4, *day).withColumns({"moved": moved.cast("int"), "edge": outermost})
    runs = runs.withColumn("run", F.sum("moved").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return _joined(runs, [*day, "run", place], F.max("edge").alias("edge"))


def _across_days(runs: DataFrame, place: str) -> DataFrame:
    """Join the runs that go on from one day to the next; those inside a day stay apart from the rest of the track."""
    inside = F.when(~F.col("edge"), F.col("day"))
    across = Window.partitionBy(*TRACK_KEY, "inside").orderBy("first")
    goes_on = F.col(place).eqNullSafe(F.lag(place).over(across)) & (F.col("day") != F.lag("day").over(across))
    chains = runs.withColumn("inside", inside).withColumn("begins", F.coalesce(~goes_on, F.lit(True)).cast("int"))
    chains = chains.withColumn("chain", F.sum("begins").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return _joined(chains, [*TRACK_KEY, "inside", "chain", place]).select(*TRACK_KEY, place, "first", "last", "times")


def _joined(pieces: DataFrame, by: list[str], *more: Column) -> DataFrame:
    return pieces.groupBy(*by).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("times").alias("times"), *more)


def cell_passages(points: DataFrame) -> DataFrame:
    """Passages per area, period and cell: stays of a track in a cell, however long, count once each."""
    per_vessel = merge_runs(points, "cell").groupBy(*TRACK_KEY, "cell").agg(F.count("*").alias("n"))
    return per_vessel.groupBy("area", "period", "cell").agg(F.sum("n").alias("passages"), F.count("*").alias("vessels"))


def vessel_dwell(points: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per visit of a vessel to a zone, from its first to its last report there.

    ``zones`` gives each cell's ``zone_id`` per area and period. Times outside all zones
    end visits; once the runs of a day are known, only those at its edges still can.
    """
    zoned = points.join(zones.select("area", "period", "cell", "zone_id"), ["area", "period", "cell"], "left").drop("cell")
    runs = _day_runs(zoned, "zone_id").where("edge OR zone_id IS NOT NULL")
    visits = _across_days(runs, "zone_id").where("zone_id IS NOT NULL")
    return visits.select(
        "area", "period", "zone_id", "mmsi", F.col("first").alias("arrived_at"), F.col("last").alias("left_at"),
        ((F.col("last") - F.col("first")).cast("decimal(20,6)").cast("double")).alias("dwell_seconds"), F.col("times").alias("report_times"))


def clock_hour(time: Column) -> Column:
    """The full hour of a wall-clock time, in no time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def anchorage_occupancy(visits: DataFrame) -> DataFrame:
    """Vessels lying in each zone per hour, with the visits that begin and end in it."""
    spans = visits.withColumns({"from": clock_hour(F.col("arrived_at")), "to": clock_hour(F.col("left_at"))})
    hours = spans.withColumn("hour", F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 HOUR"))))
    return hours.groupBy("area", "period", "zone_id", "hour").agg(
        F.count_distinct("mmsi").alias("vessels"),
        F.count_if(F.col("from") == F.col("hour")).alias("arrivals"),
        F.count_if(F.col("to") == F.col("hour")).alias("departures"))


def zone_voyages(visits: DataFrame) -> DataFrame:
    """Voyages between zones: each visit of a vessel and its next one in the same area and period.

    ``median_hours`` is the time under way, from the end of one visit to the start of the next.
    """
    then = Window.partitionBy("area", "period", "mmsi").orderBy("arrived_at")
    legs = visits.select(
        "area", "period", "mmsi", F.col("zone_id").alias("from_zone"), F.lead("zone_id").over(then).alias("to_zone"),
        (F.lead("arrived_at").over(then) - F.col("left_at")).cast("decimal(20,6)").cast("double").alias("seconds"))
    return legs.where("to_zone IS NOT NULL").groupBy("area", "period", "from_zone", "to_zone").agg(
        F.count("*").alias("voyages"), F.count_distinct("mmsi").alias("vessels"), (F.median("seconds") / 3600).alias("median_hours"))
