"""Where the traffic of shipping lanes is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("area", "period", "cell")


def lane_directions(reports: DataFrame, lanes: DataFrame) -> DataFrame:
    """Mean course of each lane cell's reports, and how far they agree on it.

    ``reports`` have their ``period`` and ``cell``. Courses are added up as unit vectors, so
    that 359 and 1 degree meet at north. ``one_way`` is 1 where all head the same way;
    ``along_axis``, from doubled angles, is 1 also where some head the opposite way.
    """
    heading = reports.where("cog >= 0 AND cog < 360").join(lanes.select(*KEY), list(KEY), "left_semi")
    angle = F.radians("cog")
    mean = heading.groupBy(*KEY).agg(F.count("*").alias("reports"), *[
        F.avg(f(n * angle)).alias(name) for name, f, n in (("east", F.sin, 1), ("north", F.cos, 1), ("east2", F.sin, 2), ("north2", F.cos, 2))])
    one_way = F.round(F.hypot("east", "north"), 6)
    degrees = F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0))
    course = F.when(one_way > 0, F.when(degrees < 360, degrees).otherwise(0.0))
    return mean.select(*KEY, "reports", course.alias("course"), one_way.alias("one_way"), F.round(F.hypot("east2", "north2"), 6).alias("along_axis"))
