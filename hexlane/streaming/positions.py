"""The latest known position of every vessel, kept up to date as reports stream in.

Each micro-batch is reduced to one row per vessel and merged into the current table, which is
published whole. Of two reports the later one wins whatever the order in which they arrive, so
late reports change nothing and a batch that is replayed after a restart does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hexlane.operators.clean import RULES
from hexlane.plans import releases
from hexlane.sources.raw import raw_reports

LATEST = "mmsi bigint, seen_at timestamp_ntz, longitude double, latitude double, sog double, status bigint"
#: Tables kept behind the current one, for readers that have just opened them.
KEPT = 3


def latest_positions(seen: DataFrame) -> DataFrame:
    """One row per vessel: its latest position, of several the westernmost, then southernmost."""
    order = F.struct("seen_at", -F.col("longitude"), -F.col("latitude"), "sog", "status")
    last = F.max_by(F.struct("seen_at", "longitude", "latitude", "sog", "status"), order)
    return seen.groupBy("mmsi").agg(last.alias("last")).select("mmsi", "last.*")


def current_positions(spark: SparkSession, path: str) -> DataFrame:
    """The table as of the last finished batch; empty before the first."""
    table = releases.read(spark, path, schema=LATEST)
    return spark.createDataFrame([], LATEST) if table is None else table


def start_latest_positions(
    reports: DataFrame, legacy: DataFrame | None, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start keeping the latest positions under ``path``; a restart goes on from ``checkpoint``."""
    valid = F.col("base_date_time").isNotNull() & RULES["latitude"]() & RULES["longitude"]() & RULES["mmsi"]()
    seen = raw_reports(reports, legacy).where(valid).select(
        "mmsi", F.col("base_date_time").alias("seen_at"), "longitude", "latitude", "sog", "status")

    def merge(batch: DataFrame, batch_id: int) -> None:
        releases.publish(latest_positions(current_positions(batch.sparkSession, path).unionByName(batch)), path, keep=KEPT)

    writer = seen.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
