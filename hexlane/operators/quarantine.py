"""Raw reports that may not enter the clean reports, with the rules that each one breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.operators.clean import RULES
from hexlane.sources.landing import schema_audit
from hexlane.sources.raw import canonical_reports, legacy_reports


def _with_original(df: DataFrame) -> DataFrame:
    """Add all of a row's values as they came, as JSON text."""
    return df.withColumn("original", F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))


def broken_rules(unknown_layout: Column) -> Column:
    """Names of the rules that a report breaks, in alphabetical order."""
    kept = {name: F.coalesce(rule(), F.lit(False)) for name, rule in RULES.items()} | {"layout": ~unknown_layout}
    return F.array_compact(F.array(*[F.when(~kept[name], name) for name in sorted(kept)]))


def quarantine(reports: DataFrame, legacy: DataFrame, landing: DataFrame) -> DataFrame:
    """One row for each raw report that breaks a rule, from any file, day and place.

    A null, unparsable or out-of-range value breaks its rule; so does a file whose header
    has an unknown layout. Where a report was sent from is no reason.
    """
    rows = canonical_reports(_with_original(reports), "original").unionByName(legacy_reports(_with_original(legacy), "original"))
    unknown = schema_audit(landing).where("kind = 'unknown'").select("file_path", F.lit(True).alias("unknown"))
    judged = rows.join(unknown, "file_path", "left").withColumn("reasons", broken_rules(F.coalesce("unknown", F.lit(False))))
    return judged.where(F.size("reasons") > 0).select("file_path", "mmsi", "latitude", "longitude", "sog", "reasons", "original")


def rejected_counts(rejected: DataFrame) -> DataFrame:
    """Rejected reports per file and reason; one with several reasons counts under each."""
    return rejected.select("file_path", F.explode("reasons").alias("reason")).groupBy("file_path", "reason").agg(F.count("*").alias("reports"))
