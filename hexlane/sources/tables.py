"""Access to the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_TABLES = ("ais_reports", "ais_reports_legacy")
DIMENSION_TABLES = ("study_areas", "study_periods", "ship_type_codes", "transit_rasters")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened tables of one data folder: ``Tables(spark, root).ais_reports``."""

    def __init__(self, spark: SparkSession, root: str):
        from hexlane.session import ship_package

        ship_package(spark)
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
