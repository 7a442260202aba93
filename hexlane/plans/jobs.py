"""End-to-end jobs that write partitioned outputs and append ledgers.

Each stage is idempotent per partition: outputs are written with dynamic
partition overwrite, and a stage skips the partitions that are already done
(the run ledger for ingest, the written area-period partitions for grid and
classify) unless forced. A job stopped part-way is simply run again: finished
partitions are skipped and unfinished ones are rewritten whole, so nothing is
duplicated. An area-period counts as gridded once all three grids hold it, and as
classified once the class ledger does, which is written last. Work lists
(area-days, area-periods) are tables like any other.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexlane.operators import classify as cls
from hexlane.operators import compare as cmp
from hexlane.operators import layers as lay
from hexlane.operators.clean import clean_reports
from hexlane.operators.dims import areas_dim, period_calendar
from hexlane.operators.grid import GRID_INPUTS, grid_cells_by_hour, index_reports
from hexlane.operators.reports import ingest_funnel
from hexlane.plans.inputs import grids_of
from hexlane.sources import csv_files
from hexlane.sources.landing import CANONICAL, SchemaError, registry_lines, schema_audit
from hexlane.sources.raw import REPORT_COLUMNS, all_reports, file_day, with_file_day
from hexlane.session import new_work_dir, release, stage
from hexlane.sources.tables import Tables

log = logging.getLogger(__name__)

_TYPES = {
    "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
CLEAN_SCHEMA = T.StructType(
    [T.StructField(n, _TYPES[t]) for n, t in REPORT_COLUMNS]
    + [T.StructField("area", T.StringType()), T.StructField("date", T.DateType())]
)
RUN_LEDGER_SCHEMA = "ran_at timestamp, area string, date date, rows_raw bigint, rows_bbox bigint, rows_clean bigint, output string"
_CELL = "cell bigint, cell_hex string, "
_METRICS = "vessels bigint, pings bigint, median_sog double, avg_sog double, "
_AREA_PERIOD = "area string, period string"
GRID_SCHEMAS = {
    "cells": _CELL + _METRICS + _AREA_PERIOD,
    "cells_by_type": _CELL + "category string, " + _METRICS + _AREA_PERIOD,
    "cells_by_hour": _CELL + "hour bigint, " + _METRICS + _AREA_PERIOD,
}
CLASS_LEDGER_SCHEMA = (
    "ran_at timestamp, area string, period string, stratum string, label string, cells bigint, "
    "vessels_gate double, pings_gate double"
)


@dataclass(frozen=True)
class Layout:
    """Where a pipeline keeps its outputs under one root folder."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def clean(self) -> str:
        return self.path("clean_reports")

    @property
    def run_ledger(self) -> str:
        return self.path("ledger", "runs")

    @property
    def class_ledger(self) -> str:
        return self.path("ledger", "classes")

    @property
    def broken_lines(self) -> str:
        return self.path("broken_lines")

    def grid(self, name: str) -> str:
        return self.path("grid", name)

    @property
    def registry(self) -> str:
        return self.path("file_registry")

    @property
    def classified(self) -> str:
        return self.path("cells_classified")

    def layer(self, name: str) -> str:
        return self.path("layers", name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Dynamic-overwrite write of the partitions present in ``df``.

    The rebalance hint groups each output partition's rows into few tasks (few
    files per folder) while adaptive execution still splits a skewed partition,
    such as an area-day dominated by one station.
    """
    (
        df.hint("rebalance", *keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def clear_partitions(df: DataFrame, path: str, keys: list[str], scope: DataFrame, filled: DataFrame) -> None:
    """Overwrite with nothing the written partitions of ``scope`` that ``filled`` has no rows for.

    A dynamic overwrite leaves them as they were. ``df`` is what the dataset holds now or
    would hold; only its schema is used.
    """
    spark = df.sparkSession
    if not _exists(spark, path):
        return
    held = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
    stale = held.join(scope.select(*keys), keys, "left_semi").join(filled.select(*keys), keys, "left_anti")
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name not in keys]))
    for r in stage(stale, "emptied-partitions").toLocalIterator():
        nothing.write.mode("overwrite").parquet("/".join([path, *(f"{k}={escape(str(r[k]))}" for k in keys)]))


def read_clean(spark: SparkSession, layout: Layout) -> DataFrame:
    """The written clean-report dataset, partition keys typed (area string, date date)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(layout.clean)


def _areas(t: Tables, area: str | None) -> DataFrame:
    a = t.study_areas
    return a if area is None else a.where(F.col("area") == area)


def _landing(t: Tables, as_of=None) -> DataFrame:
    lf = t.landing_files
    return lf if as_of is None else lf.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# ingest


def ingest(
    spark: SparkSession,
    t: Tables,
    layout: Layout,
    *,
    force: bool = False,
    area: str | None = None,
    days: list[dt.date] | None = None,
    as_of=None,
    on_unknown: str = "raise",
    read_files: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean the pending area-days, write them, and append their run-ledger rows.

    ``as_of`` limits the landing files to those that had arrived by then;
    ``days`` limits the work to those file days. With ``on_unknown='raise'``
    a pending day whose landing file has an unknown header fails the job
    before anything is written; with ``'skip'`` only that file is left out.
    ``read_files`` turns the pending files (``file_path``, ``kind``) into reports; by
    default they come from the report tables.
    Returns the ledger rows appended by this run.
    """
    areas = _areas(t, area)
    wanted = areas_dim(areas).select("area").join(period_calendar(t.study_periods).select("date").distinct(), how="cross")
    if days is not None:
        wanted = wanted.where(F.col("date").isin(*days))
    ledger = _read_or_none(spark, layout.run_ledger, RUN_LEDGER_SCHEMA)
    if ledger is not None and not force:
        wanted = wanted.join(ledger.select("area", "date"), ["area", "date"], "left_anti")
    wanted = stage(wanted, "wanted-days")

    files = stage(schema_audit(_landing(t, as_of)).withColumn("date", file_day(F.col("file_path"))), "file-audit")
    unknown = files.where("kind = 'unknown'").join(wanted, "date", "left_semi")
    for r in unknown.toLocalIterator():
        about = f"{r['file_path']}: missing {list(r['missing'])}, unexpected {list(r['unexpected'])}"
        if on_unknown == "raise":
            raise SchemaError(f"unknown header layout: {about}")
        log.warning("leaving out a file of unknown header layout: %s", about)
    good = files.where("kind <> 'unknown'")
    work = stage(wanted.join(good, "date", "left_semi").select("area", "date"), "work-days")
    if work.isEmpty():
        return spark.createDataFrame([], RUN_LEDGER_SCHEMA)

    pending = good.join(work, "date", "left_semi")
    if read_files:
        raw = with_file_day(read_files(pending))
    else:
        # the day comes with the file, so that it isn't parsed for every report
        raw = all_reports(t.ais_reports, t.ais_reports_legacy).join(stage(pending.select("file_path", "date").distinct(), "pending-files"), "file_path")
    clean = clean_reports(raw, areas, t.study_periods).join(work, ["area", "date"], "left_semi")
    ran_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    funnel = ingest_funnel(raw, areas, t.study_periods, ran_at=ran_at, output_root=layout.clean)
    funnel = stage(work.join(funnel, ["area", "date"], "left").select(
        F.coalesce("ran_at", F.lit(ran_at).cast("timestamp")).alias("ran_at"), "area", "date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_raw", "rows_bbox", "rows_clean")], "output"), "funnel")
    write_partitions(clean, layout.clean, ["area", "date"])
    clear_partitions(clean, layout.clean, ["area", "date"], work, funnel.where("rows_clean > 0"))
    funnel.write.mode("append").parquet(layout.run_ledger)
    return funnel


def ingest_files(spark: SparkSession, folder: str, areas: DataFrame, periods: DataFrame, layout: Layout, **options) -> DataFrame:
    """Ingest the compressed CSV files of a landing folder, opening only those still to be done.

    Takes the options of ``ingest`` but ``as_of``. Each pending file is decompressed once,
    into a table that the row counts and the clean reports are then read from. Records
    with too few or too many fields are set aside under ``layout.broken_lines``, by file
    day; they are no raw rows.
    """
    t = SimpleNamespace(study_areas=areas, study_periods=periods, landing_files=stage(csv_files.landed_files(spark, folder), "landed-files"))
    parsed = new_work_dir(spark, "parsed-reports")

    def read_once(files: DataFrame) -> DataFrame:
        csv_files.read_reports(spark, files.join(t.landing_files, "file_path")).write.parquet(parsed)
        reports = spark.read.parquet(parsed)
        broken = with_file_day(reports.where("broken IS NOT NULL").select("file_path", F.col("broken").alias("line")))
        write_partitions(broken, layout.broken_lines, ["date"])
        clear_partitions(broken, layout.broken_lines, ["date"], files.select("date").distinct(), broken)
        return reports.where("broken IS NULL").drop("broken")

    try:
        return ingest(spark, t, layout, read_files=read_once, **options)
    finally:
        release(spark, parsed)


def write_registry(t: Tables, layout: Layout) -> None:
    """Write the updated hash registry: a 'path sha256' line for each landing file, sorted by path."""
    registry_lines(t.landing_files).write.mode("overwrite").text(layout.registry)


# ---------------------------------------------------------------------------
# grid and classify


def _area_periods(t: Tables, area: str | None, periods: list[str] | None) -> DataFrame:
    ap = areas_dim(_areas(t, area)).select("area").crossJoin(t.study_periods.select("period"))
    if periods is not None:
        ap = ap.where(F.col("period").isin(*periods))
    return ap


def _todo(spark: SparkSession, t: Tables, done: list[DataFrame | None], area, periods, force) -> DataFrame:
    """Area-periods that are not in every table of ``done``; all of them when forced."""
    ap = _area_periods(t, area, periods)
    if not force and all(d is not None for d in done):
        ap = ap.join(reduce(lambda a, b: a.join(b, ["area", "period"], "left_semi"), done), ["area", "period"], "left_anti")
    return stage(ap, "area-periods")


def grid(
    spark: SparkSession,
    t: Tables,
    layout: Layout,
    *,
    force: bool = False,
    area: str | None = None,
    periods: list[str] | None = None,
) -> list:
    """Write the three grids for area-periods not yet written (or all, when forced).

    Area-periods that no longer have reports lose their rows.
    """
    done = [_read_or_none(spark, layout.grid(name), schema) for name, schema in GRID_SCHEMAS.items()]
    work = _todo(spark, t, done, area, periods, force)
    if work.isEmpty() or not _exists(spark, layout.clean):
        return []
    days = period_calendar(t.study_periods).join(work, "period").select("area", "date")
    clean = read_clean(spark, layout).join(days, ["area", "date"], "left_semi")
    dims = areas_dim(t.study_areas).select("area", "resolution")
    # index once: the three grids read the staged rows instead of re-running the H3 UDF
    indexed = stage(index_reports(clean.join(dims, "area")).select(*GRID_INPUTS), "indexed-reports")
    # days of the work can lie in other periods too, whose grids stay as they are
    periods_df = t.study_periods.join(work, "period", "left_semi")
    cells, by_type = grids_of(indexed, SimpleNamespace(study_periods=periods_df, ship_type_codes=t.ship_type_codes))
    by_hour = grid_cells_by_hour(indexed, periods_df)
    filled = stage(cells.select("area", "period").distinct(), "filled-periods")
    for name, df in (("cells", cells), ("cells_by_type", by_type), ("cells_by_hour", by_hour)):
        write_partitions(df.join(work, ["area", "period"], "left_semi"), layout.grid(name), ["area", "period"])
        clear_partitions(df, layout.grid(name), ["area", "period"], work, filled)
    return work.collect()


def read_grid(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    return spark.read.schema(GRID_SCHEMAS[name]).parquet(layout.grid(name))


def classify(
    spark: SparkSession,
    t: Tables,
    layout: Layout,
    *,
    force: bool = False,
    area: str | None = None,
    periods: list[str] | None = None,
) -> list:
    """Label the gridded area-periods not yet classified; append the class ledger."""
    if not _exists(spark, layout.grid("cells")):
        return []
    todo = _todo(spark, t, [_read_or_none(spark, layout.class_ledger, CLASS_LEDGER_SCHEMA)], area, periods, force)
    work = stage(todo.join(read_grid(spark, layout, "cells"), ["area", "period"], "left_semi"), "area-periods")
    clear_partitions(spark.createDataFrame([], CLASSIFIED_SCHEMA), layout.classified, ["area", "period"], todo, work)
    if work.isEmpty():
        return []
    cells = read_grid(spark, layout, "cells").join(work, ["area", "period"], "left_semi")
    by_type = read_grid(spark, layout, "cells_by_type").join(work, ["area", "period"], "left_semi")
    classified, gates = cls.classify(cells, by_type)
    cols = ["stratum", "cell", "cell_hex", "vessels", "pings", "median_sog", "avg_sog", "label", "area", "period"]
    write_partitions(classified.select(*cols), layout.classified, ["area", "period"])
    written = read_classified(spark, layout).join(work, ["area", "period"], "left_semi")
    ledger = cls.class_counts(written, gates, ran_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    ledger.write.mode("append").parquet(layout.class_ledger)
    for r in cls.class_sanity(written).where("out_of_band").toLocalIterator():
        log.warning("class size out of band: %s %s %s %s has %d cells", r["area"], r["period"], r["stratum"], r["label"], r["cells"])
    return work.collect()


def read_classified(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(layout.classified).select(
        "area", "period", "stratum", "cell", "cell_hex", "vessels", "pings", "median_sog", "avg_sog", "label",
    )


# ---------------------------------------------------------------------------
# whole pipeline


def run_all(
    spark: SparkSession,
    t: Tables,
    layout: Layout,
    *,
    period_a: str,
    period_b: str,
    area: str | None = None,
    force: bool = False,
    as_of=None,
    on_unknown: str = "skip",
) -> DataFrame:
    """Ingest, grid, classify, compare two periods and write the map layers.

    Returns the classified cells of the chosen areas, read back from storage.
    """
    ingest(spark, t, layout, force=force, area=area, as_of=as_of, on_unknown=on_unknown)
    grid(spark, t, layout, force=force, area=area)
    classify(spark, t, layout, force=force, area=area)
    if not _exists(spark, layout.classified):
        return spark.createDataFrame([], CLASSIFIED_SCHEMA)
    classified = read_classified(spark, layout)
    cells = read_grid(spark, layout, "cells")
    if area is not None:
        classified = classified.where(F.col("area") == area)
        cells = cells.where(F.col("area") == area)
    write_layers(layout, _areas(t, area), classified, cells, period_a, period_b)
    return classified


def write_layers(layout: Layout, areas: DataFrame, classified: DataFrame, cells: DataFrame, period_a: str, period_b: str) -> None:
    """Write the period difference and the map layers of ``areas``, replacing no other areas'."""
    diff = stage(cmp.temporal_diff(cells, period_a, period_b), "temporal-diff")
    for name, df in {
        "temporal_diff": diff,
        "classification": lay.layer_classification(classified),
        "density": lay.layer_density(classified, cells),
        "speed": lay.layer_speed(cells),
        "diff": lay.layer_diff(diff),
    }.items():
        write_partitions(df, layout.layer(name), ["area"])
        clear_partitions(df, layout.layer(name), ["area"], areas, df)


CLASSIFIED_SCHEMA = (
    "area string, period string, stratum string, cell bigint, cell_hex string, vessels bigint, pings bigint, "
    "median_sog double, avg_sog double, label string"
)


def refresh_late_files(
    spark: SparkSession,
    t: Tables,
    layout: Layout,
    *,
    cutoff,
    period_a: str,
    period_b: str,
) -> DataFrame:
    """Bring outputs made from files landed by ``cutoff`` up to date with all files.

    Only the file days of files that arrived after the cutoff are re-ingested
    (their partitions replaced), and only the periods containing those days are
    re-gridded and re-classified; everything else keeps its partitions.
    """
    late = t.landing_files.where(F.col("arrived_at") > F.lit(cutoff).cast("timestamp_ntz"))
    late_days = [r["d"] for r in late.select(file_day(F.col("file_path")).alias("d")).distinct().toLocalIterator() if r["d"] is not None]
    if late_days:
        ingest(spark, t, layout, force=True, days=late_days, on_unknown="skip")
        cal = period_calendar(t.study_periods).where(F.col("date").isin(*late_days))
        touched = [r["period"] for r in cal.select("period").distinct().toLocalIterator()]
        if touched:
            grid(spark, t, layout, force=True, periods=touched)
            classify(spark, t, layout, force=True, periods=touched)
            write_layers(layout, t.study_areas, read_classified(spark, layout), read_grid(spark, layout, "cells"), period_a, period_b)
    return read_classified(spark, layout)


def add_areas(spark: SparkSession, t: Tables, layout: Layout, areas: DataFrame, reports: DataFrame) -> DataFrame:
    """Take on new study areas, from raw reports to labels, beside those already done.

    ``reports`` are further reports with the canonical columns, such as those of a
    worldwide feed; their files need not be in the landing table. Only partitions and
    ledger rows of the new areas are written. Returns their labelled cells.
    """
    files = reports.select("file_path").distinct().withColumn("header", F.lit(",".join(CANONICAL)))
    more = SimpleNamespace(
        ais_reports=t.ais_reports.unionByName(reports), ais_reports_legacy=t.ais_reports_legacy, study_areas=areas,
        study_periods=t.study_periods, ship_type_codes=t.ship_type_codes,
        landing_files=t.landing_files.select("file_path", "header").unionByName(files))
    ingest(spark, more, layout, on_unknown="skip")
    grid(spark, more, layout)
    classify(spark, more, layout)
    return read_classified(spark, layout).join(areas.select("area"), "area", "left_semi")


def describe_dataset(df: DataFrame, partition_keys: tuple[str, ...]) -> DataFrame:
    """One row per column of a dataset: name, Spark type name, partition flag."""
    rows = [(f.name, f.dataType.simpleString(), f.name in partition_keys) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")
