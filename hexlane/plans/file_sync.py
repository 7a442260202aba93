"""Keep clean reports and their summaries in line with the landing folder, file by file.

Two ledgers say what the last run has done. The file ledger has each file's hash, verdict
and row counts. The day ledger has, for each area-day, a mark of everything its reports
come from: the area's box and the accepted files with their hashes. An area-day whose mark
differs from the last run's is done again, so it doesn't matter whether a file is new, late,
changed, gone or refused, or whether an area or period was redrawn. Ledgers are published
last; a run that stops early is repeated in full by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlane.operators import summaries
from hexlane.operators.clean import clean_reports
from hexlane.operators.dims import areas_dim, period_days
from hexlane.operators.grid import index_reports
from hexlane.plans import releases
from hexlane.plans.jobs import Layout, clear_partitions, write_partitions
from hexlane.session import stage
from hexlane.sources.landing import file_integrity, schema_audit
from hexlane.sources.raw import REPORT_NAMES, file_day, raw_reports
from hexlane.sources.tables import Tables

FILE_LEDGER = "file_path string, size_bytes bigint, sha256 string, status string, rows_raw bigint, rows_clean bigint"
DAY_LEDGER = "area string, date date, mark string"
AREA_DAY = ["area", "date"]


def judge_files(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """Each landing file's hash and whether its rows may be used.

    A hash that differs from the registry's refuses a file, then an unknown header layout.
    """
    hashes = file_integrity(landing, registry).where("sha256 IS NOT NULL").withColumnRenamed("status", "integrity")
    status = F.when(F.col("integrity") == "mismatch", "hash mismatch").when(F.col("kind") == "unknown", "unknown layout").otherwise("accepted")
    judged = landing.select("file_path", "size_bytes").join(hashes, "file_path").join(schema_audit(landing), "file_path")
    return judged.select("file_path", "size_bytes", "sha256", status.alias("status"), file_day(F.col("file_path")).alias("date"))


def day_marks(files: DataFrame, areas: DataFrame, periods: DataFrame) -> DataFrame:
    """A mark for each area-day with accepted files, equal as long as its clean reports are."""
    accepted = files.where("status = 'accepted'").join(period_days(periods), "date", "left_semi")
    of_day = accepted.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("file_path", "sha256"))).alias("files"))
    each = of_day.crossJoin(areas_dim(areas))
    made_of = F.struct("files", "min_lon", "min_lat", "max_lon", "max_lat", "resolution")
    return each.select(*AREA_DAY, F.sha2(F.to_json(made_of), 256).alias("mark"))


def sync(spark: SparkSession, t: Tables, layout: Layout) -> DataFrame:
    """Bring clean reports and daily summaries up to date; return the file ledger after the run.

    Rows of a file are read only after its hash has been checked against the registry. Only
    area-days whose files, box or period have changed are read and written again.
    """
    file_root, day_root = layout.path("ledger", "files"), layout.path("ledger", "days")
    files = stage(judge_files(t.landing_files, t.file_registry), "judged-files")
    marks = stage(day_marks(files, t.study_areas, t.study_periods), "day-marks")
    old_marks = releases.read(spark, day_root, schema=DAY_LEDGER)
    old_files = releases.read(spark, file_root, schema=FILE_LEDGER)
    if old_marks is None:
        old_marks, old_files = spark.createDataFrame([], DAY_LEDGER), spark.createDataFrame([], FILE_LEDGER)

    both = marks.join(old_marks.withColumnRenamed("mark", "old_mark"), AREA_DAY, "full")
    redo = stage(both.where(~F.col("mark").eqNullSafe(F.col("old_mark"))).select(*AREA_DAY, F.col("mark").isNotNull().alias("filled")), "redone-days")
    known = old_files.select("file_path", "sha256", "status", "rows_raw", "rows_clean")
    same = files.join(redo.select("date").distinct(), "date", "left_anti").join(known, ["file_path", "sha256", "status"])
    kept = stage(same.select("file_path", "rows_raw", "rows_clean"), "unchanged-files")
    fresh = stage(files.join(kept, "file_path", "left_anti"), "changed-files")

    raw = raw_reports(t.ais_reports, t.ais_reports_legacy)
    rows_raw = raw.join(fresh, "file_path", "left_semi").groupBy("file_path").agg(F.count("*").alias("rows_raw"))
    usable = raw.join(fresh.where("status = 'accepted'"), "file_path", "left_semi")
    clean = stage(clean_reports(usable, t.study_areas, t.study_periods, keep_resolution=True, more=("file_path",)), "clean-reports")
    rows_clean = clean.groupBy("file_path").agg(F.count("*").alias("rows_clean"))
    counts = fresh.select("file_path").join(rows_raw, "file_path", "left").join(rows_clean, "file_path", "left").fillna(0, ["rows_raw", "rows_clean"])
    ledger = files.join(kept.unionByName(counts), "file_path").select("file_path", "size_bytes", "sha256", "status", "rows_raw", "rows_clean")
    ledger = stage(ledger, "file-ledger")

    changed = clean.join(redo, AREA_DAY, "left_semi")
    indexed = stage(index_reports(changed), "indexed-reports")
    for path, df in (
        (layout.clean, changed.select(*AREA_DAY, *REPORT_NAMES)),
        (layout.path("summaries", "vessels"), summaries.day_vessels(indexed)),
        (layout.path("summaries", "speeds"), summaries.day_speeds(indexed)),
    ):
        write_partitions(df, path, AREA_DAY)
        clear_partitions(df, path, AREA_DAY, redo, changed)
    releases.publish(ledger, file_root)
    releases.publish(marks, day_root)
    return ledger


def read_summaries(spark: SparkSession, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """The vessels and the speeds of each area, day and cell."""
    of = "area string, date date"
    return (
        spark.read.schema(f"cell bigint, mmsi bigint, {of}").parquet(layout.path("summaries", "vessels")),
        spark.read.schema(f"cell bigint, sog double, reports bigint, {of}").parquet(layout.path("summaries", "speeds")))
