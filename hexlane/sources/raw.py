"""Raw position reports: both header layouts mapped onto one typed schema.

Canonical files carry snake_case names and typed values; legacy files carry
CamelCase names, put ``LAT`` before ``LON`` and hold every value as text. Both
are projected onto the thirteen report columns (identity columns such as the
vessel name are dropped on purpose) plus the landing ``file_path`` and the
file's day taken from its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report columns in output order with their Spark types.
REPORT_COLUMNS = (
    ("mmsi", "bigint"),
    ("base_date_time", "timestamp_ntz"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("sog", "double"),
    ("cog", "double"),
    ("heading", "bigint"),
    ("vessel_type", "bigint"),
    ("status", "bigint"),
    ("length", "bigint"),
    ("width", "bigint"),
    ("draft", "double"),
    ("transceiver", "string"),
)
REPORT_NAMES = tuple(n for n, _ in REPORT_COLUMNS)
REPORT_TYPES = dict(REPORT_COLUMNS)

# Legacy header names of the report columns.
LEGACY_NAMES = {
    "mmsi": "MMSI",
    "base_date_time": "BaseDateTime",
    "latitude": "LAT",
    "longitude": "LON",
    "sog": "SOG",
    "cog": "COG",
    "heading": "Heading",
    "vessel_type": "VesselType",
    "status": "Status",
    "length": "Length",
    "width": "Width",
    "draft": "Draft",
    "transceiver": "TransceiverClass",
}
# Columns present in raw files but deliberately not carried.
DROPPED_NAMES = ("vessel_name", "imo", "call_sign", "cargo")

FILE_DAY_PATTERN = r"ais-(\d{4}-\d{2}-\d{2})"


def file_day(path: Column) -> Column:
    """The day named in a landing file path (``.../ais-YYYY-MM-DD[...].csv.zst``), null if none is."""
    return F.regexp_extract(path, FILE_DAY_PATTERN, 1).try_cast("date")


def _text_to(col: Column, type_name: str) -> Column:
    """Cast report text: empty or unparsable text becomes null, 'NaN' stays NaN."""
    if type_name == "string":
        return F.when(col != "", col)
    s = F.trim(col)
    if type_name == "timestamp_ntz":
        # straight to wall-clock time, so no session time zone (or its DST gaps) is involved
        return s.try_cast("timestamp_ntz")
    if type_name == "bigint":
        as_double = s.try_cast("double")
        whole = s.try_cast("bigint")
        integral = F.when(
            F.isnull(whole) & (as_double == F.floor(as_double)) & ~F.isnan(as_double),
            as_double.try_cast("bigint"),
        )
        return F.coalesce(whole, integral)
    return s.try_cast(type_name)


def canonical_reports(df: DataFrame, *more: str) -> DataFrame:
    """Project canonical-layout rows onto the typed report columns plus ``file_path`` and ``more``."""
    cols = [F.col(n).cast(t).alias(n) for n, t in REPORT_COLUMNS]
    return df.select(*cols, "file_path", *more)


def legacy_reports(df: DataFrame, *more: str) -> DataFrame:
    """Rename and cast legacy-layout text rows onto the typed report columns."""
    return text_reports(df.select(*[F.col(old).alias(n) for n, old in LEGACY_NAMES.items()], "file_path", *more), *more)


def text_reports(df: DataFrame, *more: str) -> DataFrame:
    """Cast reports whose values are still text, as read from a file."""
    return df.select(*[_text_to(F.col(n), t).alias(n) for n, t in REPORT_COLUMNS], "file_path", *more)


def all_reports(reports: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """All raw report rows of both layouts."""
    out = canonical_reports(reports)
    return out if legacy is None else out.unionByName(legacy_reports(legacy))


def raw_reports(reports: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """All raw report rows of both layouts with the file's day as ``date``."""
    return with_file_day(all_reports(reports, legacy))


def with_file_day(reports: DataFrame) -> DataFrame:
    """Add the day of each report's file as ``date``."""
    return reports.withColumn("date", file_day(F.col("file_path")))
