"""Daily report files as feeds deliver them: zstd-compressed CSV in either header layout.

Only the header lines are read in Python, to tell the layouts apart. A file is one stream
and cannot be split; Spark parses it record by record, so memory stays bounded however
long the file is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlane.session import ship_package
from hexlane.sources.raw import LEGACY_NAMES, REPORT_NAMES, text_reports


def open_file(path: str) -> pa.NativeFile:
    """The decompressed bytes of a file, from any file system that Arrow knows."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_stream(name, compression="zstd")


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = []
        for path in batch.column(0).to_pylist():
            with open_file(path) as data:
                line = b""
                while b"\n" not in line and (more := data.read(4096)):
                    line += more
            headers.append(line.split(b"\n")[0].rstrip(b"\r").decode("utf-8-sig", "replace"))
        yield pa.record_batch([batch.column(0), pa.array(headers, pa.string())], ["file_path", "header"])


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.csv.zst`` file under a folder with its header line; nothing else is read."""
    ship_package(spark)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv.zst").load(folder)
    return found.select("path").mapInArrow(_first_lines, "file_path string, header string")


def read_reports(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Typed reports of the given files (``file_path``, ``kind`` canonical or legacy, ``header``).

    Columns are found by name. A record with too few or too many fields has its text in
    ``broken``, which is null for all others.
    """
    layouts = files.groupBy("kind", "header").agg(F.collect_list("file_path").alias("paths"))
    return reduce(DataFrame.unionByName, [_read_layout(spark, *r) for r in layouts.toLocalIterator()])


def _read_layout(spark: SparkSession, kind: str, header: str, paths: list[str]) -> DataFrame:
    """Reports of files that share one header line."""
    names = header.split(",")
    # a name may occur twice, or twice but for its case: columns are read by number, and chosen here
    schema = ", ".join([*(f"c{i} string" for i in range(len(names))), "broken string"])
    lines = spark.read.schema(schema).csv(
        paths, header=True, multiLine=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="broken")
    held = {n: f"c{names.index(LEGACY_NAMES[n] if kind == 'legacy' else n)}" for n in REPORT_NAMES}
    return text_reports(lines.select(*[F.col(c).alias(n) for n, c in held.items()], F.col("_metadata.file_path").alias("file_path"), "broken"), "broken")
