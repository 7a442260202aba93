"""Spark session helpers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hexlane", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "65536")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    A cluster must name it, as executors and the driver do not see each other's
    disks. Only a local session without the setting gets a temporary folder, which
    becomes the context's checkpoint folder so that later calls agree.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hexlane-"))
    return sc.getCheckpointDir().rstrip("/")


_MADE: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def release(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this run, once nothing reads it any more."""
    if path not in _MADE:
        raise ValueError(f"not a work folder of this run: {path}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _MADE.discard(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    The package is zipped on the driver and handed out by ``addPyFile``, which
    serves the file to every executor, later ones included.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="hexlane-pyfiles-")), "hexlane")
    sc.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), os.path.basename(package)))
    _SHIPPED.add(sc.applicationId)


def spread(df, times: int, *keys: str):
    """Deal rows by ``keys`` over ``times`` as many tasks as a usual shuffle has.

    For steps that need far more memory than the shuffled rows take: adaptive execution
    merges other shuffles by the size of their rows, but leaves a stated number of tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * times, *keys)


def stage(df, name: str):
    """Write ``df`` as a table in a fresh folder of the shared work folder and read it back.

    Used where several parts of one plan consume the same intermediate result:
    the result is computed once, lineage is cut, and readers get fresh statistics.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
