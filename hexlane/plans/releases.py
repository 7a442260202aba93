"""Datasets that are published as whole releases.

Each release is a folder of its own beside the earlier ones, which stay as they are. The
file ``history`` lists the finished ones, the current one last. It is replaced in one step
after a release is written, so readers see a release whole or not at all, and a run that
stops early changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL = ("area", "period", "stratum", "cell")
COMPARED = ("label", "vessels", "pings")


def _path(spark: SparkSession, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))


def history(spark: SparkSession, root: str) -> list[str]:
    """Names of the finished releases, oldest first."""
    path = _path(spark, root, "history")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return [r["value"] for r in spark.read.text(str(path.toString()), wholetext=True).collect()][0].split()


#: Folders of the releases that this process has written.
_WRITTEN: set[str] = set()


def publish(df: DataFrame, root: str, keys: tuple[str, ...] = (), keep: int | None = None) -> str:
    """Write ``df`` as a new release under ``root``, make it the current one and return its name.

    With ``keep``, only so many of the releases written by this process stay; those of
    earlier processes always do.
    """
    spark, jvm = df.sparkSession, df.sparkSession.sparkContext._jvm
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    writer = (df.hint("rebalance", *keys) if keys else df).write.mode("errorifexists")
    (writer.partitionBy(*keys) if keys else writer).parquet(f"{root}/{name}")
    _WRITTEN.add(f"{root}/{name}")
    names = [*history(spark, root), name]
    own = [n for n in names if f"{root}/{n}" in _WRITTEN]
    old = own[:-keep] if keep else []
    new, current = _path(spark, root, f"history-{name}"), _path(spark, root, "history")
    files = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(new)
    out.write("\n".join(n for n in names if n not in old).encode())
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, current, options)
    for gone in old:
        files.delete(_path(spark, root, gone), True)
        _WRITTEN.discard(f"{root}/{gone}")
    return name


def read(spark: SparkSession, root: str, name: str | None = None, schema: str | None = None) -> DataFrame | None:
    """A release by name, by default the current one; None where nothing has been published."""
    names = history(spark, root)
    if name is None and not names:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/{name or names[-1]}")


def cell_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Labelled cells that only one of two releases has, or whose label, vessels or pings differ.

    ``change`` is 'added', 'removed' or 'changed'; columns named old_ and new_ hold both
    releases' values. Speeds alone make no change.
    """
    side = lambda df, name: df.select(*CELL, F.struct(*COMPARED).alias(name))
    both = side(old, "old").join(side(new, "new"), list(CELL), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in COMPARED for s in ("old", "new")]
    return both.select(*CELL, change.alias("change"), *values)
