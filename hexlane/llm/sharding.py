"""Shuffle a corpus in two passes and cut it into shards.

The first pass scatters the records by a seeded hash into buckets that fit in
memory; the second applies a Fisher-Yates shuffle to each bucket (Spark's
``shuffle`` function) and writes it. Read in bucket order this is a uniform
permutation of the whole corpus, and the shards are equal cuts of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import running_totals
from hexlane.session import stage


def write_shards(docs: DataFrame, path: str, n_shards: int, bucket_mb: int = 16, seed: int = 42) -> DataFrame:
    """Write ``docs`` in random order to ``path``, a folder for each ``shard``, and return the written table.

    Added columns: ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the record's place in
    its shard, gapless from 0; columns of ``docs`` with these names are replaced. Shards
    differ by one record at most. The bucket depends on doc_id and text, so a null id
    is no hot key; null texts count as empty. Rows that repeat both fall in one bucket.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    total, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length(text) + F.lit(64))).first()
    n_buckets = max(1, math.ceil((n_bytes or 0) / (bucket_mb << 20)))
    key = F.xxhash64(F.lit(seed), "doc_id", F.crc32(text.cast("binary")))
    bucket = F.pmod(key, F.lit(n_buckets)).alias("_bucket")
    # the buckets' first positions in the permutation: one small row a bucket
    counts = running_totals(docs.groupBy(bucket).agg(F.count("*").alias("_rows")), ["_bucket"], ["_rows"])
    starts = stage(counts.select("_bucket", F.col("_rows_before").alias("_start")), "bucket-starts")

    records = docs.drop("shard", "slot")
    scattered = records.select(bucket, F.struct(key.alias("_key"), F.struct(*[records[c] for c in records.columns]).alias("row")).alias("_record"))
    held = scattered.repartition(n_buckets, "_bucket").groupBy("_bucket").agg(F.collect_list("_record").alias("_records"))
    # sorted before the draw, so that the order in which records arrived doesn't matter
    ordered = held.join(starts, "_bucket").select("_bucket", "_start", F.array_sort("_records").alias("_records")).sortWithinPartitions("_bucket")
    dealt = ordered.select("_start", F.posexplode(F.shuffle("_records", seed)).alias("_at", "_record"))
    # shard s takes the places from s * total div n_shards on
    placed = dealt.select("_record.row.*", (F.col("_start") + F.col("_at")).alias("_place")).withColumn(
        "shard", F.expr(f"cast(((_place + 1) * {n_shards}L - 1) div {max(total, 1)}L AS int)"))
    out = placed.withColumn("slot", F.expr(f"_place - shard * {total}L div {n_shards}L")).drop("_place")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)
