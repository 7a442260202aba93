"""Exact duplicates by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and
only those that still have company are hashed in full. Which groups have company
is handed on as a bit table of a fixed size, so texts are neither shuffled nor
hashed to find that they are alone; a chance hit in that table only costs a hash.
Counts are aggregates with partial sums, so a group of copies that holds a third
of the corpus is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.session import stage

CAPITALS, SMALLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The bit table has 2 ** MASK_BITS bits, in rows of 64: at most 65,536 rows to broadcast.
MASK_BITS = 22


def normalised(text: Column) -> Column:
    """The compared form: A-Z in lower case, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALLS)


def text_digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def _mark_company(docs: DataFrame, keyed: DataFrame, key: Column) -> DataFrame:
    """Add ``_company`` to ``docs``: false only if no two rows of ``keyed`` have the row's ``key``."""
    shared = keyed.groupBy(key.alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    word = lambda k: F.pmod(F.shiftright(k, 6), F.lit(1 << (MASK_BITS - 6)))
    bit = lambda k: k.bitwiseAND(F.lit(63)).cast("int")
    bits = shared.groupBy(word(F.col("_key")).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_key & 63L AS int))")).alias("_bits"))
    held = F.broadcast(stage(bits, "company"))
    found = docs.withColumns({"_word": word(key), "_bit": bit(key)}).join(held, "_word", "left")
    return found.withColumn("_company", F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))).drop("_word", "_bit", "_bits")


def _refined(docs: DataFrame, text: Column, prefix: int) -> DataFrame:
    """``docs`` with ``_company``: whether another row may share the length and the first characters."""
    length = F.xxhash64(F.coalesce(F.octet_length(text), F.lit(0)))
    start = F.xxhash64(F.coalesce(F.octet_length(text), F.lit(0)), normalised(F.substring(text, 1, prefix)))
    same_length = _mark_company(docs, docs, length).where("_company")
    return _mark_company(docs, same_length, start)


def _groups(candidates: DataFrame) -> DataFrame:
    """One row for each digest that more than one row of (doc_id, digest) has.

    ``keep_id`` is the group's largest doc_id, null only if all are; ``kept_rows``
    counts the rows that carry it, over 1 where a row is delivered repeatedly.
    """
    by_id = candidates.groupBy("digest", "doc_id").agg(F.count("*").alias("_n"))
    return by_id.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("_n").alias("group_size"),
        F.max_by("_n", F.struct("doc_id")).alias("kept_rows"),
    ).where("group_size > 1")


def mark_duplicates(docs: DataFrame, prefix: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the text's SHA-256.

    Of equal texts the row with the largest doc_id stays; empty and null texts are
    equal to each other. Rows that repeat that id too are all marked kept.
    """
    marked = _refined(docs.select("doc_id", "text"), F.col("text"), prefix)
    marked = stage(marked.select("doc_id", "_company", text_digest(F.col("text")).alias("digest")), "digests")
    groups = stage(_groups(marked.where("_company")).withColumnRenamed("digest", "_digest"), "duplicate-groups")
    out = marked.join(groups, marked["digest"] == groups["_digest"], "left")
    keep = F.when(F.col("_digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, prefix: int = 64) -> DataFrame:
    """The documents without exact copies, all columns kept.

    Where the row that stays is itself delivered repeatedly, one of its rows stays.
    """
    marked = _refined(docs.select(F.struct("*").alias("_row")), F.col("_row.text"), prefix)
    company = marked.where("_company").select("_row", text_digest(F.col("_row.text")).alias("_digest"))
    groups = stage(_groups(company.select("_row.doc_id", F.col("_digest").alias("digest"))), "duplicate-groups")
    joined = company.join(groups, company["_digest"] == groups["digest"], "left")
    kept = joined.where(F.col("digest").isNull() | F.col("_row.doc_id").eqNullSafe(F.col("keep_id")))
    alone = marked.where(~F.col("_company")).select("_row")
    if not groups.where("kept_rows > 1").isEmpty():
        again = kept.where("kept_rows > 1").groupBy("_digest").agg(F.first("_row").alias("_row"))
        kept = kept.where("coalesce(kept_rows, 1) = 1").select("_row").unionByName(again.select("_row"))
    return alone.unionByName(kept.select("_row")).select("_row.*")
