"""The corpus operators over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlane.llm import exact_dedup, html_text, language, mixing, packing, quality_model, quality_rules, sharding, simhash, token_alignment, warc
from hexlane.session import new_work_dir, stage

#: Weights of the sources in code point order, repeated over them.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPETITION = 3.0
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
SHARDS = 24
SHINGLE_WORDS, MAX_BITS = 3, 3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix takes, with its source's size and target."""
    mixed = mixing.copy_counts(_documents(spark, folder), SOURCE_WEIGHTS, MAX_REPETITION)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def _remainder(n: int) -> Column:
    """What splits documents into those to learn from and those held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, from a model that has not seen the labels of a third of them."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_model.fit_quality_model(docs, labels, _remainder(3) != 1)
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from a model that has not seen a quarter of them."""
    docs = _documents(spark, folder)
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit_language_model(docs, _remainder(4) != 2))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for each document."""
    return quality_rules.apply_policy(quality_rules.rule_ledger(_documents(spark, folder)), "web-2")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = html_text.extract_main_text(pages, html_text.fit_block_classifier(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_duplicates(_documents(spark, folder))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus in random order as shards, and tell where each document went."""
    written = sharding.write_shards(_documents(spark, folder), new_work_dir(spark, "shards"), SHARDS)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and tell what reading them back finds."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, "2025-01-01T00:00:00Z")
    number = lambda c: F.col(c).try_cast("long").alias(c)
    return warc.read_archives(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of mixed lengths."""
    return packing.pack_documents(_documents(spark, folder), SEQUENCE_LENGTHS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return simhash.mark_near_duplicates(_documents(spark, folder), SHINGLE_WORDS, MAX_BITS)


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in each document.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that the
    environment names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabularies = token_alignment.Vocabularies.load(f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    aligned = token_alignment.align_texts(_documents(spark, folder), vocabularies)
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2(F.col("alignment").cast("binary"), 256))
    held = stage(aligned.withColumn("groups_sha256", digest).drop("alignment"), "alignments")
    return token_alignment.score_alignments(held)
