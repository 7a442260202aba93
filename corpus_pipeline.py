"""Turn raw documents into packed training sequences.

Each stage works on everything that the one before it kept; its result is written to
the shared work folder and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlane.llm import exact_dedup, language, mixing, packing, queries, simhash
from hexlane.session import stage


def fill_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and give those without a language the one identified.

    Where no document names its language none can be learned; ``lang`` then stays null.
    """
    model = language.fit_language_model(docs, F.lit(True))
    found = language.identify_languages(docs.select("text", F.struct("*").alias("_row")), model)
    identified = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))
    filled = F.col("_row").withField("lang", F.coalesce("_row.lang", identified))
    return found.where(language.has_letter("text")).select(filled.alias("_row")).select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until each source has its share of the words."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MAX_REPETITION)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, queries.SEQUENCE_LENGTHS)


STAGES = [
    ("language identification", fill_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
