"""The whole corpus pipeline on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from hexlane.llm import exact_dedup, simhash


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    unlike = simhash.drop_near_duplicates(exact_dedup.drop_duplicates(docs), 3, 3)
    ids = {r.doc_id for r in unlike.select("doc_id").collect()}
    assert 0 < len({r.doc_id for r in packed}) and {r.doc_id for r in packed} <= ids
    filled: dict[int, int] = {}
    for r in packed:
        filled[r.sequence_id] = max(filled.get(r.sequence_id, 0), r.offset + r.n_tokens)
        assert r.offset + r.n_tokens <= r.sequence_length
    assert sum(filled.values()) == sum(r.n_tokens for r in packed)
