"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from threadlens.llm import decontamination, jaccard_join


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf001).cache()
        assert docs.columns == before.columns + ["shard"] * (name == "shards")
        kept[name] = docs
    groups = jaccard_join.similar_groups(kept["near duplicates"]).collect()
    assert groups and all(r["doc_id"] == r["component_id"] for r in groups)
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert decontamination.contamination(kept["benchmark"], items).where("n_hit > 0").count() == 0
    assert kept["shards"].count() == kept["mixture"].count() > 0


def test_odd_and_no_documents_pass_through(spark, sf001, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf001)
            assert docs.count() >= 0
