"""The stages from documents to a mixture, one after the other, on small and odd tables."""

import os
import tempfile

import corpus_pipeline
from eventide.llm import repeats


def test_passages_of_a_document_with_a_negative_id_are_earlier(spark):
    text = " ".join(f"word{i}" for i in range(60))  # made up for the test
    docs = spark.createDataFrame([(-1, text), (5, text), (None, text)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert found == {-1: 0, 5: 60, None: 60}


def test_stages_follow_each_other(spark, odd):
    source = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(os.path.join(odd, "benchmark.parquet")).write.parquet(f"{folder}/benchmark.parquet")
    source.write.parquet(f"{folder}/documents.parquet")
    for docs in (source, source.filter("false")):
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, folder)
            assert set(source.columns) <= set(kept.columns), name
            assert kept.count() <= before, name
            docs, before = kept.checkpoint(), kept.count()
        assert docs.select("doc_id").distinct().count() == before
    assert corpus_pipeline.run(spark, folder).filter("taken > 0").count() > 0
