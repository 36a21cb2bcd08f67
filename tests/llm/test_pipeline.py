import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_what_they_judge(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, sf001).cache()
        assert left.columns == docs.columns
        assert 0.5 * docs.count() < left.count() <= docs.count()
        docs = left
    tokens = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "start", "n_tokens", "tokens"} <= set(tokens.columns)
    assert tokens.select("doc_id").subtract(docs.select("doc_id")).count() == 0


def test_documents_without_language_labels_stay(spark, documents, odd_texts):
    texts = [*odd_texts, "the ship left the harbour", "das Schiff verließ den Hafen"]
    docs = documents(texts).withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.with_language(spark, docs, "")
    assert left.schema == docs.schema
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")]


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
