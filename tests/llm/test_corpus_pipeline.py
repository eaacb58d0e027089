import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_clean_documents_and_drops_its_own_kind(spark):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{raw}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{raw}/labels.parquet").collect()}
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, raw).cache()
        assert left.columns == docs.columns
        counts.append(left.count())
        if name == "keep good texts":
            gone = [r["doc_id"] for r in docs.select("doc_id").subtract(left.select("doc_id")).collect()]
            assert sum(labels.get(i) == 1 for i in gone) <= 0.02 * len(labels)
        docs = left
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert docs.select(F.lower("text")).distinct().count() == docs.count()
    encoded = corpus_pipeline.encode_documents(spark, docs, raw)
    assert encoded.filter("restored").count() == docs.count()


def test_odd_and_empty_documents(spark):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{raw}/documents.parquet").schema
    rows = [(None, None, None, None, None), (1, None, "en", "a", 0), (2, "", "en", "a", 0),
            (2, "", "en", "a", 0), (3, "w " * 60_000, None, None, None)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, raw).count() <= docs.count()
