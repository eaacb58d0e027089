"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before it kept and returns them in
the same columns; the last returns token ids. ``run`` stores each stage's result
as Parquet and continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.benchmark_leaks import find_leaks
from vaultline.llm.chunk_encoding import encode_and_decode
from vaultline.llm.exact_copies import find_copies
from vaultline.llm.near_copies import near_copies
from vaultline.llm.quality_scores import fold, score_quality
from vaultline.llm.texts import documents, text_or_empty, tokenizer_path
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in ``dropped``; rows without an id stay.

    The ids are written first, so that the join is planned by their real size.
    """
    dropped = write_table(dropped.select("doc_id").distinct(),
                          f"{new_run_dir(docs.sparkSession, 'dropped_documents')}/ids")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a third of the labels is never learned."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    return score_quality(docs, labels).filter("predicted = 1").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return without(docs, find_copies(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return without(docs, near_copies(docs).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, decoded again to confirm that they spell its text."""
    vocabulary = tokenizer_path("byte_bpe_50k.json")
    encoded = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          (F.col("decoded") == text_or_empty()).alias("restored"))


STAGES = [
    ("keep good texts", keep_good_texts),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = documents(spark, sf_dir), new_run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage{i}")
    return docs
