"""Search over document chunks (keyword, semantic, hybrid) and vector neighbours.

Chunks are built from the redacted newest document texts and written once;
the postings index is built from the written chunks. Role filters apply
before scoring, so a chunk a role may not see never influences its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import tokens
from vaultline.operators.bm25 import bm25_weights, chunk_lengths, postings, query_terms
from vaultline.operators.fusion import fused_top_k
from vaultline.operators.stored_index import search, store_index
from vaultline.operators.vectors import approx_neighbours, exact_neighbours, usable_vectors
from vaultline.plans.documents import chunk, newest_versions, redacted_texts
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table

SUPPORT_ROLE = "SUPPORT_AGENT_ROLE"
INVESTIGATOR_ROLE = "COMPLIANCE_INVESTIGATOR_ROLE"


def build_chunks(spark: SparkSession, raw_dir: str, run: str) -> DataFrame:
    """Redacted text, then chunks, each written once under ``run``."""
    newest = newest_versions(read_table(spark, raw_dir, "doc_uploads"))
    texts = write_table(redacted_texts(newest), f"{run}/doc_text_redacted")
    return write_table(chunk(texts), f"{run}/doc_chunks")


def build_index(chunks: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Write the postings table and the per-chunk lengths table."""
    index = write_table(postings(chunks), f"{run}/search_postings")
    lengths = write_table(chunk_lengths(chunks), f"{run}/chunk_lengths")
    return index, lengths


def questions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "agent_evals").select("question").distinct()


def search_index_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = new_run_dir(spark, "search_index_build")
    index, _ = build_index(build_chunks(spark, raw_dir, run), run)
    return index


def stored_index(spark: SparkSession, raw_dir: str, run: str) -> tuple[str, DataFrame]:
    """Build the index of all documents and store it for searching; also returns the chunks."""
    chunks = build_chunks(spark, raw_dir, run)
    store_index(*build_index(chunks, run), f"{run}/stored_index")
    return f"{run}/stored_index", chunks


def search_chunks(spark: SparkSession, raw_dir: str, role: str = SUPPORT_ROLE,
                  k: int = 10) -> DataFrame:
    path, _ = stored_index(spark, raw_dir, new_run_dir(spark, "search_chunks"))
    return search(spark, path, questions(spark, raw_dir), role, k).drop("relative_path")


def search_stored_index(spark: SparkSession, raw_dir: str, index: str | None = None,
                        role: str = INVESTIGATOR_ROLE, k: int = 10, doc_type: str | None = "KYC_FORM",
                        relative_path: str | None = None) -> DataFrame:
    """Search an index that an earlier run stored, filtered by role, document type and path.

    ``index`` is its folder. Without one, the documents are indexed first.
    """
    if index is None:
        index, _ = stored_index(spark, raw_dir, new_run_dir(spark, "search_stored_index"))
    return search(spark, index, questions(spark, raw_dir), role, k, doc_type, relative_path, decimals=9)


def hidden_chunks(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """Chunks the investigator retrieves that the support role may not see."""
    path, chunks = stored_index(spark, raw_dir, new_run_dir(spark, "hidden_chunks"))
    hits = search(spark, path, questions(spark, raw_dir), INVESTIGATOR_ROLE, k)
    restricted = chunks.filter(~F.array_contains("allowed_roles", SUPPORT_ROLE)).select(
        "chunk_id", "doc_type")
    return (hits.join(restricted, "chunk_id")
            .select("question", "chunk_id", F.col("rank").alias("investigator_rank"),
                    "doc_type"))


def semantic_weights(chunks: DataFrame, queries: DataFrame, role: str) -> tuple[DataFrame, DataFrame]:
    """Unit TF-IDF vectors of questions and of the chunks that ``role`` may see.

    Returns (question, term, weight) and (term, chunk_id, weight), the latter only
    for terms of questions. Words that every visible chunk has weigh nothing and are
    left out before the join, so the most common words never meet.
    """
    visible = chunks.filter(F.array_contains("allowed_roles", role))
    cs = (visible.select("chunk_id", F.explode(tokens("chunk_text")).alias("term"))
          .groupBy("chunk_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    n_docs = visible.agg(F.count(F.lit(1))).scalar()
    df = cs.groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") < n_docs)
    idf = F.log(n_docs / F.col("df"))
    cw = cs.join(df, "term").select("chunk_id", "term", (F.col("tf") * idf).alias("w"))
    cnorm = cw.groupBy("chunk_id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    qs = (queries.select("question", F.explode(tokens("question")).alias("term"))
          .groupBy("question", "term").agg(F.count(F.lit(1)).alias("qtf"))
          .join(df, "term").select("question", "term", (F.col("qtf") * idf).alias("w")))
    qnorm = qs.groupBy("question").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    weight = (F.col("w") / F.col("norm")).alias("weight")
    return (qs.join(qnorm, "question").select("question", "term", weight),
            cw.join(qs.select("term").distinct(), "term", "left_semi").join(cnorm, "chunk_id")
            .select("term", "chunk_id", weight))


def semantic_scores(chunks: DataFrame, queries: DataFrame, role: str) -> DataFrame:
    """Cosine of every question and visible chunk that share a word with some weight."""
    asked, held = semantic_weights(chunks, queries, role)
    return (asked.withColumnRenamed("weight", "asked").join(held, "term").groupBy("question", "chunk_id")
            .agg(F.round(F.sum(F.col("asked") * F.col("weight")), 10).alias("score")).filter("score > 0"))


def hybrid_search(spark: SparkSession, raw_dir: str, role: str = SUPPORT_ROLE,
                  k: int = 10) -> DataFrame:
    """Top-k chunks per question by the mean of a keyword and a semantic score.

    The keyword score is BM25 over the question's best, the semantic one a
    TF-IDF cosine; both run from 0 to 1 and cover all matching chunks.
    """
    run = new_run_dir(spark, "hybrid_search")
    chunks = build_chunks(spark, raw_dir, run)
    index, lengths = build_index(chunks, run)
    qs = questions(spark, raw_dir)
    weights, semantic = semantic_weights(chunks, qs, role)
    asked = write_table(query_terms(qs).join(weights, ["question", "term"], "left").fillna(0.0, ["weight"]),
                        f"{run}/asked")
    none = F.lit(0.0)
    held = write_table(
        bm25_weights(index, lengths, qs, role).select("term", "chunk_id", F.col("weight").alias("keyword"),
                                                      none.alias("semantic"))
        .unionByName(semantic.select("term", "chunk_id", none.alias("keyword"),
                                     F.col("weight").alias("semantic"))), f"{run}/held")
    return fused_top_k(asked, held, k, lengths.count(), asked.select("question").distinct().count())


def vector_search(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    vecs = usable_vectors(read_table(spark, raw_dir, "embeddings"))
    return exact_neighbours(vecs, k)


def vector_search_approx(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    vecs = usable_vectors(read_table(spark, raw_dir, "embeddings"))
    return approx_neighbours(vecs, k)
