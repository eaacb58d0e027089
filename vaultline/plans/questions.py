"""Questions asked of the assistant: tool routing and verified-question matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.replies import accept_repeated_keys, asked_question
from vaultline.functions.text import tokens
from vaultline.operators.stored_index import search
from vaultline.operators.textmodel import predict, save_model, train
from vaultline.operators.versions import distinct_by_key
from vaultline.plans.documents import ALL_ROLES, RESTRICTED_ROLES
from vaultline.plans.retrieval import stored_index
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table

MIN_JACCARD = 0.5


def route(examples: DataFrame, model_root: str | None = None) -> DataFrame:
    """Learn DATA_ANALYST versus DOC_SEARCH from graded examples; label every question."""
    training = examples.filter(F.col("question_id") % 5 != 0)
    model = train(training.select("question", "expected_tool"), "question", "expected_tool")
    if model_root:
        save_model(model, model_root, "question_router")
    return predict(model, examples.select("question_id", "question"), "predicted_tool")


def route_questions(spark: SparkSession, raw_dir: str) -> DataFrame:
    evals = read_table(spark, raw_dir, "agent_evals")
    examples = evals.select("question_id", "question", "expected_tool").distinct()
    per_question = evals.select("question_id", "question").dropDuplicates(["question_id"])
    routed = route(examples.dropDuplicates(["question_id", "question", "expected_tool"]),
                   f"{new_run_dir(spark, 'route_questions')}/models")
    labels = routed.dropDuplicates(["question_id"]).select("question_id", "predicted_tool")
    return per_question.join(labels, "question_id").select("question_id", "question",
                                                           "predicted_tool")


def best_matches(asked: DataFrame, verified: DataFrame, threshold: float = MIN_JACCARD) -> DataFrame:
    """Closest verified question by token-set Jaccard; ties by smallest vq_id.

    Only pairs sharing a token are ever formed (an equi-join on the token);
    pairs with nothing in common have Jaccard 0 and never qualify.
    """
    a = asked.select("question", F.array_distinct(tokens("question")).alias("ta"))
    v = verified.select("vq_id", "metric", "dimension",
                        F.array_distinct(tokens("question")).alias("tv"))
    a_tok = a.select("question", F.size("ta").alias("na"), F.explode("ta").alias("tok"))
    v_tok = v.select("vq_id", "metric", "dimension", F.size("tv").alias("nv"),
                     F.explode("tv").alias("tok"))
    shared = (a_tok.join(v_tok, "tok")
              .groupBy("question", "vq_id", "metric", "dimension", "na", "nv")
              .agg(F.count(F.lit(1)).alias("common")))
    jac = shared.withColumn(
        "jaccard", F.col("common") / (F.col("na") + F.col("nv") - F.col("common")))
    w = Window.partitionBy("question").orderBy(F.col("jaccard").desc(), F.col("vq_id").asc())
    return (jac.withColumn("_r", F.row_number().over(w))
            .filter((F.col("_r") == 1) & (F.col("jaccard") >= threshold))
            .select("question", "vq_id", "metric", "dimension", "jaccard"))


def verified_query_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    asked = read_table(spark, raw_dir, "agent_evals").select("question").distinct()
    return best_matches(asked, read_table(spark, raw_dir, "verified_queries"))


def evidence(asked: DataFrame, verified: DataFrame, index: str, k: int = 3) -> DataFrame:
    """What each role may be shown for its questions: a curated metric, passages, or both.

    ``asked`` has role_name, question and asked. Only roles with access to data
    get a metric. Each role searches the stored ``index`` for itself, so that
    passages hidden from it never count.
    """
    with_data = asked.filter(F.col("role_name").isin(RESTRICTED_ROLES)).select("question", "role_name")
    metrics = best_matches(with_data.select("question").distinct(), verified).select("question", "vq_id")
    metrics = with_data.join(metrics, "question")
    found = [search(asked.sparkSession, index, asked.filter(F.col("role_name") == role).select("question"),
                    role, k, decimals=9).withColumn("role_name", F.lit(role)) for role in ALL_ROLES]
    passages = reduce(DataFrame.unionByName, found).groupBy("role_name", "question").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))), lambda c: c["chunk_id"])
        .alias("chunk_ids"))
    both = (asked.join(metrics, ["role_name", "question"], "left")
            .join(passages, ["role_name", "question"], "left")
            .withColumn("chunk_ids", F.coalesce("chunk_ids", F.array().cast("array<string>"))))
    metric, passage = F.col("vq_id").isNotNull(), F.size("chunk_ids") > 0
    return both.select("role_name", "question", "asked", "vq_id", "chunk_ids",
                       F.when(metric & passage, "BOTH").when(metric, "DATA").when(passage, "DOCUMENTS")
                       .otherwise("NONE").alias("evidence"))


def answer_questions(spark: SparkSession, raw_dir: str, index: str | None = None) -> DataFrame:
    """Evidence for every question in the reply log; ``index`` is a stored search index."""
    run = new_run_dir(spark, "answer_questions")
    if index is None:
        index, _ = stored_index(spark, raw_dir, run)
    accept_repeated_keys(spark)
    replies = distinct_by_key(read_table(spark, raw_dir, "agent_replies"), ["reply_id"])
    asked = (replies.select(F.regexp_replace("user_role", r'^"+|"+$', "").alias("role_name"),
                            asked_question("request_json").alias("question"))
             .filter("question IS NOT NULL").groupBy("role_name", "question")
             .agg(F.count(F.lit(1)).alias("asked")))
    return evidence(write_table(asked, f"{run}/asked"), read_table(spark, raw_dir, "verified_queries"), index)
