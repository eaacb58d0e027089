import os

import pytest
from pyspark.sql import functions as F

from vaultline.llm.benchmark_leaks import find_leaks, leaked_benchmark_items
from vaultline.llm.quality_scores import document_quality, score_quality


def test_held_out_quality(spark):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{raw}/labels.parquet")
    got = document_quality(spark, raw).join(labels, "doc_id").toPandas()
    held = got[got["held_out"]]
    good, bad = held[held["quality"] == 1]["score"], held[held["quality"] == 0]["score"]
    auc = sum((good > b).mean() + (good == b).mean() / 2 for b in bad) / len(bad)
    assert auc > 0.97
    assert (held["predicted"] == held["quality"]).mean() > 0.95
    assert (good >= 0.5).mean() > 0.98


def test_quality_of_odd_rows(spark):
    rows = [(1, "fine words here", 9), (2, None, 9), (3, "", 9), (3, "", 9), (None, "x " * 90_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 0)], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got)
    assert len(score_quality(docs, labels.limit(0)).collect()) == 5
    assert score_quality(docs.limit(0), labels).count() == 0


QUESTION = ("A farmer named Tom walks 12 km to the market and sells 30 eggs to Tom Baker before he "
            "walks the same 12 km home, so how far does he walk in all")


def test_leaks_with_exchanged_values(spark):
    around = "some other words that stand around it and mean nothing at all "
    swapped = QUESTION.replace("12", "7").replace("Tom", "Ann").replace("30", "41")
    mixed = QUESTION.replace("12", "7", 1)  # one value stands for two: not the same question
    docs = [(1, around + QUESTION + " " + around), (2, around + swapped), (3, around * 50),
            (4, mixed), (5, " ".join(QUESTION.split()[:12])), (6, None), (7, ""),
            (8, around * 3000 + QUESTION), (1, around), (None, QUESTION)]
    items = [(10, QUESTION), (11, "too short"), (12, None), (None, QUESTION)]
    got = find_leaks(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"),
                     spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int"))
    assert {(r["doc_id"], r["item_id"], r["exact"]) for r in got.collect()} == {
        (1, 10, True), (2, 10, False), (8, 10, True)}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def leaked_ids(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(10, QUESTION)], "item_id long, text string")
    return {(r["doc_id"], r["exact"]) for r in find_leaks(docs, items).collect()}


def test_leaks_with_words_added_or_left_out(spark):
    added = QUESTION.replace("walks the same", "walks back the same")
    swapped = added.replace("12", "7").replace("Tom", "Ann")
    mixed = added.replace("12", "7", 1)
    assert leaked_ids(spark, [added, swapped, mixed, QUESTION.replace("so how", "how")]) == {
        (0, True), (1, False), (3, True)}


def test_leaks_in_other_case_and_spacing(spark):
    wrapped = QUESTION.replace(" Tom", "\nTom")
    assert leaked_ids(spark, [QUESTION.lower(), wrapped, QUESTION.replace(" ", "  "), QUESTION.upper(),
                              QUESTION.lower().replace("12", "7")]) == {
        (0, True), (1, True), (2, True), (3, True), (4, False)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_every_verbatim_leak_is_found(spark, scale):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{raw}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{raw}/benchmark.parquet").select("item_id", F.col("text").alias("t"))
    want = {tuple(r) for r in docs.join(F.broadcast(items), F.expr("contains(text, t)"))
            .select("doc_id", "item_id").collect()}
    got = {(r["doc_id"], r["item_id"]) for r in leaked_benchmark_items(spark, raw).collect()}
    assert want <= got
    assert len(got - want) <= 0.02 * len(want)
