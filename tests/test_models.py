"""Learned classifiers meet their held-out quality bars; summaries carry no personal data."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultline.functions.redaction import EMAIL, PHONE_NUMBER, redact_message
from vaultline.plans import questions, tickets

SCALES = ["sf0.01", "odd"]


def _held_out_accuracy(pred, truth, key, col, label):
    joined = pred.join(truth, key).filter(F.col(key) % 5 == 0).filter(F.col(label).isNotNull())
    total = joined.count()
    assert total > 0
    return joined.filter(F.col(col) == F.col(label)).count() / total


@pytest.mark.parametrize("scale", SCALES)
def test_ticket_category_accuracy(spark, scale):
    raw = data_dir(scale)
    pred = tickets.ticket_category_model(spark, raw)
    truth = spark.read.parquet(f"{raw}/support_tickets.parquet").dropDuplicates(["ticket_id"])
    assert set(r[0] for r in pred.select("ticket_category").distinct().collect()) <= set(
        tickets.CATEGORIES)
    acc = _held_out_accuracy(pred, truth.select("ticket_id", "agent_category"), "ticket_id",
                             "ticket_category", "agent_category")
    assert acc >= 0.75, acc


@pytest.mark.parametrize("scale", SCALES)
def test_ticket_sentiment_accuracy(spark, scale):
    raw = data_dir(scale)
    pred = tickets.ticket_sentiment_model(spark, raw)
    truth = (spark.read.parquet(f"{raw}/support_tickets.parquet").dropDuplicates(["ticket_id"])
             .select("ticket_id", tickets.sentiment_label(F.col("csat_score")).alias("y")))
    acc = _held_out_accuracy(pred, truth, "ticket_id", "sentiment", "y")
    assert acc >= 0.85, acc


@pytest.mark.parametrize("scale", SCALES)
def test_routing_accuracy(spark, scale):
    raw = data_dir(scale)
    pred = questions.route_questions(spark, raw)
    truth = (spark.read.parquet(f"{raw}/agent_evals.parquet")
             .select("question_id", "expected_tool").distinct())
    acc = _held_out_accuracy(pred, truth, "question_id", "predicted_tool", "expected_tool")
    assert acc >= 0.9, acc
    assert pred.count() == pred.select("question_id").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_interaction_summary_is_clean(spark, scale):
    raw = data_dir(scale)
    out = tickets.customer_interaction_summary(spark, raw).toPandas()
    assert len(out) > 0
    for text in out.interaction_summary:
        assert 0 < len(text) <= 1000
        assert not re.search(EMAIL, text)
        assert not re.search(PHONE_NUMBER, text)
        assert not re.search(r"(?i)my (name|address) is", text)


def test_summary_puts_the_main_topic_first_without_personal_data(spark):
    # Made-up tickets: three about a stolen card in other words each, and noise.
    texts = ["Hello, my card was stolen on the train. Thanks for everything today.",
             "My stolen card still works. My address is 12 St. James Road. Thanks for everything today.",
             "Hi, please block the stolen card now. Thanks for everything today.",
             "Where is the nearest branch. My name is Anna Maria Lopez. Thanks for everything today.",
             "My address is 12 St. James Road."]
    rows = [(i, "c", None, t) for i, t in enumerate(texts)] + [
        (10 + i, f"other{i}", None, "Thanks for everything today. Is the branch open.") for i in range(9)]
    redacted = spark.createDataFrame(rows, "ticket_id long, customer_id string, created_at timestamp, t string") \
        .withColumn("redacted_text", redact_message("t"))
    summary = tickets.interaction_summaries(redacted).filter("customer_id = 'c'").first()
    assert summary["ticket_count"] == 5
    topics = summary["interaction_summary"].removeprefix("Customer wrote about: ").split("; ")
    assert all("stolen" in t for t in topics[:3]) and len(topics) == 5
    assert not {"James", "Road", "Lopez", "Anna"} & set(summary["interaction_summary"].replace(";", " ").split())


def test_words_of_tickets_travel_without_their_text(spark):
    # Made-up tickets of one customer and of another one.
    rows = [(1, 1, ["card stolen today", "thanks a lot"]), (2, 1, ["my card was stolen", "thanks a lot"]),
            (3, 3, ["thanks a lot", "where is the branch"]), (4, 3, [])]
    found = tickets.ticket_topics(spark.createDataFrame(rows, "ticket_id long, owner long, sentences array<string>"))
    assert {r["ticket_id"]: r["spot"] for r in found.collect()} == {1: 0, 2: 0, 3: 1}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join"):plan.index("Generate explode")]
    assert "owner" in joined and "sentence" not in joined


def test_rare_words_are_counted_without_their_customers(spark):
    # Made-up tickets. A ticket with a null sentence adds no words to the counts; a repeated ticket counts twice.
    rows = [(1, 1, ["card stolen today", None, "thanks a lot"]), (2, 1, ["my card was stolen"]), (3, 3, None),
            (4, 4, ["thanks a lot", "..."]), (4, 4, ["thanks a lot", "..."])]
    found = tickets.ticket_topics(spark.createDataFrame(rows, "ticket_id long, owner long, sentences array<string>"))
    once, twice = round(math.log(5), 9), round(2 * math.log(5 / 2), 9)
    assert {r["ticket_id"]: (r["spot"], r["score"]) for r in found.collect()} == {
        1: (0, once), 2: (0, once), 4: (0, twice)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [owner") == 1
