"""Support tickets: redaction, learned category and sentiment, the ticket fact, summaries.

Redacted text is written before any model reads it. Models learn from the
labels agents and customers gave (agent_category, csat_score) on tickets whose
id is not a multiple of five; the rest stay held out for measuring quality.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.redaction import redact_message
from vaultline.functions.text import clean, is_blank, tokens
from vaultline.operators.ranking import rank_within
from vaultline.operators.textmodel import predict, save_model, train
from vaultline.operators.versions import distinct_by_key
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table

CATEGORIES = ["BILLING", "FRAUD_DISPUTE", "KYC_ACCOUNT", "TECHNICAL_ISSUE", "GENERAL_INQUIRY",
              "COMPLAINT"]
SUMMARY_CHARS = 1000
# Topics read per customer, most frequent first: with separators, no more fit into a summary.
SUMMARY_TOPICS = SUMMARY_CHARS // 3 + 1


def held_out(id_col: str) -> Column:
    return F.col(id_col) % 5 == 0


def sentiment_label(csat: Column) -> Column:
    """1-2 negative, 3 neutral, 4-5 positive."""
    return (F.when(csat.isin(1, 2), "negative").when(csat == 3, "neutral")
             .when(csat.isin(4, 5), "positive"))


def redacted_tickets(tickets: DataFrame) -> DataFrame:
    t = distinct_by_key(tickets, ["ticket_id"])
    return t.select("ticket_id", "customer_id", "created_at", "channel", "agent_category",
                    "csat_score", redact_message("message_text").alias("redacted_text"))


def labels() -> dict[str, Column]:
    """The learned columns and what their labels are read from."""
    return {"ticket_category": F.col("agent_category"),
            "sentiment": sentiment_label(F.col("csat_score"))}


def learn(redacted: DataFrame, name: str) -> PipelineModel | None:
    """Train on labelled tickets with text that are not held out; None where there are none."""
    training = redacted.filter(~is_blank("redacted_text") & ~held_out("ticket_id")).select(
        "redacted_text", labels()[name].alias("_y")).filter("_y IS NOT NULL")
    return None if training.isEmpty() else train(training, "redacted_text", "_y")


def classify(redacted: DataFrame, name: str, model: PipelineModel | None) -> DataFrame:
    """(ticket_id, label) of every ticket with non-blank text; null labels without a model."""
    texts = redacted.filter(~is_blank("redacted_text")).select("ticket_id", "redacted_text")
    labelled = (predict(model, texts, name) if model
                else texts.withColumn(name, F.lit(None).cast("string")))
    return labelled.select("ticket_id", name)


def label_tickets(redacted: DataFrame, stored: str | None,
                  folder: str) -> tuple[DataFrame, str | None]:
    """The ticket fact, labelled by the models under ``stored``, else by new ones saved in ``folder``.

    Also returns where the models lie; None if some label was missing, so that
    the next tickets are learned from instead.
    """
    fact, complete = redacted, True
    for name in labels():
        if stored:
            model = PipelineModel.load(f"{stored}/{name}")
        else:
            model = learn(redacted, name)
            if model:
                model.save(f"{folder}/{name}")
            complete = complete and model is not None
        fact = fact.join(classify(redacted, name, model), "ticket_id", "left")
    fact = fact.select("ticket_id", "customer_id", "created_at", "channel", "redacted_text", *labels())
    return fact, (stored or folder) if complete else None


def _write_redacted(spark, raw_dir, run) -> DataFrame:
    return write_table(redacted_tickets(read_table(spark, raw_dir, "support_tickets")),
                       f"{run}/fct_ticket_text")


def redact_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = new_run_dir(spark, "redact_tickets")
    return _write_redacted(spark, raw_dir, run).select("ticket_id", "customer_id",
                                                       "redacted_text")


def _learned_column(spark: SparkSession, raw_dir: str, job: str, name: str) -> DataFrame:
    """Learn one label, save its model and write the label of every ticket with text."""
    run = new_run_dir(spark, job)
    red = _write_redacted(spark, raw_dir, run)
    model = learn(red, name)
    if model:
        save_model(model, f"{run}/models", name)
    return write_table(classify(red, name, model), f"{run}/{name}")


def ticket_category_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _learned_column(spark, raw_dir, "ticket_category_model", "ticket_category")


def ticket_sentiment_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _learned_column(spark, raw_dir, "ticket_sentiment_model", "sentiment")


def ticket_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ticket fact: redacted text, learned category and sentiment per ticket."""
    run = new_run_dir(spark, "ticket_enrichment")
    fact, _ = label_tickets(_write_redacted(spark, raw_dir, run), None, f"{run}/models")
    return write_table(fact, f"{run}/fct_support_tickets")


# Greeting that opens a message, removed from the summary.
GREETING = r"(?i)^(hello support team|hello|hi|dear [^,]*)\s*,\s*"
SENTENCE_END = r"(?<=[.!?])\s+"


def own_sentences(text: Column) -> Column:
    """The sentences that carry no personal phrase, greeting and final stop removed.

    The sentence after an address phrase is left out as well: an abbreviation
    such as "St." ends the phrase early. So are sentences of fewer than three words.
    """
    sentences = F.split(text, SENTENCE_END)

    def with_address(s: Column) -> Column:
        return F.lower(s).contains("my address is")

    def personal(s: Column) -> Column:
        return (with_address(s) | F.lower(s).contains("my name is") | s.contains("[EMAIL]")
                | s.contains("[PHONE_NUMBER]"))

    kept = F.filter(sentences, lambda s, i: ~personal(s) & ~F.coalesce(
        with_address(F.get(sentences, i - 1)), F.lit(False)))
    plain = F.transform(kept, lambda s: clean(F.regexp_replace(F.regexp_replace(s, GREETING, ""),
                                                               r"[.!?]+$", "")))
    return F.filter(plain, lambda s: F.size(tokens(s)) >= 3)


def ticket_topics(tickets: DataFrame) -> DataFrame:
    """Per ticket the number of the sentence that best represents all that its customer wrote.

    A word counts by the share of the customer's tickets that have it and by how
    rare it is in all tickets; a sentence counts by the mean of its words. Words
    travel with numbers only: that of the sentence and ``owner``, the customer's.
    """
    words = tickets.select("owner", "ticket_id", F.posexplode("sentences").alias("spot", "sentence")).select(
        "owner", "ticket_id", "spot", F.explode(F.array_distinct(tokens("sentence"))).alias("word"))
    held = tickets.select("owner", F.explode(F.array_distinct(
        F.flatten(F.transform("sentences", tokens)))).alias("word"))
    counts = held.groupBy("owner", "word").agg(F.count(F.lit(1)).alias("n"))
    n_tickets = tickets.agg(F.count(F.lit(1))).scalar()
    # Counted from the tickets again: only one row per word and task is shuffled, not every customer's words.
    rarity = held.groupBy("word").agg(F.log(n_tickets / F.count(F.lit(1))).alias("rarity"))
    weights = counts.join(rarity, "word").select("owner", "word",
                                                 (F.col("n") * F.col("rarity")).alias("weight"))
    scored = (words.join(weights, ["owner", "word"])
              .groupBy("ticket_id", "spot").agg(F.avg("weight").alias("score")))
    return scored.groupBy("ticket_id").agg(F.max(F.struct("score", "spot")).alias("_best")).select(
        "ticket_id", F.round("_best.score", 9).alias("score"), F.col("_best.spot").alias("spot"))


def interaction_summaries(redacted: DataFrame, topics: int = SUMMARY_TOPICS) -> DataFrame:
    """Per customer: ticket count and what the customer wrote about, the main topic first.

    Every ticket adds its most representative sentence. Equal ones are counted
    together, and the summary lists the best ``topics`` with their counts, within
    the character budget. Counts combine on the map side, so a prolific customer
    never gathers its tickets in one place.
    """
    usable = redacted.filter(F.col("customer_id").isNotNull() & ~is_blank("redacted_text"))
    # Written once, as several steps read them; in order, so that of equal ones the last text wins.
    folder = new_run_dir(redacted.sparkSession, "interaction_summaries")
    usable = write_table(
        usable.select("ticket_id", "customer_id", "created_at", F.array_sort(F.array_distinct(
            own_sentences(F.col("redacted_text")))).alias("sentences")), f"{folder}/sentences")
    # A customer's smallest ticket id stands for the customer where single words are counted.
    counts = usable.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count"),
                                               F.min("ticket_id").alias("owner"))
    usable = write_table(usable.join(counts.drop("ticket_count"), "customer_id"), f"{folder}/owned")
    counts = counts.drop("owner")
    topic = F.coalesce(F.get("sentences", F.col("spot")), F.lit("a general request"))
    per_topic = (usable.join(ticket_topics(usable), "ticket_id", "left")
                 .groupBy("customer_id", topic.alias("topic"))
                 .agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last"),
                      F.max(F.coalesce("score", F.lit(-1.0))).alias("score")))
    top = rank_within(per_topic, ["customer_id"],
                      [F.col("score").desc(), F.col("last").desc(), F.col("topic").asc()], "rn", topics)
    item = F.when(F.col("n") > 1, F.format_string("%s (%d tickets)", F.col("topic"), F.col("n"))) \
            .otherwise(F.col("topic"))
    texts = (top.select("customer_id", "rn", item.alias("item"))
             .groupBy("customer_id")
             .agg(F.array_sort(F.collect_list(F.struct("rn", "item"))).alias("_i")))
    summary = F.concat(F.lit("Customer wrote about: "),
                       F.array_join(F.transform("_i", lambda x: x["item"]), "; "))
    return (counts.join(texts, "customer_id")
            .select("customer_id", "ticket_count",
                    F.substring(summary, 1, SUMMARY_CHARS).alias("interaction_summary")))


def customer_interaction_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = new_run_dir(spark, "customer_interaction_summary")
    red = _write_redacted(spark, raw_dir, run)
    return write_table(interaction_summaries(red), f"{run}/customer_interaction_summary")
