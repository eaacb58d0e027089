"""Semantic metrics and risk views over customers, transactions, disputes and alerts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_upper
from vaultline.operators.ranking import global_position
from vaultline.operators.semantic import Filter, Measure, SemanticModel, metric_query, metric_table
from vaultline.plans.marts import (current_customers, current_disputes, current_transactions,
                                   distinct_alerts)
from vaultline.sources.raw import read_table


def _flagged():
    return F.coalesce(F.col("is_flagged"), F.lit(False))


def upper_attributes(*names: str) -> dict:
    """Text attributes, trimmed and in upper case; empty ones are null."""
    return {name: lambda name=name: clean_upper(name) for name in names}


CUSTOMER_ATTRIBUTES = upper_attributes("region", "state", "risk_tier", "kyc_status")


def transaction_model(txns: DataFrame, customers: DataFrame) -> SemanticModel:
    """Transactions related many-to-one to customers by customer_id."""
    return SemanticModel(
        fact=txns, fact_key="customer_id", dimension=customers, dimension_key="customer_id",
        measures={
            "txn_count": Measure("txn_count", None, ("transaction count", "number of transactions")),
            "txn_volume": Measure("txn_volume", lambda: F.col("amount"),
                                  ("transaction volume", "total volume")),
            "flagged_volume": Measure(
                "flagged_volume", lambda: F.when(_flagged(), F.col("amount")).otherwise(F.lit(0.0)),
                ("flagged transaction volume",)),
            "avg_amount": Measure("avg_amount", lambda: F.col("amount"),
                                  ("average transaction amount",), mean=True),
        },
        attributes=CUSTOMER_ATTRIBUTES,
        fact_attributes=upper_attributes("channel", "merchant") | {
            "txn_timestamp": lambda: F.col("txn_timestamp")})


def dispute_model(disputes: DataFrame, customers: DataFrame) -> SemanticModel:
    return SemanticModel(
        fact=disputes, fact_key="customer_id", dimension=customers, dimension_key="customer_id",
        measures={"open_disputes": Measure(
            "open_disputes", lambda: F.col("dispute_closed_at").isNull().cast("long"))},
        attributes=CUSTOMER_ATTRIBUTES)


def alert_model(alerts: DataFrame, customers: DataFrame) -> SemanticModel:
    return SemanticModel(
        fact=alerts, fact_key="customer_id", dimension=customers, dimension_key="customer_id",
        measures={"alert_count": Measure("alert_count"), "unreviewed_alerts": Measure(
            "unreviewed_alerts",
            lambda: (~F.coalesce(F.col("is_reviewed"), F.lit(False))).cast("long"))},
        attributes=CUSTOMER_ATTRIBUTES, fact_attributes=upper_attributes("alert_type"))


def _model(spark, raw_dir) -> SemanticModel:
    return transaction_model(
        current_transactions(read_table(spark, raw_dir, "card_transactions")),
        current_customers(read_table(spark, raw_dir, "bank_customers")))


def flagged_volume_by_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = metric_query(_model(spark, raw_dir), ["flagged_volume", "txn_count"], ["risk_tier"])
    return out.select("risk_tier", F.coalesce("flagged_volume", F.lit(0.0)).alias("flagged_volume"),
                      "txn_count")


def metrics_by_region_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = metric_query(_model(spark, raw_dir), ["txn_count", "txn_volume", "flagged_volume"],
                       ["region", "risk_tier"])
    return out.select("region", "risk_tier", "txn_count", "txn_volume", "flagged_volume")


def metrics_with_filters(
        spark: SparkSession, raw_dir: str, by: tuple[str, ...] = ("channel",),
        where: tuple[Filter, ...] = (Filter("txn_timestamp", ">=", datetime(2025, 3, 1)),
                                     Filter("txn_timestamp", "<", datetime(2025, 4, 1)),
                                     Filter("risk_tier", "in", ["MEDIUM", "HIGH"]))) -> DataFrame:
    """Transaction metrics by any attributes of transactions or customers, filtered by any others."""
    return metric_query(_model(spark, raw_dir), ["txn_count", "txn_volume", "flagged_volume"],
                        list(by), list(where)).select(*by, "txn_count", "txn_volume", "flagged_volume")


# The dimensions that curated questions may name, besides null for a single total.
ASKED_BY = {"txn": ["customer_id", "channel", "risk_tier", "region"],
            "dispute": ["customer_id", "risk_tier", "region"],
            "alert": ["customer_id", "alert_type", "risk_tier", "region"]}


def answer_table(model: SemanticModel, by: list[str]) -> DataFrame:
    """All answers about one fact, sliced by the attributes in ``by`` and its own customer_id."""
    own = model.fact_attributes | {"customer_id": lambda: F.col("customer_id")}
    return metric_table(replace(model, fact_attributes={a: own[a] for a in by if a in own},
                                attributes={a: model.attributes[a] for a in by if a not in own}))


def answers(verified: DataFrame, customers: DataFrame, txns: DataFrame, disputes: DataFrame,
            alerts: DataFrame) -> DataFrame:
    """The answer to every curated question; all questions about one fact share one pass over it."""
    models = {"txn": transaction_model(txns, customers), "dispute": dispute_model(disputes, customers),
              "alert": alert_model(alerts, customers)}
    computed = [answer_table(models[fact], by) for fact, by in ASKED_BY.items()]
    table = computed[0].unionByName(computed[1]).unionByName(computed[2]).withColumn(
        "answer_text", F.lit(None).cast("string"))
    status = customers.select(
        F.lit("kyc_status").alias("metric"), F.lit("customer_id").alias("dimension"),
        F.col("customer_id").alias("dimension_value"), F.lit(None).cast("double").alias("answer"),
        clean_upper("kyc_status").alias("answer_text"))
    table = table.unionByName(status)
    asked = verified.select("vq_id", F.col("metric").alias("_metric"), F.col("dimension").alias("_by"))
    found = asked.join(table, (F.col("metric") == F.col("_metric"))
                       & F.col("dimension").eqNullSafe(F.col("_by")), "left")
    # A total over an empty fact is still an answer.
    totals = [m for model in models.values() for m in model.measures if m != "txn_count"]
    known = F.col("metric").isNotNull() | (F.col("_by").isNull() & F.col("_metric").isin(totals))
    return found.filter(known & (F.col("_metric") != "txn_count")).select(
        "vq_id", "dimension_value",
        F.when(F.col("_metric") != "kyc_status", F.coalesce("answer", F.lit(0.0))).alias("answer"),
        "answer_text")


def verified_answers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return answers(read_table(spark, raw_dir, "verified_queries"),
                   current_customers(read_table(spark, raw_dir, "bank_customers")),
                   current_transactions(read_table(spark, raw_dir, "card_transactions")),
                   current_disputes(read_table(spark, raw_dir, "txn_disputes")),
                   distinct_alerts(read_table(spark, raw_dir, "fraud_alerts")))


def review_queue(alerts: DataFrame, customers: DataFrame, min_score: float = 0.8) -> DataFrame:
    """Unreviewed alerts scoring at least ``min_score``, numbered highest score first."""
    kept = alerts.filter(~F.coalesce(F.col("is_reviewed"), F.lit(False))
                         & F.col("model_score").between(min_score, 1.0))
    joined = kept.join(customers.select("customer_id", "risk_tier", "kyc_status"),
                       "customer_id", "left")
    order = [F.col("model_score").desc(), F.col("created_at").desc(), F.col("alert_id").asc()]
    return (global_position(joined, order, "queue_position")
            .select("queue_position", "alert_id", "customer_id", "alert_type", "model_score",
                    "created_at", "risk_tier", "kyc_status"))


def fraud_review_queue(spark: SparkSession, raw_dir: str, min_score: float = 0.8) -> DataFrame:
    return review_queue(distinct_alerts(read_table(spark, raw_dir, "fraud_alerts")),
                        current_customers(read_table(spark, raw_dir, "bank_customers")),
                        min_score)


def risk_overview(customers: DataFrame, txns: DataFrame, disputes: DataFrame,
                  alerts: DataFrame) -> DataFrame:
    """Per risk tier: customers, flagged volume, open disputes, unreviewed alerts.

    Each fact is reduced to one row per customer before the join.
    """
    flagged = (txns.groupBy("customer_id")
               .agg(F.sum(F.when(_flagged(), F.col("amount")).otherwise(F.lit(0.0))).alias("fv")))
    open_d = (disputes.filter(F.col("dispute_closed_at").isNull()
                              & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("od")))
    unrev = (alerts.filter(~F.coalesce(F.col("is_reviewed"), F.lit(False)))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("ua")))
    per_customer = (customers.select("customer_id", "risk_tier")
                    .join(flagged, "customer_id", "left")
                    .join(open_d, "customer_id", "left")
                    .join(unrev, "customer_id", "left"))
    return per_customer.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("fv"), F.lit(0.0)).alias("flagged_volume"),
        F.coalesce(F.sum("od"), F.lit(0)).cast("bigint").alias("open_disputes"),
        F.coalesce(F.sum("ua"), F.lit(0)).cast("bigint").alias("unreviewed_alerts"))


def customer_risk_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return risk_overview(current_customers(read_table(spark, raw_dir, "bank_customers")),
                         current_transactions(read_table(spark, raw_dir, "card_transactions")),
                         current_disputes(read_table(spark, raw_dir, "txn_disputes")),
                         distinct_alerts(read_table(spark, raw_dir, "fraud_alerts")))


# Age buckets of open disputes, in days open: label and inclusive lower bound.
AGE_BUCKETS = [("0-30", 0), ("31-60", 31), ("61-90", 61), ("90+", 91)]


def aging(disputes: DataFrame) -> DataFrame:
    """Open disputes per reason code and age bucket, with the oldest age in each."""
    bucket = None
    for label, low in sorted(AGE_BUCKETS, key=lambda b: b[1]):
        bucket = (F.when(F.col("dispute_days_open") >= low, label) if bucket is None
                  else F.when(F.col("dispute_days_open") >= low, label).otherwise(bucket))
    return (disputes.filter(F.col("dispute_closed_at").isNull())
            .groupBy("reason_code", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("open_disputes"),
                 F.max("dispute_days_open").alias("max_days_open")))


def dispute_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open disputes by reason and age, for follow-up before resolution deadlines."""
    return aging(current_disputes(read_table(spark, raw_dir, "txn_disputes")))


def merchant_flag_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per merchant: transactions, flagged count and share, flagged volume.

    Merchants are long-tailed, so the aggregation combines on the map side
    before its one shuffle; a null merchant is its own group.
    """
    txns = current_transactions(read_table(spark, raw_dir, "card_transactions"))
    flagged = _flagged()
    return (txns.groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_if(flagged).alias("flagged_count"),
                 F.sum(F.when(flagged, F.col("amount")).otherwise(F.lit(0.0)))
                  .alias("flagged_volume"))
            .withColumn("flagged_share", F.col("flagged_count") / F.col("txn_count")))
