"""Staging and current-version views of the raw feeds.

These are the shared building blocks of every customer, transaction, dispute
and alert query: one current row per business key, with text normalised.
Each takes the raw DataFrame and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.text import accepted_or_null, clean, clean_upper
from vaultline.operators.versions import distinct_by_key, newest_per_key

RISK_TIERS = ["LOW", "MEDIUM", "HIGH"]
CUSTOMER_TEXT = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state",
                 "region", "risk_tier", "kyc_status"]


def valid_risk_tier(c) -> F.Column:
    """Trimmed, upper-cased risk tier; null unless LOW, MEDIUM or HIGH."""
    return accepted_or_null(clean_upper(c), RISK_TIERS)


def current_customers(bank_customers: DataFrame) -> DataFrame:
    """Newest version per customer_id; all text trimmed, risk tier validated.

    Case is kept everywhere except the risk tier (the search and profile view).
    """
    cur = newest_per_key(bank_customers, ["customer_id"], [F.col("updated_at").desc()])
    cols = [clean(c).alias(c) for c in CUSTOMER_TEXT if c != "risk_tier"]
    return cur.select(*cols, valid_risk_tier("risk_tier").alias("risk_tier"),
                      "created_at", "updated_at")


def customer_dimension(bank_customers: DataFrame) -> DataFrame:
    """The cleaned customer dimension: e-mail lower case, codes upper case."""
    cur = current_customers(bank_customers)
    return cur.select(
        "customer_id", "first_name", "last_name",
        F.lower("email").alias("email"), "phone", "city", "state",
        F.upper("region").alias("region"), "risk_tier",
        F.upper("kyc_status").alias("kyc_status"), "created_at", "updated_at")


def current_transactions(card_transactions: DataFrame) -> DataFrame:
    """Newest version per txn_id by ingested_at; merchant and channel normalised."""
    cur = newest_per_key(card_transactions, ["txn_id"], [F.col("ingested_at").desc()])
    return cur.select("txn_id", "customer_id", "amount",
                      clean_upper("merchant").alias("merchant"),
                      clean_upper("channel").alias("channel"),
                      "txn_timestamp", "is_flagged", "ingested_at")


def newest_disputes(txn_disputes: DataFrame) -> DataFrame:
    """Newest status row per dispute_id; reason and status normalised."""
    cur = newest_per_key(txn_disputes, ["dispute_id"], [F.col("status_changed_at").desc()])
    return cur.select(
        "dispute_id", "txn_id", "customer_id",
        clean_upper("reason_code").alias("reason_code"),
        clean_upper("dispute_status").alias("dispute_status"),
        "dispute_opened_at", "dispute_closed_at", "status_changed_at")


def disputes_as_of(newest: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add the days that each dispute was or has been open.

    Open disputes count up to ``as_of``, by default the latest status change of
    any dispute, never today's date.
    """
    if as_of is None:
        as_of = newest.agg(F.max("status_changed_at")).scalar()
    end_date = F.coalesce(F.to_date("dispute_closed_at"), F.to_date(as_of))
    return newest.withColumn("dispute_days_open", F.datediff(
        end_date, F.to_date("dispute_opened_at")).cast("bigint")).drop("status_changed_at")


def current_disputes(txn_disputes: DataFrame) -> DataFrame:
    """Newest status per dispute, with days open up to the table's latest status change."""
    as_of = txn_disputes.agg(F.max("status_changed_at")).scalar()
    return disputes_as_of(newest_disputes(txn_disputes), as_of)


def dispute_fact(disputes: DataFrame, txns: DataFrame) -> DataFrame:
    """Disputes with the amount of their current transaction, and its customer where theirs is missing."""
    found = txns.select("txn_id", F.col("customer_id").alias("txn_customer_id"), "amount",
                        F.lit(True).alias("_txn_found"))
    return (disputes.join(found, "txn_id", "left")
            .select("dispute_id", "txn_id",
                    F.coalesce("customer_id", "txn_customer_id").alias("customer_id"),
                    "reason_code", "dispute_status", "dispute_opened_at", "dispute_closed_at",
                    "dispute_days_open", "amount",
                    F.coalesce("_txn_found", F.lit(False)).alias("has_txn")))


def distinct_alerts(fraud_alerts: DataFrame) -> DataFrame:
    """One row per alert_id; scores outside 0..1 nulled and flagged invalid."""
    a = distinct_by_key(fraud_alerts, ["alert_id"])
    in_range = F.col("model_score").between(0.0, 1.0)
    return a.select(
        "alert_id", "customer_id", "txn_id", clean_upper("alert_type").alias("alert_type"),
        F.when(in_range, F.col("model_score")).alias("model_score"),
        (F.col("model_score").isNull() | in_range).alias("score_valid"),
        F.col("model_score").alias("raw_model_score"),
        "created_at", "is_reviewed")
