"""One customer's profile page, fetched from stored tables without reading them in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.lookup import by_key, write_for_lookup
from vaultline.plans.customers import ranked_alerts, ranked_disputes, ranked_transactions
from vaultline.plans.marts import (current_disputes, current_transactions, customer_dimension,
                                   distinct_alerts)
from vaultline.plans.tickets import interaction_summaries, redacted_tickets
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table

IDENTITY = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state", "region",
            "risk_tier", "kyc_status", "created_at"]
# The lists on a profile page and the columns they show.
LISTS = {
    "transactions": ["txn_id", "amount", "merchant", "channel", "txn_timestamp", "is_flagged"],
    "disputes": ["dispute_id", "txn_id", "reason_code", "dispute_status", "dispute_opened_at",
                 "dispute_days_open"],
    "alerts": ["alert_id", "alert_type", "model_score", "created_at", "is_reviewed"],
}


def store_profiles(spark: SparkSession, raw_dir: str, root: str) -> None:
    """Write what profile pages show under ``root``, one table per part, laid out for lookups."""
    # Written first: otherwise each step of the summaries that looks at a text redacts it again.
    texts = write_table(redacted_tickets(read_table(spark, raw_dir, "support_tickets")),
                        f"{new_run_dir(spark, 'store_profiles')}/ticket_texts")
    parts = {
        "customers": customer_dimension(read_table(spark, raw_dir, "bank_customers")).select(*IDENTITY),
        "summaries": interaction_summaries(texts),
        "transactions": ranked_transactions(current_transactions(
            read_table(spark, raw_dir, "card_transactions"))),
        "disputes": ranked_disputes(current_disputes(read_table(spark, raw_dir, "txn_disputes"))),
        "alerts": ranked_alerts(distinct_alerts(read_table(spark, raw_dir, "fraud_alerts")))}
    for name, rows in parts.items():
        write_for_lookup(rows, f"{root}/{name}", "customer_id")


def fetch_profile(spark: SparkSession, root: str, customer_id: str) -> DataFrame:
    """The customer's identity, summary and lists as one row; no row for an unknown id."""
    def part(name: str) -> DataFrame:
        return by_key(spark.read.parquet(f"{root}/{name}"), "customer_id", customer_id)

    page = part("customers").join(part("summaries"), "customer_id", "left")
    for name, columns in LISTS.items():
        # Only this customer's rows meet here.
        rows = part(name).groupBy("customer_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", F.struct(*columns).alias("row")))).alias("_rows"))
        page = page.join(rows, "customer_id", "left").withColumn(
            name, F.transform(F.coalesce("_rows", F.array()), lambda r: r["row"])).drop("_rows")
    return page.select(*IDENTITY, "interaction_summary", "ticket_count", *LISTS)


def open_customer_profile(spark: SparkSession, raw_dir: str,
                          customer_id: str = "1c22a3b7-31bc-410e-b13f-f8942e9d0bff",
                          profiles: str | None = None) -> DataFrame:
    """Open one customer's page. ``profiles`` is a folder of stored profiles; without it, they are stored first."""
    if profiles is None:
        profiles = f"{new_run_dir(spark, 'open_customer_profile')}/profiles"
        store_profiles(spark, raw_dir, profiles)
    return fetch_profile(spark, profiles, customer_id)
