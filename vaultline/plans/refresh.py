"""Refresh of the stored marts: newly landed rows are merged in and published together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.marts import (customer_dimension, current_transactions, dispute_fact,
                                   disputes_as_of, distinct_alerts, newest_disputes)
from vaultline.plans.tickets import label_tickets, redacted_tickets
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table
from vaultline.streaming.published import PublishedTables

# When a row of each feed last changed, which decides the load it arrives in.
CHANGED_AT = {"bank_customers": "updated_at", "card_transactions": "ingested_at",
              "txn_disputes": "status_changed_at", "fraud_alerts": "created_at",
              "support_tickets": "created_at"}
# Kept with the marts because later loads need them; not a mart.
DISPUTE_STATES, TICKET_MODELS = "dispute_states", "ticket_models"


def refresh(store: PublishedTables, load: int, feeds: dict[str, DataFrame]) -> DataFrame:
    """Merge one load of raw rows into all marts and publish them as the current version.

    Returns one row per mart: its rows before, keys inserted and updated, rows
    after. A load that is already published is not merged again. Disputes are
    derived anew from their stored states, since a correction of a transaction
    or a later date changes disputes that did not come in. Tickets are labelled
    by the models of the first load that had labelled tickets.
    """
    if store.published(load):
        return mart_report(store, load)
    folder = store.new_folder(load)
    done = [
        store.merge(folder, "dim_customers", customer_dimension(feeds["bank_customers"]),
                    "customer_id", "updated_at"),
        store.merge(folder, "fct_transactions", current_transactions(feeds["card_transactions"]),
                    "txn_id", "ingested_at"),
        store.merge(folder, DISPUTE_STATES, newest_disputes(feeds["txn_disputes"]),
                    "dispute_id", "status_changed_at"),
        store.merge(folder, "fct_fraud_alerts", distinct_alerts(feeds["fraud_alerts"])
                    .drop("raw_model_score"), "alert_id", "created_at")]
    paths = {name: path for name, path, *_ in done}
    spark = store.spark
    states = spark.read.parquet(paths[DISPUTE_STATES])
    facts = dispute_fact(disputes_as_of(states), spark.read.parquet(paths["fct_transactions"]))
    done.append(store.write(folder, "fct_disputes", facts, "dispute_id",
                            store.incoming(folder, DISPUTE_STATES).select("dispute_id")))

    texts = write_table(redacted_tickets(feeds["support_tickets"]), f"{folder}/ticket_texts")
    tickets, models = label_tickets(texts, store.path(TICKET_MODELS), f"{folder}/{TICKET_MODELS}")
    done.append(store.merge(folder, "fct_support_tickets", tickets, "ticket_id", "created_at"))
    if models:
        done.append((TICKET_MODELS, models, 0, 0, 0, 0))
    store.publish(load, done)
    return mart_report(store, load)


def mart_report(store: PublishedTables, load: int) -> DataFrame:
    return (store.report(load).filter(~F.col("table_name").isin(DISPUTE_STATES, TICKET_MODELS))
            .select(F.col("table_name").alias("mart_name"), "rows_before", "inserted", "updated",
                    "row_count"))


def refresh_marts(spark: SparkSession, raw_dir: str, cutoff: datetime = datetime(2025, 7, 1),
                  root: str | None = None) -> DataFrame:
    """Build the marts from rows that changed before ``cutoff``, then merge the later ones.

    Returns what the second load did. ``root`` names existing marts to go on
    with, by default none; loads that they hold already are not repeated.
    """
    store = PublishedTables(spark, root or f"{new_run_dir(spark, 'refresh_marts')}/marts")
    report = None
    for load, early in enumerate([True, False]):
        feeds = {name: read_table(spark, raw_dir, name).filter(
            (F.col(at) < F.lit(cutoff)) if early else (F.col(at) >= F.lit(cutoff)))
            for name, at in CHANGED_AT.items()}
        report = refresh(store, load, feeds)
    return report
