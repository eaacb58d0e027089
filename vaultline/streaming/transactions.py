"""Streaming transaction upsert: corrections and late rows merged into the fact.

Arrivals are read as a file stream; each micro-batch is merged into the
transaction fact by txn_id, newest ingested_at winning, through a
merge-on-read table: a batch appends only its own rows and the fact is the
newest row per txn_id over the last snapshot and later batches. No late-data
cut-off applies: a correction days later still replaces the old version, an
older version never replaces a newer one, and a replayed batch id changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.marts import current_transactions
from vaultline.session import new_run_dir
from vaultline.sources.raw import table_path
from vaultline.sources.schemas import RAW_SCHEMAS, schema_of
from vaultline.streaming.tables import MergeOnReadTable, file_stream, run_available

FACT_SCHEMA = "txn_id long, customer_id string, amount double, merchant string, " \
              "channel string, txn_timestamp timestamp_ntz, is_flagged boolean, " \
              "ingested_at timestamp_ntz"


def fact_table(spark: SparkSession, root: str, compact_every: int = 50) -> MergeOnReadTable:
    return MergeOnReadTable(spark, f"{root}/fct_transactions", schema_of(FACT_SCHEMA),
                            ["txn_id"], lambda: [F.col("ingested_at").desc()], compact_every)


def merge_batch(table: MergeOnReadTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        # Versions within the batch are reduced first; across batches on read.
        table.append(batch_id, current_transactions(batch))
    return merge


def merge_transaction_stream(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None,
                             compact_every: int = 50) -> DataFrame:
    """Process all available arrivals under ``source`` into the fact under ``root``."""
    table = fact_table(spark, root, compact_every)
    stream = file_stream(spark, source, RAW_SCHEMAS["card_transactions"], max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge_batch(table)),
                  f"{root}/_checkpoints/transactions")
    return table.current()


def transactions_stream_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = new_run_dir(spark, "transactions_stream_merge")
    return merge_transaction_stream(spark, table_path(raw_dir, "card_transactions"), root)
