"""Marts that are refreshed in loads must equal marts built from all rows at once."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from vaultline.plans import documents, refresh
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.streaming.published import KeyTestFailed, PublishedTables

CUTOFF = datetime(2025, 7, 1)


def feeds(spark, raw_dir, keep):
    return {name: read_table(spark, raw_dir, name).filter(keep(F.col(at)))
            for name, at in refresh.CHANGED_AT.items()}


def test_a_failed_key_test_keeps_the_last_version(spark):
    raw_dir, root = data_dir("sf0.001"), new_run_dir(spark, "test_refresh")
    store = PublishedTables(spark, root)
    refresh.refresh(store, 0, feeds(spark, raw_dir, lambda at: at < F.lit(CUTOFF)))
    before = {n: store.path(n) for n in ["dim_customers", "fct_transactions", "fct_fraud_alerts"]}
    later = feeds(spark, raw_dir, lambda at: at >= F.lit(CUTOFF))
    broken = later | {"fraud_alerts": later["fraud_alerts"].withColumn("alert_id", F.lit(None).cast("long"))}
    with pytest.raises(KeyTestFailed):
        refresh.refresh(store, 1, broken)
    # Customers and transactions were written already, but nothing of the load is visible.
    assert {n: store.path(n) for n in before} == before and not store.published(1)
    refresh.refresh(store, 1, later)
    assert all(store.path(n) != path for n, path in before.items())


def test_ledger_merges_and_ignores_repeats(spark, tmp_path):
    schema = read_table(spark, data_dir("sf0.001"), "doc_ledger").schema
    first = [("a", "processed ", datetime(2025, 1, 1)), ("b", None, datetime(2025, 1, 2))]
    loads = [first, first + [("a", "FAILED", datetime(2025, 1, 3))]]
    root = new_run_dir(spark, "test_ledger")
    for load, batch in enumerate(loads):
        spark.createDataFrame(batch, schema).write.parquet(f"{tmp_path}/{load}/doc_ledger.parquet")
        ledger = documents.ledger_compact(spark, f"{tmp_path}/{load}", root, load)
    assert {(r["file_path"], r["status"], r["entries"]) for r in ledger.collect()} == {
        ("a", "FAILED", 2), ("b", None, 1)}


def test_stored_rows_are_shuffled_once_per_merge(spark):
    root = new_run_dir(spark, "test_merge_plan")
    store = PublishedTables(spark, root)
    rows = spark.range(100).select("id", F.lit(1).alias("at"))
    first = store.new_folder(0)
    merged = store.merge(first, "t", rows, "id", "at")
    came = store.incoming(first, "t").inputFiles()
    store.publish(0, [merged])
    # The first load is the table: no second copy beside it.
    assert came == store.table("t").inputFiles()
    plans, write = [], store.write
    store.write = lambda folder, name, rows, *rest: plans.append(rows) or write(folder, name, rows, *rest)
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        store.merge(store.new_folder(1), "t", rows.filter("id > 50"), "id", "at")
        plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    # Of its scans, one reads the stored rows and two the incoming ones: their keys and the whole rows.
    assert plan.count("FileScan") == 3 and "ReusedExchange" in plan


def test_counts_of_a_load_with_repeated_and_null_values(spark):
    store = PublishedTables(spark, new_run_dir(spark, "test_merge_counts"))
    loads = [[(1, 5, "a"), (2, 5, None), (3, None, "c")],
             # Key 2 comes twice with different values, key 4 too; key 3 without a time on both sides.
             [(2, 6, "x"), (2, 7, "y"), (3, None, "d"), (4, 1, "p"), (4, 2, "q")], []]
    done = []
    for load, batch in enumerate(loads):
        rows = spark.createDataFrame(batch, "id long, at int, v string")
        done.append(store.merge(store.new_folder(load), "t", rows, "id", "at"))
        store.publish(load, [done[-1]])
    # Rows before, inserted, updated, rows after: every row that came in counts.
    assert [d[2:] for d in done] == [(0, 3, 0, 3), (3, 2, 3, 4), (4, 0, 0, 4)]
    assert {tuple(r) for r in store.table("t").collect()} == {
        (1, 5, "a"), (2, 7, "y"), (3, None, "d"), (4, 2, "q")}
