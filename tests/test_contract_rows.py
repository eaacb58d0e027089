"""Small hand-written rows with results worked out by hand. All names and texts are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from vaultline.plans.retrieval import semantic_scores
from vaultline.plans.usage import pivot_credits_by_warehouse
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.streaming.usage import spend_alerts


def test_warehouse_names_with_dots(spark):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = new_run_dir(spark, "test")
    read_table(spark, raw, "metering_intervals").withColumn(
        "warehouse_name", F.concat("warehouse_name", F.lit(".v`1"))).write.parquet(
        f"{folder}/metering_intervals.parquet")
    got, want = pivot_credits_by_warehouse(spark, folder), pivot_credits_by_warehouse(spark, raw)
    assert got.columns == ["usage_date", *[f"{c}.V`1" for c in want.columns[1:]]]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_single_visible_chunk(spark):
    chunks = spark.createDataFrame([("a", ["R"], "one text")],
                                   "chunk_id string, allowed_roles array<string>, chunk_text string")
    asked = spark.createDataFrame([("one text",)], "question string")
    assert semantic_scores(chunks, asked, "R").count() == 0


def test_alerts_do_not_depend_on_how_runs_cut_the_arrivals(spark):
    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = read_table(spark, raw, "metering_intervals")
    middle = rows.selectExpr(
        "timestamp_micros(cast(percentile(unix_micros(cast(arrived_at AS timestamp)), 0.5) AS long))"
    ).first()[0]
    early = F.col("arrived_at") <= F.lit(middle)

    def alerts(parts):
        folder = new_run_dir(spark, "test")
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{folder}/arrivals")
            got = spend_alerts(spark, f"{folder}/arrivals", f"{folder}/out", monthly_quota=20.0)
        return sorted((r["warehouse_name"], r["month_start"], r["tier"], r["crossed_on"])
                      for r in got.collect())

    at_once = alerts([rows])
    assert at_once and alerts([rows.filter(early), rows.filter(~early)]) == at_once
