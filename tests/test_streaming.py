"""Streams equal their batch definitions under any batch split, restarts and replays."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_frames_equal
from tests.conftest import data_dir, duck_for
from vaultline.plans import reference_sql
from vaultline.streaming import usage

SCALE = "sf0.01"


def split_table(name: str, out_dir: str, parts: int, order: str | None = None,
                seed: int = 3, only: list[int] | None = None) -> str:
    """Write the table as ``parts`` arrival files: by ``order`` column, else shuffled."""
    table = pq.read_table(os.path.join(data_dir(SCALE), f"{name}.parquet"))
    if order:
        idx = pc.sort_indices(table, [(order, "ascending")]).to_numpy()
    else:
        idx = np.random.default_rng(seed).permutation(table.num_rows)
    os.makedirs(out_dir, exist_ok=True)
    for i, chunk in enumerate(np.array_split(idx, parts)):
        if only is None or i in only:
            pq.write_table(table.take(chunk), os.path.join(out_dir, f"part-{i:03d}.parquet"))
    return out_dir


def oracle(name: str):
    return duck_for(data_dir(SCALE)).sql(reference_sql(name)).df()


def test_usage_rollup_in_arrival_order(spark, tmp_path):
    src = split_table("metering_intervals", str(tmp_path / "arrivals"), 5, order="arrived_at")
    out = usage.usage_rollup(spark, src, str(tmp_path / "out"), max_files_per_trigger=1,
                             compact_every=2, end_of_input=True)
    assert_frames_equal(out.toPandas(), oracle("usage_rollup_stream"))
    late = spark.read.parquet(str(tmp_path / "out" / "late_metering"))
    assert late.count() > 0


def test_usage_rollup_publishes_closed_days_only(spark, tmp_path):
    src = split_table("metering_intervals", str(tmp_path / "arrivals"), 4, order="arrived_at",
                      only=[0, 1])
    out = usage.usage_rollup(spark, src, str(tmp_path / "out")).toPandas()
    want = oracle("usage_rollup_stream")
    last = out["usage_date"].max()
    assert_frames_equal(out, want[want["usage_date"].astype(str) <= str(last)])


def test_spend_alerts_in_arrival_order(spark, tmp_path):
    src = split_table("metering_intervals", str(tmp_path / "arrivals"), 5, order="arrived_at")
    out = usage.spend_alerts(spark, src, str(tmp_path / "out"), max_files_per_trigger=1,
                             compact_every=2)
    assert_frames_equal(out.toPandas(), oracle("spend_tier_alerts"))


def test_alert_of_an_idle_warehouse_is_stored_once_its_day_closes(spark, tmp_path):
    import datetime as dt
    from vaultline.sources.schemas import RAW_SCHEMAS
    src, root = str(tmp_path / "arrivals"), str(tmp_path / "out")

    def arrive(part, rows):  # made-up metering rows: warehouse, day, credits
        made = [(part * 10 + i, w, "WAREHOUSE_METERING", day, day + dt.timedelta(hours=1), credits,
                 day + dt.timedelta(hours=2)) for i, (w, day, credits) in enumerate(rows)]
        spark.createDataFrame(made, RAW_SCHEMAS["metering_intervals"]).write.mode("append").parquet(src)

    arrive(0, [("A", dt.datetime(2025, 1, 10, 9), 50.0)])
    usage.spend_alerts(spark, src, root)
    arrive(1, [("B", dt.datetime(2025, 2, 20, 9), 1.0)])
    assert usage.spend_alerts(spark, src, root).count() == 1
    stored = usage.VersionedTable(spark, f"{root}/spend_alerts", usage.ALERT_SCHEMA).current()
    assert [(r["warehouse_name"], r["tier"]) for r in stored.collect()] == [("A", 50)]
