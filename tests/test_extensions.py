"""Stage landing and listing, point lookup, schema checks, the UDF extension point."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from vaultline.sources.stage import land_document, list_stage_files


def test_land_and_list(spark, tmp_path):
    stage = str(tmp_path / "stage")
    row = (1, "kyc/a.pdf", dt.datetime(2025, 1, 1), 10, "text", "u1")
    schema = ("upload_id long, relative_path string, last_modified timestamp_ntz, "
              "size_bytes long, content_text string, uploaded_by string")
    land_document(spark.createDataFrame([row], schema), stage)
    land_document(spark.createDataFrame([(2,) + row[1:]], schema), stage)
    assert spark.read.parquet(stage).count() == 2
    listing = list_stage_files(spark, stage, "*.parquet")
    assert listing.columns == ["path", "modificationTime", "length"]
    assert listing.count() == len([f for f in os.listdir(stage) if f.endswith(".parquet")])


def test_schema_mismatch_is_rejected(spark, tmp_path):
    import pytest as _pytest

    from vaultline.sources.raw import SchemaMismatch, verify_schema
    good = ("role_name string, page_key string, allowed boolean")
    spark.createDataFrame([("R", "chat", True)], good).write.parquet(
        str(tmp_path / "role_pages.parquet"))
    verify_schema(spark, str(tmp_path), "role_pages")
    bad = tmp_path / "bad"
    spark.createDataFrame([("R", "chat", 1)], "role_name string, page_key string, allowed int") \
        .write.parquet(str(bad / "role_pages.parquet"))
    with _pytest.raises(SchemaMismatch):
        verify_schema(spark, str(bad), "role_pages")
    # One more file, without its last column, in a table of good files.
    spark.createDataFrame([("R", "chat")], "role_name string, page_key string").write.mode(
        "append").parquet(str(tmp_path / "role_pages.parquet"))
    with _pytest.raises(SchemaMismatch):
        verify_schema(spark, str(tmp_path), "role_pages")


def test_run_data_tests_marks_failed_run(spark):
    import glob

    from tests.conftest import data_dir
    from vaultline.plans import quality
    from vaultline.session import checkpoint_root
    results = {r.test_name: r for r in quality.run_data_tests(spark, data_dir("odd")).collect()}
    assert not results["unique"].passed and results["unique"].failures > 0
    root = checkpoint_root(spark).removeprefix("file:")
    runs = glob.glob(f"{root}/vaultline-runs/run_data_tests/*")
    newest = max(runs, key=os.path.getmtime)
    assert spark.read.parquet(f"{newest}/run_status").first().run_status == "failed"
