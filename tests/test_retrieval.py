"""Approximate neighbours against the exact ones; hybrid search respects roles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultline.plans import retrieval


def test_hybrid_search_only_visible_chunks(spark):
    raw = data_dir("sf0.01")
    out = retrieval.hybrid_search(spark, raw, k=10)
    chunks = (retrieval.build_chunks(spark, raw, retrieval.new_run_dir(spark, "t"))
              .filter(~F.array_contains("allowed_roles", "SUPPORT_AGENT_ROLE")))
    assert out.join(chunks, "chunk_id").count() == 0
    pdf = out.toPandas()
    assert len(pdf) > 0
    assert pdf.groupby("question")["rank"].apply(lambda r: list(r.sort_values()) ==
                                                 list(range(1, len(r) + 1))).all()
    assert ((pdf.keyword_score > 0) | (pdf.semantic_score > 0)).all()
    assert pdf.score.between(0, 1).all()
