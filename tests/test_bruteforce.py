"""Queries without a SQL statement of their result, checked against brute-force pandas."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultline.operators.fusion import fused_top_k
from vaultline.plans import retrieval, tickets, usage


def test_pivot_by_warehouse_matches_pandas(spark):
    raw = data_dir("odd")
    got = usage.pivot_credits_by_warehouse(spark, raw).toPandas().set_index("usage_date")
    m = pd.read_parquet(f"{raw}/metering_intervals.parquet").drop_duplicates("entry_id")
    m["usage_date"] = pd.to_datetime(m.start_time).dt.date
    as_of = m.usage_date.max()
    m = m[m.usage_date >= as_of - pd.Timedelta(days=14)]
    m["wh"] = m.warehouse_name.str.strip().str.upper()
    m = m[m.wh.notna() & (m.wh != "")]
    want = m.pivot_table(index="usage_date", columns="wh", values="credits_used", aggfunc="sum",
                         fill_value=0.0)
    assert sorted(got.columns) == sorted(want.columns)
    got = got.loc[sorted(got.index), sorted(got.columns)]
    want = want.loc[sorted(want.index), sorted(want.columns)]
    assert list(got.index) == list(want.index)
    assert ((got.values - want.values) ** 2).max() < 1e-12


def test_ticket_enrichment_consistent(spark):
    raw = data_dir("sf0.01")
    fact = tickets.ticket_enrichment(spark, raw)
    red = tickets.redact_tickets(spark, raw).select("ticket_id", F.col("redacted_text").alias("r"))
    joined = fact.join(red, "ticket_id").toPandas()
    assert len(joined) == fact.count() == red.count()
    assert (joined.redacted_text.fillna("<null>") == joined.r.fillna("<null>")).all()
    blank = joined.redacted_text.fillna("").str.strip() == ""
    assert joined[blank].ticket_category.isna().all() and joined[blank].sentiment.isna().all()
    assert joined[~blank].ticket_category.isin(tickets.CATEGORIES).all()
    assert joined[~blank].sentiment.isin(["positive", "neutral", "negative"]).all()
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|[0-9]{3}-[0-9]{3}-[0-9]{4}"
    assert not joined.redacted_text.dropna().map(lambda t: bool(re.search(pattern, t))).any()


def test_semantic_scores_match_bruteforce(spark):
    # Made-up chunks and questions for the test.
    chunks = [("a#0", ["R"], "Escalation of suspicious activity must be immediate."),
              ("b#0", ["R"], "Record retention policy: keep records seven years."),
              ("c#0", ["R"], "Suspicious suspicious activity escalated to compliance."),
              ("d#0", ["X"], "Escalated suspicious activity, hidden from role R."),
              ("e#0", ["R"], "Opening hours of the branch.")]
    cdf = spark.createDataFrame(chunks, "chunk_id string, allowed_roles array<string>, "
                                        "chunk_text string")
    qdf = spark.createDataFrame([("When is suspicious activity escalated?",),
                                 ("retention of records",)], "question string")
    got = {(r.question, r.chunk_id): r.score
           for r in retrieval.semantic_scores(cdf, qdf, "R").collect()}

    def words(t):
        return [w for w in re.split(r"[^\w]+", t.lower()) if w and w != "_"]
    visible = [c for c in chunks if "R" in c[1]]
    df = {}
    for _, _, text in visible:
        for s in set(words(text)):
            df[s] = df.get(s, 0) + 1
    n = len(visible)

    def vec(text):
        tf = {}
        for s in words(text):
            if s in df:
                tf[s] = tf.get(s, 0) + 1
        return {s: c * math.log(n / df[s]) for s, c in tf.items()}
    want = {}
    for (q,) in [("When is suspicious activity escalated?",), ("retention of records",)]:
        qv = vec(q)
        for cid, _, text in visible:
            cv = vec(text)
            dot = sum(qv[s] * cv.get(s, 0.0) for s in qv)
            norm = math.sqrt(sum(v * v for v in qv.values())) * math.sqrt(
                sum(v * v for v in cv.values()))
            if dot > 0 and norm > 0:
                want[(q, cid)] = round(dot / norm, 10)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_fused_scores_match_bruteforce_over_many_blocks(spark):
    # Made-up weights; every question shares terms with every chunk.
    asked = [(f"q{q}", f"t{t}", float(t)) for q in range(5) for t in range(3)]
    held = [(f"t{t}", f"c{c}", 1.0 + c % 4, 0.01 * c) for c in range(12) for t in range(3) if (c + t) % 2]
    got = fused_top_k(spark.createDataFrame(asked, "question string, term string, weight double"),
                      spark.createDataFrame(held, "term string, chunk_id string, keyword double, semantic double"),
                      4, n_chunks=12, n_questions=5, chunk_block=3, question_block=2).collect()
    sums = {}
    for term, chunk, keyword, semantic in held:
        words, meaning = sums.get(chunk, (0.0, 0.0))
        sums[chunk] = words + keyword, meaning + semantic * int(term[1:])
    best = max(words for words, _ in sums.values())
    want = sorted((-round((words / best + meaning) / 2, 10), chunk) for chunk, (words, meaning) in sums.items())[:4]
    assert len(got) == 20
    for q in range(5):
        ranked = sorted((r["rank"], r["chunk_id"], r["score"]) for r in got if r["question"] == f"q{q}")
        assert [(-score, chunk) for _, chunk, score in ranked] == want
