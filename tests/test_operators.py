"""Operators on small hand-built frames, including odd rows, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window
from vaultline.functions.html import page_title, visible_text
from vaultline.functions.redaction import redact_document, redact_message
from vaultline.functions.text import clean, tokens
from vaultline.operators.ranking import global_position, rank_within
from vaultline.operators.versions import newest_per_key
from vaultline.plans.assistant import blocks_view, parse_replies, reply_summary
from vaultline.plans.documents import chunk, ledger_entries
from vaultline.plans.usage import tier_reached


def test_global_position_matches_single_window(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([0.5, 0.9, 0.95, None]), rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double, day int").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("day").desc(), F.col("id").asc()]
    got = global_position(df, order, "pos", partitions=5).select("id", "pos")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_newest_per_key_and_rank_within(spark):
    rows = [("a", 1, 10), ("a", 3, 11), ("a", 2, 12), ("b", 5, 13), ("b", 5, 13)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = newest_per_key(df, ["k"], [F.col("v").desc()]).orderBy("k").collect()
    assert [(r.k, r.v) for r in got] == [("a", 3), ("b", 5)]
    ranked = rank_within(df, ["k"], [F.col("v").desc(), F.col("id")], "r", 2).collect()
    assert sorted((r.k, r.r, r.v) for r in ranked) == [("a", 1, 3), ("a", 2, 2), ("b", 1, 5),
                                                       ("b", 2, 5)]


# Made-up identity form and message text for the test; not real people.
FORM = ("CUSTOMER IDENTIFICATION FORM\n\nFULL NAME : Ana Ström\nDate of birth: 1980-01-02\n"
        "SSN: 123-45-6789\n  Address:  1 Main St, Town\nEmail: ana.s@example.com\n"
        "Phone: (555) 123 4567\nID type: PASSPORT\nNotes: call 555-123-4567\nAccount holder: A S")
MESSAGE = ("Hi, my name is Ana Ström. My card failed. Reach me at a.b@example.org or "
           "+1 (555) 123-4567. My address is 1 Main St, Town. Thanks")


def test_redaction_and_idempotence(spark):
    df = spark.createDataFrame([(FORM, MESSAGE), (None, None)], "form string, msg string")
    once = df.select(redact_document("form").alias("f"), redact_message("msg").alias("m"))
    twice = once.select(redact_document("f").alias("f"), redact_message("m").alias("m"))
    r = once.collect()[0]
    assert "FULL NAME : [NAME]" in r.f and "  Address: [ADDRESS]" in r.f
    assert "Account holder: [NAME]" in r.f and "SSN: [SSN]" in r.f
    assert "Email: [EMAIL]" in r.f and "Phone: [PHONE_NUMBER]" in r.f
    assert "call [PHONE_NUMBER]" in r.f and "1980-01-02" in r.f
    assert r.m == ("Hi, my name is [NAME]. My card failed. Reach me at [EMAIL] or "
                   "[PHONE_NUMBER]. My address is [ADDRESS]. Thanks")
    assert once.collect() == twice.collect()
    assert once.collect()[1] == (None, None)


def test_chunk_boundaries(spark):
    lengths = [1, 200, 201, 1000, 1001, 1800, 2500]
    df = spark.createDataFrame([(f"kyc/f{n}", "x" * n) for n in lengths] + [("misc/e", "")],
                               "relative_path string, redacted_text string")
    got = {}
    for r in chunk(df).collect():
        got.setdefault(r.relative_path, []).append((r.chunk_index, len(r.chunk_text)))
    for n in lengths:
        starts = [s for s in range(0, n + 1, 800) if s < max(n - 200, 1)]
        assert sorted(got[f"kyc/f{n}"]) == [(k, min(1000, n - s)) for k, s in enumerate(starts)]
    assert "misc/e" not in got


def test_html_text_and_title(spark):
    html = ("<html><head><TITLE>A &amp; B</TITLE><style>p {x}</style></head><body>"
            "<!-- hidden --><script type='x'>var a = 1;</script><p>Hi&nbsp;&lt;you&gt;"
            "  &amp;lt; &copy;</p></body></html>")
    df = spark.createDataFrame([(html,), ("<p>no title</p>",), (None,)], "h string")
    rows = df.select(page_title("h").alias("t"), visible_text("h").alias("x")).collect()
    assert rows[0].t == "A & B" and rows[0].x == "A & BHi <you> &lt; &copy;"
    assert rows[1].t is None and rows[1].x == "no title"
    assert rows[2] == (None, None)


def test_reply_parsing_odd_rows(spark):
    # Made-up assistant replies for the test.
    rows = [
        (1, 9, "R", '{"thread_id": 5, "parent_message_id": 50}',
         '{"content":[{"type":"text","text":"$5"},{"type":"tool_use"}],'
         '"metadata":{"thread_id":null,"assistant_message_id":51}}'),
        (2, 9, "R", '{"thread_id": 5}', '{"content":[{"type":"other"}],"metadata":"x"}'),
        (3, 9, "R", '{"parent_message_id": 7}', '{"content": [1'),
        (4, 9, "R", "{}", "[]"),
    ]
    df = spark.createDataFrame(
        [(a, b, c, dt.datetime(2025, 1, a), dt.datetime(2025, 1, a), d, e) for a, b, c, d, e in rows],
        "reply_id long, session_thread long, user_role string, sent_at timestamp_ntz, "
        "received_at timestamp_ntz, request_json string, response_json string")
    p = parse_replies(df)
    s = {r.reply_id: r for r in reply_summary(p).collect()}
    assert (s[1].parse_ok, s[1].thread_id, s[1].assistant_message_id, s[1].text_blocks) == (
        True, None, 51, 1)
    assert (s[2].thread_id, s[2].assistant_message_id, s[2].placeholder) == (5, None, True)
    assert (s[3].parse_ok, s[3].assistant_message_id, s[3].placeholder) == (False, 7, False)
    assert s[4].parse_ok is False
    kinds = {(r.reply_id, r.block_index): (r.block_type, r.text) for r in blocks_view(p).collect()}
    assert kinds == {(1, 0): ("text", "$5"), (2, 0): ("placeholder", None),
                     (3, 0): ("error", None), (4, 0): ("error", None)}


def test_ledger_prefers_non_null_status_on_ties(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("p", None, t), ("p", " processed", t), ("p", "FAILED", t - dt.timedelta(days=1)),
            ("q", None, t), ("q", None, t)]
    df = spark.createDataFrame(rows, "file_path string, status string, processed_at timestamp_ntz")
    got = {r.file_path: (r.status, r.entries) for r in ledger_entries(df).collect()}
    assert got == {"p": ("PROCESSED", 3), "q": (None, 1)}


@pytest.mark.parametrize("pct,tier", [(49.99, None), (50.0, 50), (89.9, 75), (100.0, 100),
                                      (250.0, 100)])
def test_tier_reached(spark, pct, tier):
    df = spark.createDataFrame([(pct,)], "p double")
    assert df.select(tier_reached(F.col("p"), [50, 75, 90, 100])).first()[0] == tier


def test_tokens_and_clean(spark):
    df = spark.createDataFrame([("  Straße, KYC-status!\t",), ("   ",)], "t string")
    rows = df.select(tokens("t").alias("k"), clean("t").alias("c")).collect()
    assert rows[0].k == ["straße", "kyc", "status"] and rows[0].c == "Straße, KYC-status!"
    assert rows[1].k == [] and rows[1].c is None


def test_usage_window_parameters(spark, tmp_path):
    rows = [(i, "WH", svc, dt.datetime(2025, 1, d, 1), dt.datetime(2025, 1, d, 2), 1.0,
             dt.datetime(2025, 1, d, 3)) for i, (d, svc) in enumerate(
        [(1, "AI_SERVICES"), (5, "AI_SERVICES"), (9, "CLOUD_SERVICES"), (10, "AI_SERVICES")])]
    spark.createDataFrame(rows, "entry_id long, warehouse_name string, service_type string, "
                                "start_time timestamp_ntz, end_time timestamp_ntz, "
                                "credits_used double, arrived_at timestamp_ntz").write.parquet(
        str(tmp_path / "metering_intervals.parquet"))
    from vaultline.plans import usage
    raw = str(tmp_path)
    assert usage.last7_credits(spark, raw).first().credits == 3.0
    assert usage.last7_credits(spark, raw, as_of=dt.date(2025, 1, 6)).first().credits == 2.0
    assert usage.last7_credits(spark, raw, as_of=dt.date(2025, 1, 4)).first().credits == 1.0
    only_ai = usage.daily_credits(spark, raw, service_types=["AI_SERVICES"]).collect()
    assert sorted(r.usage_date.day for r in only_ai) == [1, 5, 10]


def test_rank_within_spread_matches_window_with_hot_key(spark):
    from vaultline.operators.ranking import rank_within_spread
    rnd = random.Random(11)
    # One key holds most rows; a null key and ties on the first order column included.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randint(0, 20), i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v int, id long").repartition(5)
    order = [F.col("v").desc(), F.col("id").desc()]
    got = rank_within_spread(df, ["k"], order, "r", partitions=6).select("id", "r")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())
