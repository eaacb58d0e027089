"""Investigation queries on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultline.operators.components import connected_components
from vaultline.plans import documents, investigation, profile, questions
from vaultline.session import new_run_dir
from vaultline.sources.schemas import RAW_SCHEMAS, schema_of

DAY = datetime(2025, 5, 1)


def test_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(7)
    edges = [(f"p{i:03}", f"p{i + 1:03}") for i in range(300)] + [("hub", f"s{i}") for i in range(500)]
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)] + [("x", "x"), (None, "y")]
    leader = {}

    def find(v):
        while leader.setdefault(v, v) != v:
            v = leader[v]
        return v
    linked = {v for a, b in edges if a and a != b for v in (a, b)}
    for a, b in edges:
        if a:
            low, high = sorted([find(a), find(b)])
            leader[high] = low
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "u string, v string")).collect()
    assert len(got) == len(linked) and {tuple(r) for r in got} == {(v, find(v)) for v in linked}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "u string, v string")).count() == 0


def test_one_number_shared_by_many_links_them_all(spark):
    def version(i, phone, email=None):
        return (f"c{i:04}", None, None, email, phone, "x", "x", "x", None, None, DAY, DAY)
    rows = [version(i, "+1 (555) 010-9999") for i in range(2000)]
    rows += [version(1999, None, " A@x.org"), version(3000, "12345", "a@X.org "), version(3001, "12345", "")]
    groups = investigation.contact_groups(spark.createDataFrame(rows, RAW_SCHEMAS["bank_customers"])).collect()
    assert len(groups) == 2001 and {(r["group_id"], r["group_size"]) for r in groups} == {("c0000", 2001)}


def test_status_held_at_the_time(spark):
    txns = spark.createDataFrame([(i, "c", 1.0, DAY + timedelta(days=i)) for i in range(6)] + [(9, "new", 5.0, DAY)],
                                 schema_of("txn_id long, customer_id string, amount double, txn_timestamp timestamp_ntz"))
    versions = spark.createDataFrame(
        [("c", "pending", DAY + timedelta(days=1)), ("c", "Verified ", DAY + timedelta(days=3)),
         ("c", None, DAY + timedelta(days=5))],
        schema_of("customer_id string, kyc_status string, updated_at timestamp_ntz"))
    got = investigation.activity_while_unverified(txns, versions).collect()
    # Day 0 has no version yet and day 5 one without a status; days 3 and 4 are verified.
    assert {(r["customer_id"], r["status_then"], r["txn_count"], r["status_now"]) for r in got} == {
        ("c", None, 2, None), ("c", "PENDING", 2, None), ("new", None, 1, None)}


def test_a_sentence_that_returns_has_two_rows(spark):
    texts = ["Keep this.  Drop\tme! New", "Keep this.\nOther", "Keep this. Drop me! Drop me!", None]
    rows = [(i, "policy/p.txt", DAY + timedelta(days=i), 1, t, "u") for i, t in enumerate(texts)]
    rows += [(9, "kyc/k.txt", DAY, 1, "Not a policy.", "u"), rows[0]]
    got = documents.sentence_history(spark.createDataFrame(rows, RAW_SCHEMAS["doc_uploads"])).collect()
    spans = {(r["sentence"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got}
    assert len(got) == 5 and spans == {("Keep this.", 1, 4), ("Drop me!", 1, 2), ("Drop me!", 3, 4),
                                       ("New", 1, 2), ("Other", 2, 3)}
    found = spark.sql("SELECT s.* FROM (SELECT 'A b? C' AS t), LATERAL text_sentences(t) s").collect()
    assert [tuple(r) for r in found] == [(0, "A b?"), (1, "C")]


def test_profile_of_an_unknown_and_a_busy_customer(spark):
    root = f"{new_run_dir(spark, 'test_profile')}/profiles"
    profile.store_profiles(spark, data_dir("sf0.001"), root)
    assert profile.fetch_profile(spark, root, "nobody").count() == 0
    busiest = spark.read.parquet(f"{root}/transactions").groupBy("customer_id").count().orderBy(
        F.desc("count")).first()["customer_id"]
    page = profile.fetch_profile(spark, root, busiest).first()
    moments = [t["txn_timestamp"] for t in page["transactions"]]
    assert 1 <= len(moments) <= 50 and moments == sorted(moments, reverse=True)
    assert page["disputes"] is not None and page["alerts"] is not None


def test_profiles_redact_each_text_once(spark, monkeypatch):
    seen, summaries = [], profile.interaction_summaries
    monkeypatch.setattr(profile, "interaction_summaries", lambda texts: seen.append(texts) or summaries(texts))
    profile.store_profiles(spark, data_dir("sf0.001"), f"{new_run_dir(spark, 'test_profiles')}/profiles")
    assert "regexp_replace" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_signals_scan_transactions_once_for_their_lookups(spark, monkeypatch):
    # Made-up transactions: repeated moments, limits of a day and of 30 days, null customers and merchants.
    rng, hour = random.Random(3), timedelta(hours=1)
    txns = [(i, rng.choice(["a", "a", "b", None]), rng.choice([-2.5, 1.25, 7.1]), rng.choice(["m", "n", None]),
             DAY + rng.choice([0, 1, 24, 25, 720, 721]) * hour) for i in range(60)]
    opened = [(rng.choice(["a", "b", None]), DAY + rng.choice([0, 24, 720]) * hour) for _ in range(9)]
    seen, running = [], investigation.with_running
    monkeypatch.setattr(investigation, "with_running", lambda df, *a, **k: seen.append(df) or running(df, *a, **k))
    got = investigation.risk_signals(
        spark.createDataFrame(txns, schema_of("txn_id long, customer_id string, amount double, merchant string, "
                                              "txn_timestamp timestamp_ntz")),
        spark.createDataFrame(opened, schema_of("customer_id string, dispute_opened_at timestamp_ntz"))).collect()
    want = {}
    for i, customer, amount, merchant, at in txns:
        before = [t for t in txns if t[1] == customer and t[4] < at]
        month = [t[2] for t in before if at - t[4] <= 720 * hour]
        new = None if merchant is None or customer is None else all(t[3] != merchant for t in before)
        want[i] = (sum(at - t[4] <= 24 * hour for t in before), round(sum(month) / len(month), 9) if month else None,
                   new, sum(c == customer and c is not None and o < at for c, o in opened))
    assert len(got) == len(txns) and want == {r["txn_id"]: (
        r["txns_24h"], r["mean_amount_30d"] if r["mean_amount_30d"] is None else round(r["mean_amount_30d"], 9),
        r["new_merchant"], r["earlier_disputes"]) for r in got}
    plan = seen[0]._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 2  # transactions and disputes


def test_evidence_keeps_to_the_role(spark):
    rows = {(r["role_name"], r["question"]): r for r in questions.answer_questions(spark, data_dir("odd")).collect()}
    assert rows and all(r["vq_id"] is None for (role, _), r in rows.items() if role == "SUPPORT_AGENT_ROLE")
    assert all(c.startswith("policy/") for (role, _), r in rows.items() if role == "SUPPORT_AGENT_ROLE"
               for c in r["chunk_ids"])
    assert all(r["evidence"] == "NONE" for (role, _), r in rows.items() if role != role.upper())
    assert {"BOTH", "DOCUMENTS"} <= {r["evidence"] for r in rows.values()}
