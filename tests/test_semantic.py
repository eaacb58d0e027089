"""Filters and slices of the metric layer on small rows with nulls."""

from __future__ import annotations

from datetime import datetime

import pytest

from vaultline.operators.semantic import Filter, metric_query
from vaultline.plans import risk
from vaultline.sources.schemas import schema_of

TXNS = "txn_id long, customer_id string, amount double, merchant string, channel string, " \
       "txn_timestamp timestamp_ntz, is_flagged boolean"
CUSTOMERS = "customer_id string, region string, state string, risk_tier string, kyc_status string"


@pytest.fixture(scope="module")
def model(spark):
    day = datetime(2025, 3, 5)
    txns = [(1, "a", 10.0, "M", " pos ", day, True), (2, "a", 5.0, None, "WEB", day, None),
            (3, "b", 7.0, "M", "POS", datetime(2025, 5, 1), True), (4, None, 1.0, "M", "POS", day, False),
            (5, "gone", 2.0, "M", "", day, True)]
    customers = [("a", "west", "CA", "HIGH", " verified"), ("b", None, "NY", None, None)]
    return risk.transaction_model(spark.createDataFrame(txns, schema_of(TXNS)),
                                  spark.createDataFrame(customers, CUSTOMERS))


def ask(model, by, *where):
    rows = metric_query(model, ["txn_count", "txn_volume"], by, list(where)).collect()
    return {tuple(r)[:len(by)]: tuple(r)[len(by):] for r in rows}


def test_filters_reach_either_side(model):
    march = Filter("txn_timestamp", "<", datetime(2025, 4, 1))
    assert ask(model, ["channel"], march) == {("POS",): (2, 11.0), ("WEB",): (1, 5.0), (None,): (1, 2.0)}
    assert ask(model, ["channel"], march, Filter("kyc_status", "=", "Verified ")) == {
        ("POS",): (1, 10.0), ("WEB",): (1, 5.0)}
    assert ask(model, ["merchant", "region"], Filter("state", "in", ["ca", "ny"])) == {
        ("M", "WEST"): (1, 10.0), (None, "WEST"): (1, 5.0), ("M", None): (1, 7.0)}
    assert ask(model, ["region"]) == {("WEST",): (2, 15.0), (None,): (3, 10.0)}


def test_unknown_attributes_are_refused(model):
    with pytest.raises(KeyError):
        ask(model, ["colour"])


def test_filters_stay_below_the_first_aggregation(model):
    plan = metric_query(model, ["txn_volume"], ["region"], [Filter("channel", "=", "POS"), Filter(
        "risk_tier", "=", "HIGH")])._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join Inner")
    assert "channel" in plan[join:] and "risk_tier" in plan[join:] and "Filter" not in plan[:join]


def test_answers_with_a_total_over_no_rows(spark, model):
    verified = spark.createDataFrame(
        [(1, "open_disputes", None), (2, "avg_amount", "channel"), (3, "open_disputes", "channel"),
         (4, "kyc_status", "customer_id"), (5, "txn_volume", None)],
        "vq_id long, metric string, dimension string")
    disputes = spark.createDataFrame([], schema_of("customer_id string, dispute_closed_at timestamp_ntz"))
    alerts = spark.createDataFrame([], "customer_id string, alert_type string, is_reviewed boolean")
    got = {tuple(r) for r in risk.answers(verified, model.dimension, model.fact, disputes, alerts).collect()}
    assert got == {(1, None, 0.0, None), (2, "POS", 6.0, None), (2, "WEB", 5.0, None), (2, None, 2.0, None),
                   (4, "a", None, "VERIFIED"), (4, "b", None, None), (5, None, 25.0, None)}
