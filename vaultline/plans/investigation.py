"""Evidence for investigators: timelines, links between customers, unusual activity, case files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean, clean_upper
from vaultline.operators.components import connected_components
from vaultline.operators.runs import with_running
from vaultline.operators.versions import distinct_by_key, newest_per_key
from vaultline.plans.documents import identity_fields, newest_versions
from vaultline.plans.marts import (current_disputes, current_transactions, customer_dimension,
                                   dispute_fact, distinct_alerts)
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table


def _transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_transactions(read_table(spark, raw_dir, "card_transactions"))


# ---------------------------------------------------------------- contact details

def phone_digits(phone: str) -> Column:
    """The number's digits without a leading 1 of eleven; null for fewer than ten digits."""
    digits = F.regexp_replace(F.col(phone), "[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(digits) >= 10, digits)


def folded(text: Column) -> Column:
    """Text for comparison: trimmed, single blanks, lower case; null when empty."""
    return F.lower(clean(F.regexp_replace(text, r"\s+", " ")))


def contact_groups(customers: DataFrame) -> DataFrame:
    """Groups of customers connected over shared phone numbers or e-mail addresses.

    All customers with one contact are linked to the smallest of them, so a
    number that thousands share gives thousands of links, not their square.
    """
    contacts = customers.select("customer_id", F.explode(F.array(
        F.concat(F.lit("phone "), phone_digits("phone")),
        F.concat(F.lit("email "), F.lower(clean("email"))))).alias("contact")).filter(
        "contact IS NOT NULL").distinct()
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"))
    links = contacts.join(first, "contact").filter("customer_id <> first").select(
        F.col("customer_id").alias("u"), F.col("first").alias("v"))
    members = connected_components(links).toDF("customer_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def linked_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who share contacts directly or over others, old contact details included."""
    return contact_groups(read_table(spark, raw_dir, "bank_customers"))


def match_forms(forms: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of identity form and customer with the same name, e-mail address or phone number.

    Three equi-joins find the pairs; a form that matches nobody keeps one row
    without a customer. Only ids, flags and the customer's status are returned.
    """
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    keys = {"name": (folded(F.col("full_name")), folded(full_name)),
            "email": (folded(F.col("email")), folded(F.col("email"))),
            "phone": (phone_digits("phone"), phone_digits("phone"))}

    def side(df: DataFrame, which: int, *columns: str) -> DataFrame:
        return df.select(*columns, F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), pair[which].alias("value"))
            for kind, pair in keys.items()])).alias("k")).select(*columns, "k.*").filter("value IS NOT NULL")

    pairs = (side(forms, 0, "relative_path").join(side(customers, 1, "customer_id", "kyc_status"),
                                                  ["kind", "value"])
             .groupBy("relative_path", "customer_id").agg(
                 *[F.bool_or(F.col("kind") == kind).alias(f"{kind}_match") for kind in keys],
                 F.first("kyc_status").alias("kyc_status")))
    flags = [F.coalesce(f"{kind}_match", F.lit(False)).alias(f"{kind}_match") for kind in keys]
    return forms.select("relative_path").join(pairs, "relative_path", "left").select(
        "relative_path", "customer_id", *flags, "kyc_status")


def _form_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    forms = identity_fields(newest_versions(read_table(spark, raw_dir, "doc_uploads")))
    return match_forms(forms, customer_dimension(read_table(spark, raw_dir, "bank_customers")))


def match_forms_to_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _form_matches(spark, raw_dir)


# ---------------------------------------------------------------- timelines

def timeline(txns: DataFrame, dispute_steps: DataFrame, alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """All events of every customer in order of time, numbered from 1.

    Takes current transactions and distinct rows of the other feeds. A dispute
    step without a customer takes that of its transaction; events that still
    have none are left out. A customer with very many events is numbered in
    several tasks.
    """
    def events(df: DataFrame, kind: str, at: str, event_id: str, txn_id: Column, amount: Column,
               detail: str) -> DataFrame:
        return df.select("customer_id", F.col(at).alias("event_at"), F.lit(kind).alias("event_type"),
                         F.col(event_id).alias("event_id"), txn_id.cast("bigint").alias("txn_id"),
                         amount.cast("double").alias("amount"), clean_upper(detail).alias("detail"))

    none, txn = F.lit(None), F.col("txn_id")
    owners = txns.select("txn_id", F.col("customer_id").alias("_owner"))
    ownerless = (dispute_steps.filter("customer_id IS NULL").join(owners, "txn_id")
                 .withColumn("customer_id", F.col("_owner")).select(dispute_steps.columns))
    steps = dispute_steps.unionByName(ownerless)
    everything = reduce(DataFrame.unionByName, [
        events(txns, "TRANSACTION", "txn_timestamp", "txn_id", txn, F.col("amount"), "merchant"),
        events(steps, "DISPUTE", "status_changed_at", "dispute_id", txn, none, "dispute_status"),
        events(alerts, "ALERT", "created_at", "alert_id", txn, none, "alert_type"),
        events(tickets, "TICKET", "created_at", "ticket_id", none, none, "channel")])
    order = [F.col(c) for c in ("event_at", "event_type", "event_id")]
    numbered = with_running(everything.filter("customer_id IS NOT NULL"), ["customer_id"], order)
    return numbered.select("customer_id", (F.col("position") + 1).alias("position"), "event_at",
                           "event_type", "event_id", "txn_id", "amount", "detail")


def customer_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timeline(_transactions(spark, raw_dir),
                    read_table(spark, raw_dir, "txn_disputes").distinct(),
                    distinct_by_key(read_table(spark, raw_dir, "fraud_alerts"), ["alert_id"]),
                    distinct_by_key(read_table(spark, raw_dir, "support_tickets"), ["ticket_id"]))


# ---------------------------------------------------------------- unusual activity

def activity_while_unverified(txns: DataFrame, versions: DataFrame) -> DataFrame:
    """Transactions per customer and identity status at their time, verified ones left out.

    Versions and transactions of a customer run in one order of time, and each
    transaction takes the status of the latest version before it.
    """
    status = F.coalesce(clean_upper("kyc_status"), F.lit(""))
    changes = versions.select("customer_id", F.col("updated_at").alias("at"), F.lit(0).alias("kind"),
                              F.lit(None).cast("double").alias("amount"), status.alias("status")).distinct()
    made = txns.select("customer_id", F.col("txn_timestamp").alias("at"), F.lit(1).alias("kind"), "amount",
                       F.lit(None).cast("string").alias("status"))
    placed = with_running(changes.unionByName(made), ["customer_id"], [F.col("at"), F.col("kind")],
                          latest={"held": "status"}).filter("kind = 1")
    then = F.when(F.col("held") != "", F.col("held"))
    newest = newest_per_key(versions, ["customer_id"], [F.col("updated_at").desc()]).select(
        "customer_id", clean_upper("kyc_status").alias("status_now"))
    return (placed.withColumn("status_then", then)
            .filter("status_then IS NULL OR status_then <> 'VERIFIED'")
            .groupBy("customer_id", "status_then").agg(
                F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("txn_volume"),
                F.min("at").alias("first_txn_at"), F.max("at").alias("last_txn_at"))
            .join(newest, "customer_id", "left"))


def unverified_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity_while_unverified(_transactions(spark, raw_dir),
                                     read_table(spark, raw_dir, "bank_customers"))


def risk_signals(txns: DataFrame, disputes: DataFrame) -> DataFrame:
    """How unusual each transaction was for its customer, given only what came before it.

    Windows over time are differences of running totals: every transaction looks
    up its customer's totals at its own moment, a day and 30 days earlier. So a
    customer with very many transactions is worked on in several tasks. Amounts
    are summed in hundredths, which keeps the sums exact.
    """
    # Four rows of each transaction from one scan: itself, and what looks up its three moments.
    looks_up, itself = F.col("looks_up"), F.col("looks_up").isNull()
    none = F.lit(0).cast("long")
    made = txns.select("txn_id", "customer_id", "txn_timestamp", "amount", F.explode(
        F.array(F.lit(None).cast("int"), *[F.lit(days) for days in (0, 1, 30)])).alias("looks_up")).select(
        "customer_id", (F.col("txn_timestamp") - F.make_dt_interval(F.coalesce(looks_up, F.lit(0)))).alias("at"),
        "looks_up", itself.cast("long").alias("made"), none.alias("disputed"),
        F.when(itself, F.round(F.col("amount") * 100).cast("long")).otherwise(none).alias("cents"),
        F.when(~itself, F.col("txn_id")).alias("txn_id"))
    opened = disputes.filter("customer_id IS NOT NULL").select(
        "customer_id", F.col("dispute_opened_at").alias("at"), F.lit(None).cast("int").alias("looks_up"),
        none.alias("made"), F.lit(1).cast("long").alias("disputed"), none.alias("cents"),
        F.lit(None).cast("long").alias("txn_id"))
    rows = made.unionByName(opened)
    # Lookups come first at their moment, so nothing of that moment counts.
    totals = with_running(rows, ["customer_id"], [F.col("at"), F.col("looks_up").isNull()],
                          totals={"n": "made", "sum": "cents", "d": "disputed"}).filter("looks_up IS NOT NULL")

    def total(name: str, days: int) -> Column:
        return F.max(F.when(F.col("looks_up") == days, F.col(name)))
    in_month = total("n", 0) - total("n", 30)
    signals = totals.groupBy("txn_id").agg(
        (total("n", 0) - total("n", 1)).alias("txns_24h"),
        F.when(in_month > 0, (total("sum", 0) - total("sum", 30)) / 100 / in_month).alias("mean_amount_30d"),
        total("d", 0).alias("earlier_disputes"))
    first_there = txns.filter("merchant IS NOT NULL").groupBy("customer_id", "merchant").agg(
        F.min("txn_timestamp").alias("first_at"))
    return (txns.join(first_there, ["customer_id", "merchant"], "left").join(signals, "txn_id")
            .select("txn_id", "customer_id", "txn_timestamp", "amount", "txns_24h", "mean_amount_30d",
                    (F.col("txn_timestamp") <= F.col("first_at")).alias("new_merchant"), "earlier_disputes"))


def transaction_risk_signals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the signals table, one row per current transaction."""
    run = new_run_dir(spark, "transaction_risk_signals")
    txns = write_table(_transactions(spark, raw_dir), f"{run}/fct_transactions")
    disputes = dispute_fact(current_disputes(read_table(spark, raw_dir, "txn_disputes")), txns)
    return write_table(risk_signals(txns, disputes), f"{run}/transaction_risk_signals")


# ---------------------------------------------------------------- case files

def case_files(disputes: DataFrame, txns: DataFrame, customers: DataFrame, alerts: DataFrame,
               tickets: DataFrame, form_matches: DataFrame) -> DataFrame:
    """One row per open dispute with everything that an investigator looks up for it.

    Disputes are joined only to what concerns them: each feed is first cut to the
    customers or transactions of open disputes.
    """
    ordered = with_running(disputes.filter("customer_id IS NOT NULL"), ["customer_id"],
                           [F.col("dispute_opened_at"), F.col("dispute_id")])
    # Disputes opened at the same moment don't come before each other.
    ties = ordered.groupBy("customer_id", "dispute_opened_at").agg(F.min("position").alias("earlier_disputes"))
    cases = (disputes.filter("dispute_closed_at IS NULL")
             .join(txns.select("txn_id", "merchant", "txn_timestamp"), "txn_id", "left")
             .join(customers.select("customer_id", "risk_tier", "kyc_status"), "customer_id", "left")
             .join(ties, ["customer_id", "dispute_opened_at"], "left"))
    scores = alerts.groupBy("txn_id").agg(F.max("model_score").alias("txn_alert_score"))
    unreviewed = alerts.filter("is_reviewed IS NOT TRUE").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unreviewed_alerts"))
    written = (cases.select("dispute_id", "customer_id", "txn_timestamp")
               .join(tickets.select("customer_id", "ticket_id", "created_at"), "customer_id")
               .filter("created_at >= txn_timestamp").groupBy("dispute_id")
               .agg(F.sort_array(F.collect_list("ticket_id")).alias("ticket_ids")))
    forms = form_matches.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("relative_path")).alias("form_paths"))
    full = (cases.join(scores, "txn_id", "left").join(unreviewed, "customer_id", "left")
            .join(written, "dispute_id", "left").join(forms, "customer_id", "left"))
    zero = F.lit(0).cast("bigint")
    return full.select(
        "dispute_id", "customer_id", "txn_id", "reason_code", "dispute_days_open", "amount", "merchant",
        "risk_tier", "kyc_status", F.coalesce("earlier_disputes", zero).alias("earlier_disputes"),
        "txn_alert_score", F.coalesce("unreviewed_alerts", zero).alias("unreviewed_alerts"),
        F.coalesce("ticket_ids", F.array().cast("array<bigint>")).alias("ticket_ids"),
        F.coalesce("form_paths", F.array().cast("array<string>")).alias("form_paths"))


def dispute_case_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    txns = write_table(_transactions(spark, raw_dir),
                       f"{new_run_dir(spark, 'dispute_case_files')}/fct_transactions")
    return case_files(
        dispute_fact(current_disputes(read_table(spark, raw_dir, "txn_disputes")), txns), txns,
        customer_dimension(read_table(spark, raw_dir, "bank_customers")),
        distinct_alerts(read_table(spark, raw_dir, "fraud_alerts")),
        distinct_by_key(read_table(spark, raw_dir, "support_tickets"), ["ticket_id"]),
        _form_matches(spark, raw_dir))
