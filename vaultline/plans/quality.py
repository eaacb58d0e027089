"""Landing, row audits and declared data tests over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_upper
from vaultline.operators.quality import duplicate_keys, null_counts, rejected_values, test_summary
from vaultline.plans.marts import RISK_TIERS
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table, verify_schema
from vaultline.sources.schemas import ENTITY_KEYS, LANDED_TABLES
from vaultline.sources.store import write_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Verify each raw file against its declared schema, land it unchanged, audit counts.

    A schema mismatch raises ``SchemaMismatch`` before anything is written.
    """
    for name in LANDED_TABLES:
        verify_schema(spark, raw_dir, name)
    run = new_run_dir(spark, "land_raw_tables")
    audits = []
    for name in LANDED_TABLES:
        landed = write_table(read_table(spark, raw_dir, name), f"{run}/landed/{name}")
        copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_copies"))
        audits.append(copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
                                 F.count(F.lit(1)).alias("rows_distinct"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_distinct"))
    return write_table(_union(audits), f"{run}/row_audit")


def row_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and distinct entity keys of the five seed feeds."""
    parts = []
    for name, key in ENTITY_KEYS.items():
        t = read_table(spark, raw_dir, name)
        parts.append(t.agg(F.count(F.lit(1)).alias("row_count"),
                           F.countDistinct(key).alias("entity_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", "entity_count"))
    return _union(parts)


def staged_customers_view(bank_customers: DataFrame) -> DataFrame:
    """The staging view: every raw row kept, text trimmed of white space."""
    return bank_customers.select(*[
        F.regexp_replace(c, r"^\s+|\s+$", "").alias(c) if t == "string" else F.col(c)
        for c, t in bank_customers.dtypes])


def run_data_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """unique and not_null on customer_id, accepted_values on risk_tier; results written.

    The run status table says ``failed`` when any test has failures.
    """
    stg = staged_customers_view(read_table(spark, raw_dir, "bank_customers"))
    unique = duplicate_keys(stg, "customer_id").agg(F.count(F.lit(1)).alias("failures"))
    not_null = stg.agg(F.count_if(F.col("customer_id").isNull()).alias("failures"))
    tier = F.upper("risk_tier")
    accepted = stg.agg(F.count_if(tier.isNotNull() & ~tier.isin(RISK_TIERS)).alias("failures"))
    results = test_summary("stg_customers", [("unique", "customer_id", unique),
                                             ("not_null", "customer_id", not_null),
                                             ("accepted_values", "risk_tier", accepted)])
    run = new_run_dir(spark, "run_data_tests")
    written = write_table(results, f"{run}/test_results")
    status = written.agg(F.when(F.bool_and("passed"), "passed").otherwise("failed")
                         .alias("run_status"))
    write_table(status, f"{run}/run_status")
    return written


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_keys(read_table(spark, raw_dir, "bank_customers"), "customer_id")


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return null_counts(read_table(spark, raw_dir, "bank_customers"))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rejected_values(read_table(spark, raw_dir, "bank_customers"), "risk_tier",
                           clean_upper("risk_tier"), RISK_TIERS)
