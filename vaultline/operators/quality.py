"""Declarative data tests: unique, not_null and accepted_values.

Each test is one aggregation pass that returns failing detail rows; the summary
form counts them. No rows are collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` found on two or more rows, with their count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where it is null, in a single pass."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "null_rows").select(
        "column_name", F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") == 0).alias("passed"))


def rejected_values(df: DataFrame, col: str, normalised: Column, accepted: list[str]) -> DataFrame:
    """Raw non-null values whose normalised form is outside ``accepted``, with row counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.coalesce(normalised.isin(accepted), F.lit(False)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("row_count")))


def test_summary(table: str, rows: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Failures per test, one row each: ``rows`` are (test, column, one-row count frame)."""
    parts = [counted.select(F.lit(test).alias("test_name"), F.lit(table).alias("table_name"),
                            F.lit(column).alias("column_name"),
                            F.col("failures").cast("bigint").alias("failures"))
             for test, column, counted in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
