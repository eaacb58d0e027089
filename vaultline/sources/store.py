"""Writing tables into the run store and reading them back.

Every write goes to a fresh folder, so a write never replaces data it did not
create in the same run. Reading the written copy back cuts the lineage: later
stages start from Parquet, not from the whole upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)
