"""Shards of near-equal bytes with similar documents together, by k-d tree partitioning.

Starting from the whole corpus, every part larger than the target is split at
the weighted median of its widest metadata dimension. The median is exact: rows
are sorted across tasks, each task adds up the bytes of its rows, and only the
totals per task are combined. Equal values are ordered by text checksum and id,
so a large group of equal rows is split too, and copies mostly stay together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vaultline.llm.texts import documents, text_or_empty
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table


def running_total(df: DataFrame, key: str, order: list[str], weight: Column, name: str,
                  folder: str) -> DataFrame:
    """Add ``name``: the weight of all earlier rows of the same ``key``, in ``order``.

    No key is gathered in one task: sorted ranges are summed where they lie and
    shifted by the totals of earlier ranges. Rows are written to ``folder``
    first, so both steps see the same ranges.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_weight", weight.cast("long")).repartitionByRange(parts, key, *order)
              .sortWithinPartitions(key, *order).withColumn("_range", F.spark_partition_id()))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, carried = None, 0
        for batch in batches:
            if len(batch):
                total = batch.groupby(key)["_weight"].cumsum()
                total += np.where(batch[key] == last, carried, 0)
                last, carried = batch[key].iloc[-1], total.iloc[-1]
                yield batch.assign(**{name: total - batch["_weight"]})

    schema = StructType([*ranged.schema.fields, StructField(name, LongType())])
    local = write_table(ranged.mapInPandas(add, schema), folder)
    ranges = local.groupBy(key, "_range").agg(F.sum("_weight").alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(key, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0))
                           .alias("_earlier"))
    return (local.join(ranges, [key, "_range"]).withColumn(name, F.col(name) + F.col("_earlier"))
            .drop("_earlier", "_range", "_weight"))


def split_by_medians(rows: DataFrame, dimensions: list[str], target_bytes: float) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... within the shard) to (doc_id, size, text_crc32, dimensions).

    The number of shards is the total size over ``target_bytes``, rounded; sizes
    differ by no more than a document or two per split. ``dimensions`` hold
    numbers from 0 to 1; null ones count as 0. An empty table gives an empty one.
    """
    folder = new_run_dir(rows.sparkSession, "median_shards")
    rows = rows.fillna(0.0, dimensions).withColumn("shard", F.lit(0))
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = {0: max(1, round(total / target_bytes))} if total else {}
    level = 0
    while any(n > 1 for n in leaves.values()):
        # One row per part of the tree.
        parts = rows.groupBy("shard").agg(F.sum("size").alias("size"), *[
            (F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()
        cut, value = F.lit(None).cast("double"), F.lit(0.0)
        for p in parts:
            n = leaves.get(p["shard"], 1)
            if n > 1:
                widest = max(dimensions, key=lambda d: p[d])
                here = F.col("shard") == p["shard"]
                value = F.when(here, F.col(widest)).otherwise(value)
                cut = F.when(here, F.lit(p["size"] * math.ceil(n / 2) / n)).otherwise(cut)
        ranked = running_total(rows.withColumn("_value", value), "shard",
                               ["_value", "text_crc32", "doc_id"], F.col("size"), "_before",
                               f"{folder}/level{level}")
        first_half = F.lit(0)
        for shard, n in leaves.items():
            first_half = F.when(F.col("shard") == shard, math.ceil(n / 2)).otherwise(first_half)
        above = F.col("_before") + F.col("size") / 2 > cut
        rows = ranked.withColumn("shard", F.when(above, F.col("shard") + first_half)
                                 .otherwise(F.col("shard")).cast("int")).drop("_value", "_before")
        leaves = {k: v for shard, n in leaves.items() for k, v in
                  ((shard, math.ceil(n / 2)), (shard + math.ceil(n / 2), n // 2)) if v}
        level += 1
    return running_total(rows, "shard", ["text_crc32", "doc_id"], F.lit(1), "slot",
                         f"{folder}/slots")


def document_shards(spark: SparkSession, raw_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` parts of near-equal bytes.

    Dimensions: length, language and source. A document weighs its UTF-8 bytes plus one.
    """
    docs = documents(spark, raw_dir)
    spread = lambda c: F.crc32(F.coalesce(F.col(c), F.lit("")).cast("binary")) / F.lit(2.0**32)
    size = F.octet_length(text_or_empty()).cast("long") + 1
    rows = write_table(docs.select(
        "doc_id", size.alias("size"), F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        (F.log2(size.cast("double")) / 32).alias("length"), spread("lang").alias("language"),
        spread("source").alias("origin")), f"{new_run_dir(spark, 'median_shards')}/rows")
    total = rows.agg(F.sum("size")).first()[0] or 1
    return split_by_medians(rows, ["length", "language", "origin"], total / shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
