"""Current version of a keyed record.

Raw feeds hold exact repeats and newer versions of the same key. The newest
version per key is a ``row_number() = 1`` window: Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key and repeated versions never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (newest first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for feeds whose rows sharing ``keys`` are identical copies.

    Removing exact copies (all columns as the grouping key) runs as a hash
    aggregation with map-side combining; keeping the first row per key would
    need a sort-based aggregate for text columns.
    """
    return df.distinct()
