"""Ranking within a key: top-n per key and full per-key ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.runs import with_running


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                n: int | None = None) -> DataFrame:
    """Add a 1-based ``row_number`` per key; keep ranks 1..n when ``n`` is set.

    With ``n`` the filter becomes a ``WindowGroupLimit`` applied on the map side
    too, so a hot key sends at most ``n`` rows per map task to its reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(name) <= n)
    return out


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """A 1-based position over the whole frame in ``order``, without a single-task window.

    ``order`` must be a total order (end with a unique key).
    """
    return with_running(df, [], order, name, partitions=partitions).withColumn(name, F.col(name) + 1)


def rank_within_spread(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Full 1-based rank per key, without sending any key's rows to a single task.

    ``order`` must be a total order within a key.
    """
    return with_running(df, keys, order, name, partitions=partitions).withColumn(name, (F.col(name) + 1).cast("int"))
