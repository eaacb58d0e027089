"""Running values per key, spread over tasks however many rows one key has.

Rows are range-partitioned and sorted by (key, order), so a key that holds a
large share of all rows spans several partitions. Every partition numbers and
sums its own rows in one pass; what a key had in earlier partitions is then
added from one small row per partition. There is one exchange of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from vaultline.session import new_run_dir
from vaultline.sources.store import write_table


def key_text(*keys: str) -> Column:
    """The columns as one text without nulls; different values give different texts."""
    if not keys:
        return F.lit("")
    texts = [F.col(k).cast("string") for k in keys]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                 F.lit("-")) for t in texts])


def with_running(df: DataFrame, keys: list[str], order: list[Column], position: str = "position",
                 totals: dict[str, str] | None = None, latest: dict[str, str] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add values that depend on the earlier rows of the same key, in ``order``.

    ``position`` (long) counts those rows. ``totals`` maps a new column to a
    long column whose earlier values it adds up, nulls counting nothing.
    ``latest`` maps a new column to a column whose last value that is not null
    it repeats, the row's own included; null where there is none.

    Null keys form a key of their own. Among rows that ``order`` leaves tied,
    any order may result. The rows are written before they are finished, so a
    lost executor never mixes two different range partitionings.
    """
    totals, latest = totals or {}, latest or {}
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_key", key_text(*keys)).repartitionByRange(
        n, *[F.col(k).asc() for k in keys], *order)
    ranged = ranged.sortWithinPartitions(*[F.col(k).asc() for k in keys], *order).withColumn(
        "_part", F.spark_partition_id())
    added = [StructField(position, LongType()), *[StructField(t, LongType()) for t in totals],
             *[StructField(new, df.schema[old].dataType) for new, old in latest.items()],
             StructField("_leading", BooleanType()), StructField("_row", LongType())]
    schema = StructType([*ranged.schema.fields, *added])
    # Nested, so that it travels to the workers by value.
    sources, filled = list(totals.values()), list(latest.values())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, seen, leading, rows = None, [0] * (1 + len(sources)), [None] * len(filled), True, 0
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            keys_here = batch.column("_key").to_numpy(zero_copy_only=False)
            new = np.r_[key is not None and keys_here[0] != key, keys_here[1:] != keys_here[:-1]]
            at = np.arange(size)
            start = np.maximum.accumulate(np.where(new, at, -1))
            goes_on, first = start < 0, np.maximum(start, 0)
            columns = []
            values = [np.ones(size, np.int64)] + [
                batch.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in sources]
            for i, v in enumerate(values):
                before = np.r_[0, np.cumsum(v)]
                run = before[:-1] - before[first] + np.where(goes_on, held[i], 0)
                columns.append(pa.array(run, pa.int64()))
                held[i] = int(run[-1] + v[-1])
            for i, c in enumerate(filled):
                column = batch.column(c)
                last = np.maximum.accumulate(np.where(column.is_valid().to_numpy(
                    zero_copy_only=False), at, -1))
                # Value number 0 is the one held from the batch before.
                pool = pa.concat_arrays([pa.array([seen[i]], column.type), column])
                take = np.where(last >= first, last + 1, np.where(goes_on, 0, -1))
                column = pool.take(pa.array(take, mask=take < 0))
                columns.append(column)
                seen[i] = column[-1].as_py()
            columns += [pa.array(goes_on & leading), pa.array(at + rows, pa.int64())]
            leading, key, rows = leading and bool(goes_on[-1]), keys_here[-1], rows + size
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    numbered = write_table(ranged.mapInArrow(number, schema), f"{new_run_dir(spark, 'running')}/rows")
    sums, values = [position, *totals], list(latest)
    edges = numbered.groupBy("_part").agg(
        F.min_by("_key", "_row").alias("first"),
        F.max_by(F.struct("_key", F.struct(
            (F.col(position) + 1).alias(position),
            *[(F.col(t) + F.coalesce(c, F.lit(0))).alias(t) for t, c in totals.items()],
            *values).alias("end")), "_row").alias("last"))
    # At each partition's edges: the key it starts with, then the key it ends with.
    edges = edges.select("_part", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("first").alias("key"),
                 F.when(F.lit(False), F.col("last.end")).alias("end")),
        F.struct(F.lit(1).alias("side"), F.col("last._key").alias("key"), F.col("last.end"))))
        .alias("e")).select("_part", "e.*")
    earlier = Window.partitionBy("key").orderBy("_part", "side").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = edges.select(
        "_part", "side",
        *[F.coalesce(F.sum(f"end.{s}").over(earlier), F.lit(0)).alias(f"_from_{s}") for s in sums],
        *[F.last(f"end.{v}", ignorenulls=True).over(earlier).alias(f"_from_{v}") for v in values]
    ).filter("side = 0").drop("side")
    joined = numbered.join(F.broadcast(offsets), "_part")  # one row per partition
    return joined.select(
        *[F.col(c) for c in df.columns if c not in {position, *totals, *latest}],
        *[(F.col(s) + F.when(F.col("_leading"), F.col(f"_from_{s}")).otherwise(0)).alias(s)
          for s in sums],
        *[F.coalesce(v, F.when(F.col("_leading"), F.col(f"_from_{v}"))).alias(v) for v in values])
