"""Keyed tables that are merged in loads and become visible together.

A load writes the next version of every table into its own folder, tests the
keys, and only then publishes one version that names them all. Readers see the
last published version: a failed test or a stop in between leaves it in place,
and running the load again starts it afresh. A published load never runs twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.versions import newest_per_key
from vaultline.sources.schemas import schema_of
from vaultline.sources.store import write_table
from vaultline.streaming.tables import VersionedTable

VERSION = schema_of("table_name string, path string, rows_before bigint, inserted bigint, "
                    "updated bigint, row_count bigint")


class KeyTestFailed(ValueError):
    """A table's key is null or repeated, so its load was not published."""


def merge_newest(current: DataFrame, incoming: DataFrame, key: str, newest: str) -> DataFrame:
    """``current`` with the rows of ``incoming`` merged in; per key the greatest ``newest`` stays.

    Only current rows whose key comes in again are compared. Where ``incoming``
    is small it is broadcast, so the large table is filtered without a shuffle.
    """
    keys = incoming.select(key)
    met = current.join(keys, key, "left_semi").withColumn("_late", F.lit(1))
    rivals = met.unionByName(incoming.withColumn("_late", F.lit(0)))
    winners = newest_per_key(rivals, [key], [F.col(newest).desc(), F.col("_late")]).drop("_late")
    return current.join(keys, key, "left_anti").unionByName(winners)


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = VersionedTable(spark, f"{self.root}/versions", VERSION)

    def published(self, load: int) -> bool:
        return self.versions.committed(load)

    def new_folder(self, load: int) -> str:
        return f"{self.root}/loads/{load}-{uuid.uuid4().hex[:12]}"

    def report(self, load: int) -> DataFrame:
        """What ``load`` did to each table."""
        path = self.versions.version_path(load)
        return self.spark.read.schema(VERSION).parquet(path)

    def current(self, name: str) -> Row | None:
        """What the last published version says about a table; None before its first load."""
        return self.versions.current().filter(F.col("table_name") == name).first()

    def path(self, name: str) -> str | None:
        """Where the current version of a table lies; None before its first load."""
        row = self.current(name)
        return row and row["path"]

    def table(self, name: str) -> DataFrame | None:
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None

    def write(self, folder: str, name: str, rows: DataFrame, key: str,
              changed: DataFrame | None = None) -> tuple:
        """Write a table's next version and test its key; ``changed`` are the keys that came in."""
        before = self.current(name)
        written = write_table(rows, f"{folder}/{name}")
        n, keyed, distinct = written.agg(F.count(F.lit(1)), F.count(key), F.count_distinct(key)).first()
        if not n == keyed == distinct:
            raise KeyTestFailed(f"{name}: {n - keyed} rows without {key}, {keyed - distinct} repeats")
        came = n if changed is None else changed.count()
        if before is None:
            return name, f"{folder}/{name}", 0, came, 0, n
        # Stored keys are unique, so a row that came in meets at most one of them. Either side
        # can be broadcast: a small load doesn't shuffle the stored keys.
        stored = self.spark.read.parquet(before["path"]).select(key)
        updated = stored.join(written.select(key) if changed is None else changed, key).count()
        return name, f"{folder}/{name}", before["row_count"], came - updated, updated, n

    def merge(self, folder: str, name: str, incoming: DataFrame, key: str, newest: str) -> tuple:
        """Merge rows into a table's next version, the newest row of each key winning.

        The first load is the table itself, so it is written only once.
        """
        before = self.table(name)
        if before is None:
            return self.write(folder, name, incoming, key)
        incoming = write_table(incoming, f"{folder}/incoming/{name}")
        # Stored keys are never null. Said here, both joins of the merge share one shuffle of the table.
        merged = merge_newest(before.filter(F.col(key).isNotNull()), incoming, key, newest)
        return self.write(folder, name, merged, key, incoming.select(key))

    def incoming(self, folder: str, name: str) -> DataFrame:
        """The rows that the load in ``folder``, not yet published, brought for a merged table."""
        merged = self.path(name) is not None
        return self.spark.read.parquet(f"{folder}/incoming/{name}" if merged else f"{folder}/{name}")

    def publish(self, load: int, written: list[tuple]) -> None:
        """Make the written tables the current version, all at once."""
        self.versions.commit(load, self.spark.createDataFrame(written, VERSION).coalesce(1))
