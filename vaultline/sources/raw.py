"""Reading raw tables with their declared schema, and schema verification."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaultline.sources.schemas import CORPUS_SCHEMAS, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    if name in RAW_SCHEMAS:
        return RAW_SCHEMAS[name]
    return CORPUS_SCHEMAS[name]


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference job)."""
    return spark.read.schema(declared_schema(name)).parquet(table_path(raw_dir, name))


def verify_schema(spark: SparkSession, raw_dir: str, name: str, threads: int = 16) -> None:
    """Compare every file's own schema with the declared one; only footers are read.

    Each file counts: with a declared schema, a column that one file lacks would
    silently read as null.
    """
    def columns(schema: StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    want, files = columns(declared_schema(name)), spark.read.parquet(table_path(raw_dir, name)).inputFiles()
    with ThreadPoolExecutor(threads) as pool:
        for file, found in zip(files, pool.map(lambda f: columns(spark.read.parquet(f).schema), files)):
            if found != want:
                raise SchemaMismatch(f"{name}: {file} has {found}, declared {want}")
