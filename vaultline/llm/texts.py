"""Shared helpers: reading documents, walking column batches in bounded slices."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

def documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


@F.pandas_udf(StringType())
def lower_latin(texts: pd.Series) -> pd.Series:
    """Lower-case the letters A to Z and nothing else; null counts as empty."""
    return pd.Series([(t or "").encode().lower().decode() for t in texts], dtype=object)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def slices(texts, max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Cut a column of texts into lists of about ``max_chars`` characters.

    A longer text forms a list of its own; null counts as empty.
    """
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= max_chars:
            yield part
            part, size = [], 0
    if part:
        yield part
