"""Exact copies, found with counting quotient filters and settled by comparing bytes.

Every partition builds a counting quotient filter of its text fingerprints: the
high bits (the quotient) choose a run, the rest (the remainder) is stored in the
run in order, with a counter. Together they hold the whole fingerprint, so
filters merge without loss by merging their sorted runs. Filters are cut into
slices by the top bits, and each slice is merged by its own task. Only texts whose fingerprint
counts more than once are compared byte by byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.texts import documents, lower_latin
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

QUOTIENT_BITS = 10  # runs in a slice of a filter: 2 ** QUOTIENT_BITS
FILTER_SCHEMA = "slice int, runs binary, remainders binary, counts binary"


def pack(fingerprints: np.ndarray, counts: np.ndarray, slice_bits: int, bits: int = 64) -> pd.DataFrame:
    """Filter slices of distinct sorted fingerprints: run lengths, remainders and counters.

    Only the top ``bits`` of a fingerprint are set; a remainder takes no more bytes than it needs.
    """
    if not len(fingerprints):
        return pd.DataFrame({"slice": [], "runs": [], "remainders": [], "counts": []})
    low, size = np.uint64(64 - slice_bits - QUOTIENT_BITS), remainder_bytes(slice_bits, bits)
    slices = (fingerprints >> np.uint64(64 - slice_bits)).astype(np.int64)
    quotients = ((fingerprints >> low) & np.uint64(2**QUOTIENT_BITS - 1)).astype(np.int64)
    remainders = (fingerprints & ((np.uint64(1) << low) - np.uint64(1))) >> np.uint64(64 - bits)
    remainders = remainders.view(np.uint8).reshape(-1, 8)[:, :size]
    starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]])
    rows = [(int(slices[a]), np.bincount(quotients[a:b], minlength=2**QUOTIENT_BITS)
             .astype(np.uint32).tobytes(), remainders[a:b].tobytes(),
             counts[a:b].astype(np.int64).tobytes())
            for a, b in zip(starts, [*starts[1:], len(slices)])]
    return pd.DataFrame(rows, columns=["slice", "runs", "remainders", "counts"])


def remainder_bytes(slice_bits: int, bits: int) -> int:
    return max(1, -(-(bits - slice_bits - QUOTIENT_BITS) // 8))


def unpack(row, slice_bits: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints and counters of one filter slice."""
    low = np.uint64(64 - slice_bits - QUOTIENT_BITS)
    quotients = np.repeat(np.arange(2**QUOTIENT_BITS, dtype=np.uint64),
                          np.frombuffer(row.runs, np.uint32))
    high = (np.uint64(row.slice) << np.uint64(64 - slice_bits)) | (quotients << low)
    remainders, size = np.zeros((len(high), 8), np.uint8), remainder_bytes(slice_bits, bits)
    remainders[:, :size] = np.frombuffer(row.remainders, np.uint8).reshape(-1, size)
    return (high | (remainders.view(np.uint64).ravel() << np.uint64(64 - bits)),
            np.frombuffer(row.counts, np.int64))


def summed(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints, adding up the counters of equal ones."""
    if not len(fingerprints):
        return fingerprints, counts
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    return fingerprints[first], np.add.reduceat(counts, first)


def repeated_fingerprints(fingerprints: DataFrame, bits: int = 64, find=iter) -> DataFrame:
    """(fingerprint, n) of the long values that occur more than once in the column ``fingerprint``.

    Where rows must first be turned into fingerprints, ``find`` does so batch by batch in the same worker.
    With fewer ``bits``, values are compared, and returned, by their top bits only.
    """
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(4, (4 * parts - 1).bit_length())
    top = np.uint64(2**64 - 2**(64 - bits))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts, new, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64) & top)
                size += len(new[-1])
            if size > max(len(held), 500_000) or batch is None:  # sorts add up to n log n
                held, counts = summed(np.concatenate([held, *new]),
                                      np.r_[counts, np.ones(size, np.int64)])
                new, size = [], 0
        yield pack(held, counts, slice_bits, bits)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        held, counts = zip(*(unpack(row, slice_bits, bits) for row in filters.itertuples()))
        held, counts = summed(np.concatenate(held), np.concatenate(counts))
        return pd.DataFrame({"fingerprint": held[counts > 1].view(np.int64),
                             "n": counts[counts > 1]})

    return (fingerprints.mapInPandas(lambda batches: build(find(batches)), FILTER_SCHEMA)
            .groupBy("slice").applyInPandas(merge, "fingerprint long, n long"))


def find_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A to Z.

    Takes (doc_id, text), ignoring other columns, and returns one row per input
    row: doc_id, keep_id (the largest id of the group), group_size, kept and
    text_sha256 (of the lower-cased text). Null texts count as empty, and empty texts form a group like any
    other. Rows that repeat the largest id of a group are all kept; a null id is
    kept only where its group has no other.
    """
    folder = new_run_dir(docs.sparkSession, "exact_copies")
    folded = docs.select("doc_id", lower_latin("text").alias("folded"))
    digests = write_table(folded.select("doc_id", F.xxhash64("folded").alias("fingerprint"),
                                        F.sha2(F.encode("folded", "UTF-8"), 256)
                                        .alias("text_sha256")), f"{folder}/digests")
    # Written, so that its size is known when the join with the texts is planned.
    repeated = write_table(repeated_fingerprints(digests.select("fingerprint")),
                           f"{folder}/repeated")
    # Equal bytes make a group; partial aggregation leaves one row per text and task.
    groups = (folded.withColumn("fingerprint", F.xxhash64("folded"))
              .join(repeated.select("fingerprint"), "fingerprint", "left_semi")
              .groupBy("folded").agg(F.max("doc_id").alias("keep_id"),
                                     F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2(F.encode("folded", "UTF-8"), 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    groups = write_table(groups, f"{folder}/groups")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id").eqNullSafe(F.col("keep_id")) | F.col("group_size").isNull(),
                   F.lit(True)).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(documents(spark, raw_dir))
