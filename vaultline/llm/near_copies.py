"""Near copies by SimHash: fingerprints that differ in few bits are linked into components.

A fingerprint is cut into the fewest segments of which one must differ by at
most one bit. Every segment is indexed as it is and once per bit with that bit
left out, so two fingerprints within the distance meet under at least one equal
key. The candidates of a key are verified, and only links that join them are
passed on (a forest, not all pairs), so a dense group costs links in proportion
to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.texts import documents
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

LINKS = "a long, b long"


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space after lower-casing A to Z; a text with
    fewer words is one shingle, and one without words has fingerprint zero.
    """
    import xxhash
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, ones, block = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 100_000
    for i in range(0, len(starts), block):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[i:i + block], ends[i:i + block])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def segment_keys(max_bits: int) -> list[tuple[int, int]]:
    """(mask of the bits compared, bit left out or 0) for every index entry of a fingerprint."""
    bounds = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    out = []
    for low, high in zip(bounds, bounds[1:]):
        mask = (1 << high) - (1 << low)
        out += [(mask, 0)] + [(mask & ~(1 << b), 1 << b) for b in range(low, high)]
    return out


def forest(prints: np.ndarray, ids: np.ndarray, max_bits: int, differs: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would.

    With ``differs`` set, only pairs that differ in that bit count; the others
    meet under the key of the whole segment.
    """
    links, todo = [], np.arange(len(prints))
    while len(todo) > 1:
        reached, todo = [todo[0]], todo[1:]
        while reached and len(todo):
            i = reached.pop()
            apart = prints[todo] ^ prints[i]
            near = np.bitwise_count(apart) <= max_bits
            if differs:
                near &= (apart & np.uint64(differs)) != 0
            links += [(ids[i], ids[j]) for j in todo[near]]
            reached += todo[near].tolist()
            todo = todo[~near]
    return links


def link_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (fingerprint, id)."""
    keys = segment_keys(max_bits)
    masks = [int(np.array(m, np.uint64).view(np.int64)) for m, _ in keys]
    entries = prints.select("fingerprint", "id", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("kind", "value"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            kind, value = rows["kind"].to_numpy(), rows["value"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (kind[1:] != kind[:-1]) | (value[1:] != value[:-1])])
            rest = rows.iloc[starts[-1]:]  # its key may go on in the next batch
            yield links_of(rows.iloc[:starts[-1]], starts)
        if rest is not None:
            yield links_of(rest, np.zeros(1, np.int64))

    def links_of(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        bits, ids = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy()
        kind = rows["kind"].to_numpy()
        starts = np.r_[starts[starts < len(rows)], len(rows)]
        sizes, links = np.diff(starts), []
        pairs = starts[:-1][sizes == 2]  # by far the most common case, checked all at once
        apart = bits[pairs] ^ bits[pairs + 1]
        left_out = np.array([b for _, b in keys], np.uint64)[kind[pairs]]
        near = (np.bitwise_count(apart) <= max_bits) & ((left_out == 0) | (apart & left_out != 0))
        links = [pd.DataFrame({"a": ids[pairs[near]], "b": ids[pairs[near] + 1]})]
        for i in np.flatnonzero(sizes > 2):
            a, b = starts[i], starts[i + 1]
            found = forest(bits[a:b], ids[a:b], max_bits, keys[kind[a]][1])
            if found:
                links.append(pd.DataFrame(found, columns=["a", "b"]))
        return pd.concat(links).drop_duplicates()

    return (entries.repartition("kind", "value").sortWithinPartitions("kind", "value")
            .mapInPandas(verify, LINKS).distinct())


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every linked id; the component is its smallest id.

    Alternates two rewritings until nothing changes: every id links its larger
    neighbours, then itself and its smaller ones, to the smallest it knows.
    Each round is written to ``folder``, so a lost executor repeats one round.
    """
    def to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        """Pairs (a, b) with a > b; each a links its larger or smaller neighbours to the smallest."""
        known = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = known.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = known.filter("b > a") if larger else known
        return (moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", "least")).filter("a > b").distinct())

    current = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before, step = write_table(current.distinct(), f"{folder}/links"), None, 0
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        current = write_table(to_smallest(to_smallest(current, True), False), f"{folder}/round{step}")
    return current.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Component of every document under links of at most ``max_bits`` differing bits.

    Takes (doc_id, text), ignoring other columns; returns one row per input row:
    doc_id, fingerprint (long) and component_id, the smallest doc_id reachable.
    Null and empty texts share fingerprint zero. Rows without an id take the
    component of their fingerprint, null where no row of it has an id.
    """
    folder = new_run_dir(docs.sparkSession, "near_copies")

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marked = write_table(docs.select("doc_id", simhash("text").alias("fingerprint")),
                         f"{folder}/fingerprints")
    prints = write_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
                         f"{folder}/distinct")
    joined = components(link_prints(prints.filter("id IS NOT NULL"), max_bits), folder)
    of_print = prints.join(joined, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(documents(spark, raw_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
