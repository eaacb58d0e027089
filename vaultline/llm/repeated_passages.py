"""Removal of passages that an earlier document already has, found by suffix sorting.

A byte goes if some string of ``length`` bytes that covers it also starts in a
document with a smaller id. Suffix arrays don't span a cluster, so the corpus is
first cut into independent pieces without losing a match: every string of
``length`` bytes is filed under the k-byte sequence in it that hashes lowest,
its anchor, so equal strings have equal anchors. Anchors that no other document
has are left out, and so are whole copies of a text, which go as they are. The
strings that share one anchor of a text overlap; together they are its context.
Hashes tell which anchors have the same context everywhere. Where contexts
differ, their bytes are gathered and suffix-sorted, which brings equal strings
together. All of them hold the anchor, so there it shrinks to a single symbol.

An anchor at the edge of a widespread passage has other surroundings in every
document. The contexts of such common anchors are never gathered: their strings
are grouped one by one, so that equal ones meet wherever they are dealt. A string
reaches far to the left or far to the right of the anchor. Where no other context
has the same bytes on that side, its strings are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.chunk_encoding import rolling_hashes
from vaultline.llm.exact_copies import repeated_fingerprints
from vaultline.llm.suffix_order import sort_suffixes
from vaultline.llm.texts import documents
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

SIEVE_BITS = 30  # a sieve of anchors grows with their number, up to 2 ** SIEVE_BITS bits
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 over the golden ratio, an odd number
COUNTED_BITS = 48  # anchors are counted by this many bits of their hashes
OFTEN = 64  # an anchor that one text has more often counts with every occurrence

RUN = 2**16  # a run of bytes is one number, start * RUN + size; contexts are shorter than this
ANCHOR = b"\xff"  # stands for the anchor in a context; UTF-8 text never holds this byte


def anchors(text: bytes, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes in a text: position and hash of
    each, and the starts of the first and the last string filed under it."""
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), width)
    # The lowest hash, the leftmost of equal ones: the position fills the low bits.
    keys = (hashes & ~np.uint64(2**32 - 1)) | np.arange(len(hashes), dtype=np.uint64)
    span, covered = length - width + 1, 1
    lowest = keys
    while covered < span:
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    at = (lowest & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    # Lowest hashes crowd at the bottom; multiplying spreads them over all top bits again.
    return at[first], hashes[at[first]] * SPREAD, first, np.r_[first[1:], len(at)] - 1


def as_symbols(contexts: list[bytes], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts as one array of numbers with 0 between them, and where each begins.

    Anchors, numbered from 0, become symbols of their own.
    """
    sizes = np.array([len(c) for c in contexts])
    first = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.frombuffer(b"\0".join(contexts), np.uint8).astype(np.int64) + 1
    symbols[first[1:] - 1] = 0
    symbols[symbols == ANCHOR[0] + 1] += anchor
    return symbols, first


def shared_parts(contexts: list[bytes], anchor: np.ndarray, length: int) -> np.ndarray:
    """Per context: from where to where it has strings whose hash occurs in another one."""
    symbols, first = as_symbols(contexts, anchor)
    hashes = rolling_hashes(symbols, length)
    context = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(symbols) + 1]))[:len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + length < np.r_[first[1:], len(symbols) + 1][context])
    _, kind, times = np.unique(hashes[at], return_inverse=True, return_counts=True)
    at = at[times[kind] > 1]
    context = context[at]
    parts = np.zeros((len(contexts), 2), np.int64)
    if not len(at):
        return parts
    edge = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
    parts[context[edge], 0] = at[edge] - first[context[edge]]
    parts[context[edge], 1] = at[np.r_[edge[1:], len(at)] - 1] - first[context[edge]] + length
    return parts


def earlier_strings(contexts: list[bytes], anchor: np.ndarray, owners: np.ndarray,
                    length: int) -> list[list[int]]:
    """Per context, in order: the starts of its strings of ``length`` symbols that
    also lie in a context of a smaller owner."""
    symbols, first = as_symbols(contexts, anchor)
    order = np.array(sort_suffixes(symbols.tolist()))
    context = np.searchsorted(first, order, "right") - 1
    inside = order + length < np.r_[first[1:], len(symbols) + 1][context]
    order, context = order[inside], context[inside]
    strings = np.lib.stride_tricks.sliding_window_view(symbols, length)
    same = np.zeros(len(order), bool)
    for i in range(1, len(order), 100_000):
        part = slice(i, min(i + 100_000, len(order)))
        same[part] = (strings[order[part]] == strings[order[part.start - 1:part.stop - 1]]).all(1)
    run = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(owners[context], run), np.diff(np.r_[run, len(order)]))
    out: list[list[int]] = [[] for _ in contexts]
    for start in np.sort(order[least < owners[context]]).tolist():
        c = int(np.searchsorted(first, start, "right")) - 1
        out[c].append(start - int(first[c]))
    return out


def sieve(hashes: DataFrame) -> tuple[np.ndarray, int]:
    """One bit for every value of the column ``hash``, addressed by its top bits, and their number.

    There are at least 32 bits a value up to the greatest size; beyond it, more
    other values pass, which costs time but changes no result.
    """
    top = min(SIEVE_BITS, max(16, (32 * hashes.count()).bit_length()))
    # Spark's bitmap functions count from 1 and fill 2**15 bits a bucket.
    slot = F.shiftrightunsigned("hash", 64 - top) + 1
    buckets = (hashes.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
               .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bits = np.zeros((2**(top - 15), 2**12), np.uint8)
    for row in buckets.toLocalIterator():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel(), top


def passes(sieve_bits: tuple[np.ndarray, int], hashes: np.ndarray) -> np.ndarray:
    bits, top = sieve_bits
    slot = (hashes.view(np.uint64) >> np.uint64(64 - top)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def joined_runs(starts: list[int], offset: int, length: int) -> list[int]:
    """Runs of bytes that strings of ``length`` bytes cover, each as start * RUN + size."""
    runs: list[list[int]] = []
    for start in starts:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = start + length
        else:
            runs.append([start, start + length])
    return [(offset + a) * RUN + b - a for a, b in runs]


def side_strings(contexts: DataFrame, size: int) -> DataFrame:
    """The strings of ``size`` symbols in contexts that may also lie in one of another owner.

    Takes anchor, name, owner, context and ``before``, the number of bytes before
    the anchor; returns anchor, name, owner, at (from 0) and string. Strings with
    ``size // 2`` or more bytes before the anchor all hold the same bytes there,
    and the others all hold the same bytes after it. These are compared first.
    """
    left, right = size // 2, size - size // 2
    # The last string that reaches far to the left, and the last string of all.
    turn, end = F.col("before") - left, F.octet_length("context") - size
    sides = contexts.select("anchor", "name", "owner", "context", F.explode(F.array(
        F.struct(F.lit(True).alias("leftward"), F.lit(0).alias("first"), F.least(turn, end).alias("final"),
                 F.substring("context", turn + 1, F.lit(left)).alias("part")),
        F.struct(F.lit(False).alias("leftward"), F.greatest(turn + 1, F.lit(0)).alias("first"), end.alias("final"),
                 F.substring("context", F.col("before") + 2, F.lit(right)).alias("part")))).alias("side")
    ).select("anchor", "name", "owner", "context", "side.*").filter("first <= final")
    key = ["anchor", "leftward", "part"]
    met = sides.groupBy(*key).agg(F.min("owner").alias("low"), F.max("owner").alias("high")).filter("low < high")
    return sides.join(met.select(*key), key).select(
        "anchor", "name", "owner", F.explode(F.sequence("first", "final")).alias("at"), "context").select(
        "anchor", "name", "owner", "at", F.substring("context", F.col("at") + 1, F.lit(size)).alias("string"))


def remove_repeats(docs: DataFrame, length: int = 50, width: int = 24,
                   sorted_bytes: int = 10_000, common: int = 10_000) -> DataFrame:
    """Cut every text down to what no document with a smaller id already has.

    Takes (doc_id, text), ignoring other columns, and returns one row per input
    row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes). Null texts count as empty. Rows that repeat an id never
    lose text to each other; a row without an id is returned whole and takes
    nothing from others. Anchors of more than ``common`` documents are compared
    string by string across tasks, the others each within one task.
    """
    folder = new_run_dir(docs.sparkSession, "repeated_passages")
    docs = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("raw"),
                       F.xxhash64("text").alias("version"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for raw in batch["raw"]:
                hashes, times = np.unique(anchors(raw, length, width)[1], return_counts=True)
                found.append(np.repeat(hashes, np.where(times > OFTEN, times, 1)).view(np.int64))
            yield pd.DataFrame({"fingerprint": np.concatenate(found)})

    named = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("raw") >= length))
    digests = named.select("doc_id", "version", F.unhex(F.sha2("raw", 256)).alias("digest"))
    copied = (digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last"))
    copies = write_table(digests.join(copied, "digest").filter("doc_id > first")
                         .select("doc_id", "version").distinct(), f"{folder}/copies")
    named = named.join(copies, ["doc_id", "version"], "left_anti")

    repeated = write_table(repeated_fingerprints(named.select("raw"), COUNTED_BITS, find),
                           f"{folder}/repeated").withColumnRenamed("fingerprint", "hash")
    broadcast = docs.sparkSession.sparkContext.broadcast
    shared = broadcast((sieve(repeated), sieve(repeated.filter(F.col("n") > common))))

    def surround(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        several, widespread = shared.value
        columns = ["doc_id", "version", "start", "anchor", "spread", "context"]
        for batch in batches:
            rows = []
            for doc_id, version, raw in zip(batch["doc_id"], batch["version"], batch["raw"]):
                at, hashes, first, last = anchors(raw, length, width)
                hit = passes(several, hashes)
                at, hashes, first, last = at[hit], hashes[hit], first[hit], last[hit]
                spread = passes(widespread, hashes)
                rows += [(doc_id, version, a, h, s, raw[a:k] + ANCHOR + raw[k + width:b + length])
                         for k, h, s, a, b in zip(at.tolist(), hashes.view(np.int64).tolist(),
                                                  spread.tolist(), first.tolist(), last.tolist())]
                if len(rows) > 20_000:  # as Python objects, places take far more memory than the texts
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    # Written once, without names: these are unique among the contexts of an anchor, but take much room.
    places = write_table(named.mapInPandas(
        surround, "doc_id long, version long, start int, anchor long, spread boolean, context binary")
        .select("*", (F.octet_length("context") + (width - 1)).alias("size")),
        f"{folder}/places").withColumn("name", F.xxhash64("context"))
    surroundings = write_table(places.groupBy("anchor").agg(
        F.min("name").alias("name"), F.max("name").alias("other"), F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("last")).filter("owner < last"), f"{folder}/anchors")
    alike = surroundings.filter("name = other").select(
        "anchor", "name", "owner", F.array().cast("array<int>").alias("earlier"))
    differing = broadcast(sieve(surroundings.filter("name < other").select(F.col("anchor").alias("hash"))))

    @F.pandas_udf("boolean")
    def differs(anchor: pd.Series) -> pd.Series:
        return pd.Series(passes(differing.value, anchor.to_numpy(np.int64)))

    # The only context of an anchor needs no name; a constant hardly takes room in a shuffle.
    needed = F.when(differs("anchor"), F.col("name")).otherwise(0).alias("name")
    contexts = places.filter(differs("anchor")).groupBy("anchor", "spread", "name", "context").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        """Suffix-sort the contexts of whole anchors, some ``sorted_bytes`` at a time."""
        owners = rows.groupby("anchor")["owner"]
        earlier = pd.Series([[]] * len(rows), dtype=object)
        at = np.flatnonzero(owners.transform("min") < owners.transform("max"))
        if len(at):
            anchor, owner = pd.factorize(rows["anchor"])[0], rows["owner"].to_numpy()
            contexts, size = rows["context"].to_numpy(), length - width + 1
            parts = shared_parts(list(contexts[at]), anchor[at], size)
            at, parts = at[parts[:, 1] > 0], parts[parts[:, 1] > 0]
            step = np.cumsum(parts[:, 1] - parts[:, 0]) // sorted_bytes
            # An anchor goes with its first context, so none is torn apart.
            _, begin, of = np.unique(anchor[at], return_index=True, return_inverse=True)
            for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(step[begin[of]])) + 1):
                found = earlier_strings([contexts[at[i]][slice(*parts[i])] for i in some],
                                        anchor[at[some]], owner[at[some]], size) if len(some) else []
                for i, starts in zip(some, found):
                    earlier[at[i]] = joined_runs(starts, int(parts[i, 0]), length)
        out = rows[["anchor", "name", "owner", "last"]].assign(earlier=earlier, context=None, before=None)
        return out[((rows["last"] > rows["owner"]) | (earlier.map(len) > 0)).to_numpy()]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # ends with the anchor that the next batch may continue
        for batch in batches:
            spread = batch["spread"].to_numpy(bool)
            if spread.any():
                yield batch.loc[spread, ["anchor", "name", "owner", "last", "context"]].assign(
                    earlier=None, before=[c.index(ANCHOR) for c in batch.loc[spread, "context"]])
                batch = batch[~spread]
            keys = batch["anchor"].to_numpy()
            if not len(keys):
                continue
            if held and keys[-1] != held[-1]["anchor"].iloc[-1]:
                cut = np.searchsorted(keys, keys[-1])
                yield judge(pd.concat([*held, batch[:cut]], ignore_index=True))
                held, batch = [], batch[cut:]
            held.append(batch)
        if held:
            yield judge(pd.concat(held, ignore_index=True))

    compared = write_table(
        contexts.repartition("anchor", F.when(F.col("spread"), F.col("name")))
        .sortWithinPartitions("anchor").mapInPandas(
            compare, "anchor long, name long, owner long, last long, earlier array<int>, context binary, before int"),
        f"{folder}/contexts")
    whole = compared.filter("context IS NOT NULL")
    strings = side_strings(whole, length - width + 1)
    least = (strings.groupBy("anchor", "string").agg(F.min("owner").alias("least"), F.max("owner").alias("most"))
             .filter("least < most"))
    # The strings of a context overlap, so what they cover is one run.
    later = (strings.join(least, ["anchor", "string"]).filter("owner > least")
             .groupBy("anchor", "name", "owner").agg(F.array(
                 F.min("at") * RUN + F.max("at") - F.min("at") + length).alias("earlier")))
    judged = (compared.filter("context IS NULL").select("anchor", "name", "owner", "earlier")
              .union(whole.filter("last > owner").select("anchor", "name", "owner",
                                                         F.array().cast("array<int>")))
              .union(later).union(alike.select("anchor", needed, "owner", "earlier")))
    spans = (places.select("doc_id", "version", "start", "anchor", needed, "size")
             .join(judged, ["anchor", "name"])
             .select("doc_id", "version", F.explode(
                 F.when(F.col("doc_id") > F.col("owner"),
                        F.array(F.col("start").cast("long") * RUN + F.col("size")))
                 .otherwise(F.transform("earlier", lambda run: F.col("start").cast("long") * RUN + run)))
                     .alias("run"))
             .groupBy("doc_id", "version").agg(F.collect_list("run").alias("runs"), F.lit(False).alias("copy"))
             .union(copies.select("doc_id", "version", F.array().cast("array<long>"), F.lit(True))))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            rows, size = [], 0
            for doc_id, raw, runs, copy in zip(batch["doc_id"], batch["raw"], batch["runs"], batch["copy"]):
                if copy:
                    rows.append((doc_id, len(raw), len(raw), 1, b""))
                    continue
                runs = np.asarray(() if runs is None else runs, np.int64)
                edges = (np.bincount(runs // RUN, minlength=len(raw) + 1)
                         - np.bincount(runs // RUN + runs % RUN, minlength=len(raw) + 1))
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((doc_id, len(raw), int(gone.sum()),
                             int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(raw) else 0,
                             np.frombuffer(raw, np.uint8)[~gone].tobytes()))
                size += len(raw)
                if size > 4_000_000:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.join(spans, ["doc_id", "version"], "left").select(
        "doc_id", "raw", "runs", F.coalesce("copy", F.lit(False)).alias("copy")).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What remains of every document after its repeated passages are cut."""
    return remove_repeats(documents(spark, raw_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
