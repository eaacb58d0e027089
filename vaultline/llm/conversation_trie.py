"""The prefix tree of all conversations: which openings are shared, and by how many.

Identical conversations collapse into one weighted sequence with the list of
those that end there, so everything after that works on distinct sequences. A
sequence that is a proper prefix of another is no leaf of the tree; an anti-join
drops it. The weighted prefixes of the sequences, aggregated, are the nodes.

A prefix is named by a 128-bit digest chained over its turns, so texts are read
once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.runs import with_running
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

ROOT = "root"
STEPS = "conv_id long, depth long, node string, parent string, n_bytes long, last boolean"
ENDS = "node string, first_id long, ids string"


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every prefix of the conversations, whose turns arrive in order after a row without content."""
    names = [f.split()[0] for f in STEPS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
    held = None  # a row waits for the next one, which tells whether its conversation goes on
    for batch in batches:
        rows = []
        for conv, content, n_bytes in zip(*(batch.column(c).to_pylist()
                                            for c in ("conv_id", "content", "n_bytes"))):
            if content is None:
                step = [conv, 0, ROOT, None, 0]
            else:
                name = hashlib.blake2b((held[2] + content).encode(), digest_size=16).hexdigest()
                step = [conv, held[1] + 1, name, held[2], n_bytes]
            if held:
                rows.append([*held, content is None])
            held = step
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip([*held, True], types)], names)


def listed(batches: Iterator[pa.RecordBatch], most: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node into comma-separated pieces of up to ``most`` ids."""
    def piece(node, ids):
        return pa.RecordBatch.from_pydict(
            {"node": [node], "first_id": pa.array([ids[0]], pa.int64()),
             "ids": [",".join(map(str, ids))]})
    node, ids = None, []
    for batch in batches:
        for n, i in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (n != node or len(ids) == most):
                yield piece(node, ids)
                ids = []
            node = n
            ids.append(i)
    if ids:
        yield piece(node, ids)


def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined pieces of each node, which arrive in order."""
    node, running = None, None
    def result():
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})
    for batch in batches:
        for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if n == node:
                running.update(b",")
            else:
                if running:
                    yield result()
                node, running = n, hashlib.sha256()
            running.update(ids.encode())
    if running:
        yield result()


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from depth 0, named by its digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    starts = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("content"),
        F.lit(0).cast("long").alias("n_bytes"), F.lit(0).alias("kind"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), content.alias("content"),
                        F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).alias("kind"))
    return (rows.unionByName(starts).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "content")
            .mapInArrow(chained, STEPS))


def end_lists(ends: DataFrame) -> DataFrame:
    """Digest of the sorted ids of every node's conversations; a common one is joined in many tasks."""
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (ends.repartitionByRange(n, "node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(listed, ENDS))
    return (pieces.repartition("node").sortWithinPartitions("node", "first_id")
            .mapInArrow(digested, "node string, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Takes (conv_id, turn, role, text), ignoring other columns. ``conversations``
    lists all conv_ids; those without turns are members of the root. Returns
    conv_id (the smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes below, itself included), saved_tokens
    (bytes that members need not repeat, summed over the subtree) and
    ends_sha256 (over the ids of the conversations that end here).

    Turns are ordered by ``turn``, null first; turns that share a number follow
    in the order of their digests, so the result doesn't depend on row order.
    Null roles and texts count as empty; a repeated row is one more turn. An
    empty table gives no rows.
    """
    if conversations is None:
        conversations = turns
    folder = new_run_dir(turns.sparkSession, "conversation_trie")
    steps = write_table(prefixes(turns, conversations), f"{folder}/steps")
    ends = steps.filter("last").select("node", "conv_id")
    sequences = write_table(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), f"{folder}/sequences")
    distinct = write_table(steps.join(sequences.select("conv_id", "weight"), "conv_id"),
                           f"{folder}/distinct")
    nodes = distinct.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.first("n_bytes").alias("n_bytes"))
    nodes = write_table(nodes, f"{folder}/nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"))

    leaves = sequences.join(children, sequences["node"] == children["parent"], "left_anti")
    leaf_steps = write_table(distinct.join(leaves.select("conv_id"), "conv_id", "left_semi")
                             .select("conv_id", "depth", "node"), f"{folder}/leaf_steps")
    # Each node's own saving is placed on one of the leaves below it, so that sums over
    # the leaves count it once.
    carriers = leaf_steps.groupBy("node").agg(F.min("conv_id").alias("leaf"))
    own = nodes.join(carriers, "node").select(
        F.col("leaf").alias("conv_id"), "depth",
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own"))
    downwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below = (leaf_steps.join(own, ["conv_id", "depth"], "left")
             .withColumn("saved", F.sum(F.coalesce("own", F.lit(0))).over(downwards))
             .groupBy("node").agg(F.count(F.lit(1)).alias("n_leaves"),
                                  F.sum("saved").alias("saved_tokens")))

    # Parents come before their children in one running pass, which hands down the parent's id.
    family = nodes.select(F.col("node").alias("family"), F.lit(None).cast("string").alias("node"),
                          F.col("conv_id").alias("parent_conv_id")).unionByName(
        nodes.select(F.coalesce("parent", F.lit("")).alias("family"), "node",
                     F.lit(None).cast("long").alias("parent_conv_id")))
    parents = with_running(family, ["family"], [F.col("node").asc_nulls_first()],
                           latest={"above": "parent_conv_id"}).filter("node IS NOT NULL")

    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (nodes.join(parents.select("node", "above"), "node").join(below, "node")
            .join(children.withColumnRenamed("parent", "node"), "node", "left")
            .join(end_lists(ends), "node", "left")
            .select("conv_id", "depth", F.col("above").alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    F.col("n_leaves").cast("long").alias("n_leaves"), "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
