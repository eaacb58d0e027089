"""A hash tree over a documents table, so that any single document can be checked alone.

Every document is a leaf, the leaves of a source form a subtree, and the
subtrees form the tree. A source may hold most of all documents, so its leaves
are cut into superblocks of a fixed number of leaves. A superblock is reduced to
one node; these nodes form the next, far smaller table, until one node is left.
On the way back, the leaves of a superblock and the outer nodes that their proofs
need meet in one cogrouped task, which finishes the reduction inside the
superblock, joins the proofs and folds the received documents up to the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.runs import with_running
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the fields, each as its byte count, a colon and its text; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def reduce_levels(nodes: list[str], height: int, whole: bool) -> list[list[str]]:
    """The nodes of every level above ``nodes``, themselves first.

    ``whole`` nodes are a full tree and stop at one node. Others are a part of
    one and are always reduced ``height`` times, as their neighbours are.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (not whole and len(levels) <= height):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def steps_up(levels: list[list[str]], i: int) -> str:
    """The siblings of leaf ``i``, level by level: left ones, a dot, right ones, a blank."""
    steps = []
    for level in levels[:-1]:
        run = i - i % ARITY
        steps.append("".join(level[run:i]) + "." + "".join(level[i + 1:run + ARITY]))
        i //= ARITY
    return " ".join(steps)


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof.split():
        left, right = step.split(".")
        leaf = digest(left + leaf + right)
    return leaf


def blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / ARITY**height).cast("long"))


def superblock_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """Reduce every superblock of (tree, position, node) to one node at its own position."""
    def reduce_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        # A first superblock that is full has one node after ``height`` levels in any case.
        nodes = block.sort_values("position")["node"].tolist()
        top = reduce_levels(nodes, height, whole=key[1] == 0)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "node": [top]})

    return blocks(nodes, height).groupBy("tree", "block").applyInPandas(
        reduce_block, "tree string, position long, node string")


def with_proofs(nodes: DataFrame, height: int, folder: str) -> DataFrame:
    """Add to every (tree, position, node) the top of its tree and its proof up to there."""
    if nodes.filter("position > 0").isEmpty():
        return nodes.select("tree", "position", "node", F.col("node").alias("top"),
                            F.lit("").alias("proof"))
    outer = write_table(superblock_nodes(nodes, height), f"{folder}/nodes")
    outer = with_proofs(outer, height, f"{folder}/up")

    def finish(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels = reduce_levels(block["node"].tolist(), height, whole=key[1] == 0)
        proofs = [join_proofs(steps_up(levels, i), above["proof"][0]) for i in range(len(block))]
        return block[["tree", "position", "node"]].assign(top=above["top"][0], proof=proofs)

    return (blocks(nodes, height).groupBy("tree", "block")
            .cogroup(outer.groupBy("tree", "position"))
            .applyInPandas(finish, "tree string, position long, node string, top string, proof string"))


def join_proofs(inner: str, outer: str) -> str:
    return f"{inner} {outer}".strip(" ")


def manifest(docs: DataFrame, received_text: str | None = None, height: int = 7) -> DataFrame:
    """Leaf, subtree top, root and proof of every document, and a check of the received texts.

    Takes (doc_id, source, lang, n_chars, text); other columns are ignored. The
    column ``received_text`` holds the texts to check, by default the texts
    themselves. Returns one row per input row: doc_id, leaf, subroot, root,
    proof (per level the siblings on the left, a dot, those on the right),
    folded_root (from the received text) and verified. A superblock has
    3**height leaves.

    Null fields count as such, not as empty ones. Documents without a source
    form a subtree of their own, which comes first. Repeated ids are leaves of
    their own, ordered by their digests. An empty table gives no rows.
    """
    folder = new_run_dir(docs.sparkSession, "merkle_manifest")
    fields = [F.col(f) for f in FIELDS]
    received = [*fields[:-1], F.col(received_text or "text")]
    leaves = write_table(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
        leaf_digest(fields).alias("node"), leaf_digest(received).alias("received")),
        f"{folder}/leaves")
    leaves = write_table(with_running(leaves, ["tree"], [F.col("doc_id"), F.col("node")]),
                         f"{folder}/ordered")
    tops = write_table(superblock_nodes(leaves, height), f"{folder}/superblocks")
    within = write_table(with_proofs(tops, height, f"{folder}/within"), f"{folder}/within_sources")
    # The sources' tops, in order, are the leaves of one more tree.
    sources = within.filter("position = 0").select(F.lit("").alias("tree"), "top",
                                                   F.col("tree").alias("source"))
    sources = write_table(with_running(sources, ["tree"], [F.col("source")]), f"{folder}/sources")
    across = with_proofs(sources.withColumnRenamed("top", "node"), height, f"{folder}/across")
    across = across.join(sources.select("position", "source"), "position").select(
        F.col("source").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last_steps"))
    outer = within.withColumnRenamed("top", "subroot").join(across, "tree")

    def finish(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels = reduce_levels(block["node"].tolist(), height, whole=key[1] == 0)
        end = join_proofs(above["proof"][0], above["last_steps"][0])
        proofs = [join_proofs(steps_up(levels, i), end) for i in range(len(block))]
        folded = [fold(leaf, proof) for leaf, proof in zip(block["received"], proofs)]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["node"], "subroot": above["subroot"][0],
            "root": above["root"][0], "proof": proofs, "folded_root": folded})

    # Ids travel as text, so that pandas never turns them into floating-point numbers.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    proved = (blocks(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), height)
              .groupBy("tree", "block").cogroup(outer.groupBy("tree", "position"))
              .applyInPandas(finish, "doc_id string, leaf string, subroot string, root string, "
                                     "proof string, folded_root string"))
    return proved.withColumn("doc_id", F.col("doc_id").cast(id_type)).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def manifest_digests(proved: DataFrame) -> DataFrame:
    """The manifest with each proof as one digest over its siblings."""
    return proved.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(F.translate("proof", ". ", ""), 256).alias("proof_sha256"),
                         "folded_root", "verified")
