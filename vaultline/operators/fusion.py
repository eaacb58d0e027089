"""Top chunks per question by the mean of a keyword and a semantic score.

Both scores are sums over shared terms. A common term links most questions with
most chunks, so these pairs are never written out: a task takes a block of
questions and a block of chunks, adds up one question at a time, and hands on
only its best chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.ranking import rank_within

SCORE_DECIMALS = 10


def _scores(k: int | None):
    """Per question of a cell its ``k`` best chunks, or without ``k`` its highest keyword score."""
    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("term")
        chunks, at = np.unique(held["chunk_id"].to_numpy(object), return_inverse=True)
        terms, first = np.unique(held["term"].to_numpy(object), return_index=True)
        spans = dict(zip(terms, zip(first, [*first[1:], len(held)])))
        keyword, semantic = held["keyword"].to_numpy(), held["semantic"].to_numpy()
        parts = []
        for question, rows in asked.groupby("question"):
            known = [(*spans[t], w) for t, w in zip(rows["term"], rows["weight"]) if t in spans]
            if not known:
                continue
            hits = np.concatenate([np.arange(a, b) for a, b, _ in known])
            words = np.round(np.bincount(at[hits], keyword[hits], len(chunks)), SCORE_DECIMALS)
            if k is None:
                parts.append(pd.DataFrame({"question": [question], "best": [words.max()]}))
                continue
            weights = np.repeat([w for *_, w in known], [b - a for a, b, _ in known])
            meaning = np.round(np.bincount(at[hits], semantic[hits] * weights, len(chunks)), SCORE_DECIMALS)
            words = words / (rows["best"].iloc[0] or 1.0)
            total = np.where((words > 0) | (meaning > 0), np.round((words + meaning) / 2, SCORE_DECIMALS), -1)
            near = np.flatnonzero(total >= max(0, np.partition(total, -min(k, len(total)))[-min(k, len(total))]))
            top = near[np.argsort(-total[near], kind="stable")[:k]]  # chunks are in order of their ids
            parts.append(pd.DataFrame({"question": question, "chunk_id": chunks[top], "score": total[top],
                                       "keyword_score": words[top], "semantic_score": meaning[top]}))
        columns = ["question", "best"] if k is None else [
            "question", "chunk_id", "score", "keyword_score", "semantic_score"]
        return pd.concat(parts) if parts else pd.DataFrame(columns=columns)
    return score


def fused_top_k(asked: DataFrame, held: DataFrame, k: int, n_chunks: int, n_questions: int,
                chunk_block: int = 16_384, question_block: int = 4096) -> DataFrame:
    """Rank the chunks of every question by the mean of both scores, each from 0 to 1.

    ``asked`` has question, term and the term's semantic ``weight``; ``held`` has
    term, chunk_id and what the term adds to the ``keyword`` and ``semantic``
    score. A question's keyword scores are divided by the highest of them.
    """
    across, down = -(-n_chunks // chunk_block) or 1, -(-n_questions // question_block) or 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    chunk_cells = held.select("*", F.pmod(F.xxhash64("chunk_id"), F.lit(across)).cast("int").alias("i"),
                              every(down).alias("j")).groupBy("i", "j")

    def cells(rows: DataFrame):
        return rows.select("*", every(across).alias("i"), F.pmod(
            F.xxhash64("question"), F.lit(down)).cast("int").alias("j")).groupBy("i", "j").cogroup(chunk_cells)

    best = cells(asked).applyInPandas(_scores(None), "question string, best double").groupBy(
        "question").agg(F.max("best").alias("best"))
    found = cells(asked.join(best, "question")).applyInPandas(
        _scores(k), "question string, chunk_id string, score double, keyword_score double, semantic_score double")
    return rank_within(found, ["question"], [F.col("score").desc(), F.col("chunk_id").asc()], "rank", k).select(
        "question", "rank", "chunk_id", "score", "keyword_score", "semantic_score")
