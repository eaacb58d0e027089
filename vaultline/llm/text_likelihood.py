"""Log probability of texts under a byte model learned from the corpus.

A text is its words, lower-cased from A to Z and joined by spaces, and an end
mark. It is spelled byte by byte, each byte predicted by context-tree weighting
from the bytes before it, so contexts run on from one word into the next.
Documents are dealt into batches of bounded size; a batch asks for its own
distinct contexts and words only, so neither the vocabulary nor the model is
ever held in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.context_trees import DEPTH, Branch, top_levels
from vaultline.llm.quality_scores import fold
from vaultline.llm.texts import documents, text_or_empty
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

END = b"\n"  # the end mark; no word holds it


def tokens(packed: bytes) -> list[bytes]:
    import zstandard
    return [*zstandard.ZstdDecompressor().decompress(packed).split(), END]


def context_keys(texts: Iterable[bytes], size: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Context keys of all bytes of the texts, and the number of the text that each belongs to.

    They come in slices of about ``size`` bytes. Before the start of a text,
    contexts are zero bytes.
    """
    held, owners, total = [], [], 0

    def keys_held() -> tuple[np.ndarray, np.ndarray]:
        stream = np.frombuffer(b"".join(held), np.uint8).astype(np.int64)
        keys = np.zeros(len(stream) - DEPTH, np.int64)
        for back in range(1, DEPTH + 1):
            keys = keys * 256 + stream[DEPTH - back:-back]
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        own = np.ones(len(stream), bool)
        own[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
        return ((keys * 256 + stream[DEPTH:])[own[DEPTH:]],
                np.repeat(np.array(owners, np.int32), sizes - DEPTH))

    for i, text in enumerate(texts):
        padded = bytes(DEPTH) + text
        for start in range(0, len(text), size):
            held.append(padded[start:start + size + DEPTH])  # with the bytes before it
            owners.append(i)
            total += len(held[-1])
            if total >= size:
                yield keys_held()
                held, owners, total = [], [], 0
    if held:
        yield keys_held()


def count_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Distinct words and context keys of a batch and how often its training documents have them."""
    learned, others = Counter(), set()
    trains = batch["trains"].to_numpy(bool)

    def texts() -> Iterator[bytes]:
        for packed, learns in zip(batch["packed"], trains):
            words = tokens(packed)
            learned.update(words) if learns else others.update(words)
            yield b" ".join(words)

    pieces, n = np.zeros(0, np.int64), np.zeros(0)
    for keys, owner in context_keys(texts()):
        marked, times = np.unique(keys * 2 + trains[owner], return_counts=True)
        pieces, at = np.unique(np.r_[pieces, marked >> 1], return_inverse=True)
        n = np.bincount(at, np.r_[n, times * (marked & 1)])
    words = [*learned, *(others - learned.keys())]
    return pd.DataFrame({"batch": batch["batch"].iloc[0], "word": words + [None] * len(pieces),
                         "piece": np.r_[np.zeros(len(words), np.int64), pieces],
                         "n": np.r_[[learned[w] for w in words], n].astype(np.int64)})


def branch_of(pieces: pd.DataFrame) -> Branch:
    return Branch(pieces["piece"].to_numpy(), pieces["n"].to_numpy())


def summarise(pieces: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"previous": [int(pieces["piece"].iloc[0]) >> 8 * DEPTH],
                         "summary": [branch_of(pieces).summary.tobytes()]})


def add_up(branches: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"previous": branches["previous"].iloc[:1],
                         "summary": [sum(map(np.frombuffer, branches["summary"])).tobytes()]})


def score_texts(docs: DataFrame, training: str = "trains", batch_bytes: int = 24_000_000) -> DataFrame:
    """Score every text by a model of the rows whose boolean ``training`` column is true.

    Takes (doc_id, text, training), ignoring other columns, and returns per row:
    doc_id, n_tokens, n_known (tokens that the training rows have), train_tokens,
    base_score (log10 probability under add-one word frequencies) and score
    (under the byte model). Null and empty texts hold only the end mark. Without
    training rows, every bit has probability one half.
    """
    import zstandard
    folder = new_run_dir(docs.sparkSession, "text_likelihood")

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=1)
        return pd.Series([packer.compress((t or "").encode().lower()) for t in texts], dtype=object)

    size = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    batches = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ceil(size / batch_bytes) or 1)).cast("int")
    packed = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("trains"),
                         batches.alias("batch"), pack("text").alias("packed"))
    # Rows with a word count it, the others count a context key.
    asked = write_table(packed.select("batch", "trains", "packed").groupBy("batch").applyInPandas(
        count_batch, "batch int, word binary, piece long, n long"), f"{folder}/asked")
    asked_words, asked_pieces = asked.filter("word IS NOT NULL"), asked.filter("word IS NULL")
    words = write_table(asked_words.groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/words")
    n_train, n_distinct = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()

    pieces = write_table(asked_pieces.groupBy("piece").agg(F.sum("n").alias("n")), f"{folder}/pieces")
    # Each pair of previous bytes is a branch; 256 summaries of fixed size reach the driver.
    branches = pieces.groupBy(F.shiftright("piece", 8 * (DEPTH - 1)).alias("branch"))
    top = top_levels({r["previous"]: np.frombuffer(r["summary"]).reshape(3, -1) for r in (
        branches.applyInPandas(summarise, "previous int, summary binary").groupBy("previous")
        .applyInPandas(add_up, "previous int, summary binary")).collect()})

    def answer(branch: pd.DataFrame) -> pd.DataFrame:
        previous = int(branch["piece"].iloc[0]) >> 8 * DEPTH
        return pd.DataFrame({"piece": branch["piece"],
                             "value": branch_of(branch).log10_probability(previous, top)})

    def add_scores(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_word = known["word"].notna().to_numpy()
        value, piece = known["value"].to_numpy(), pd.Index(known["piece"].to_numpy()[~is_word])
        n, cost = value[is_word], value[~is_word]
        values = np.stack([n > 0, np.log10((n + 1) / (n_train + n_distinct + 1))], 1)
        at = {w: i for i, w in enumerate(known["word"].to_numpy()[is_word])}
        rows = []

        def spelled() -> Iterator[bytes]:
            for doc_id, packed_text in zip(texts["doc_id"], texts["packed"]):
                own = tokens(packed_text)
                rows.append((doc_id, len(own), *values[np.array([at[w] for w in own])].sum(0)))
                yield b" ".join(own)

        score = np.zeros(len(texts))
        for keys, owner in context_keys(spelled(), 250_000):
            score += np.bincount(owner, cost[piece.get_indexer(keys)], len(texts))
        out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "base_score"])
        return out.astype({"n_known": "int64", "doc_id": "Int64"}).assign(train_tokens=n_train, score=score)

    costs = branches.applyInPandas(answer, "piece long, value double")
    known = (asked_words.select("batch", "word").join(words, "word")
             .select("batch", "word", F.lit(0).cast("long").alias("piece"), F.col("n").cast("double").alias("value"))
             .unionByName(asked_pieces.select("batch", "word", "piece").join(costs, "piece")))
    return packed.select("batch", "doc_id", "packed").groupBy("batch").cogroup(
        known.groupBy("batch")).applyInPandas(
        add_scores, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                    "base_score double, score double")


def document_likelihood(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of the ids."""
    docs = documents(spark, raw_dir).select("doc_id", "text", (fold("doc_id", 7) != 2).alias("trains"))
    return score_texts(docs).select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens",
                                    "n_known", "train_tokens", "base_score", "score")
