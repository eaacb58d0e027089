"""Text quality from random-indexing word vectors and a small calibrated network.

Every word owns a sparse random index vector. A word's vector is the sum of the
index vectors of the words around each of its occurrences in the whole corpus,
itself included. A document is the mean and the spread of its words' vectors; a
two-layer network turns that into a probability, whose temperature is fitted on
labelled rows kept out of the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.texts import documents

WORDS = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")
SLOTS = 1 << 14  # words share this many vectors by hash, which bounds the model's size
WIDTH = 32
NONZERO = 4
REACH = 2  # words on either side that count as context


class WordSlots(dict):
    """The vector slot of each word; remembers words until ``limit`` is reached."""

    limit = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = slot = zlib.crc32(word.encode()) % SLOTS
        return slot

    def of(self, text: str | None) -> np.ndarray:
        return np.array(list(map(self.__getitem__, WORDS.findall(text or ""))), np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of every slot's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (SLOTS, NONZERO)), rng.choice([-1.0, 1.0], (SLOTS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors (SLOTS x WIDTH) learned from all texts; the model is of fixed size."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, (positions, signs) = WordSlots(), index_vectors()
        total, held, size = np.zeros(SLOTS * WIDTH), [], 0

        def add() -> None:
            words = np.concatenate(held)
            for shift in range(-REACH, REACH + 1):
                centre = words[max(0, -shift):len(words) - max(0, shift)]
                near = words[max(0, shift):len(words) - max(0, -shift)]
                ok = (centre >= 0) & (near >= 0)
                centre, near = centre[ok] * WIDTH, near[ok]
                for k in range(NONZERO):
                    total[:] += np.bincount(centre + positions[near, k], signs[near, k],
                                            SLOTS * WIDTH)

        for batch in batches:
            for text in batch["text"]:
                held += [slots.of(text), np.full(REACH, -1)]  # contexts end with the document
                size += len(held[-2])
                if size > 1_000_000:
                    add()
                    held, size = [], 0
        if held:
            add()
        yield pd.DataFrame({"block": range(16), "sums": [
            b.astype(np.float64).tobytes() for b in total.reshape(16, -1)]})

    def add_up(blocks: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(b) for b in blocks["sums"])
        return pd.DataFrame({"block": blocks["block"][:1], "sums": [sums.tobytes()]})

    schema = "block int, sums binary"
    blocks = docs.select("text").mapInPandas(gather, schema).groupBy("block").applyInPandas(
        add_up, schema).collect()
    vectors = np.zeros((16, SLOTS * WIDTH // 16))
    for b in blocks:
        vectors[b["block"]] = np.frombuffer(b["sums"])
    vectors = vectors.reshape(SLOTS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            ).astype(np.float32)


def pooled(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors, and its length; zeros without words."""
    if not len(slots):
        return np.zeros(2 * WIDTH + 1, np.float32)
    counts = np.bincount(slots, minlength=0)
    used = np.flatnonzero(counts)
    weight, own = (counts[used] / len(slots))[:, None], vectors[used]
    mean = (weight * own).sum(0)
    spread = np.sqrt(np.maximum((weight * own**2).sum(0) - mean**2, 0))
    return np.concatenate([mean, spread, [np.log1p(len(slots)) / 10]]).astype(np.float32)


class Network:
    """Two layers with a calibrated temperature, trained by Adam on whole batches."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 24,
                 steps: int = 600, rate: float = 0.02):
        rng = np.random.default_rng(12)
        self.temperature = 1.0
        if len(labels) == 0:
            features, labels = np.zeros((1, 2 * WIDTH + 1)), np.array([0.5])
        self.shift, self.scale = features.mean(0), features.std(0) + 1e-3
        held = np.arange(len(labels)) % 5 == 4  # for the temperature
        x, y = self.scaled(features[~held]), labels[~held].astype(float)
        self.layers = [rng.normal(0, 0.15, (x.shape[1], hidden)), np.zeros(hidden),
                       rng.normal(0, 0.15, hidden), np.zeros(1)]
        first, second = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        for step in range(1, steps + 1):
            inner = np.tanh(x @ self.layers[0] + self.layers[1])
            error = (sigmoid(inner @ self.layers[2] + self.layers[3]) - y) / len(y)
            back = np.outer(error, self.layers[2]) * (1 - inner**2)
            grads = [x.T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
            for i, g in enumerate(grads):
                g = g + 1e-4 * self.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.layers[i] = self.layers[i] - rate * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            logits, y = self.logits(features[held]), labels[held]
            losses = {t: -np.mean(np.log(np.clip(np.where(y == 1, sigmoid(logits / t),
                                                         1 - sigmoid(logits / t)), 1e-9, 1)))
                      for t in np.geomspace(0.5, 8, 25)}
            self.temperature = min(losses, key=losses.get)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.shift) / self.scale

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh(self.scaled(features) @ self.layers[0] + self.layers[1])
        return inner @ self.layers[2] + self.layers[3]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add ``score`` (probability of quality 1) and ``predicted`` (1 from 0.5 on) to docs.

    ``labels`` holds (doc_id, quality); the network learns from up to
    ``max_labelled`` of them, chosen by a hash of the id, while word vectors
    come from all texts. Only the text enters a score. Null labels are left
    out; null and empty texts get a score too; without labels every score is 0.5
    or near it. Existing columns of these names are replaced.
    """
    vectors = word_vectors(docs)
    # At most max_labelled small rows, so the broadcast is bounded.
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = WordSlots()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "pooled": [
                pooled(slots.of(t), vectors).tobytes() for t in batch["text"]]})

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInPandas(pool, "doc_id long, quality int, pooled binary").toPandas()
              .sort_values(["doc_id", "pooled"]))
    features = np.array([np.frombuffer(p, np.float32) for p in sample["pooled"]])
    network = Network(features, sample["quality"].to_numpy())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = WordSlots()
        for batch in batches:
            if len(batch):
                yield pd.Series(network.probability(
                    np.array([pooled(slots.of(t), vectors) for t in batch])))
            else:
                yield pd.Series([], dtype="float64")

    return docs.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def fold(doc_id: str, folds: int):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the ids."""
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    return score_quality(documents(spark, raw_dir).select("doc_id", "text"), labels).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
