"""Byte-pair encoding with reuse of content-defined chunks, and decoding.

A rolling hash of the last characters decides where a text is cut, so documents
that share a passage share its chunks wherever the passage stands. Each distinct
chunk is encoded once per task. A cut may fall inside a word, so every join is
repaired: the stretch between the last certain break of the left chunk and the
first certain break of the right one is encoded again and takes the place of
the tokens there. The stretch widens over following chunks until it ends at a
certain break, where the ids agree with those of the whole text.

A certain break lies before white space that follows another character: the
vocabulary's split pattern never joins the two.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from vaultline.llm.texts import documents, read_bytes, slices, tokenizer_path

SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
# The split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ROLL = 6364136223846793005  # odd, so it has an inverse modulo 2**64


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """A hash of every run of ``window`` values, which depends on these values alone."""
    # sum(v[i] * r**i) over the window, times r**-start.
    powers, inverse = np.full(len(values), ROLL, np.uint64), np.full(
        len(values), pow(ROLL, -1, 2**64), np.uint64)
    powers[:1] = inverse[:1] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.r_[np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers,
                                         dtype=np.uint64)]
    hashes = (sums[window:] - sums[:-window]) * inverse[:max(0, len(values) - window + 1)]
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def cut_points(text: str, window: int = 16, mean_chars: int = 512) -> list[int]:
    """Positions where the hash of the last ``window`` characters falls low."""
    hashes = rolling_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), window)
    cuts = np.flatnonzero(hashes < np.uint64(2**64 // mean_chars)) + window
    return [0, *cuts[cuts < len(text)].tolist(), len(text)]


class Decoder:
    """Turns ids (little-endian unsigned 32-bit) back into text."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        self.ranks = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: b for b, i in self.ranks.items()} | {
            i: s.encode() for s, i in self.special.items()}

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, np.uint32).tolist())
                        ).decode("utf-8", "replace")


class ChunkCodec(Decoder):
    """Encodes texts to ids, and decodes them.

    Remembers what it encoded in up to about ``remembered_bytes`` of memory.
    """

    def __init__(self, vocabulary: bytes, remembered_bytes: int = 30_000_000):
        import tiktoken
        super().__init__(vocabulary)
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                     special_tokens={})
        self.size_of = np.zeros(max(self.token_bytes) + 1, np.int64)
        for i, b in self.token_bytes.items():
            self.size_of[i] = len(b)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[str, bytes, str]] = {}
        self.most, self.held_bytes = remembered_bytes, 0

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one call: each begins at a certain break, so the ids can be cut there."""
        ids = np.array(self.bpe.encode_ordinary("".join(pieces)), np.uint32)
        ends = np.cumsum([len(p.encode()) for p in pieces])
        at = np.searchsorted(np.cumsum(self.size_of[ids]), ends) + 1
        raw, start = ids.tobytes(), 0
        for piece, end in zip(pieces, (at * 4).tolist()):
            self.remember(piece, raw[start:end])
            start = end

    def remember(self, piece: str, ids: bytes) -> None:
        self.pieces[piece] = ids
        self.held_bytes += len(piece) + len(ids) + 200  # with Python's own share

    def encode_piecewise(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, pieces))

    def prepare(self, chunks: set[str]) -> None:
        """Encode new chunks: the text before the first break, the ids, the text after the last."""
        split = {c: PIECES.findall(c) for c in chunks}
        fresh = {p for ps in split.values() for p in ps[1:-1]} - self.pieces.keys()
        if fresh:
            self.learn(list(fresh))
        for c, ps in split.items():
            self.chunks[c] = (ps[0], self.encode_piecewise(ps[1:-1]), ps[-1] if ps[1:] else "")
            self.held_bytes += 2 * len(c) + len(self.chunks[c][1]) + 400

    def join(self, chunks: list[str]) -> bytes:
        """Ids of the text that the chunks make up, with every join repaired."""
        out, open_text = [], ""
        for c in chunks:
            head, ids, tail = self.chunks[c]
            open_text += head
            if tail:  # the chunk has a certain break, which ends the open stretch
                out += [self.encode_stretch(open_text), ids]
                open_text = tail
        out.append(self.encode_stretch(open_text))
        return b"".join(out)

    def encode_stretch(self, text: str) -> bytes:
        if text not in self.pieces:
            self.remember(text, np.array(self.bpe.encode_ordinary(text), np.uint32).tobytes())
        return self.pieces[text]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.held_bytes > self.most:
            self.pieces.clear()
            self.chunks.clear()
            self.held_bytes = 0
        cut = []
        for text in texts:
            parts = []
            for i, part in enumerate(self.marks.split(text) if "<|" in text else [text]):
                ends = cut_points(part) if i % 2 == 0 else []
                parts.append((part, [part[a:b] for a, b in zip(ends, ends[1:]) if b > a]))
            cut.append(parts)
        self.prepare({c for parts in cut for _, cs in parts for c in cs} - self.chunks.keys())
        return [b"".join(np.uint32(self.special[part]).tobytes() if i % 2 else self.join(cs)
                         for i, (part, cs) in enumerate(parts)) for parts in cut]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes with a visible Latin-1 character stand for themselves, the others for
    the characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text",
                 name: str = "ids") -> DataFrame:
    """Add ``name`` (binary): the text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. A column already called ``name`` is replaced.
    """
    vocabulary = read_bytes(vocabulary_file)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = ChunkCodec(vocabulary)
        for batch in batches:
            yield pd.Series([ids for part in slices(batch, 300_000) for ids in codec.encode(part)],
                            dtype=object)

    return docs.withColumn(name, encode(F.col(text)))


def decode_ids(encoded: DataFrame, vocabulary_file: str, ids: str = "ids",
               name: str = "decoded") -> DataFrame:
    """Add ``name`` (string): the text that the ids spell. Null ids give an empty text."""
    vocabulary = read_bytes(vocabulary_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            yield pd.Series([decoder.decode(x or b"") for x in batch], dtype=object)

    return encoded.withColumn(name, decode(F.col(ids)))


def encode_and_decode(docs: DataFrame, vocabulary_file: str, text: str = "text",
                      rows: int = 100) -> DataFrame:
    """Add ``ids`` and ``decoded``, the text decoded from them, with one encoder per task.

    Only ``rows`` texts at a time are held as Python objects.
    """
    vocabulary = read_bytes(vocabulary_file)
    docs = docs.drop("ids", "decoded")
    schema = StructType([*docs.schema.fields, StructField("ids", BinaryType()),
                         StructField("decoded", StringType())])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = codec.encode([t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()),
                     pa.array(map(codec.decode, ids), pa.string())], names=schema.names)

    return docs.mapInArrow(both, schema)


def encoded_documents(spark: SparkSession, raw_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    vocabulary = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    encoded = encode_and_decode(documents(spark, raw_dir).select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
