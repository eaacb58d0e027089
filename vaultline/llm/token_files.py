"""Token ids on disk: one compressed frame per document, found by an offset index.

``write_token_files`` stores each document's ids as a zstandard frame of its
own, compressed with one dictionary shared by the whole corpus, because short
documents alone hold too little to compress well. Frames lie end to end in
blocks; every block row carries the ids, sizes and byte offsets of its
documents and the hash of the dictionary. ``read_token_files`` returns all
documents, or decompresses only the frames of those asked for.

Layout of the folder: ``blocks`` (Parquet: part, block, first_token, doc_ids,
n_tokens, offsets, frames, dictionary_hash) and ``dictionary`` (one row). Ids
are little-endian unsigned 32-bit integers, in ascending document order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.chunk_encoding import byte_letters
from vaultline.llm.texts import documents, read_bytes, slices, tokenizer_path
from vaultline.session import new_run_dir

BLOCK_SCHEMA = ("part int, block int, first_token long, doc_ids array<long>, n_tokens array<long>, "
                "offsets array<long>, frames binary, dictionary_hash string")
# Words with an apostrophe stay whole, since it may start a contraction; in the
# others no token joins a letter with another kind of character.
WORDS = re.compile(r"[^ ']*'[^ ]*|[^\W\d_]+|(?:[^\w ]|[\d_])+")
WORD_END = "\x01"
WORDS_WITHOUT_APOSTROPHE = re.compile(r"[^\W\d_]+|(?:[^\w ]|[\d_])+")


class WordEncoder:
    """Encodes texts word by word under a vocabulary that ignores case and white space."""

    def __init__(self, vocabulary: bytes, end_id: int, remembered: int = 600_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.end = end_id.to_bytes(4, "little")
        self.words: dict[str, bytes] = {}
        self.letters = letter_merges(vocabulary)
        self.remembered = remembered

    def learn(self, words: list[str]) -> None:
        """Encode new words. Plain lower-case words need no normalisation, so all go in one call."""
        import numpy as np
        plain = [w for w in words if w.isalpha() and w.islower() and max(w) < "\u0250"]
        bpe, id_of, size_of = self.letters
        codes = np.array(bpe.encode_ordinary("".join(w + WORD_END for w in plain)), np.int64)
        ends = np.cumsum([len(w.encode()) + 1 for w in plain])
        at = (np.searchsorted(np.cumsum(size_of[codes]), ends) + 1) * 4
        raw, start = id_of[codes].tobytes(), 0
        for word, end in zip(plain, at.tolist()):
            self.words[word] = raw[start:end]
            start = end
        rest = [w for w in words if w not in self.words]
        self.words.update(zip(rest, self.library_ids(rest)))

    def library_ids(self, texts: list[str]) -> list[bytes]:
        import numpy as np
        return [np.array(e.ids, "<u4").tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text.split(" ")  # combining marks and other scripts: whole words only
        pattern = WORDS if "'" in text else WORDS_WITHOUT_APOSTROPHE
        return pattern.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > self.remembered:
            self.words.clear()
        # Marks such as <|endoftext|> inside a text are single ids; the library finds them.
        split = [None if "<|" in t else self.split(t) for t in texts]
        self.learn(list(set().union(*filter(None, split)) - self.words.keys()))
        return [(b"".join(map(self.words.__getitem__, words)) if words is not None
                 else self.library_ids([text])[0]) + self.end for text, words in zip(texts, split)]


def letter_merges(vocabulary: bytes):
    """The vocabulary's merges over bytes, with WORD_END as the last byte of a word.

    Returns the encoder, and per code of it the vocabulary's id and the length in bytes.
    """
    import numpy as np
    import tiktoken
    model = json.loads(vocabulary)["model"]
    letters, suffix = byte_letters(), model["end_of_word_suffix"]

    def as_bytes(piece: str) -> bytes:
        stem = piece.removesuffix(suffix)
        return bytes(letters[c] for c in stem) + (WORD_END.encode() if stem != piece else b"")

    first = [p for p in model["vocab"] if len(p.removesuffix(suffix)) == 1]
    made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    pieces = sorted(first, key=lambda p: p.endswith(suffix)) + made
    ranks = {as_bytes(p): i for i, p in reversed(list(enumerate(pieces)))}
    ranks.setdefault(WORD_END.encode(), len(pieces))
    id_of = np.array([model["vocab"][p] for p in pieces] + [0], "<u4")
    size_of = np.array([len(as_bytes(p)) for p in pieces] + [1], np.int64)
    return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks,
                             special_tokens={}), id_of, size_of


def train_dictionary(docs: DataFrame, vocabulary: bytes, end_id: int, sampled: int,
                     size: int) -> bytes:
    """A zstandard dictionary from the id arrays of ``sampled`` documents chosen by hash.

    Too small a corpus to train on gives its ids themselves as the dictionary.
    """
    import zstandard

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary, end_id)
        for batch in batches:
            yield pd.DataFrame({"ids": [i for p in slices(batch["text"]) for i in encoder.encode(p)]})

    chosen = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampled)
    samples = [bytes(r["ids"]) for r in chosen.mapInPandas(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int,
                      dictionary_docs: int = 500, dictionary_bytes: int = 65_536,
                      block_bytes: int = 1 << 20) -> None:
    """Encode (doc_id, text) and write the ids to ``folder``, a path not yet in use.

    Documents are range-partitioned by id, so file order is id order and no task
    holds more than its range. Repeated ids are ordered by text; a null id comes
    first and a null text counts as empty; each document ends with ``end_id``.
    Other columns are ignored. ``dictionary_docs`` bounds the training sample
    of the compression dictionary, which affects file size only.
    """
    import hashlib
    spark = docs.sparkSession
    vocabulary = read_bytes(vocabulary_file)
    docs = docs.select("doc_id", "text")
    shared = train_dictionary(docs, vocabulary, end_id, dictionary_docs, dictionary_bytes)
    digest = hashlib.sha256(shared).hexdigest()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard
        encoder = WordEncoder(vocabulary, end_id)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        part, block, first, total = TaskContext.get().partitionId(), 0, 0, 0
        ids, counts, offsets, frames, size = [], [], [], [], 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "block": [block], "first_token": [first],
                                 "doc_ids": [ids], "n_tokens": [counts], "offsets": [offsets],
                                 "frames": [b"".join(frames)], "dictionary_hash": [digest]})

        for batch in batches:
            keys = iter(batch["doc_id"])
            for texts in slices(batch["text"]):
                for raw in encoder.encode(texts):
                    key = next(keys)
                    ids.append(None if pd.isna(key) else int(key))
                    counts.append(len(raw) // 4)
                    offsets.append(size)
                    frames.append(packer.compress(raw))
                    size += len(frames[-1])
                    total += counts[-1]
                    if size >= block_bytes:
                        yield closed()
                        block, first, size = block + 1, total, 0
                        ids, counts, offsets, frames = [], [], [], []
        if ids:
            yield closed()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks"))
    spark.createDataFrame([(digest, shared)], "dictionary_hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``doc_ids`` limits the result to a stated list; only the frames of those
    documents are decompressed.
    """
    shared = bytes(spark.read.parquet(f"{folder}/dictionary").first()["dictionary"])
    blocks = spark.read.parquet(f"{folder}/blocks")
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    # One row per file part, whatever the number of documents.
    sizes = {r["part"]: r["n"] for r in
             blocks.groupBy("part").agg(F.sum(tokens).alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast("array<long>")))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        for batch in batches:
            for b in batch.itertuples():
                start, rows = before[b.part] + b.first_token, []
                ends = [*b.offsets[1:], len(b.frames)]
                for key, n, begin, end in zip(b.doc_ids, b.n_tokens, b.offsets, ends):
                    key = None if pd.isna(key) else int(key)
                    if wanted is None or key in wanted:
                        rows.append((key, start, n, unpacker.decompress(b.frames[begin:end])))
                    start += n
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"]).astype(
                    {"doc_id": "Int64"})

    return blocks.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, raw_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and describe each document from what they hold."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(documents(spark, raw_dir), folder,
                      tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
