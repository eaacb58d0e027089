"""Token counts of whole texts under a SentencePiece BPE vocabulary.

A text is normalised by the vocabulary's own rules and cut into pre-tokens (a
run of space marks and the characters up to the next one); no piece reaches
across such a cut, so the counts of the pre-tokens add up. Every distinct
pre-token is merged once per task by ``merge_ranked``. Characters outside the
vocabulary count one token per UTF-8 byte, as the library's byte fallback does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.rank_merging import MergeTable, merge_ranked
from vaultline.llm.texts import documents, read_bytes, slices, text_or_empty, tokenizer_path

SPACE = "▁"
PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter:
    """Counts the pieces of pre-tokens; remembers up to ``remembered`` of them."""

    def __init__(self, model: bytes, remembered: int = 1_000_000):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m = self.model
        ids = [i for i in range(m.vocab_size())
               if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))]
        pieces = {m.id_to_piece(i): i for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of this vocabulary reaches across words")
        chars = sorted({c for p in pieces for c in p} - pieces.keys())
        symbol = {**pieces, **{c: m.vocab_size() + i for i, c in enumerate(chars)}}
        made = sorted((p for p in pieces if len(p) > 1), key=lambda p: -m.get_score(pieces[p]))
        rows = [(symbol[p[:i]], symbol[p[i:]], symbol[p], rank) for rank, p in enumerate(made)
                for i in range(1, len(p)) if p[:i] in symbol and p[i:] in symbol]
        self.unknown = m.vocab_size() + len(chars)
        self.table = MergeTable(*zip(*rows), self.unknown + 1)
        self.code_of = np.full(0x110000, self.unknown, np.int32)
        for c, s in symbol.items():
            if len(c) == 1:
                self.code_of[ord(c)] = s
        self.in_vocabulary = np.zeros(self.unknown + 1, bool)
        self.in_vocabulary[ids] = True
        self.known: dict[str, int] = {}
        self.remembered = remembered

    def learn(self, words: list[str]) -> None:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.code_of[points]
        utf8 = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        more = np.where(self.in_vocabulary[symbols], 0, utf8 - 1)
        extra = np.bincount(np.repeat(np.arange(len(words)), lengths), more, len(words))
        _, counts = merge_ranked(symbols, lengths, self.table)
        self.known.update(zip(words, (counts + extra).astype(int).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        split = [PRE_TOKENS.findall(self.model.normalize(t)) for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        fresh = set().union(*split) - self.known.keys()
        if fresh:
            self.learn(list(fresh))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_file: str, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Add ``name`` (long): tokens of the whole text, without begin or end marks.

    Null and empty texts have 0 tokens. A column already called ``name`` is replaced.
    """
    model = read_bytes(model_file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for batch in batches:
            yield pd.Series([n for part in slices(batch) for n in counter.count(part)],
                            dtype="int64")

    return docs.withColumn(name, tokens(F.col(text)))


def token_counts(spark: SparkSession, raw_dir: str, context: int = 4096,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    docs = documents(spark, raw_dir).select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
