"""Both encoders against the library on odd texts, and exact round trips."""

import random
import struct
import zlib

from tokenizers import Tokenizer

from vaultline.llm.chunk_encoding import ChunkCodec, decode_ids, encode_and_decode, encode_texts
from vaultline.llm.texts import tokenizer_path
from vaultline.llm.token_files import read_token_files, write_token_files
from vaultline.session import new_run_dir

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")


def odd_texts():
    rng = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "\t", "The", " of", "\x00", "é", "É", "œ", "日", "'s", "'ll",
             "🎉", "<|endoftext|>", "<|startoftext|>", "\x1c", "　", "1", "²", "!", "\x85", "_",
             "́", "Σ", "İ", "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)]
    latin = [p for p in parts if ord(p[0]) < 256 and "<" not in p]
    texts += ["".join(rng.choices(latin, k=rng.randint(0, 80))) for _ in range(300)]
    return texts + [None, "", " " * 999, "a" * 5000, "one two, three. " * 4000,
                    "".join(rng.choices("abcdefgh  !\n", k=50_000))]


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_chunked_encoding_equals_the_library_and_decodes(spark):
    rows = [(i, t, 1) for i, t in enumerate(odd_texts())]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), BYTES)
    library = Tokenizer.from_file(BYTES)
    for r in decode_ids(encoded, BYTES).collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert unpack(r["ids"]) == want, r["text"][:50]
        assert r["decoded"] == library.decode(want, skip_special_tokens=False) == (r["text"] or "")


def test_one_pass_gives_the_same_ids_and_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd_texts())],
                                 "doc_id long, text string, ids int")
    want = {r["doc_id"]: r["ids"] for r in encode_texts(docs, BYTES).collect()}
    for r in encode_and_decode(docs, BYTES).collect():
        assert r["ids"] == want[r["doc_id"]] and r["decoded"] == (r["text"] or "")


def test_forgetting_changes_nothing():
    with open(BYTES, "rb") as f:
        small = ChunkCodec(f.read(), remembered_bytes=1000)
    library, texts = Tokenizer.from_file(BYTES), [t for t in odd_texts() if t]
    for start in range(0, len(texts), 50):
        part = texts[start:start + 50]
        assert [unpack(i) for i in small.encode(part)] == [
            library.encode(t, add_special_tokens=False).ids for t in part]


def test_token_files_hold_every_document_in_order(spark):
    texts = odd_texts()
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(6, texts[2]), (None, "no id")]
    folder = new_run_dir(spark, "test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), folder,
                      WORDS, end_id=1, block_bytes=5000)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_file(WORDS)
    start = 0
    assert len(got) == len(rows) and got[0]["doc_id"] is None
    assert [r["doc_id"] for r in got[1:]] == sorted(r[0] for r in rows if r[0] is not None)
    by_id = dict(rows)
    for r in got:
        want = library.encode(by_id[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (unpack(r["ids"]), r["start"], r["n_tokens"]) == (want, start, len(want))
        start += len(want)
    some = read_token_files(spark, folder, [9, 12, 7]).collect()
    whole = {r["doc_id"]: zlib.crc32(r["ids"]) for r in got}
    assert {r["doc_id"]: zlib.crc32(r["ids"]) for r in some} == {k: whole[k] for k in (9, 12)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(empty, BYTES), BYTES).count() == 0
    assert encode_and_decode(empty, BYTES).count() == 0
    folder = new_run_dir(spark, "test")
    write_token_files(empty, folder, WORDS, end_id=1)
    assert read_token_files(spark, folder).count() == 0
